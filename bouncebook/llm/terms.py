"""Hashed term features and size-limited training sets for the classifiers.

Features are binary term presence, so one insult has the same weight in long and short texts. Terms
keep their full 64-bit hash, because collisions in a small hash table would make neutral words share
weights with discriminative ones. Instead, Spark counts all terms and selects the useful features.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, log, when, xxhash64

from bouncebook.llm import arrays, tasks
from bouncebook.llm.text import ALPHANUMERIC, Texts
from bouncebook.operators.ranking import keep_first, keep_top
from bouncebook.runtime.scratch import materialize, scratch_scope

# Returns the text index and term hash of every term occurrence in a batch of texts.
TermExtractor = Callable[[Texts], tuple[np.ndarray, np.ndarray]]

STEM_BYTES = (4, 6)
_MIN_G_STATISTIC = 15.1  # G-test critical value for p = 0.0001.
_EXAMPLES_PER_FAMILY = 2
_ROWS_PER_BATCH = 1024


def word_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Extract lowercased words, plus prefix stems so that unseen inflections still match."""
    words = texts.lower().words(ALPHANUMERIC)
    text_idx = [arrays.offsets_to_parent_indices(words.offsets)]
    terms = [words.hashes]
    for stem_bytes in STEM_BYTES:
        word_idx = np.flatnonzero(words.stops - words.starts >= stem_bytes)
        text_idx.append(text_idx[0][word_idx])
        terms.append(
            arrays.mix64(words.texts.leading_bytes(words.starts[word_idx], stem_bytes))
        )
    return np.concatenate(text_idx), np.concatenate(terms)


@dataclass(frozen=True)
class Vocabulary:
    """The terms selected as model features."""

    extract: TermExtractor
    terms: np.ndarray

    def packed_presence(self, texts: Texts) -> np.ndarray:
        """Return a bit-packed term presence matrix with one row per text."""
        text_idx, terms = self.extract(texts)
        term_idx = pc.index_in(terms, pa.array(self.terms)).fill_null(-1).to_numpy()
        in_vocab = np.flatnonzero(term_idx >= 0)
        packed = np.zeros((len(texts), len(self.terms) // 8 + 1), np.uint8)
        bit_idx = text_idx[in_vocab] * (8 * packed.shape[1]) + term_idx[in_vocab]
        np.bitwise_or.at(
            packed.ravel(), bit_idx >> 3, (128 >> (bit_idx & 7)).astype(np.uint8)
        )
        return packed

    def unpack(self, bits: np.ndarray) -> np.ndarray:
        """Unpack bit-packed rows into a dense matrix of zeros and ones."""
        return np.unpackbits(bits, axis=1, count=len(self.terms)).astype(np.float32)

    def apply(
        self, func: Callable[[np.ndarray], np.ndarray], texts: Texts
    ) -> np.ndarray:
        """Apply ``func`` to the term presence matrix of the texts in batches of rows."""
        batches = np.array_split(
            self.packed_presence(texts), len(texts) // _ROWS_PER_BATCH + 1
        )
        return np.concatenate([func(self.unpack(bits)) for bits in batches])


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for a training set, which uses ``rows * (telling_terms + common_terms) / 8`` bytes.

    Attributes:
        rows: Maximum number of labelled documents, sampled by a hash of their id.
        telling_terms: Maximum number of terms selected for their association with the label.
        common_terms: Number of most frequent terms to include regardless of association.
    """

    rows: int = 30_000
    telling_terms: int = 2048
    common_terms: int = 256


@dataclass(frozen=True)
class TrainingSet:
    """Examples as bit-packed term presence rows. ``evidence`` holds each term's G statistic."""

    vocabulary: Vocabulary
    evidence: np.ndarray
    bits: np.ndarray
    labels: np.ndarray

    def penalties(self) -> np.ndarray:
        """Return per-term lasso penalties on the mean loss, larger for lower G statistics."""
        return (
            _MIN_G_STATISTIC**2
            / np.maximum(self.evidence, 8) ** 2
            / max(len(self.labels), 1)
        )


def build_training_set(
    documents: DataFrame,
    labels: DataFrame,
    extract: TermExtractor,
    limits: SampleLimits,
) -> TrainingSet:
    """Sample a training set from documents that have a small integer ``label`` in ``labels``.

    Null ids and labels are ignored. Duplicate ids resolve to the maximum label and minimum text.
    Each group of near-duplicates contributes at most two examples per label.
    """
    with scratch_scope(documents.sparkSession):
        sample_df = materialize(
            _sample_labelled_documents(documents, labels, limits.rows)
        )
        terms, g_statistics = _select_terms(sample_df, extract, limits)
        vocabulary = Vocabulary(extract, terms)
        examples = (
            tasks.with_text_columns(
                sample_df, partial(_encode_term_presence, vocabulary), "bits binary"
            )
            .select("doc_id", "label", "bits")
            .toArrow()
            .sort_by("doc_id")
        )
    bits = np.frombuffer(b"".join(examples["bits"].to_pylist()), np.uint8)
    bits = bits.reshape(len(examples), len(terms) // 8 + 1)
    return TrainingSet(vocabulary, g_statistics, bits, examples["label"].to_numpy())


def _encode_term_presence(vocabulary: Vocabulary, texts: Texts) -> tasks.Columns:
    return [[row.tobytes() for row in vocabulary.packed_presence(texts)]]


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    sampled_labels = (
        labels.filter(col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    labelled_df = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    labelled_df = keep_first(labelled_df, ["doc_id"], ["text"])
    labelled_df = tasks.with_text_columns(
        labelled_df, _compute_family_hashes, "family long"
    )
    return keep_top(labelled_df, ["family", "label"], ["doc_id"], _EXAMPLES_PER_FAMILY)


def _compute_family_hashes(texts: Texts) -> tasks.Columns:
    """Return each text's minimum shingle hash (MinHash), which near-duplicates likely share."""
    shingle_sets = texts.words().shingle_sets(5)
    return [np.array([shingles[:1].sum() for shingles in shingle_sets]).view(np.int64)]


def _count_terms(
    extract: TermExtractor, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    """Yield document frequencies by term and label, pre-aggregated over a few megabytes of text."""
    for chunks in tasks.batch_by_size(
        tasks.iter_text_chunks(batches), lambda chunk: chunk[0].nbytes, 4 << 20
    ):
        terms_by_label: dict[int, list[np.ndarray]] = {}
        for rows, texts in chunks:
            text_idx, terms = extract(texts)
            end_offsets = np.cumsum(np.bincount(text_idx, minlength=len(texts)))
            terms_by_text = np.split(
                terms[arrays.stable_argsort(text_idx)], end_offsets[:-1]
            )
            for label, doc_terms in zip(rows["label"].to_pylist(), terms_by_text):
                terms_by_label.setdefault(label, []).append(arrays.distinct(doc_terms))
        for label, doc_terms in terms_by_label.items():
            terms, counts = np.unique(np.concatenate(doc_terms), return_counts=True)
            yield terms.view(np.int64), np.full(len(terms), label, np.int32), counts


def _select_terms(
    sample_df: DataFrame, extract: TermExtractor, limits: SampleLimits
) -> tuple[np.ndarray, np.ndarray]:
    label_counts = dict(sample_df.groupBy("label").count().collect())
    total = sum(label_counts.values())
    doc_freq = F.sum("n")
    g_statistic = lit(0.0)
    for label, count in sorted(label_counts.items()):
        label_doc_freq = F.sum(when(col("label") == label, col("n")).otherwise(0))
        for observed, marginal in (
            (label_doc_freq, doc_freq),
            (count - label_doc_freq, total - doc_freq),
        ):
            expected = marginal * count / total
            g_statistic += when(
                observed > 0, 2 * observed * log(observed / expected)
            ).otherwise(0)

    counts_df = tasks.map_partitions(
        sample_df.select("label", "text"),
        partial(_count_terms, extract),
        "term long, label int, n long",
    )
    scored_df = materialize(
        counts_df.groupBy("term")
        .agg(doc_freq.alias("holders"), g_statistic.alias("evidence"))
        .filter("holders > 1")
    )
    significant_df = scored_df.filter(col("evidence") >= _MIN_G_STATISTIC).orderBy(
        desc("evidence"), "term"
    )
    frequent_df = scored_df.orderBy(desc("holders"), "term")
    selected = sorted(
        {
            *significant_df.take(limits.telling_terms),
            *frequent_df.take(limits.common_terms),
        }
    )
    terms = np.array([row.term for row in selected], np.int64).view(np.uint64)
    return terms, np.array([row.evidence for row in selected])
