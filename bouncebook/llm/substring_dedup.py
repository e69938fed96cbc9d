"""Deduplicate word sequences using super-k-mer partitioning, as in k-mer counters (KMC 2).

A window's *minimiser* is the minimum hash of its shorter word n-grams. Identical windows have the
same minimiser, which determines their bucket. Consecutive windows usually share a minimiser, so
they are shuffled as one string, a *super-k-mer*. For 13-word windows, this shuffles 3x the input
text instead of 13x. Each bucket expands its super-k-mers back into windows and sorts them. Hashes
are only used to partition and filter candidates; matches compare the words, so the result is exact.

Two techniques limit bucket size. Identical super-k-mers are deduplicated on both sides of the
shuffle, so each task emits a passage only a few times even if a third of all documents contain it.
Bucket sizes are also computed up front, so skewed buckets can be split by window hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, floor, struct

from bouncebook.llm import arrays, parcels, tasks
from bouncebook.llm.corpus import ROW_KEY, Corpus, make_unique_column_name
from bouncebook.llm.text import NOT_SPACE, Texts, Words, iter_chunks, build_span_mask
from bouncebook.runtime.scratch import materialize

_MAX_SKEWED_BUCKETS = 1 << 20
_SHUFFLE_BATCH_BYTES = 16 << 20
_NUMERIC_DTYPES = {
    "doc": np.int64,
    "variant": np.int64,
    "start": np.int32,
    "length": np.int32,
}


@dataclass(frozen=True)
class _WindowPartitioner:
    """Assigns windows to buckets.

    ``crowded`` holds the sorted skewed bucket ids, and ``parts`` the number of splits for each.
    """

    window_words: int
    minimiser_words: int
    buckets: int
    crowded: np.ndarray
    parts: np.ndarray

    def first_buckets(self, words: Words, windows: np.ndarray) -> np.ndarray:
        ngrams_per_window = self.window_words - self.minimiser_words + 1
        minimisers = arrays.sliding_min(
            arrays.sliding_hash(words.hashes, self.minimiser_words), ngrams_per_window
        )
        return (minimisers[windows] % self.buckets).view(np.int64)

    def final_buckets(self, words: Words, windows: np.ndarray) -> np.ndarray:
        buckets = self.first_buckets(words, windows)
        skew_idx = arrays.find_sorted(self.crowded, buckets)
        skewed = np.flatnonzero(skew_idx >= 0)
        word_hashes = words.hashes[
            windows[skewed] + np.arange(self.window_words)[:, None]
        ]
        hashes = arrays.sliding_hash(
            word_hashes.ravel(), self.window_words, max(len(skewed), 1)
        )
        buckets[skewed] += self.buckets * (
            hashes.view(np.int64) % self.parts[skew_idx[skewed]]
        )
        return buckets


def remove_repeated_windows(
    documents: DataFrame,
    window_words: int = 13,
    minimiser_words: int = 3,
    bucket_bytes: int = 2 << 20,
) -> DataFrame:
    """Remove from ``text`` every word window that also occurs in a document with a smaller id.

    Adds ``n_words`` (the count before removal) and ``n_removed``. Words are split on ASCII
    whitespace and compared exactly. All windows are matched against the original input. Each word
    is removed together with its trailing whitespace; all other text is preserved.

    Repeats within a document, or between rows with the same id, are ignored. Rows with a null id
    are excluded from matching and keep their text. Null text has zero words and stays null.

    Args:
        minimiser_words: Minimiser length. Larger values shuffle slightly more data but produce
            fewer skewed buckets. Does not affect the result.
        bucket_bytes: Target bytes of input text per bucket. Does not affect the result.
    """
    corpus = Corpus.of(documents)
    with_ids = replace(corpus, documents=documents.filter(col("doc_id").isNotNull()))
    routing = _build_partitioner(
        with_ids, window_words, min(minimiser_words, window_words), bucket_bytes
    )
    routing_bc = documents.sparkSession.sparkContext.broadcast(routing)

    bucketed_df = tasks.map_partitions(
        with_ids.texts(),
        partial(_bucket_super_kmers, routing_bc),
        "bucket long, parcel binary",
    )
    spans = tasks.map_groups(
        bucketed_df,
        ["bucket"],
        partial(_find_repeats_in_bucket, window_words),
        "doc long, variant long, start int, stop int",
    )
    spans_col = make_unique_column_name(documents, "spans")
    doc_spans = spans.groupBy(*ROW_KEY).agg(
        collect_set(struct("start", "stop")).alias(spans_col)
    )

    deduped_col = make_unique_column_name(documents, "kept")
    schema = f"{deduped_col} binary, n_words long, n_removed long"
    deduped_df = tasks.with_text_columns(
        corpus.attach_lists(materialize(doc_spans)),
        _remove_word_spans,
        schema,
        col(spans_col),
    )
    return deduped_df.withColumn(
        "text", coalesce(col(deduped_col).cast("string"), "text")
    ).drop(spans_col, deduped_col)


def _build_partitioner(
    corpus: Corpus, window_words: int, minimiser_words: int, bucket_bytes: int
) -> _WindowPartitioner:
    """Build a partitioner that splits buckets holding at least twice the average load.

    Above two million buckets the threshold increases, so that at most about one million skewed
    buckets are broadcast.
    """
    total_bytes = corpus.size
    empty = np.zeros(0, np.int64)
    num_buckets = parcels.compute_bucket_count(
        corpus.documents.sparkSession, total_bytes, bucket_bytes
    )
    routing = _WindowPartitioner(
        window_words, minimiser_words, num_buckets, empty, empty
    )
    skewed = (
        tasks.map_partitions(
            corpus.texts().select("text"),
            partial(_compute_bucket_loads, routing),
            "bucket long, n long",
        )
        .groupBy("bucket")
        .agg(floor(F.sum("n") / (total_bytes // num_buckets + 1)).alias("shares"))
        .filter(col("shares") >= max(2, num_buckets / _MAX_SKEWED_BUCKETS))
        .toArrow()
        .sort_by("bucket")
    )
    # Windows shuffled individually take about four times the space of super-k-mers.
    return replace(
        routing,
        crowded=skewed["bucket"].to_numpy(),
        parts=4 * skewed["shares"].to_numpy(),
    )


def _compute_bucket_loads(
    routing: _WindowPartitioner, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    """Yield partial byte counts per bucket, counting only the first word of each window."""

    def sum_by_bucket(loads: pa.Table) -> pa.Table:
        sums = loads.group_by("bucket", use_threads=False).aggregate([("size", "sum")])
        return sums.rename_columns({"size_sum": "size"})

    def compute_chunk_loads(texts: Texts) -> pa.Table:
        words = texts.words()
        windows, _ = words.windows(routing.window_words)
        sizes = (words.stops - words.starts + 1)[windows]
        return sum_by_bucket(
            pa.table({"bucket": routing.first_buckets(words, windows), "size": sizes})
        )

    chunk_loads = (
        compute_chunk_loads(texts) for _, texts in tasks.iter_text_chunks(batches)
    )
    for tables in tasks.batch_by_size(chunk_loads, len, 1 << 20):
        sums = sum_by_bucket(pa.concat_tables(tables))
        yield sums["bucket"].to_numpy(), sums["size"].to_numpy()


def _normalize_whitespace(texts: Texts) -> Words:
    """Tokenize the texts and rebuild them with a single space between words."""
    words = texts.words()
    needs_space = np.ones(len(words.starts) + 1, bool)
    needs_space[words.offsets] = False
    needs_space = needs_space[1:]
    lengths = words.stops - words.starts
    data = texts.data.copy()
    keep_mask = texts.flags(NOT_SPACE).copy()
    data[words.stops[needs_space]], keep_mask[words.stops[needs_space]] = ord(" "), True
    offsets = arrays.lengths_to_offsets(lengths + needs_space)
    return Words(
        Texts(data[keep_mask], offsets[words.offsets]),
        offsets[:-1],
        offsets[:-1] + lengths,
        words.offsets,
    )


def _extract_super_kmers(
    routing: _WindowPartitioner, rows: pa.RecordBatch, texts: Texts
) -> pa.RecordBatch:
    words = _normalize_whitespace(texts)
    windows, offsets = words.windows(routing.window_words)
    text_idx = arrays.offsets_to_parent_indices(offsets)
    buckets = routing.final_buckets(words, windows)
    run_offsets = arrays.find_run_offsets(text_idx, buckets)
    text_idx = text_idx[run_offsets[:-1]]
    first_words = windows[run_offsets[:-1]]
    lengths = np.diff(run_offsets) + routing.window_words - 1
    kmer_texts = words.texts.cut(
        words.starts[first_words], words.stops[first_words + lengths - 1]
    )
    return pa.record_batch(
        {
            "doc": rows["doc"].take(text_idx),
            "variant": rows["variant"].take(text_idx),
            "start": (first_words - words.offsets[text_idx]).astype(np.int32),
            "length": lengths.astype(np.int32),
            "words": kmer_texts.to_arrow(),
            "bucket": buckets[run_offsets[:-1]],
        }
    )


def _flag_duplicate_kmers(kmers: pa.RecordBatch) -> np.ndarray:
    """Flag super-k-mers that also occur under a smaller id; all their windows are duplicates."""
    encoded = kmers["words"].dictionary_encode()
    docs = kmers["doc"].to_numpy()
    min_docs = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_docs, encoded.indices.to_numpy(), docs)
    return docs > min_docs[encoded.indices.to_numpy()]


def _merge_duplicate_spans(kmers: pa.RecordBatch, num_buckets: int) -> pa.RecordBatch:
    """Merge adjacent or overlapping duplicate super-k-mers into spans and drop their text.

    The input must be in text order. Any bucket can pass these spans through, so they are
    distributed evenly by document hash.
    """
    doc, variant, start, length = (kmers[name].to_numpy() for name in _NUMERIC_DTYPES)
    stop = start + length
    extends_previous = (np.roll(start, 1) < start) & (start <= np.roll(stop, 1))
    run_offsets = arrays.find_run_offsets(doc, variant, np.cumsum(~extends_previous))
    first_idx = run_offsets[:-1]
    last_idx = run_offsets[1:] - 1
    empty_words = pa.repeat(pa.scalar(b"", pa.large_binary()), len(first_idx))
    bucket = (arrays.mix64(doc[first_idx].view(np.uint64)) % num_buckets).view(np.int64)
    span = (
        doc[first_idx],
        variant[first_idx],
        start[first_idx],
        stop[last_idx] - start[first_idx],
    )
    return pa.record_batch([*span, empty_words, bucket], schema=kmers.schema)


def _bucket_super_kmers(
    routing: Broadcast, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    """Deduplicate super-k-mers map-side and serialize them into per-bucket shuffle payloads."""
    kmer_batches = (
        _extract_super_kmers(routing.value, *chunk)
        for chunk in tasks.iter_text_chunks(batches)
    )
    for buffer in tasks.batch_by_size(
        kmer_batches, lambda batch: batch.nbytes, _SHUFFLE_BATCH_BYTES
    ):
        kmers = pa.concat_batches(buffer)
        buffer.clear()
        is_duplicate = _flag_duplicate_kmers(kmers)
        duplicate_spans = _merge_duplicate_spans(
            kmers.filter(is_duplicate), routing.value.buckets
        )
        kmers = pa.concat_batches(
            [kmers.filter(~is_duplicate), duplicate_spans]
        ).sort_by("bucket")
        words = Texts.from_arrow(kmers["words"])
        buckets, *numeric_cols = (
            kmers[name].to_numpy() for name in ["bucket", *_NUMERIC_DTYPES]
        )
        numeric_cols.append(np.diff(words.offsets).astype(np.int32))
        bucket_offsets = arrays.find_run_offsets(buckets)
        yield buckets[bucket_offsets[:-1]], [
            parcels.pack(
                *(column[start:stop] for column in numeric_cols),
                words.data[words.offsets[start] : words.offsets[stop]],
            )
            for start, stop in pairwise(bucket_offsets)
        ]


def _find_repeats_in_bucket(
    window_words: int, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    """Yield the duplicate word spans in one bucket's super-k-mers."""
    pending: list[pa.RecordBatch] = []
    payloads = (payload.as_py() for batch in batches for payload in batch["parcel"])
    for buffer in tasks.batch_by_size(payloads, len, _SHUFFLE_BATCH_BYTES // 4):
        *numeric_cols, sizes, data = parcels.unpack(
            buffer, *_NUMERIC_DTYPES.values(), np.int32, np.uint8
        )
        words = Texts(data, arrays.lengths_to_offsets(sizes)).to_arrow()
        kmers = pa.concat_batches(
            [
                *pending,
                pa.record_batch([*numeric_cols, words], [*_NUMERIC_DTYPES, "words"]),
            ]
        )
        is_duplicate = _flag_duplicate_kmers(kmers) | (
            pc.binary_length(kmers["words"]).to_numpy() == 0
        )
        doc, variant, start, length = (
            kmers[name].to_numpy()[is_duplicate] for name in _NUMERIC_DTYPES
        )
        yield doc, variant, start, start + length
        pending = [kmers.filter(~is_duplicate)]
    if len(pending[0]):
        yield _find_repeated_windows(pending[0], window_words)


def _find_repeated_windows(kmers: pa.RecordBatch, width: int) -> tasks.Columns:
    """Find cross-document candidates by sorting window hashes, then verify them by sorting text."""
    hashes = np.concatenate(
        [
            chunk.words().shingles(width)[0] >> 32
            for _, chunk in iter_chunks(kmers["words"])
        ]
    )
    offsets = arrays.lengths_to_offsets(kmers["length"].to_numpy() - width + 1)
    order = arrays.stable_argsort(hashes)
    kmer_idx, hash_runs = arrays.offsets_to_parent_indices(offsets)[
        order
    ], arrays.find_run_offsets(hashes[order])
    docs = kmers["doc"].to_numpy()[kmer_idx]
    is_candidate = arrays.reduce_and_broadcast(
        np.minimum, docs, hash_runs
    ) < arrays.reduce_and_broadcast(np.maximum, docs, hash_runs)
    windows, kmer_idx, docs = (
        order[is_candidate],
        kmer_idx[is_candidate],
        docs[is_candidate],
    )

    words = Texts.from_arrow(kmers["words"]).words()
    first_words = words.offsets[kmer_idx] + windows - offsets[kmer_idx]
    window_texts = words.texts.cut(
        words.starts[first_words], words.stops[first_words + width - 1]
    ).to_arrow()
    ranks = pc.rank(window_texts, tiebreaker="dense").to_numpy()
    order = arrays.stable_argsort(ranks)
    is_duplicate = np.zeros(offsets[-1], bool)
    min_docs = arrays.reduce_and_broadcast(
        np.minimum, docs[order], arrays.find_run_offsets(ranks[order])
    )
    is_duplicate[windows[order]] = docs[order] > min_docs

    starts, stops, span_offsets = arrays.find_true_runs(is_duplicate, offsets)
    kmer_idx = arrays.offsets_to_parent_indices(span_offsets)
    shift = kmers["start"].to_numpy()[kmer_idx] - offsets[kmer_idx]
    return (
        *(kmers[name].take(kmer_idx) for name in ROW_KEY),
        starts + shift,
        stops + shift + width - 1,
    )


def _remove_word_spans(texts: Texts, spans: pa.ListArray) -> tasks.Columns:
    """Return the remaining text (null if unchanged), original word count and removed word count."""
    words = texts.words()
    is_removed = build_span_mask(spans, words.offsets)
    n_removed = arrays.segmented_sum(is_removed, words.offsets)
    # Keep leading whitespace; all other whitespace is kept or removed with the preceding word.
    boundaries = np.insert(words.starts, words.offsets, texts.offsets)
    keep_mask = np.insert(~is_removed, words.offsets[:-1], True)
    remaining = texts.select(np.repeat(keep_mask, np.diff(boundaries))).to_arrow()
    return pc.if_else(n_removed > 0, remaining, None), words.counts, n_removed
