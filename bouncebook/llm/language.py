"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent n-grams of one to three characters, including word boundaries. A
text is assigned the language whose profile is nearest to its own by out-of-place distance: the sum
of rank differences over the text's n-grams, with a fixed penalty for each missing n-gram.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from bouncebook.llm import arrays, tasks
from bouncebook.operators.ranking import keep_top

UNDETERMINED = "und"
MAX_PROFILE_ENTRIES = 2_000_000

_CODE_POINT_BITS = 21


@cache
def _build_letter_mask() -> np.ndarray:
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))


def ngrams(text: str) -> np.ndarray:
    """Return all n-grams of the lowercased words, each as code points packed into one integer."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    is_letter = _build_letter_mask()[chars]
    chars[~is_letter] = ord(" ")
    bigrams = chars[:-1] << _CODE_POINT_BITS | chars[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | chars[2:]
    return np.concatenate(
        [
            chars[is_letter],
            bigrams[is_letter[:-1] | is_letter[1:]],
            trigrams[is_letter[1:-1]],
        ]
    )


@dataclass(frozen=True)
class LanguageProfiles:
    """An inverted index of profiles: ``offsets`` maps each n-gram to its languages and ranks."""

    names: list[str]
    size: int
    ngrams: np.ndarray
    offsets: np.ndarray
    languages: np.ndarray
    ranks: np.ndarray

    def identify(self, text: str, profile_size: int) -> tuple[str, float]:
        """Return the nearest language and its score, ``1 - distance / max_distance``."""
        grams, counts = np.unique(ngrams(text), return_counts=True)
        if not len(grams) or not self.names:
            return UNDETERMINED, 0.0
        profile = grams[arrays.stable_argsort(counts.max() - counts)[:profile_size]]
        ngram_indices = arrays.find_sorted(self.ngrams, profile)
        text_ranks = np.flatnonzero(ngram_indices >= 0)
        posting_starts = self.offsets[ngram_indices[text_ranks]]
        posting_counts = self.offsets[ngram_indices[text_ranks] + 1] - posting_starts
        postings = arrays.concat_ranges(posting_starts, posting_counts)
        rank_diffs = np.abs(
            self.ranks[postings] - np.repeat(text_ranks, posting_counts)
        )
        scores = np.bincount(
            self.languages[postings],
            np.maximum(self.size - rank_diffs, 0),
            len(self.names),
        )
        return self.names[scores.argmax()], scores.max() / (len(profile) * self.size)


def _count_ngrams(batches: tasks.Batches) -> Iterator[tasks.Columns]:
    for chunks in tasks.batch_by_size(
        tasks.iter_text_chunks(batches), lambda chunk: chunk[0].nbytes, 1 << 19
    ):
        ngrams_by_language: dict[str, list[np.ndarray]] = {}
        for rows, texts in chunks:
            for language, text in zip(rows["lang"].to_pylist(), texts.strings()):
                ngrams_by_language.setdefault(language, []).append(ngrams(text))
        for language, ngram_arrays in ngrams_by_language.items():
            grams, counts = np.unique(np.concatenate(ngram_arrays), return_counts=True)
            yield [language] * len(grams), grams, counts


def train_language_profiles(documents: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Train a profile of the top ``size`` n-grams for each ``lang`` value, using all its texts.

    Rows with a null ``lang`` or no letters are ignored. Frequency ties are broken by n-gram
    length (shortest first), then by code point order.

    Raises:
        ValueError: If the profiles have more than ``MAX_PROFILE_ENTRIES`` entries in total.
    """
    labelled = documents.selectExpr(
        "string(lang) AS lang", "string(text) AS text"
    ).dropna()
    counts = (
        tasks.map_partitions(labelled, _count_ngrams, "lang string, ngram long, n long")
        .groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
    )
    ranked = keep_top(counts, ["lang"], [desc("n"), "ngram"], size)
    entries = ranked.limit(MAX_PROFILE_ENTRIES + 1).toArrow().sort_by("ngram")
    if len(entries) > MAX_PROFILE_ENTRIES:
        raise ValueError(f"too many languages for profiles of {size} n-grams")
    names, language_ids = np.unique(entries["lang"].to_numpy(), return_inverse=True)
    grams = entries["ngram"].to_numpy()
    offsets = arrays.find_run_offsets(grams)
    ranks = entries["rank"].to_numpy() - 1
    return LanguageProfiles(
        names.tolist(), size, grams[offsets[:-1]], offsets, language_ids, ranks
    )


def identify_languages(
    documents: DataFrame, profiles: LanguageProfiles, profile_size: int = 300
) -> DataFrame:
    """Add ``language`` and ``language_score``, which ranges from 0 (no shared n-grams) to 1.

    N-grams are counted over the whole text, and the ``profile_size`` most frequent are compared.
    Ties go to the language that sorts first. A text that is null or has no letters gets ``und``
    and a score of 0, as does every text if ``profiles`` is empty.
    """
    bc_profiles = documents.sparkSession.sparkContext.broadcast(profiles)
    return tasks.with_text_columns(
        documents,
        lambda texts: zip(
            *(
                bc_profiles.value.identify(text, profile_size)
                for text in texts.strings()
            )
        ),
        "language string, language_score double",
    )
