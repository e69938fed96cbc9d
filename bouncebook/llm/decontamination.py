"""Find benchmark items in documents using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is nearly zero between a short item and a long document
even if the document contains all of it. As in LSH Ensemble (Zhu et al., VLDB 2016), the solution is
to partition by size, so that containment implies a known similarity. Items are partitioned by
powers of two, and for each partition a document is split into overlapping passages just long enough
to contain such an item. The implied similarity determines the partition's number of MinHash bands.
That similarity is about 0.25, for which single-hash bands are cheapest. Every candidate is verified
by computing the exact fraction of the item's shingles found in the whole document.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, concat, sort_array

from bouncebook.llm import arrays, tasks
from bouncebook.llm.corpus import make_unique_column_name
from bouncebook.llm.text import ALPHANUMERIC, Texts
from bouncebook.runtime.scratch import materialize

_MATCHES_SCHEMA = "array<struct<item_id: long, containment: double>>"
_STRIDES_PER_PASSAGE = 3
_MIN_PARTITION_SIZE = 8
_INDEX_BYTES_PER_ITEM = 256


@dataclass(frozen=True)
class ContainmentRule:
    """Criteria for deciding whether a document contains a benchmark item.

    Attributes:
        shingle_words: Number of words per shingle. Shorter items must match in full.
        threshold: Minimum fraction of the item's distinct shingles that the document must contain.
        miss_rate: Accepted false negative rate when one passage exactly meets the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6


def _make_hash_multipliers(num_bands: int) -> np.ndarray:
    """Return one odd multiplier per band, each a different permutation of the shingle hashes."""
    return arrays.mix64(np.arange(1, num_bands + 1, dtype=np.uint64)) | 1


@dataclass(frozen=True)
class _SizePartition:
    """MinHash index of items with more than ``stride`` and at most ``2 * stride`` shingles."""

    stride: int
    bands: int
    minima: np.ndarray
    items: np.ndarray
    occupied: np.ndarray

    @classmethod
    def build(
        cls, sets: dict[int, np.ndarray], max_size: int, rule: ContainmentRule
    ) -> Self:
        stride = max_size // 2
        min_size = min(map(len, sets.values()))
        min_overlap = rule.threshold * min_size
        similarity = min_overlap / (
            _STRIDES_PER_PASSAGE * stride + min_size - min_overlap
        )
        num_bands = math.ceil(math.log(rule.miss_rate) / math.log(1 - similarity))
        multipliers = _make_hash_multipliers(num_bands)
        minhashes = np.concatenate(
            [np.outer(shingles, multipliers).min(0) for shingles in sets.values()]
        )
        occupied = np.zeros(1 << (16 * len(minhashes)).bit_length(), bool)
        occupied[minhashes & (len(occupied) - 1)] = True
        order = np.argsort(minhashes)
        return cls(
            stride,
            num_bands,
            minhashes[order],
            np.repeat(list(sets), num_bands)[order],
            occupied,
        )

    def candidates(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return (text, item) index pairs where the item matches a passage in at least one band."""
        text_indices, signatures = self._passage_signatures(shingles, offsets)
        hits = np.flatnonzero(
            self.occupied[signatures.view(np.int64) & (len(self.occupied) - 1)]
        )
        hits = hits[arrays.find_sorted(self.minima, signatures[hits]) >= 0]
        starts = np.searchsorted(self.minima, signatures[hits])
        counts = np.searchsorted(self.minima, signatures[hits], "right") - starts
        texts = np.repeat(text_indices[hits // self.bands], counts)
        return set(
            zip(
                texts.tolist(),
                self.items[arrays.concat_ranges(starts, counts)].tolist(),
            )
        )

    def _passage_signatures(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's text index and the flattened signatures, hashing strides once."""
        stride_counts = -(-np.diff(offsets) // self.stride)
        stride_offsets = arrays.lengths_to_offsets(stride_counts)
        text_indices = arrays.offsets_to_parent_indices(stride_offsets)
        strides = np.arange(len(text_indices))
        starts = (
            offsets[text_indices]
            + (strides - stride_offsets[text_indices]) * self.stride
        )
        windows = shingles[
            np.minimum(
                starts + np.arange(self.stride)[:, None], offsets[text_indices + 1] - 1
            )
        ]
        minhashes = np.stack(
            [
                (windows * factor).min(0)
                for factor in _make_hash_multipliers(self.bands)
            ],
            axis=1,
        )
        signatures = minhashes
        for shift in range(1, _STRIDES_PER_PASSAGE):
            next_strides = np.minimum(
                strides + shift, stride_offsets[text_indices + 1] - 1
            )
            signatures = np.minimum(signatures, minhashes[next_strides])
        return text_indices, signatures.ravel()


class BenchmarkIndex:
    """A block of benchmark items, indexed by shingle width and set size."""

    def __init__(self, items: Sequence[Row], rule: ContainmentRule):
        words = Texts.of([item.text for item in items]).lower().words(ALPHANUMERIC)
        self.ids = [item.item_id for item in items]
        self.sets = words.shingle_sets(rule.shingle_words)
        self.threshold = rule.threshold
        groups: dict[tuple[int, int], dict[int, np.ndarray]] = {}
        for item_idx, (num_words, shingles) in enumerate(
            zip(words.counts.tolist(), self.sets)
        ):
            if num_words:
                max_size = max(
                    1 << (len(shingles) - 1).bit_length(), _MIN_PARTITION_SIZE
                )
                groups.setdefault((min(num_words, rule.shingle_words), max_size), {})[
                    item_idx
                ] = shingles
        self.partitions: dict[int, list[_SizePartition]] = {}
        for (width, max_size), sets in groups.items():
            self.partitions.setdefault(width, []).append(
                _SizePartition.build(sets, max_size, rule)
            )

    def search(self, texts: Texts) -> list[list[tuple[int, float]]]:
        """Return the id and containment score of every matching item for each text."""
        words = texts.lower().words(ALPHANUMERIC)
        matches: list[list[tuple[int, float]]] = [[] for _ in range(len(texts))]
        for width, partitions in self.partitions.items():
            shingles, offsets = words.shingles(width)
            pairs = set().union(
                *(part.candidates(shingles, offsets) for part in partitions)
            )
            text_shingles = {
                text_idx: arrays.distinct(
                    shingles[offsets[text_idx] : offsets[text_idx + 1]]
                )
                for text_idx in {text_idx for text_idx, _ in pairs}
            }
            for text_idx, item_idx in pairs:
                containment = (
                    arrays.find_sorted(text_shingles[text_idx], self.sets[item_idx])
                    >= 0
                ).mean()
                if containment >= self.threshold:
                    matches[text_idx].append((self.ids[item_idx], containment))
        return matches


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``benchmark_matches``: the ``item_id`` and ``containment`` of each match, sorted by id.

    ``benchmark`` has an integer ``item_id`` and a ``text``. Case and ASCII punctuation are ignored.
    Items and documents without words match nothing, a duplicate item is reported once, and a null
    ``item_id`` is reported as null.

    The documents are never shuffled. The items are indexed and broadcast in blocks of
    ``block_bytes``; a larger benchmark takes one pass over the documents for each block.
    """
    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "string(text) AS text"
    ).distinct()
    blocks = tasks.batch_by_size(
        items.dropna(subset="text").toLocalIterator(),
        lambda item: len(item.text) + _INDEX_BYTES_PER_ITEM,
        block_bytes,
    )
    result = documents.withColumn("benchmark_matches", array().cast(_MATCHES_SCHEMA))
    temp_name = make_unique_column_name(result, "in_block")
    for block_idx, block in enumerate(blocks):
        if block_idx:
            result = materialize(result)
        index = documents.sparkSession.sparkContext.broadcast(
            BenchmarkIndex(block, rule)
        )
        result = (
            tasks.with_text_columns(
                result,
                partial(_search_benchmark_index, index),
                f"{temp_name} {_MATCHES_SCHEMA}",
            )
            .withColumn(
                "benchmark_matches", sort_array(concat("benchmark_matches", temp_name))
            )
            .drop(temp_name)
        )
    return result


def _search_benchmark_index(index: Broadcast, texts: Texts) -> tasks.Columns:
    return [index.value.search(texts)]
