"""Assign shingle sets to blocks so that any two similar sets share a block.

This implements prefix filtering (Chaudhuri et al., ICDE 2006): with shingles ordered from rare to
frequent, similar sets share a shingle in their prefixes. Shingles are ordered by *class*: the
``level``, which is the logarithm of the number of sets containing the shingle, and the ``home``,
the minimum ``owner`` hash among those sets. The home is the blocking key. A near-duplicate cluster
shares hundreds of shingles but only a few blocking keys, so its members are compared once or twice
rather than hundreds of times. A set of mostly unique shingles is not assigned to any block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline, least, when

from bouncebook.llm import arrays, parcels, tasks
from bouncebook.llm.corpus import Corpus
from bouncebook.llm.rtree import meets_jaccard_threshold
from bouncebook.llm.text import Texts
from bouncebook.operators.joins import lookup
from bouncebook.runtime.scratch import materialize

_MAX_COMMON_SHINGLES = 1 << 20
_COMMON_IN_BATCH, _COMMON_IN_ALL = 4, 256
_SHINGLES_PER_BATCH = 1 << 20
_TEXT_BYTES_PER_BUCKET = 8 << 20


@dataclass(frozen=True)
class Shingler:
    """The shingle width and the precomputed classes of the sorted ``common`` shingles.

    Counting common shingles with the rest would skew the buckets. Their classes may be
    approximate, since any ordering is valid as long as it is the same for every set.
    """

    width: int
    common: np.ndarray
    levels: np.ndarray
    homes: np.ndarray


def shingle_sets(texts: Texts, width: int) -> list[np.ndarray]:
    return texts.lower_ascii().words().shingle_sets(width)


def fit_shingler(corpus: Corpus, width: int) -> Broadcast:
    """Find and broadcast the common shingles.

    A text has no more shingles than bytes, so at most about a million can reach the threshold.
    """
    min_count = max(_COMMON_IN_ALL, corpus.size // _MAX_COMMON_SHINGLES + 1)
    texts = corpus.texts().select("text")
    common = (
        tasks.map_partitions(
            texts,
            partial(_find_common_shingles, width),
            "shingle long, n long, home long",
        )
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"), F.min("home").alias("home"))
        .filter(col("n") >= min_count)
        .toArrow()
    )
    shingles, counts, block_keys = (column.to_numpy() for column in common.columns)
    order = np.argsort(shingles.view(np.uint64))
    shingler = Shingler(
        width, shingles.view(np.uint64)[order], _level(counts[order]), block_keys[order]
    )
    return texts.sparkSession.sparkContext.broadcast(shingler)


def compute_set_metadata(corpus: Corpus, shingler: Broadcast) -> DataFrame:
    """Compute the set's ``size``, ``digest``, ``owner`` and ``common`` classes per row key."""
    schema = "size long, digest binary, owner long, common array<struct<level:int, home:long, n:long>>"
    metadata = tasks.with_text_columns(
        corpus.distinct_texts(), partial(_compute_batch_set_metadata, shingler), schema
    )
    return metadata.drop("text")


def assign_blocks(
    corpus: Corpus, sets: DataFrame, shingler: Broadcast, threshold: Fraction
) -> DataFrame:
    """Return ``node``, ``size`` and ``home`` for each block in which a distinct set may match.

    ``block_weight`` is an upper bound on the total weight of the block's members.
    """
    spark = sets.sparkSession
    bucket_count = parcels.compute_bucket_count(
        spark, corpus.size, _TEXT_BYTES_PER_BUCKET
    )
    bucketed_shingles = tasks.map_partitions(
        corpus.texts().select("text"),
        partial(_bucket_shingles, shingler, bucket_count),
        "bucket long, parcel binary",
    )
    class_counts = tasks.map_groups(
        bucketed_shingles,
        ["bucket"],
        _classify_shingles,
        "owner long, level int, home long, n long",
    )

    # If this is the first class two sets share, each set's ``reach`` bounds their overlap.
    suffix_window = Window.partitionBy("owner").orderBy(desc("level"), desc("home"))
    size, max_overlap = col("size"), col("reach")
    prefixes = materialize(
        class_counts.unionByName(sets.select("owner", inline("common")))
        .groupBy("owner", "level", "home")
        .agg(F.sum("n").alias("n"))
        .withColumn("reach", F.sum("n").over(suffix_window))
        .groupBy("owner", "home")
        .agg(F.max("reach").alias("reach"))
        .join(sets.select("owner", "node", "size", "weight"), "owner")
        .filter(
            meets_jaccard_threshold(
                max_overlap, size + least(max_overlap, size), threshold
            )
        )
        .drop("owner")
    )
    # The smaller set of a similar pair must also pass the overlap bound for a set of its own size.
    blocks = prefixes.groupBy("home").agg(
        F.min(
            when(meets_jaccard_threshold(max_overlap, 2 * size, threshold), size)
        ).alias("least_partner"),
        F.sum("weight").alias("block_weight"),
    )
    has_candidate = meets_jaccard_threshold(
        max_overlap, size + col("least_partner"), threshold
    )
    members = lookup(prefixes, blocks, ["home"], "inner")
    return members.filter("block_weight > weight").filter(has_candidate)


def _level(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1]


def _hash_shingle_set(shingles: np.ndarray) -> int:
    """Hash a shingle set. Colliding sets have their classes merged, so no pair is missed."""
    return int(shingles.view(np.int64).sum())


def _iter_postings(
    width: int, batches: tasks.Batches
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each batch's shingles and their owner hashes, deduplicating sets within the batch."""
    sets = (
        hashes
        for _, texts in tasks.iter_text_chunks(batches)
        for hashes in shingle_sets(texts, width)
    )
    for batch in tasks.batch_by_size(
        sets, lambda hashes: len(hashes) + 8, _SHINGLES_PER_BATCH
    ):
        unique_sets = list({hashes.tobytes(): hashes for hashes in batch}.values())
        owners = np.repeat(
            list(map(_hash_shingle_set, unique_sets)), list(map(len, unique_sets))
        )
        yield np.concatenate(unique_sets), owners


def _find_common_shingles(
    width: int, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    for shingles, owners in _iter_postings(width, batches):
        order = arrays.stable_argsort(shingles >> 32)
        shingles = shingles[order]
        offsets = arrays.find_run_offsets(shingles)
        block_keys = np.minimum.reduceat(owners[order], offsets[:-1])
        is_common = np.diff(offsets) >= _COMMON_IN_BATCH
        yield shingles[offsets[:-1][is_common]].view(np.int64), np.diff(offsets)[
            is_common
        ], block_keys[is_common]


def _count_shingles_by_class(
    owners: np.ndarray, levels: np.ndarray, block_keys: np.ndarray
) -> pa.Table:
    """Count shingles per owner and class."""
    shingles = pa.table({"owner": owners, "level": levels, "home": block_keys})
    counts = shingles.group_by(shingles.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return counts.rename_columns({"count_all": "n"}).select(
        [*shingles.column_names, "n"]
    )


def _compute_batch_set_metadata(shared: Broadcast, texts: Texts) -> tasks.Columns:
    shingler: Shingler = shared.value
    sets = shingle_sets(texts, shingler.width)
    sizes = np.array([len(hashes) for hashes in sets])
    indices = arrays.find_sorted(shingler.common, np.concatenate(sets))
    rows = arrays.offsets_to_parent_indices(arrays.lengths_to_offsets(sizes))[
        indices >= 0
    ]
    indices = indices[indices >= 0]
    class_counts = _count_shingles_by_class(
        rows, shingler.levels[indices], shingler.homes[indices]
    ).sort_by("owner")
    rows, *fields = (column.to_numpy() for column in class_counts.columns)
    offsets = np.searchsorted(rows, np.arange(len(sets) + 1)).astype(np.int32)
    common = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, class_counts.column_names[1:])
    )
    return (
        sizes,
        [blake2b(hashes, digest_size=16).digest() for hashes in sets],
        map(_hash_shingle_set, sets),
        common,
    )


def _bucket_shingles(
    shared: Broadcast, bucket_count: int, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    """Serialize rare shingles into per-bucket payloads with run-length encoded owners.

    The high 32 bits of a hash select the bucket, and only the low 32 bits are shuffled. Shingles
    that collide as a result share a class in every set, so the ordering stays consistent.
    """
    for shingles, owners in _iter_postings(shared.value.width, batches):
        is_rare = arrays.find_sorted(shared.value.common, shingles) < 0
        shingles = shingles[is_rare]
        owners = owners[is_rare]
        buckets = (shingles >> 32) * np.uint64(bucket_count) >> 32
        order = arrays.stable_argsort(buckets)
        buckets = buckets[order]
        owners = owners[order]
        low_bits = shingles[order].astype(np.uint32)
        bucket_offsets = arrays.find_run_offsets(buckets)
        payloads = []
        for start, stop in pairwise(bucket_offsets):
            run_offsets = arrays.find_run_offsets(owners[start:stop])
            lengths = np.diff(run_offsets).astype(np.int32)
            payloads.append(
                parcels.pack(
                    owners[start + run_offsets[:-1]], lengths, low_bits[start:stop]
                )
            )
        yield buckets[bucket_offsets[:-1]].view(np.int64), payloads


def _classify_shingles(batches: tasks.Batches) -> Iterator[tasks.Columns]:
    """Yield counts per owner and class for one bucket's shingles that occur in multiple sets."""
    owners, lengths, low_bits = (
        np.zeros(0, np.int64),
        np.zeros(0, np.int32),
        np.zeros(0, np.uint32),
    )
    for batch in batches:
        unpacked = parcels.unpack(
            batch["parcel"].to_pylist(), np.int64, np.int32, np.uint32
        )
        owners, lengths, low_bits = map(
            np.concatenate, zip((owners, lengths, low_bits), unpacked)
        )
        # Duplicate sets produce identical runs, so deduplicate the runs by checksum.
        checksums = owners + arrays.segmented_sum(
            low_bits, arrays.lengths_to_offsets(lengths)
        ).view(np.int64)
        is_first = np.zeros(len(owners), bool)
        is_first[np.unique(checksums, return_index=True)[1]] = True
        owners, lengths, low_bits = (
            owners[is_first],
            lengths[is_first],
            low_bits[np.repeat(is_first, lengths)],
        )

    order = arrays.stable_argsort(low_bits)
    owners, counts = np.repeat(owners, lengths)[order], np.diff(
        arrays.find_run_offsets(low_bits[order])
    )
    owners, counts = owners[np.repeat(counts > 1, counts)], counts[counts > 1]
    block_keys = arrays.reduce_and_broadcast(
        np.minimum, owners, arrays.lengths_to_offsets(counts)
    )
    yield (
        column.to_numpy()
        for column in _count_shingles_by_class(
            owners, np.repeat(_level(counts), counts), block_keys
        )
    )
