"""Near-duplicate grouping using an exact Jaccard self-join on word shingles.

Identical shingle sets are deduplicated into one *node*, identified by its minimum row key. Nodes
are assigned to blocks without losing any similar pair (``blocking``), and each block is self-joined
using a count-vector R-tree (``rtree``), which verifies the candidate pairs that pass its bound. A
task emits only enough edges to connect the components it finds, never all pairs.

A block too large for one task is hashed into overlapping tiles, which connects any dense cluster of
near duplicates at linear cost. Members outside the block's largest component are then compared with
all of its members, in a grid of bounded-size cells, so the result does not depend on the tiling.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    least,
    lit,
    nullif,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from bouncebook.llm import blocking, tasks
from bouncebook.llm.corpus import NULL_ID_SENTINEL, ROW_KEY, Corpus
from bouncebook.llm.rtree import CountVectorTree
from bouncebook.llm.text import iter_chunks
from bouncebook.operators.components import connected_components
from bouncebook.operators.joins import lookup
from bouncebook.operators.ranking import keep_first
from bouncebook.runtime.scratch import materialize, materialize_result

TILE_SHINGLES = 1 << 16

_TILES_PER_CELL = 8
_WEIGHT_PER_SET = 64
_MAX_BROADCAST_KEYS = 500_000


def group_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum id in the row's connected component.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``.
    Text is split into words on ASCII whitespace, with A to Z lowercased, and shingles are compared
    by 64-bit hash. A text with fewer than ``shingle_words`` words forms a single shingle. A text
    that is null or has no words matches nothing.

    Each row is compared using its own text, even if its id is duplicated. Rows with a null id are
    matched normally; ``component_id`` is null only if every id in the component is null.
    ``tile_shingles`` controls the amount of work per task and does not affect the result.
    """
    corpus = Corpus.of(documents)
    groups = _get_groups(corpus, threshold, shingle_words, tile_shingles)
    id_col = nullif("component.doc", lit(NULL_ID_SENTINEL)).alias("component_id")
    grouped = corpus.attach(
        groups.select(*ROW_KEY, col("size").alias("n_shingles"), id_col)
    )
    return grouped.withColumn("component_id", coalesce("component_id", "doc_id"))


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep one row per ``group_near_duplicates`` group, choosing the row with the minimum id."""
    corpus = Corpus.of(documents)
    groups = _get_groups(corpus, threshold, shingle_words, TILE_SHINGLES)
    duplicate_keys = groups.filter(struct(*ROW_KEY) != col("component")).select(
        *ROW_KEY
    )
    if duplicate_keys.count() <= _MAX_BROADCAST_KEYS:
        duplicate_keys = broadcast(duplicate_keys)
    deduplicated = corpus.attach(duplicate_keys, "left_anti")
    if not corpus.ids_repeat:
        return deduplicated
    return keep_first(
        deduplicated, ["doc_id", "text"], [xxhash64(to_json(struct("*")))]
    )


def _get_groups(
    corpus: Corpus, threshold: float, width: int, tile_shingles: int
) -> DataFrame:
    """Return each row key with its shingle set ``size`` and minimum ``component`` key."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    rational_threshold = Fraction(threshold).limit_denominator(10_000)
    compute = partial(_compute_groups, corpus, rational_threshold, width, tile_shingles)
    return materialize_result(corpus.documents.sparkSession, compute)


def _compute_groups(
    corpus: Corpus, threshold: Fraction, width: int, tile_shingles: int
) -> DataFrame:
    def find_components(tiles: DataFrame) -> DataFrame:
        key_type = "struct<doc: long, variant: long>"
        join_fn = partial(_join_tile, width, threshold)
        tiles = tiles.select("home", "tile", "component", "text")
        return connected_components(
            tasks.map_groups(
                tiles, ["home", "tile"], join_fn, f"a {key_type}, b {key_type}"
            )
        )

    shingler = blocking.fit_shingler(corpus, width)
    set_metadata = materialize(blocking.compute_set_metadata(corpus, shingler))
    distinct_sets = materialize(
        set_metadata.filter("size > 0")
        .groupBy("digest", "owner", "size")
        .agg(F.min(struct(*ROW_KEY)).alias("node"), any_value("common").alias("common"))
        .withColumn(
            "weight", least(col("size") + _WEIGHT_PER_SET, lit(tile_shingles // 4))
        )
    )
    memberships = materialize(
        blocking.assign_blocks(corpus, distinct_sets, shingler, threshold)
    )
    blocks = (
        memberships.withColumn("tiles", ceil(col("block_weight") / tile_shingles))
        .groupBy("node.doc", "node.variant", "weight")
        .agg(collect_list(struct("home", "tiles")).alias("blocks"))
    )
    if memberships.count() <= _MAX_BROADCAST_KEYS:
        blocks = broadcast(blocks)
    members = materialize(corpus.distinct_texts().join(blocks, ROW_KEY)).select(
        *ROW_KEY,
        struct(*ROW_KEY).alias("component"),
        "weight",
        "text",
        inline("blocks"),
    )
    tile_components = materialize(find_components(_assign_tiles(members)))
    grid_components = find_components(
        _assign_grid_cells(
            _relabel_components(members.filter("tiles > 1"), tile_components),
            tile_shingles,
        )
    )

    nodes = distinct_sets.select("digest", col("node").alias("component"))
    nodes = _relabel_components(
        _relabel_components(nodes, tile_components), grid_components
    )
    return set_metadata.join(nodes, "digest", "left").select(
        *ROW_KEY, "size", coalesce("component", struct(*ROW_KEY)).alias("component")
    )


def _relabel_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``component`` with the component it was merged into, if any."""
    joined = df.join(components.toDF("component", "merged"), "component", "left")
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _hash_bucket(seed: int, num_buckets_col: str) -> Column:
    return pmod(xxhash64(lit(seed), "home", *ROW_KEY), num_buckets_col)


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash each member of a large block into up to two tiles. A small block is a single tile."""
    with_tile_count = members.withColumn("tiles", 2 * col("tiles") - 1)
    tile_ids = array_distinct(array(_hash_bucket(0, "tiles"), _hash_bucket(1, "tiles")))
    return with_tile_count.withColumn("tile", explode(tile_ids))


def _assign_grid_cells(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Replicate each member across one row of its block's grid.

    Members outside the block's largest component are also replicated across one column.
    """
    cell_weight = _TILES_PER_CELL * tile_shingles
    members = materialize(members)
    grids = (
        members.groupBy("home", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("home")
        .agg(
            F.max(struct("weight", "component"))["component"].alias("largest"),
            ceil(F.sum("weight") / cell_weight).alias("rows"),
            ceil((F.sum("weight") - F.max("weight")) / cell_weight).alias("columns"),
        )
        .filter("columns > 0")
    )
    num_cols = col("columns")
    num_cells = col("rows") * col("columns")
    row = sequence(
        _hash_bucket(2, "rows") * num_cols, (_hash_bucket(2, "rows") + 1) * num_cols - 1
    )
    column = sequence(_hash_bucket(3, "columns"), num_cells - 1, num_cols)
    cell_ids = when(col("component") == col("largest"), row).otherwise(
        array_union(row, column)
    )
    return lookup(members, grids, ["home"], "inner").withColumn(
        "tile", explode(cell_ids)
    )


def _join_tile(
    width: int, threshold: Fraction, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    """Self-join a tile, emitting an edge from each component to its minimum connected key."""
    tile = pa.concat_batches(list(batches))
    keys = np.column_stack(
        [tile["component"].field(name).to_numpy() for name in ROW_KEY]
    )
    _, first_rows, labels = np.unique(
        keys, axis=0, return_index=True, return_inverse=True
    )
    if len(first_rows) > 1:
        sets = [
            shingles
            for _, texts in iter_chunks(tile["text"])
            for shingles in blocking.shingle_sets(texts, width)
        ]
        roots = CountVectorTree(sets).connect(labels.ravel(), threshold)[first_rows]
        is_merged = roots != np.arange(len(first_rows))
        yield tile["component"].take(first_rows[is_merged]), tile["component"].take(
            first_rows[roots[is_merged]]
        )
