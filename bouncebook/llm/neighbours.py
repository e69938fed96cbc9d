"""Approximate nearest neighbour search by cosine similarity, using one HNSW graph per shard.

Rows are hash-partitioned into shards, so clustered vectors do not cause skew. Each query block
searches every shard, and only the top-k results per shard are shuffled for the final merge.

Indexed rows and queries both need an integer ``vec_id`` and an array ``embedding``; other columns
are ignored. A row is dropped if its id is null, or if its vector is null, empty or zero or has a
null or non-finite component. Only vectors of the same dimension are compared.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    try_divide,
    xxhash64,
)

from bouncebook.llm import arrays, tasks
from bouncebook.llm.hnsw import HnswGraph
from bouncebook.operators.ranking import keep_top
from bouncebook.runtime.scratch import materialize

# Returns the candidate graph nodes for each query, padded with -1.
CandidateFinder = Callable[[HnswGraph, np.ndarray], np.ndarray]

QUERY_BLOCK_ROWS = 50_000

_MIN_SHARDS = 8
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class NeighbourIndex:
    """A sharded HNSW index, represented as a table that can be persisted and reloaded.

    ``nodes`` has one row per distinct ``vector`` in each ``shard`` and ``dimension``, with its
    ``node`` number, the sorted ``ids`` that share the vector, and a flat ``neighbours`` array.
    """

    nodes: DataFrame
    shards: int
    degree: int


def build_index(
    embeddings: DataFrame, shard_rows: int = 20_000, degree: int = 16, beam: int = 64
) -> NeighbourIndex:
    """Build an index over all valid rows and materialize it to shared storage.

    Identical vectors share a node, so a search cannot get stuck in a cluster of duplicates.
    ``degree`` is the number of edges a node adds per layer, chosen from its ``beam`` nearest
    candidates.
    """
    valid_df = _filter_valid_embeddings(embeddings)
    num_shards = max(embeddings.count() // shard_rows + 1, _MIN_SHARDS)
    shard = pmod(xxhash64("vec_id", "vector"), lit(num_shards))
    valid_df = (
        valid_df.distinct()
        .withColumn("shard", shard)
        .repartition(4 * num_shards, "shard")
    )
    schema = (
        "dimension int, shard long, node int, vector array<double>, ids array<long>"
    )
    nodes_df = tasks.map_groups(
        valid_df,
        ["shard", "dimension"],
        partial(_build_shard, degree, beam),
        f"{schema}, neighbours array<int>",
    )
    return NeighbourIndex(materialize(nodes_df), num_shards, degree)


def search(
    index: NeighbourIndex,
    queries: DataFrame,
    count: int,
    beam: int = 160,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return the ``count`` approximate nearest neighbours of each query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the exact
    cosine similarity in double precision, with ties broken by ascending id. Matches on the query's
    own id are excluded. Duplicate ids in the queries or the index are deduplicated, keeping the
    highest score. A larger ``beam`` improves recall at a higher cost.
    """
    finder = partial(HnswGraph.search, beam=max(beam, count + 1))
    return _search_index(index, queries, count, finder, block_rows)


def search_exhaustively(
    index: NeighbourIndex, queries: DataFrame, count: int
) -> DataFrame:
    """Run a brute-force search over all nodes of all shards, as ground truth for ``search``."""
    return _search_index(
        index, queries, count, partial(_scan, 32 * count), QUERY_BLOCK_ROWS
    )


def recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of the exact neighbours that were retrieved, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    hits_df = exact_df.join(
        approx_df.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    return hits_df.agg(
        coalesce(try_divide(F.count("hit"), F.count("*")), lit(1.0))
    ).first()[0]


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors_df = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS vector"
    )
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    return vectors_df.filter(
        col("vec_id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    ).withColumn("dimension", size("vector"))


def _search_index(
    index: NeighbourIndex,
    queries: DataFrame,
    count: int,
    finder: CandidateFinder,
    block_rows: int,
) -> DataFrame:
    def explode_range(name: str, stop: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(stop - 1))).alias(name)

    num_blocks = queries.count() // block_rows + 1
    block = pmod(xxhash64("vec_id", "vector"), lit(num_blocks)).alias("block")
    shard_queries_df = (
        _filter_valid_embeddings(queries)
        .distinct()
        .select("*", block, explode_range("shard", index.shards))
    )
    combined_df = (
        index.nodes.select("*", explode_range("block", num_blocks))
        .unionByName(shard_queries_df, allowMissingColumns=True)
        .repartition(4 * max(index.shards, num_blocks), "shard", "block")
    )
    candidates_df = tasks.map_groups(
        combined_df,
        ["shard", "block", "dimension"],
        partial(_search_shard, index.degree, finder, count),
        "query_id long, vec_id long, score double",
    )
    deduped_df = candidates_df.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked_df = keep_top(deduped_df, ["query_id"], [desc("score"), "vec_id"], count)
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors to a matrix, scaling each row by a power of two so squares can't overflow."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])


def _l2_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(1))


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return (matrix / _l2_norms(matrix)[:, None]).astype(np.float32)


def _to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _flatten_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return (
        arrays.lengths_to_offsets(lists.value_lengths().to_numpy()),
        lists.flatten().to_numpy(),
    )


def _build_shard(
    degree: int, beam: int, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    rows = pa.concat_batches(list(batches))
    vectors, node_ids = np.unique(
        _to_scaled_matrix(rows["vector"]), axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(0).permutation(len(vectors))
    vectors = vectors[np.argsort(permutation)]
    node_ids = permutation[node_ids.ravel()]
    ids = rows["vec_id"].to_numpy()
    graph = HnswGraph.build(_l2_normalize(vectors), degree, beam)

    num_nodes, dimension = vectors.shape
    yield (
        [dimension] * num_nodes,
        [rows["shard"][0].as_py()] * num_nodes,
        range(num_nodes),
        _to_list_array(dimension * np.arange(num_nodes + 1), vectors.ravel()),
        _to_list_array(
            arrays.lengths_to_offsets(np.bincount(node_ids)),
            ids[np.lexsort((ids, node_ids))],
        ),
        _to_list_array(graph.offsets, graph.neighbours),
    )


def _scan(count: int, graph: HnswGraph, queries: np.ndarray) -> np.ndarray:
    count = min(count, len(graph.vectors))
    return np.argpartition(-queries.astype(np.float64) @ graph.vectors.T, count - 1)[
        :, :count
    ]


def _search_shard(
    degree: int, finder: CandidateFinder, count: int, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    rows = pa.concat_batches(list(batches))
    nodes = rows.filter(rows["node"].is_valid()).sort_by("node")
    queries = rows.filter(rows["node"].is_null())
    if not len(nodes):
        return
    vectors, (id_offsets, ids) = _to_scaled_matrix(
        nodes["vector"]
    ), _flatten_list_array(nodes["ids"])
    graph = HnswGraph(
        _l2_normalize(vectors), degree, *_flatten_list_array(nodes["neighbours"])
    )
    norms = _l2_norms(vectors)

    queries = queries.sort_by("vec_id")
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        query_batch = queries[start : start + _QUERY_BATCH_SIZE]
        query_vectors = _to_scaled_matrix(query_batch["vector"])
        candidates = finder(graph, _l2_normalize(query_vectors))
        query_indices = np.nonzero(candidates >= 0)[0]
        node_ids = candidates[candidates >= 0]
        dot_products = (query_vectors[query_indices] * vectors[node_ids]).sum(1)
        similarities = dot_products / (
            _l2_norms(query_vectors)[query_indices] * norms[node_ids]
        )

        id_counts = np.minimum(np.diff(id_offsets)[node_ids], count + 1)
        query_ids = np.repeat(
            query_batch["vec_id"].to_numpy()[query_indices], id_counts
        )
        yield _select_top_k(
            query_ids,
            ids[arrays.concat_ranges(id_offsets[node_ids], id_counts)],
            np.repeat(similarities, id_counts),
            count,
        )


def _select_top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int
) -> tasks.Columns:
    """Return the top ``count`` distinct ids per query by score, excluding self-matches."""
    order = np.lexsort((-scores, ids, query_ids))
    order = order[arrays.find_run_offsets(query_ids[order], ids[order])[:-1]]
    order = order[ids[order] != query_ids[order]]
    order = order[np.lexsort((-scores[order], query_ids[order]))]
    offsets = arrays.find_run_offsets(query_ids[order])
    order = order[
        arrays.concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), count))
    ]
    return query_ids[order], ids[order], scores[order]
