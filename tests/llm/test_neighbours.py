"""Tests for the sharded HNSW search against a brute-force reference."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from bouncebook.llm import neighbours, queries
from bouncebook.llm.hnsw import HnswGraph
from bouncebook.operators.literals import create_dataframe
from tests.comparison import values


def make_embeddings_df(spark, rows):
    conflicting_columns = {
        name: lit("x") for name in ("score", "rank", "shard", "vector", "node")
    }
    return create_dataframe(
        spark, rows, "vec_id long, embedding array<double>"
    ).withColumns(conflicting_columns)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_hnsw_builds_layers_and_maintains_recall_with_dense_cluster():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(2100, 24))
    vectors[::3] = vectors[0] + 0.05 * rng.normal(size=(700, 24))
    vectors, query_vectors = np.split(l2_normalize(vectors).astype(np.float32), [2000])
    graph = HnswGraph.build(vectors, degree=16, beam=64)

    assert np.bincount(np.diff(graph.offsets) // 16 - 2).tolist() == [1875, 118, 7]
    exact_ids = np.argsort(-query_vectors @ vectors.T)[:, :5]
    approx_ids = graph.search(query_vectors, beam=48)[:, :5]
    assert (
        np.mean([len(set(a) & set(b)) / 5 for a, b in zip(approx_ids, exact_ids)])
        >= 0.95
    )


def test_search_handles_edge_cases_ties_and_duplicate_vectors(scattered_spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(1000 + n, vector) for n, vector in enumerate(invalid_vectors)] + [
        (None, [1.0, 0.0])
    ]
    rows += [(n, [3.0, 4.0]) for n in range(10, 700)]
    rows += [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 0.0]),
        (3, [4.0, 3.0]),
        (3, [0.0, 1.0]),
    ]
    rows += [(4, [1.0, 2.0, 2.0]), (5, [-1.0, -2.0, -2.0]), (6, [1.0])]
    embeddings_df = make_embeddings_df(scattered_spark, rows)
    query_df = embeddings_df.filter(
        "vec_id IN (1, 4, 6, 11) OR vec_id >= 1000 OR vec_id IS NULL"
    )
    result_df = neighbours.search(
        neighbours.build_index(embeddings_df), query_df, count=4, block_rows=5
    )
    assert values(result_df) == [
        *[(1, 1, 2, 1.0), (1, 2, 3, 0.8), (1, 3, 10, 0.6), (1, 4, 11, 0.6)],
        (4, 1, 5, -1.0),
        *[(11, 1, 10, 1.0), (11, 2, 12, 1.0), (11, 3, 13, 1.0), (11, 4, 14, 1.0)],
    ]


def test_recall_against_exhaustive_search(spark):
    vectors = np.random.default_rng(1).normal(size=(6000, 32))
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = neighbours.build_index(embeddings_df)
    query_df = embeddings_df.filter("vec_id % 50 = 0")
    exact_df = neighbours.search_exhaustively(index, query_df, 5)

    expected_ids = np.argsort(-l2_normalize(vectors[::50]) @ l2_normalize(vectors).T)[
        :, 1:6
    ]
    assert [
        vec_id for _, _, vec_id, _ in values(exact_df)
    ] == expected_ids.ravel().tolist()
    assert (
        neighbours.recall(neighbours.search(index, query_df, 5, beam=24), exact_df)
        >= 0.9
    )


def test_handles_empty_input(spark):
    empty_df = make_embeddings_df(spark, [])
    assert (
        values(neighbours.search(neighbours.build_index(empty_df), empty_df, 5)) == []
    )


def test_job_returns_exact_cosine_similarities_with_high_recall(
    spark, large_sample_dir
):
    table = pq.read_table(f"{large_sample_dir}/embeddings.parquet").sort_by("vec_id")
    ids = table["vec_id"].to_numpy()
    vectors = l2_normalize(np.array(table["embedding"].to_pylist()))
    similarities = {ids[i]: vectors @ vectors[i] for i in np.flatnonzero(ids % 50 == 0)}
    actual = values(queries.nearest_neighbours(spark, large_sample_dir))

    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in similarities for rank in range(1, 6)
    ]
    expected_scores = [
        similarities[query_id][np.searchsorted(ids, vec_id)]
        for query_id, _, vec_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(expected_scores, abs=1e-14)
    hits = [
        vec_id in ids[np.argsort(-similarities[query_id])[1:6]]
        for query_id, _, vec_id, _ in actual
    ]
    assert np.mean(hits) >= 0.9
