"""Test window operators against plain Python, with a hot key and duplicates spanning partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from bouncebook.operators.asof import asof_join
from bouncebook.operators.ordered import (
    fold_max,
    fold_min,
    fold_previous,
    fold_sum,
    sort_with_rank,
    with_folds,
)
from tests.comparison import to_records, values
from tests.made_up import make_df


def make_skewed_rows(row_count: int, seed: int = 0) -> list[tuple]:
    """Generate (key, unique time, value) rows. About half share one key, and some keys are null."""
    rng = random.Random(seed)
    times = rng.sample(range(row_count), row_count)
    keys = ["hot"] * 10 + [None, None, *"abcdwxyz"]
    return [
        (rng.choice(keys), time, rng.choice([None, -3, 1, 8, 50])) for time in times
    ]


@pytest.mark.parametrize("session", ["spark", "scattered_spark"])
def test_folds_match_sequential_scan_per_key(request, session):
    rows = make_skewed_rows(600)
    result_df = with_folds(
        make_df(
            request.getfixturevalue(session), "key string, time int, value int", rows
        ),
        ["key"],
        ["time"],
        previous=fold_previous("value"),
        running=fold_sum("value"),
        highest=fold_max("value"),
        earliest=fold_min("time").over_whole_key(),
    )
    records = to_records(result_df)
    assert len(records) == len(rows)
    for row in records:
        group_rows = sorted(
            (time, value) for key, time, value in rows if key == row["key"]
        )
        preceding_values = [value for time, value in group_rows if time < row["time"]]
        non_null_values = [value for value in preceding_values if value is not None]
        assert row["previous"] == (preceding_values[-1] if preceding_values else None)
        assert row["running"] == (sum(non_null_values) if non_null_values else None)
        assert row["highest"] == max(non_null_values, default=None)
        assert row["earliest"] == group_rows[0][0]


def test_sum_over_whole_key_counts_each_partition_once(scattered_spark):
    rows = make_skewed_rows(600)
    df = make_df(scattered_spark, "key string, time int, value int", rows)
    result_df = with_folds(
        df, ["key"], ["time"], size=fold_sum(lit(1)).over_whole_key()
    )
    assert set(values(result_df, "key", "size")) == set(
        Counter(row[0] for row in rows).items()
    )


def test_large_duplicate_group_is_split_across_partitions(scattered_spark):
    duplicates_df = scattered_spark.range(4000, numPartitions=20).selectExpr(
        "'hot' AS key", "1 AS time"
    )
    numbered_df = with_folds(duplicates_df, ["key"], ["time"], before=fold_sum(lit(1)))
    records = to_records(numbered_df.withColumn("task", spark_partition_id()))
    assert sorted(row["before"] or 0 for row in records) == list(range(4000))
    assert len({row["task"] for row in records}) > 1


@pytest.mark.parametrize("descending", [False, True])
def test_sort_with_rank_orders_rows_and_ranks_ties_equally(scattered_spark, descending):
    rows = make_skewed_rows(500)
    df = make_df(scattered_spark, "key string, time int, value int", rows).repartition(
        7
    )
    keys = sorted(
        (row[0] for row in rows), key=lambda k: (k is None, k), reverse=descending
    )
    records = to_records(sort_with_rank(df, "key", descending))
    assert [(r["sort_rank"], r["key"]) for r in records] == [
        (keys.index(k) + 1, k) for k in keys
    ]


def test_asof_join_finds_latest_record_at_or_before_probe_time(scattered_spark):
    history = [*make_skewed_rows(200, seed=1), ("hot", None, 99)]
    probes = [(key, time) for key, time, _ in make_skewed_rows(250, seed=2)] + [
        ("hot", None)
    ] * 2
    joined_df = asof_join(
        make_df(scattered_spark, "key string, time int", probes),
        make_df(scattered_spark, "key string, since int, value int", history),
        "key",
        "time",
        "since",
    )

    def get_latest_record(key, time):
        if key is None or time is None:
            return None, None
        candidates = [
            (t, v) for k, t, v in history if k == key and t is not None and t <= time
        ]
        return max(candidates, default=(None, None))

    assert Counter(values(joined_df)) == Counter(
        (*probe, *get_latest_record(*probe)) for probe in probes
    )
