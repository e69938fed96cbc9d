"""Test null semantics and skew handling in joins, ranking and change detection."""

from collections import Counter

from pyspark.sql.functions import spark_partition_id

from bouncebook.operators.changes import changed_keys
from bouncebook.operators.joins import (
    COPIES_PER_BLOCK,
    find_skewed_keys,
    fan_out_join,
    lookup,
    lookup_with_duplicates,
    semi_join,
)
from bouncebook.operators.ranking import keep_first
from tests.comparison import get_physical_plan, values
from tests.made_up import make_df


def test_lookup_and_semi_join_are_null_safe(spark):
    df = make_df(spark, "key string", [("a",), (None,), ("b",), (None,)])
    lookup_df = make_df(spark, "key string, value int", [("a", 1), (None, 2)])
    assert values(lookup(df, lookup_df, ["key"])) == [
        ("a", 1),
        ("b", None),
        (None, 2),
        (None, 2),
    ]
    assert values(semi_join(df, lookup_df.union(lookup_df), ["key"])) == [
        ("a",),
        (None,),
        (None,),
    ]


def test_lookup_against_aggregate_uses_aqe_skew_join(scattered_spark):
    session = scattered_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(40_000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "id"
    )
    joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 40_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_keep_first_limits_rows_before_shuffle_and_sorts_nulls_last(spark):
    df = make_df(
        spark, "key string, value int", [("a", None), ("a", 2), ("a", 1), (None, None)]
    )
    deduplicated_df = keep_first(df, ["key"], ["value"])
    assert values(deduplicated_df) == [("a", 1), (None, None)]
    assert "row_number(), 1, Partial" in get_physical_plan(deduplicated_df)


def test_lookup_preserves_duplicate_matches(spark):
    df = make_df(spark, "key string", [("a",), ("b",)])
    lookup_df = make_df(
        spark, "key string, value int", [("a", 1), ("a", 1), ("a", None)]
    )
    joined_df = lookup_with_duplicates(df, lookup_df, ["key"])
    assert values(joined_df) == [("a", 1), ("a", 1), ("a", None), ("b", None)]


def test_lookup_expands_large_duplicate_group_across_partitions(spark):
    lookup_df = spark.range(6 * COPIES_PER_BLOCK + 1).selectExpr(
        "'a' AS key", "1 AS value"
    )
    joined_df = lookup_with_duplicates(
        make_df(spark, "key string", [("a",)]), lookup_df, ["key"]
    )
    partition_sizes = [
        count for _, count in values(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 6 * COPIES_PER_BLOCK + 1 and len(partition_sizes) > 2


def test_fan_out_join_matches_left_join_and_splits_skewed_key(spark):
    shared_rows = [("hot", 1), ("hot", 2), ("hot", None), ("cold", 1), (None, 1)]
    left_df = make_df(spark, "key string, l int", [*shared_rows, ("only left", 0)])
    right_df = make_df(
        spark,
        "key string, r int",
        [*shared_rows, ("only right", 0), *[("hot", 0)] * 60],
    )
    joined_df = fan_out_join(
        left_df, right_df, "key", find_skewed_keys(right_df, "key", rows_per_shard=10)
    )
    assert Counter(values(joined_df)) == Counter(
        values(left_df.join(right_df, "key", "left"))
    )
    key_partitions = values(joined_df.select("key", spark_partition_id()))
    assert (
        len({partition_id for key, partition_id in key_partitions if key == "hot"}) > 1
    )


def test_changed_keys_detects_value_and_row_count_changes(spark):
    schema = "key string, value int"
    old_df = make_df(
        spark, schema, [("same", None), ("gone", 1), ("twice", 1), (None, 1)]
    )
    new_df = make_df(
        spark,
        schema,
        [("same", None), ("new", 1), ("twice", 1), ("twice", 1), (None, 2)],
    )
    assert values(changed_keys(old_df, new_df, "key")) == [
        ("gone", "delete", 1, 0),
        ("new", "insert", 0, 1),
        ("twice", "update", 1, 2),
        (None, "update", 1, 1),
    ]
