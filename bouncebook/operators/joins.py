"""Equi-joins that distribute skewed keys across multiple tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, expr, pmod, xxhash64

# Maximum number of copies of a row that one task generates in a single explode.
COPIES_PER_BLOCK = 1 << 16


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: str = "true",
) -> DataFrame:
    """Add the non-key columns of ``lookup_df`` to ``df`` with a null-safe join on ``keys``.

    Adaptive query execution (AQE) splits a skewed join key across tasks, but only if both sides
    come directly from a shuffle. A plain join to a table just grouped by the same key reuses that
    partitioning and cannot be split. Null-safe keys force a separate shuffle.

    ``condition`` is an additional SQL join predicate.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    keys_match = " AND ".join(
        f"`{left}` <=> `{right}`" for left, right in right_keys.items()
    )
    joined = df.join(
        lookup_df.withColumnsRenamed(right_keys),
        expr(f"{keys_match} AND ({condition})"),
        how,
    )
    return joined.drop(*right_keys.values())


def lookup_with_duplicates(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: str = "true",
) -> DataFrame:
    """Run ``lookup`` against a table that may have many duplicate rows, preserving all of them.

    Spark cannot split the right side of a left join, so duplicates are joined as one row with a
    count. The first block of copies is exploded in place, and any remaining blocks in other tasks.
    """
    row_counts = lookup_df.groupBy(*lookup_df.columns).agg(count("*").alias("_copies"))
    copy_index = expr(
        f"explode(sequence(1, least(nvl(_copies, 1), {COPIES_PER_BLOCK})))"
    )
    first_block = lookup(df, row_counts, keys, how, condition).withColumn(
        "_copy", copy_index
    )
    # nvl stops Spark from inferring a filter on df, so both joins reuse the same shuffle of it.
    wrapped_condition = f"nvl({condition}, false)"
    overflow = lookup(
        df,
        row_counts.filter(f"_copies > {COPIES_PER_BLOCK}"),
        keys,
        "inner",
        wrapped_condition,
    )
    remaining_blocks = replicate_rows(overflow, "_copies", first=COPIES_PER_BLOCK + 1)
    return first_block.unionByName(remaining_blocks).drop("_copies", "_copy")


def replicate_rows(df: DataFrame, count_col: str, first: int = 1) -> DataFrame:
    """Repeat each row for every ``_copy`` from ``first`` to ``count_col``, partitioned by block."""
    blocks = df.filter(f"{count_col} >= {first}").withColumn(
        "_copy", expr(f"explode(sequence({first}L, {count_col}, {COPIES_PER_BLOCK}))")
    )
    copy_index = expr(
        f"explode(sequence(_copy, least({count_col}, _copy + {COPIES_PER_BLOCK - 1})))"
    )
    return _repartition_fixed(blocks, *blocks.columns).withColumn("_copy", copy_index)


def _repartition_fixed(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition with an explicit partition count so AQE does not coalesce small partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns
    )


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``other_df``."""
    return lookup(df, other_df.select(*keys).distinct(), keys, "left_semi")


def find_skewed_keys(
    df: DataFrame, key: str, rows_per_shard: int = 500
) -> DataFrame | None:
    """Return the keys ``fan_out_join`` must salt, with shard counts, or None if there are none."""
    shard_count = ceil(count("*") / rows_per_shard).alias("_shards")
    crowded = df.dropna(subset=key).groupBy(key).agg(shard_count).filter("_shards > 1")
    return None if crowded.isEmpty() else crowded


def fan_out_join(
    left_df: DataFrame, right_df: DataFrame, key: str, crowded: DataFrame | None
) -> DataFrame:
    """Left join to a table with duplicate keys, returning every matching pair.

    Spark sizes tasks by their input and cannot anticipate join fan-out. The ``right_df`` rows of a
    skewed key are therefore salted into shards, and each shard is joined to a copy of that key's
    ``left_df`` rows in a separate task. ``crowded`` is the result of ``find_skewed_keys`` on
    ``right_df``, or on a table that is cheaper to scan and has similar row counts per key.
    """
    if crowded is None:
        return left_df.join(right_df, key, "left")

    # Number duplicate rows so they do not all get the same salt.
    row_counts = (
        lookup(right_df, crowded, [key], "inner")
        .groupBy(*right_df.columns, "_shards")
        .agg(count("*").alias("_copies"))
    )
    numbered = replicate_rows(row_counts, "_copies")
    salt = pmod(xxhash64(*right_df.columns, "_copy"), col("_shards"))
    salted = numbered.select(*right_df.columns, salt.alias("_shard"))
    replicated = lookup(left_df, crowded, [key], "inner").selectExpr(
        "* EXCEPT (_shards)", "explode(sequence(0, _shards - 1)) AS _shard"
    )
    replicated, salted = (
        _repartition_fixed(side, key, "_shard") for side in (replicated, salted)
    )
    unskewed_left, unskewed_right = (
        lookup(side, crowded, [key], "left_anti") for side in (left_df, right_df)
    )
    return unskewed_left.join(unskewed_right, key, "left").unionByName(
        replicated.join(salted, [key, "_shard"]).drop("_shard")
    )
