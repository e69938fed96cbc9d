"""Diff two snapshots of a table. Duplicate rows are counted, and comparisons are null-safe."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from bouncebook.operators.sieve import Sieve


def _count_rows_by_side(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row in ``old`` and in ``new``."""
    combined = old.withColumn("_is_old", lit(True)).unionByName(
        new.withColumn("_is_old", lit(False))
    )
    return combined.groupBy(*old.columns).agg(
        expr("count_if(_is_old) AS old_rows"), expr("count_if(NOT _is_old) AS new_rows")
    )


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between the snapshots, with both counts."""
    return _count_rows_by_side(old, new).filter("old_rows <> new_rows")


def changed_keys(
    old: DataFrame, new: DataFrame, key: str, unchanged_count: Column | int = 0
) -> DataFrame:
    """Return each changed key with its action (insert, update or delete) and row counts.

    ``unchanged_count``, derived from the key, is its number of unchanged rows outside both inputs.
    Rows whose key is definitely new only need counting, so only their key column is shuffled.
    """
    old_key_filter = Sieve.of(old, [key])
    inserted = old_key_filter.rejected(new, [key]).selectExpr(
        key, "0L AS old_rows", "1L AS new_rows"
    )
    return (
        _count_rows_by_side(old, old_key_filter.passing(new, [key]))
        .select(inserted.columns)
        .union(inserted)
        .groupBy(key)
        .agg(
            expr("bool_or(old_rows <> new_rows) AS differs"),
            (F.sum("old_rows") + unchanged_count).alias("old_rows"),
            (F.sum("new_rows") + unchanged_count).alias("new_rows"),
        )
        .filter("differs")
        .select(
            key,
            when(col("old_rows") == 0, "insert")
            .when(col("new_rows") == 0, "delete")
            .otherwise("update")
            .alias("action"),
            "old_rows",
            "new_rows",
        )
    )
