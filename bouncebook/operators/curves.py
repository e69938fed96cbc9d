"""Cumulative curves over the days since an event."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lead,
    lit,
    sequence,
)

DAY = "days_since_nsf"


def day_spine(spark: SparkSession, first_day: int, last_day: int) -> DataFrame:
    """Return one row per day offset from ``first_day`` to ``last_day``, inclusive."""
    return spark.range(first_day, last_day + 1, numPartitions=1).selectExpr(
        f"int(id) AS {DAY}"
    )


def cumulate_over_spine(
    df: DataFrame,
    lag_column: str,
    keys: Sequence[str],
    first_day: int,
    last_day: int,
    measures: Mapping[str, Column],
) -> DataFrame:
    """For each group and day, sum each measure over rows whose ``lag_column`` is at most that day.

    Each group starts at its minimum lag, and rows with a null lag are excluded. Rows are aggregated
    by lag before the running sum, so each window partition holds at most one row per day.
    """
    daily_totals = (
        df.filter(isnotnull(lag_column))
        .withColumn(DAY, greatest(lag_column, lit(first_day)))
        .filter(col(DAY) <= last_day)
        .groupBy(*keys, DAY)
        .agg(*[F.sum(value).alias(name) for name, value in measures.items()])
    )
    day_window = Window.partitionBy(*keys).orderBy(DAY)
    running_totals = daily_totals.withColumns(
        {
            "_until": lead(DAY, default=last_day + 1).over(day_window) - 1,
            **{name: F.sum(name).over(day_window) for name in measures},
        }
    )
    return running_totals.select(
        explode(sequence(DAY, "_until")).alias(DAY), *keys, *measures
    )


def cohort_totals(
    df: DataFrame, keys: Sequence[str] = ("posted_year",), count_column: str = "*"
) -> DataFrame:
    """Return each cohort's denominators: total amount, and row or non-null ``count_column`` count."""
    return df.groupBy(*keys).agg(
        F.sum("amount").alias("cohort_amount"),
        count(count_column).alias("cohort_count"),
    )


def order_curve(curve: DataFrame, first_day: int, last_day: int) -> DataFrame:
    """Sort a curve by day, filling each missing day with one row whose other columns are null."""
    return (
        day_spine(curve.sparkSession, first_day, last_day)
        .join(curve, DAY, "left")
        .orderBy(DAY)
    )
