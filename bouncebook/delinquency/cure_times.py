"""Time-to-cure metrics for bounces.

Durations are whole days, so each job first aggregates bounces into a histogram by duration. Later
steps use that histogram, which gives exact results and does not grow with the input row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    product,
    when,
    year,
)

from bouncebook.functions.dates import days_between, month_start, posting_day
from bouncebook.functions.numbers import safe_divide, total
from bouncebook.settings import Settings


def cure_threshold_sensitivity(
    transactions: DataFrame,
    settings: Settings,
    thresholds: Sequence[int] = (3, 7, 14, 21, 30, 60),
) -> DataFrame:
    """Compute yearly cure rates per threshold, using bounces older than the longest threshold."""
    group_cols = ["posted_year", "first_nsf"]
    is_mature = col("posted_date") < settings.days_ago(max(thresholds))
    is_cured = col("cure_days") <= col("threshold_days")
    return (
        transactions.filter(col("is_nsf") & is_mature)
        .groupBy(
            *group_cols, expr("if(platform_resolved, time_to_cure, NULL) AS cure_days")
        )
        .agg(count("*").alias("nsfs"), total("amount").alias("amount"))
        .withColumn("threshold_days", explode(lit(list(thresholds))))
        .groupBy(*group_cols, "threshold_days")
        .agg(
            F.sum("nsfs").alias("nsf_count"),
            total("nsfs", where=is_cured).alias("cured_count"),
            safe_divide(total("nsfs", where=is_cured), F.sum("nsfs")).alias(
                "count_cure_rate"
            ),
            safe_divide(total("amount", where=is_cured), F.sum("amount")).alias(
                "amount_cure_rate"
            ),
        )
    )


def time_to_cure_percentiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute the mean, exact percentiles and maximum of days to resolve, by month and platform."""
    group_cols = ["month_start", "nsf_source"]
    histogram = (
        events.dropna(subset=["posted_date", "resolved_date"])
        .withColumn("month_start", month_start("posted_date"))
        .groupBy(
            *group_cols, days_between("posted_date", "resolved_date").alias("days")
        )
        .agg(count("*").alias("events"))
    )
    group_window = Window.partitionBy(*group_cols)

    def compute_percentile(percentile: int) -> Column:
        meets_percentile = (
            col("at_or_below") * 100 >= col("resolved_count") * percentile
        )
        return F.min(when(meets_percentile, col("days"))).alias(f"p{percentile}_days")

    return (
        histogram.withColumns(
            {
                "at_or_below": F.sum("events").over(group_window.orderBy("days")),
                "resolved_count": F.sum("events").over(group_window),
            }
        )
        .groupBy(*group_cols, "resolved_count")
        .agg(
            safe_divide(expr("sum(days * events)"), F.sum("events")).alias("mean_days"),
            *[compute_percentile(percentile) for percentile in percentiles],
            F.max("days").alias("max_days"),
        )
    )


def cure_survival_curve(events: DataFrame, settings: Settings) -> DataFrame:
    """Compute the Kaplan-Meier share of bounces still open after each day, by platform and year.

    Bounces still open on the last complete day are right-censored. They stay in the risk set for as
    long as they were observed, so recent bounces do not need to be excluded.
    """
    last_day = lit(settings.last_day)
    resolved_day = posting_day("resolved_date")
    duration = greatest(
        days_between("posted_date", least(resolved_day, last_day)), lit(0)
    )
    histogram = (
        events.filter(col("posted_date") <= last_day)
        .groupBy(
            "nsf_source",
            year("posted_date").alias("calendar_year"),
            duration.alias("days_since_nsf"),
        )
        .agg(
            count("*").alias("leaving"),
            count_if(resolved_day <= last_day).alias("cured_count"),
        )
    )
    cohort_window = Window.partitionBy("nsf_source", "calendar_year")
    at_risk = F.sum("leaving").over(cohort_window.orderBy(desc("days_since_nsf")))
    daily_survival = 1 - safe_divide("cured_count", "at_risk")
    return histogram.withColumn("at_risk", at_risk).select(
        "nsf_source",
        "calendar_year",
        "days_since_nsf",
        "at_risk",
        "cured_count",
        (col("leaving") - col("cured_count")).alias("censored_count"),
        product(daily_survival)
        .over(cohort_window.orderBy("days_since_nsf"))
        .alias("still_open"),
    )
