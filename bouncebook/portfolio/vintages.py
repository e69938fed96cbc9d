"""Vintage analysis: bounce rates after funding and write-off rates after the first bounce."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    lit,
    sequence,
    struct,
    when,
    year,
)

from bouncebook.functions.dates import (
    calendar_months_between,
    days_between,
    month_start,
    posting_day,
)
from bouncebook.functions.numbers import safe_divide, total
from bouncebook.portfolio.book import WRITTEN_OFF
from bouncebook.settings import Settings


def origination_vintage_curve(
    loans: DataFrame, events: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the cumulative share of loans that bounced, by funding month and months on book."""
    first_bounces = events.groupBy(col("loan_id").alias("loan_guid")).agg(
        F.min("posted_date").alias("first_bounce")
    )
    funding_date = posting_day("loan_deposited_at")
    months_to_bounce = calendar_months_between(funding_date, "first_bounce")
    cohort_window = Window.partitionBy("funding_month")
    cumulative_window = cohort_window.orderBy(asc_nulls_last("months_on_book"))
    cohort_age = calendar_months_between("funding_month", lit(settings.last_day))
    totals_by_bounce_month = (
        loans.filter(funding_date.between(settings.history_start, settings.last_day))
        .join(first_bounces, "loan_guid", "left")
        .groupBy(
            month_start(funding_date).alias("funding_month"),
            when(months_to_bounce < 0, 0)
            .otherwise(months_to_bounce)
            .alias("months_on_book"),
        )
        .agg(count("*").alias("loans"), total("principal_amount").alias("principal"))
    )
    month_spine = (
        loans.filter(funding_date.between(settings.history_start, settings.last_day))
        .select(month_start(funding_date).alias("funding_month"))
        .distinct()
        .withColumn("months_on_book", explode(sequence(lit(0), cohort_age)))
    )
    return (
        month_spine.join(
            totals_by_bounce_month, ["funding_month", "months_on_book"], "full"
        )
        .fillna(0, ["loans", "principal"])
        .select(
            "funding_month",
            "months_on_book",
            F.sum("loans").over(cohort_window).alias("loan_count"),
            F.sum("loans").over(cumulative_window).alias("bounced_count"),
            *[
                safe_divide(
                    F.sum(measure).over(cumulative_window),
                    F.sum(measure).over(cohort_window),
                ).alias(rate)
                for measure, rate in (
                    ("loans", "bounced_rate"),
                    ("principal", "principal_rate"),
                )
            ],
        )
        .filter(col("months_on_book") <= cohort_age)
    )


def writeoff_after_first_nsf(
    events: DataFrame, snapshots: DataFrame, settings: Settings, horizon_days: int = 365
) -> DataFrame:
    """Compute the write-off rate after a loan's earliest bounce, by year and cure outcome."""
    cure_outcome = (
        when(count("resolved_date") < count("*"), "not cured")
        .when(
            F.max(days_between("posted_date", "resolved_date"))
            <= settings.cure_threshold_days,
            "in time",
        )
        .otherwise("late")
    )
    first_bounces = (
        events.dropna(subset=["loan_id", "posted_date"])
        .groupBy("loan_id", "posted_date")
        .agg(cure_outcome.alias("cure_outcome"))
        .groupBy("loan_id")
        .agg(F.min(struct("posted_date", "cure_outcome")).alias("first"))
        .select("loan_id", "first.*")
        .filter(col("posted_date") < settings.days_ago(horizon_days))
    )
    # Collect distinct dates so the array stays bounded no matter how many versions a loan has.
    writeoffs = (
        snapshots.filter(col("state") == WRITTEN_OFF)
        .groupBy(col("loan_guid").alias("loan_id"))
        .agg(collect_set(posting_day("dbt_valid_from")).alias("writeoff_days"))
    )
    is_written_off = exists(
        "writeoff_days",
        lambda day: days_between("posted_date", day).between(0, horizon_days),
    )
    return (
        first_bounces.join(writeoffs, "loan_id", "left")
        .groupBy(year("posted_date").alias("calendar_year"), "cure_outcome")
        .agg(
            count("*").alias("loan_count"),
            count_if(is_written_off).alias("writeoff_count"),
        )
        .withColumn("writeoff_rate", safe_divide("writeoff_count", "loan_count"))
    )
