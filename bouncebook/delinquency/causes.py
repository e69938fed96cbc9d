"""Bounce metrics by return reason and collection day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, dayofmonth, weekday

from bouncebook.delinquency.attempts import collection_attempts
from bouncebook.functions.dates import days_between, midnight
from bouncebook.functions.loans import return_reason
from bouncebook.functions.numbers import safe_divide, total
from bouncebook.settings import Settings


def return_reason_outcomes(events: DataFrame, settings: Settings) -> DataFrame:
    """Compute bounce volume, cure rate and mean days to resolve by bank return reason.

    Only bounces older than the cure threshold are included, so each has had the full time to cure.
    """
    days_to_resolve = days_between("posted_date", "resolved_date")
    return (
        events.filter(
            col("posted_date") < settings.days_ago(settings.cure_threshold_days)
        )
        .groupBy(return_reason("description").alias("reason"))
        .agg(
            count("*").alias("nsf_count"),
            total("amount").alias("nsf_amount"),
            count_if(days_to_resolve <= settings.cure_threshold_days).alias(
                "cured_count"
            ),
            count_if(days_to_resolve.isNull()).alias("open_count"),
            avg(days_to_resolve).alias("mean_days_to_resolve"),
        )
        .withColumn("cure_rate", safe_divide("cured_count", "nsf_count"))
    )


def collection_day_bounce_rates(ledger: DataFrame, settings: Settings) -> DataFrame:
    """Compute the bounce rate of attempts by weekday (1 is Monday) and by day of the month.

    Attempts are grouped by attempt date, not by the later reversal date. ``lift`` is the day's rate
    divided by the overall rate, so days with a lift below 1 are better for scheduling instalments.
    """
    window = Window.partitionBy("calendar")
    overall_rate = safe_divide(
        F.sum("bounced_count").over(window), F.sum("attempt_count").over(window)
    )
    return (
        collection_attempts(ledger)
        .filter(col("attempted_at") >= midnight(settings.report_start))
        .select(
            "bounced",
            (weekday("attempted_at") + 1).alias("weekday"),
            dayofmonth("attempted_at").alias("day_of_month"),
        )
        .unpivot("bounced", ["weekday", "day_of_month"], "calendar", "day")
        .groupBy("calendar", "day")
        .agg(
            count("*").alias("attempt_count"),
            count_if("bounced").alias("bounced_count"),
        )
        .withColumn("bounce_rate", safe_divide("bounced_count", "attempt_count"))
        .withColumn("lift", safe_divide("bounce_rate", overall_rate))
    )
