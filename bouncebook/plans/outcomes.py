"""Compare loan bounce rates before and after a payment plan starts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_add, expr

from bouncebook.functions.dates import days_before
from bouncebook.functions.numbers import safe_divide, total
from bouncebook.operators.intervals import interval_join
from bouncebook.operators.joins import semi_join
from bouncebook.report.transactions import LOAN_DAY, NSF, PAYMENT
from bouncebook.settings import Settings


def plan_outcomes(
    attributed: DataFrame,
    transactions: DataFrame,
    settings: Settings,
    window_days: int = 60,
) -> DataFrame:
    """Count payments and bounces in the ``window_days`` before and after plan start, by plan type.

    The start date counts as after. Only plans with both windows inside the reporting period are
    included. Plans and transactions are pre-aggregated by loan and date, so each plan joins to at
    most one row per day of its windows.
    """
    earliest = settings.report_start + timedelta(days=window_days)
    latest = settings.days_ago(window_days)
    plan_starts = (
        attributed.filter(col("plan_start").between(earliest, latest))
        .groupBy("plan_type", "plan_category", "loan_id", "plan_start")
        .agg(count("*").alias("plans"))
    )
    periods = plan_starts.withColumns(
        {
            "first_day": days_before(window_days, "plan_start"),
            "last_day": date_add("plan_start", window_days - 1),
        }
    )
    daily_activity = (
        semi_join(transactions, attributed, ["loan_id"])
        .groupBy(*LOAN_DAY)
        .agg(
            count_if(col("pymt_type") == PAYMENT).alias("payments"),
            count_if(col("pymt_type") == NSF).alias("nsfs"),
        )
    )
    is_before = col("posted_date") < col("plan_start")
    count_exprs = [
        total(col(metric) * col("plans"), where=in_period).alias(f"{metric}_{period}")
        for period, in_period in (("before", is_before), ("after", ~is_before))
        for metric in ("payments", "nsfs")
    ]
    reporting_period = (settings.report_start, settings.today)
    counts_by_type = (
        interval_join(
            daily_activity, periods, ["loan_id"], "posted_date", reporting_period
        )
        .groupBy("plan_type")
        .agg(*count_exprs)
    )
    rates = {
        f"rate_{period}": safe_divide(
            f"nsfs_{period}", expr(f"nsfs_{period} + payments_{period}")
        )
        for period in ("before", "after")
    }
    return (
        plan_starts.groupBy("plan_type", "plan_category")
        .agg(F.sum("plans").alias("plan_count"))
        .join(counts_by_type, "plan_type", "left")
        .fillna(0)
        .withColumns(rates)
    )
