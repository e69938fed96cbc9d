"""Weekly bounce rates and balances at risk.

Every window here runs over rows already reduced to one per week, so the calendar bounds it.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_last,
    expr,
    isnotnull,
    sqrt,
    unix_date,
    when,
)

from bouncebook.functions.dates import week_monday
from bouncebook.functions.numbers import safe_divide, total
from bouncebook.operators.ranking import keep_top
from bouncebook.operators.selection import Condition, as_condition
from bouncebook.report.transactions import PAYMENT

WEEK_KEY = ("posted_year", "posted_week")

# The selections that the dashboards offer. Naming is_nsf lets a filter skip the payments' files.
ALL_NSFS = "is_nsf"
FIRST_NSFS = "is_nsf AND first_nsf"
UNCURED_FIRST_NSFS = "is_nsf AND first_nsf AND NOT resolved"


def is_payment_row() -> Column:
    """Whether a report row is a day's payment."""
    return col("pymt_type") == PAYMENT


def _weekly_rate(
    report: DataFrame, payments: Column, nsfs: Column, measure: str, rate: str
) -> DataFrame:
    """Selected rows as a share of payments plus selected rows; other bounces count nowhere."""
    return report.groupBy(*WEEK_KEY).agg(
        payments.alias(f"payment_{measure}"),
        nsfs.alias(f"nsf_{measure}"),
        (payments + nsfs).alias(f"total_{measure}"),
        safe_divide(nsfs, payments + nsfs).alias(rate),
        F.min("posted_date").alias("week_start"),
    )


def weekly_amount_rate(report: DataFrame, condition: Condition = ALL_NSFS) -> DataFrame:
    """The share of each week's value that bounced. ``week_start`` is its first day with a row."""

    def amount_of(rows: Column) -> Column:
        return F.sum(when(rows, col("amount")).otherwise(0))

    payments = amount_of(is_payment_row())
    nsfs = amount_of(as_condition(condition))
    return _weekly_rate(report, payments, nsfs, "amount", "nsf_amount_rate")


def weekly_frequency_rate(
    report: DataFrame, condition: Condition = FIRST_NSFS
) -> DataFrame:
    """The share of each week's attempts that bounced."""
    payments = count_if(is_payment_row())
    nsfs = count_if(as_condition(condition))
    return _weekly_rate(report, payments, nsfs, "count", "nsf_frequency_rate")


def weekly_balance_exposure(
    report: DataFrame, condition: Condition = UNCURED_FIRST_NSFS
) -> DataFrame:
    """Per week and selected loan, its lowest balance as a fraction of the whole portfolio."""
    return (
        report.filter(condition)
        .groupBy("posted_week", "posted_year", "loan_id")
        .agg(
            F.min("outstanding_balance").alias("nsf_amount"),
            F.max("portfolio_outstanding").alias("week_portfolio_outstanding"),
        )
        .withColumn(
            "nsf_percentage", safe_divide("nsf_amount", "week_portfolio_outstanding")
        )
    )


def weekly_portfolio_exposure(exposure: DataFrame) -> DataFrame:
    """``weekly_balance_exposure`` totalled per week, with the share of the ten largest loans."""
    largest = (
        keep_top(exposure, WEEK_KEY, [desc_nulls_last("nsf_amount")], 10)
        .groupBy(*WEEK_KEY)
        .agg(total("nsf_amount").alias("top_ten_balance"))
    )
    return (
        exposure.groupBy(*WEEK_KEY)
        .agg(
            count("*").alias("loan_count"),
            total("nsf_amount").alias("exposed_balance"),
            F.max("week_portfolio_outstanding").alias("week_portfolio_outstanding"),
        )
        .join(largest, list(WEEK_KEY))
        .withColumns(
            {
                "exposed_share": safe_divide(
                    "exposed_balance", "week_portfolio_outstanding"
                ),
                "top_ten_share": safe_divide("top_ten_balance", "exposed_balance"),
            }
        )
        .drop("top_ten_balance")
    )


def weekly_rate_trend(rates: DataFrame) -> DataFrame:
    """Each ``weekly_amount_rate`` beside its four-week, year-to-date and prior-year rates."""

    def pooled(weeks: WindowSpec) -> Column:
        bounced = when(isnotnull("total_amount"), col("nsf_amount"))
        return safe_divide(
            F.sum(bounced).over(weeks), F.sum("total_amount").over(weeks)
        )

    four_weeks = Window.orderBy(unix_date("week_monday")).rangeBetween(-21, 0)
    year_to_date = Window.partitionBy("posted_year").orderBy("posted_week")
    same_week = Window.partitionBy("posted_week").orderBy(
        col("posted_year").cast("int")
    )
    return rates.withColumn("week_monday", week_monday("week_start")).select(
        *WEEK_KEY,
        "week_monday",
        "nsf_amount_rate",
        pooled(four_weeks).alias("four_week_rate"),
        pooled(year_to_date).alias("year_to_date_rate"),
        F.max("nsf_amount_rate")
        .over(same_week.rangeBetween(-1, -1))
        .alias("prior_year_rate"),
    )


def weekly_rate_alerts(
    report: DataFrame, baseline_weeks: int = 12, deviations: float = 3.0
) -> DataFrame:
    """A control chart of each industry's weekly first NSFs against its own recent rate.

    A week raises an alert when its count lies more than ``deviations`` binomial standard
    deviations above what the preceding calendar weeks would predict.
    """
    weeks = (
        report.filter(is_payment_row() | col("first_nsf"))
        .groupBy("industry", week_monday("posted_date").alias("week_monday"))
        .agg(count("*").alias("total_count"), count_if("first_nsf").alias("nsf_count"))
    )
    recent = (
        Window.partitionBy("industry")
        .orderBy(unix_date("week_monday"))
        .rangeBetween(-7 * baseline_weeks, -7)
    )
    baseline = safe_divide(
        F.sum("nsf_count").over(recent), F.sum("total_count").over(recent)
    )
    expected = col("total_count") * col("baseline_rate")
    limit = expected + deviations * sqrt(expected * (1 - col("baseline_rate")))
    # The small margin keeps a count that equals its limit from alerting on a rounding error.
    exceeds = expr("(baseline_rate > 0 AND nsf_count - alert_limit > 1e-6) IS TRUE")
    return (
        weeks.withColumn("baseline_rate", baseline)
        .withColumn("alert_limit", limit)
        .withColumn("is_alert", exceeds)
    )
