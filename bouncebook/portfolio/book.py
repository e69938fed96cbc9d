"""Point-in-time loan book, built from the version history of each loan."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, lit, when

from bouncebook.functions.bands import bucketize
from bouncebook.functions.numbers import total
from bouncebook.operators.intervals import SpanIndex
from bouncebook.operators.ranking import keep_first
from bouncebook.report.portfolio_balance import reported_balances
from bouncebook.report.versions import newest_version_first, version_spans
from bouncebook.settings import Settings

WRITTEN_OFF = "writtenoff"

# Terminal loan states. Each is its own stage; live loans are staged by days past due.
FINAL_STAGES = ("closed", "settled", WRITTEN_OFF)
DPD_EDGES = (3, 31, 61, 91)
DPD_STAGES = ("current", "3-30", "31-60", "61-90", "over 90")

_BOOK_VALUES = ("state", "dpd", "outstanding_balance", "provision_rate")


def delinquency_stage() -> Column:
    """Derive a loan's stage from its ``state`` and ``dpd``."""
    terminal_stage = when(col("state").isin(*FINAL_STAGES), col("state"))
    return coalesce(
        terminal_stage, bucketize("dpd", DPD_EDGES, DPD_STAGES), lit("unknown")
    )


def is_live() -> Column:
    """Return a predicate matching loans that are not in a terminal stage."""
    return ~col("stage").isin(*FINAL_STAGES)


def month_ends(settings: Settings) -> list[date]:
    """Return the last day of every complete month in the reporting period."""
    num_days = (settings.today - settings.report_start).days
    days = (
        settings.report_start + timedelta(days=offset) for offset in range(num_days)
    )
    return [day for day in days if (day + timedelta(days=1)).day == 1]


def _select_version_spans(
    snapshots: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    return version_spans(snapshots).select(
        "loan_id",
        "first_day",
        "last_day",
        "dbt_updated_at",
        "dbt_valid_from",
        *value_columns
    )


def loan_book(
    snapshots: DataFrame,
    days: Sequence[date],
    day_column: str,
    also: Sequence[str] = (),
) -> DataFrame:
    """Return the state, balance and stage, one row per loan and day with a valid version.

    ``also`` lists additional columns to select from that version.
    """
    value_columns = (*_BOOK_VALUES, *also)
    valid_days = F.filter(
        lit(list(days)).cast("array<date>"),
        lambda day: day.between(col("first_day"), coalesce("last_day", day)),
    )
    valid_versions = _select_version_spans(snapshots, value_columns).withColumn(
        day_column, explode(valid_days)
    )
    latest_versions = keep_first(
        valid_versions,
        ["loan_id", day_column],
        [*newest_version_first(), *value_columns],
    )
    return latest_versions.select(
        "loan_id", day_column, *value_columns, delinquency_stage().alias("stage")
    )


def month_end_loan_book(snapshots: DataFrame, settings: Settings) -> DataFrame:
    """Return the loan book as of every month end in the reporting period."""
    return loan_book(snapshots, month_ends(settings), "month_end")


def portfolio_reconciliation(snapshots: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Reconcile Finance's reported balance with the sum of loan balances on each reporting date.

    Overlapping versions are resolved once rather than per date, so the per-date loan rows are
    aggregated map-side and never shuffled.
    """
    dates = portfolio.select("as_of_date")
    order_by = [*newest_version_first(), *_BOOK_VALUES]
    book_totals = (
        SpanIndex.of_best(
            _select_version_spans(snapshots, _BOOK_VALUES), ["loan_id"], order_by, dates
        )
        .on_days(dates)
        .groupBy("as_of_date")
        .agg(
            total("outstanding_balance").alias("book_balance"),
            count_if(col("outstanding_balance") > 0).alias("loan_count"),
        )
    )
    return (
        reported_balances(portfolio)
        .withColumnRenamed("portfolio_outstanding", "reported_balance")
        .join(book_totals, "as_of_date", "left")
        .fillna(0, ["book_balance", "loan_count"])
        .selectExpr(
            "*", "cast(reported_balance - book_balance AS decimal(38,2)) AS difference"
        )
    )
