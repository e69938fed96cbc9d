"""The transactions table: the union of NSF events and daily payments in the reporting period."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    coalesce,
    col,
    date_add,
    dayofmonth,
    lit,
    trunc,
)

from bouncebook.functions.dates import days_between, iso_calendar, posting_day
from bouncebook.functions.ledger import is_payment, line_loan_id, is_posted_on_or_after
from bouncebook.report.columns import TRANSACTION_COLUMNS
from bouncebook.report.episodes import (
    flag_first_nsf,
    flagged_events,
    apply_platform_precedence,
)
from bouncebook.report.events import collect_events
from bouncebook.settings import Settings
from bouncebook.sources.reader import Sources

# The two values of pymt_type.
NSF = "NSF"
PAYMENT = "Payment"

LOAN_DAY = ("loan_id", "posted_date")


def payment_lines(ledger: DataFrame, report_start: date) -> DataFrame:
    """Return the period's scheduled principal and interest lines in the payment schema."""
    return ledger.filter(is_payment() & is_posted_on_or_after(report_start)).select(
        line_loan_id(),
        posting_day("posted_at").alias("posted_date"),
        col("correlation_guid").alias("a_transaction_id"),
        col("b_transaction_guid").alias("b_transaction_id"),
        col("debit_amount").alias("amount"),
    )


def daily_payments(ledger: DataFrame, report_start: date) -> DataFrame:
    """One payment per loan and day. A payment that bounces later keeps its full amount."""
    return roll_up_payments(payment_lines(ledger, report_start))


def roll_up_payments(payments: DataFrame) -> DataFrame:
    """Aggregate payments by loan and day. Input rows may be single lines or earlier roll-ups.

    The maximum of each ID column is taken independently, so the two may come from different lines.

    A loan's payments for one month stay co-located, so the loan ID compresses well in this shuffle,
    in the stored table and in any later shuffle by loan.
    """
    month = trunc("posted_date", "month").alias("_month")
    # Encode the day as the length of an array of nulls. Hashing skips nulls, so each day forms its
    # own group while the loan's whole month stays in one partition.
    day = array_repeat(lit(None).cast("boolean"), dayofmonth("posted_date")).alias(
        "_day"
    )
    rolled_up = payments.groupBy("loan_id", month, day).agg(
        F.max("a_transaction_id").alias("a_transaction_id"),
        F.max("b_transaction_id").alias("b_transaction_id"),
        F.sum("amount").cast("decimal(28,2)").alias("amount"),
    )
    posted_date = date_add("_month", array_size("_day") - 1).alias("posted_date")
    return rolled_up.select(
        "loan_id", posted_date, "a_transaction_id", "b_transaction_id", "amount"
    )


def reporting_window(flagged: DataFrame, report_start: date) -> DataFrame:
    """Filter events to the reporting period and label them as NSF transactions.

    This filter runs after flagging because earlier events affect the flags.
    """
    return flagged.filter(col("posted_date") >= report_start).withColumn(
        "pymt_type", lit(NSF)
    )


def union_transactions(nsfs: DataFrame, payments: DataFrame) -> DataFrame:
    """Union NSF events and payments. NSF-specific columns are null for payments."""
    labelled = payments.withColumn("pymt_type", lit(PAYMENT))
    return nsfs.unionByName(labelled, allowMissingColumns=True)


def with_transaction_id(transactions: DataFrame) -> DataFrame:
    """Add the cross-platform ID: the B ID, falling back to the A ID. It is not always unique."""
    return transactions.withColumn(
        "transaction_id", coalesce("b_transaction_id", "a_transaction_id")
    )


def cure_status(transactions: DataFrame, threshold_days: int) -> DataFrame:
    """Add ``time_to_cure``, ``is_nsf`` and ``resolved`` (cured within ``threshold_days``).

    ``resolved`` is null where the status is unknown: for payments, for NSF events without a
    resolution flag, and for those resolved on an unknown date.
    """
    time_to_cure = days_between("posted_date", "resolved_date")
    return transactions.withColumns(
        {
            "time_to_cure": time_to_cure,
            "resolved": col("platform_resolved") & (time_to_cure <= threshold_days),
            "is_nsf": col("pymt_type") == NSF,
        }
    )


def enrich_transactions(transactions: DataFrame, settings: Settings) -> DataFrame:
    """Add the ID, calendar columns and cure status, and select the report's transaction columns."""
    return (
        cure_status(with_transaction_id(transactions), settings.cure_threshold_days)
        .withColumns(iso_calendar("posted_date"))
        .withColumnRenamed("is_first_nsf", "first_nsf")
        .select(*TRANSACTION_COLUMNS)
    )


def collect_transactions(sources: Sources, settings: Settings) -> DataFrame:
    """Build all transactions from the raw tables."""
    return _with_payments(flagged_events(sources, settings), sources, settings)


def enriched_transactions(sources: Sources, settings: Settings) -> DataFrame:
    """Build all transactions from the raw tables, with ID, calendar columns and cure status."""
    # Blank out the long, unused descriptions: Spark cannot prune columns past a checkpoint.
    events = collect_events(sources, settings).withColumn("description", lit(""))
    flagged = apply_platform_precedence(
        flag_first_nsf(events, sources["loan_snapshots"], settings)
    )
    return enrich_transactions(_with_payments(flagged, sources, settings), settings)


def _with_payments(
    flagged: DataFrame, sources: Sources, settings: Settings
) -> DataFrame:
    return union_transactions(
        reporting_window(flagged, settings.report_start),
        daily_payments(sources["ledger"], settings.report_start),
    )
