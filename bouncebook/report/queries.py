"""Jobs that build the report, or one of its stages, from a directory of raw tables."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bouncebook.functions.dates import midnight
from bouncebook.operators.ordered import sort_with_rank
from bouncebook.operators.selection import Condition, project_except, select_segment
from bouncebook.report import (
    episodes,
    events,
    incremental,
    origination,
    steps,
    stored,
    transactions,
)
from bouncebook.report.loan_state import STATE_BANDS
from bouncebook.report.portfolio_balance import portfolio_attributes
from bouncebook.report.shared_ids import deduplicate_report
from bouncebook.runtime.scratch import scratch_path
from bouncebook.settings import DEFAULTS, Settings
from bouncebook.sources.reader import Sources, read_source
from bouncebook.sources.schemas import ARRIVAL_TIME
from bouncebook.sources.store import TableStore
from bouncebook.sources.views import publish_view

# Subdirectory and table for report rows excluded from deduplication because their id is null.
EXCLUDED_DIR = "set_aside"
ROWS_WITHOUT_ID = "report_rows_without_id"


def reversal_totals(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the total reversed amount per bank transfer."""
    ledger = read_source(spark, "ledger", source_dir)
    return events.reversal_totals(
        events.ledger_reversals(ledger, settings.history_start)
    )


def nsf_events_a(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return platform A NSF events, one per transaction."""
    return events.platform_a_events(Sources.in_folder(spark, source_dir), settings)


def nsf_events_b(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return platform B NSF events, one per charge."""
    return events.platform_b_events(Sources.in_folder(spark, source_dir), settings)


def nsf_events(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish NSF events from both platforms as the ``nsf_events`` view."""
    rows = events.collect_events(Sources.in_folder(spark, source_dir), settings)
    return publish_view(stored.EVENTS, rows)


def episode_start_rules(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each NSF event with its delinquency episode start flag and the matched rule."""
    flagged = episodes.judged_events(Sources.in_folder(spark, source_dir), settings)
    return project_except(flagged, "earliest_nsf_date", "loan_has_b_id")


def first_nsf_events(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish non-superseded NSF events with episode flags as the ``first_nsf_events`` view."""
    rows = episodes.flagged_events(Sources.in_folder(spark, source_dir), settings)
    return publish_view(stored.FLAGGED_EVENTS, rows)


def daily_payments(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate scheduled principal and interest into one payment per loan and day."""
    ledger = read_source(spark, "ledger", source_dir)
    return transactions.daily_payments(ledger, settings.report_start)


def loan_transactions(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the reporting period's NSF events and payments as the ``loan_transactions`` view."""
    rows = transactions.collect_transactions(
        Sources.in_folder(spark, source_dir), settings
    )
    return publish_view(stored.TRANSACTIONS_VIEW, rows)


def transaction_cure_status(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every transaction with its id, reporting calendar columns and cure status."""
    return transactions.enriched_transactions(
        Sources.in_folder(spark, source_dir), settings
    )


def transaction_listing(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all transactions sorted by platform B id, for reconciliation against that platform."""
    rows = transaction_cure_status(spark, source_dir, settings=settings).select(
        "b_transaction_id",
        "a_transaction_id",
        "transaction_id",
        "loan_id",
        "posted_date",
        "amount",
        "pymt_type",
    )
    return sort_with_rank(rows, "b_transaction_id")


def merchant_sales(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the monthly sales recorded in each of a merchant's credit decisions."""
    adjudications = read_source(spark, "adjudications", source_dir)
    return origination.merchant_sales(adjudications, settings.sales_target_id)


def loan_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each loan's term in months, with term and amount buckets."""
    return origination.loan_terms(read_source(spark, "loans", source_dir))


def sales_at_funding(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the merchant's latest assessed monthly sales as of each loan's funding time."""
    loans = read_source(spark, "loans", source_dir).selectExpr(
        "loan_guid AS loan_id", "merchant_guid", "loan_deposited_at"
    )
    sales = merchant_sales(spark, source_dir, settings=settings)
    with_sales = origination.sales_asof_funding(loans, sales)
    return with_sales.select("loan_id", "merchant_guid", *origination.SALES_COLUMNS)


def merchant_attributes(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return loan, risk rating, merchant and sales attributes for each transaction with an id."""
    joined = steps.postings_with_loans(spark, source_dir, settings=settings)
    return origination.merchant_attributes(joined)


def loan_state_at_posting(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return loan delinquency, balances and credit score as of each transaction's posting date."""
    state = steps.loan_state_attributes(spark, source_dir, settings=settings)
    return project_except(state, *STATE_BANDS)


def loan_state_bands(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the credit score, balance and loan age buckets for each transaction."""
    state = steps.loan_state_attributes(spark, source_dir, settings=settings)
    return state.select("transaction_id", *STATE_BANDS)


def portfolio_at_posting(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the portfolio balance reported for the week of each transaction."""
    return portfolio_attributes(
        steps.postings_with_portfolio(spark, source_dir, settings=settings)
    )


def report_build(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    database: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild the report in full, overwrite the stored version, and publish it and its stages.

    They are published as session views and, if ``database`` is given, as catalog views in it.
    """
    store = stored.commit_new_report(spark, source_dir, output_dir, settings, database)
    stored.publish_report(store, settings)
    return spark.table(stored.REPORT)


def report_segment_extract(
    spark: SparkSession,
    source_dir: str,
    *,
    condition: Condition = "is_nsf AND province IN ('ON', 'QC', 'BC')",
    months: Collection[int] | None = (1, 2, 3, 4, 5, 6),
    without: Sequence[str] = ("a_transaction_id", "b_transaction_id"),
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Extract the rows for a dashboard segment from the ``report`` view."""
    report = stored.stored_report(spark, source_dir, output_dir, settings)
    view = publish_view(stored.REPORT, report)
    return project_except(select_segment(view, condition, months), *without)


def report_deduplicated(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Deduplicate the report by transaction id and write null-id rows to a separate table."""
    report = stored.stored_report(spark, source_dir, output_dir, settings)
    store = TableStore(spark, f"{output_dir or scratch_path(spark)}/{EXCLUDED_DIR}")
    store.replace(ROWS_WITHOUT_ID, report.filter("transaction_id IS NULL"))
    store.commit()
    return deduplicate_report(report)


def report_incremental_merge(
    spark: SparkSession,
    source_dir: str,
    *,
    known_before: date | None = None,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the transactions added, restated or removed by data arriving since ``known_before``.

    Stores a baseline report from the data before that cutoff, then merges in later ledger lines,
    charges and credit decisions. The cutoff defaults to the start of the last complete day's month.
    """
    known_before = known_before or settings.last_day.replace(day=1)
    sources = Sources.in_folder(spark, source_dir)
    is_known = {
        name: col(time) < midnight(known_before) for name, time in ARRIVAL_TIME.items()
    }
    store = TableStore(spark, output_dir or scratch_path(spark))
    base_id, batch_id = (
        f"{source_dir} {part} {known_before}" for part in ("before", "since")
    )
    if store.marks.get(stored.BUILT_FROM) != base_id and not incremental.is_merged(
        store, batch_id
    ):
        base_tables = {
            name: sources[name].filter(condition)
            for name, condition in is_known.items()
        }
        stored.rebuild_batch_report(
            store, sources.replacing(base_tables), settings, base_id
        )
        store.commit()
    new_lines = sources["ledger"].filter(~is_known["ledger"])
    incremental.merge_arrivals(store, sources, new_lines, batch_id, settings)
    return store.read(incremental.REPORT_CHANGES)
