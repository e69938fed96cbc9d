"""Streaming jobs that depend only on the ledger feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    sequence,
    sha2,
    to_json,
    unhex,
    when,
)

from bouncebook.delinquency.attempts import bounce_alerts, bounced_transfers
from bouncebook.functions.dates import iso_calendar, month_start, posting_day
from bouncebook.functions.ledger import (
    is_collection,
    is_payment,
    is_reversal,
    is_posted_on_or_after,
)
from bouncebook.functions.numbers import safe_divide, total
from bouncebook.operators.joins import semi_join
from bouncebook.operators.sieve import deduplicate_with_counts, bloom_semi_join
from bouncebook.report.incremental import upsert_changes, update_payments
from bouncebook.report.stored import DAILY_PAYMENTS
from bouncebook.report.transactions import payment_lines
from bouncebook.runtime.concurrent import run_concurrently
from bouncebook.runtime.scratch import materialize
from bouncebook.settings import DEFAULTS, Settings
from bouncebook.sources.layout import MONTH, distinct_months, year_month
from bouncebook.sources.store import TableStore
from bouncebook.streaming.feeds import drain

ACCEPTED_LINES = "ledger_lines"
QUARANTINED_LINES = "quarantined_lines"
WEEKLY_RATES = "weekly_reversal_rates"
BOUNCED_TRANSFERS = "bounced_transfers"
BOUNCE_ALERTS = "bounce_alerts"

ACCEPTED = "accepted"


def _get_line_status() -> Column:
    """Return 'accepted', or the first validation failure that makes the line unreportable."""
    return (
        when(isnull("posted_at"), "no time")
        .when(isnull(coalesce("loan_guid", "correlation_id")), "no loan")
        .when(isnull("debit_amount"), "no amount")
        .when(isnull(coalesce("correlation_guid", "b_transaction_guid")), "no id")
        .otherwise(ACCEPTED)
    )


def land_ledger(ledger_feed: DataFrame, output_dir: str) -> DataFrame:
    """Ingest deduplicated ledger lines, quarantine invalid ones, and return totals for both tables.

    Rows that match on all columns except ``loaded_at`` are duplicates. A duplicate has the same
    posting time as its original, so deduplication scans only the months present in the batch and
    reads only the SHA-256 digest stored with each line.
    """
    feed = ledger_feed.drop("loaded_at")
    row_json = to_json(array(*[col(column).cast("string") for column in feed.columns]))
    digest = unhex(sha2(row_json, 256)).alias("line_digest")

    def append_new_lines(store: TableStore, name: str, lines: DataFrame) -> None:
        # Digests do not compress, so they are added after the lines have been shuffled by month.
        new_lines = (
            deduplicate_with_counts(lines, "deliveries")
            .select(*lines.columns, year_month("posted_at").alias(MONTH))
            .hint("rebalance", MONTH)
            .select(*lines.columns, digest)
        )
        if name in store:
            existing = store.read(name, distinct_months(lines, "posted_at")).select(
                "line_digest"
            )
            duplicates = materialize(
                bloom_semi_join(existing, lines.select(digest), ["line_digest"])
            )
            new_lines = new_lines.join(duplicates, "line_digest", "left_anti")
        store.append(name, new_lines, monthly_by="posted_at", regroup=False)

    def apply_batch(store: TableStore, batch: DataFrame) -> None:
        is_accepted = col("status") == ACCEPTED
        run_concurrently(
            store.spark,
            lambda: append_new_lines(store, ACCEPTED_LINES, batch.filter(is_accepted)),
            lambda: append_new_lines(
                store, QUARANTINED_LINES, batch.filter(~is_accepted)
            ),
        )

    store = drain(
        feed.withColumn("status", _get_line_status()), output_dir, apply_batch
    )
    return (
        store.read(ACCEPTED_LINES)
        .unionByName(store.read(QUARANTINED_LINES))
        .groupBy(month_start(posting_day("posted_at")).alias("month_start"), "status")
        .agg(count("*").alias("line_count"), total("debit_amount").alias("amount"))
    )


def maintain_daily_payments(
    ledger_feed: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally update daily payments, correcting earlier days for late-arriving lines."""
    lines = payment_lines(ledger_feed, settings.report_start)
    return drain(lines, output_dir, update_payments).read(DAILY_PAYMENTS)


def maintain_weekly_rates(
    ledger_feed: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain live weekly reversal rates, available before the daily report.

    There is only one group per week, so Spark's state store can retain them indefinitely.
    """
    weekly_rates = (
        ledger_feed.filter(
            is_collection() & is_posted_on_or_after(settings.report_start)
        )
        .withColumns(iso_calendar(posting_day("posted_at")))
        .groupBy("posted_year", "posted_week")
        .agg(
            total("debit_amount", where=is_payment()).alias("payment_amount"),
            total("debit_amount", where=is_reversal()).alias("reversal_amount"),
        )
        .withColumn(
            "reversal_rate",
            safe_divide("reversal_amount", expr("payment_amount + reversal_amount")),
        )
    )

    def apply_batch(store: TableStore, all_weeks: DataFrame) -> None:
        store.replace(WEEKLY_RATES, all_weeks)

    return drain(weekly_rates, output_dir, apply_batch, state_partitions=8).read(
        WEEKLY_RATES
    )


def raise_bounce_alerts(
    ledger_feed: DataFrame,
    output_dir: str,
    window_days: int = 14,
    min_transfers: int = 3,
) -> DataFrame:
    """Maintain daily alerts for loans that reach ``min_transfers`` bounces in a rolling window.

    A reversal affects only its own loan's alerts, for ``window_days`` from its posting date. Each
    batch recomputes those alerts and reads only the months within one window of its dates.
    """
    alert_key = ["loan_id", "alert_date"]

    def explode_window_dates(transfers: DataFrame, days_before: int) -> DataFrame:
        dates = sequence(
            col("posted_date") - days_before, col("posted_date") + window_days
        )
        loan_dates = transfers.select("loan_id", "posted_date").distinct()
        return loan_dates.select("loan_id", explode(dates).alias("alert_date"))

    def apply_batch(store: TableStore, batch: DataFrame) -> None:
        new_transfers = store.append(BOUNCED_TRANSFERS, batch, monthly_by="posted_date")
        if BOUNCE_ALERTS not in store:
            alerts = bounce_alerts(new_transfers, window_days, min_transfers)
            store.replace(BOUNCE_ALERTS, alerts, monthly_by="alert_date")
            return
        months = distinct_months(
            explode_window_dates(new_transfers, window_days), "alert_date"
        )
        history = semi_join(
            store.read(BOUNCED_TRANSFERS, months), new_transfers, ["loan_id"]
        )
        affected_keys = explode_window_dates(new_transfers, 0)
        old_alerts = semi_join(
            store.read(BOUNCE_ALERTS, months), affected_keys, alert_key
        )
        new_alerts = semi_join(
            bounce_alerts(history, window_days, min_transfers), affected_keys, alert_key
        )
        upsert_changes(store, BOUNCE_ALERTS, old_alerts, new_alerts, alert_key)

    return drain(bounced_transfers(ledger_feed), output_dir, apply_batch).read(
        BOUNCE_ALERTS
    )
