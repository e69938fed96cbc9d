"""Combine bounced payments (NSFs) from both servicing platforms into one events table.

Platform A records a charge per bank transfer; the loan, date and amount come from ledger
reversals. Platform B charges include everything except the resolution time and the platform A id.
Each lookup table is deduplicated on its join key, so duplicate charges, notes or ledger lines
never cause join fan-out.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from bouncebook.functions.dates import midnight, posting_day
from bouncebook.functions.ledger import is_reversal, line_loan_id, is_posted_on_or_after
from bouncebook.functions.loans import resolution_time
from bouncebook.operators.joins import lookup
from bouncebook.operators.ranking import keep_first
from bouncebook.operators.sieve import bloom_filter
from bouncebook.runtime.scratch import materialize
from bouncebook.settings import Settings
from bouncebook.sources.reader import Sources

EVENT_COLUMNS = (
    "loan_id",
    "a_transaction_id",
    "b_transaction_id",
    "posted_date",
    "amount",
    "platform_resolved",
    "description",
    "resolved_date",
    "nsf_source",
)
EVENT_KEY = ("nsf_source", "a_transaction_id", "b_transaction_id")

# State of a platform A charge that the merchant has repaid.
RESOLVED_STATE = "RESOLVED"

HAS_BOTH_IDS = "b_transaction_guid IS NOT NULL AND correlation_guid IS NOT NULL"


def extract_event_lines(ledger: DataFrame) -> DataFrame:
    """Return the small subset of the ledger needed to build events.

    Keeps reversals and any other lines with both ids. On the latter, non-id columns are nulled.
    """
    reversal = is_reversal()
    ids = ("correlation_guid", "b_transaction_guid")
    lines = ledger.filter(reversal | expr(HAS_BOTH_IDS)).drop("loaded_at")
    return lines.withColumns(
        {
            column: when(reversal, col(column))
            for column in lines.columns
            if column not in ids
        }
    )


def normalize_charges(charges_a: DataFrame, history_start: date) -> DataFrame:
    """Return platform A charges with resolution status and time. A null state is unresolved."""
    is_resolved = col("state").eqNullSafe(RESOLVED_STATE)
    return charges_a.filter(col("created_at") > midnight(history_start)).select(
        "money_transfer_id",
        is_resolved.alias("platform_resolved"),
        "description",
        resolution_time(is_resolved, "updated_at").alias("resolved_date"),
    )


def ledger_reversals(ledger: DataFrame, history_start: date) -> DataFrame:
    """Return the ledger lines that reverse a scheduled instalment."""
    return ledger.filter(is_reversal() & is_posted_on_or_after(history_start)).select(
        "money_transfer_id",
        line_loan_id(),
        col("correlation_guid").alias("a_transaction_id"),
        col("b_transaction_guid").alias("b_transaction_id"),
        posting_day("posted_at").alias("posted_date"),
        "debit_amount",
    )


def reversal_totals(reversals: DataFrame) -> DataFrame:
    """Aggregate the reversed amount, line count and earliest posting date per bank transfer."""
    return reversals.groupBy("money_transfer_id").agg(
        F.sum("debit_amount").alias("amount"),
        count("*").alias("line_count"),
        F.min("posted_date").alias("first_posted_date"),
    )


def nsf_events_a(charges: DataFrame, reversals: DataFrame) -> DataFrame:
    """Build one event per platform A id from the reversals of transfers that have a charge.

    Null ids form one group. The amount is the transfer's reversed total, even if it has several
    ids. Deduplication keeps the earliest reversal per id and earliest resolved charge per transfer.
    """
    reversals = reversals.filter("money_transfer_id IS NOT NULL")
    deduped_charges = keep_first(
        charges,
        ["money_transfer_id"],
        ["resolved_date", "platform_resolved", "description"],
    )
    transfers = deduped_charges.join(reversal_totals(reversals), "money_transfer_id")
    candidates = lookup(reversals, transfers, ["money_transfer_id"], "inner")
    order_by = ["posted_date", "b_transaction_id", "loan_id", "resolved_date"]
    return _deduplicate_events(candidates, "a_transaction_id", order_by, "A")


def nsf_events_b(
    charges_b: DataFrame, details: DataFrame, ledger: DataFrame, history_start: date
) -> DataFrame:
    """Build one event per platform B charge id, from its earliest charge and resolution note.

    The platform A id comes from any ledger line with both ids, regardless of type or date.
    """
    charges = charges_b.filter(col("created_at") > midnight(history_start)).selectExpr(
        "loan_guid AS loan_id",
        "transaction_guid AS b_transaction_id",
        "effective_date AS posted_date",
        "cast(effective_amount AS decimal(28,2)) AS amount",
        "is_nsf_resolved AS platform_resolved",
        "description",
    )
    notes = details.groupBy(col("nsf_transaction_guid").alias("b_transaction_id")).agg(
        F.min(coalesce("resolved_date", "updated_date")).alias("noted_at")
    )
    # Prefilter before aggregating: most lines with both ids are payments, which have no charge.
    lines = ledger.filter(HAS_BOTH_IDS).withColumnRenamed(
        "b_transaction_guid", "b_transaction_id"
    )
    a_ids = (
        bloom_filter(lines, charges, ["b_transaction_id"])
        .groupBy("b_transaction_id")
        .agg(F.min("correlation_guid").alias("a_transaction_id"))
    )
    charge_lookup = (
        charges.select("b_transaction_id")
        .distinct()
        .join(notes, "b_transaction_id", "left")
        .join(a_ids, "b_transaction_id", "left")
    )
    candidates = lookup(charges, charge_lookup, ["b_transaction_id"]).withColumn(
        "resolved_date", resolution_time("platform_resolved", "noted_at")
    )
    order_by = ["posted_date", "resolved_date", "a_transaction_id"]
    return _deduplicate_events(candidates, "b_transaction_id", order_by, "B")


def _deduplicate_events(
    candidates: DataFrame, id_column: str, order_by: list[str], platform: str
) -> DataFrame:
    """Keep one event per id, breaking ties on the remaining event columns for determinism."""
    excluded = (id_column, "nsf_source", *order_by)
    full_order = [
        *order_by,
        *[column for column in EVENT_COLUMNS if column not in excluded],
    ]
    events = keep_first(candidates, [id_column], full_order)
    return events.withColumn("nsf_source", lit(platform)).select(*EVENT_COLUMNS)


def union_nsf_events(events_a: DataFrame, events_b: DataFrame) -> DataFrame:
    """Union both platforms' events. An NSF recorded by both is kept as two events."""
    return events_a.unionByName(events_b)


def with_event_id(events: DataFrame) -> DataFrame:
    """Add the source platform's id as ``event_id``. Late data can only change the other id."""
    return events.selectExpr(
        "*", "if(nsf_source = 'A', a_transaction_id, b_transaction_id) AS event_id"
    )


def platform_a_events(sources: Sources, settings: Settings) -> DataFrame:
    """Build platform A events from the raw tables."""
    return nsf_events_a(
        normalize_charges(sources["charges_a"], settings.history_start),
        ledger_reversals(sources["ledger"], settings.history_start),
    )


def platform_b_events(sources: Sources, settings: Settings) -> DataFrame:
    """Build platform B events from the raw tables."""
    return nsf_events_b(
        sources["charges_b"],
        sources["charge_details_b"],
        sources["ledger"],
        settings.history_start,
    )


def collect_events(sources: Sources, settings: Settings) -> DataFrame:
    """Build all events from the raw tables, eagerly scanning the ledger once for event lines."""
    lines = materialize(extract_event_lines(sources["ledger"]))
    return build_events_from_lines(sources.replacing({"ledger": lines}), settings)


def build_events_from_lines(sources: Sources, settings: Settings) -> DataFrame:
    """Build all events from sources whose ledger is the stored ``extract_event_lines`` output."""
    return union_nsf_events(
        platform_a_events(sources, settings), platform_b_events(sources, settings)
    )
