"""Incrementally update the stored tables from changes to the raw tables.

A late-arriving row can change an existing event, flip the flags of the loan's later events, change
a daily payment's id, or create a duplicate transaction id. Each stage therefore finds the affected
keys, recomputes them with the batch code, writes the changes and passes them downstream. The
result matches a full rebuild. When a key includes a date, only the affected months are read. An id
can recur on any date, so finding its other rows takes one narrow scan of the stored transactions.
Large tables are Bloom-filtered during the scan, so only potentially affected rows are shuffled.

In this module, ``sources`` holds the current raw tables. For each changed table, ``arrivals`` holds
at least the ``CHANGE_SCOPE_COLUMNS`` of the inserted or deleted rows. The ledger is assumed to be
append-only; rebuild the report after any ledger correction or deletion.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    date_sub,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    when,
)

from bouncebook.operators.changes import changed_keys, changed_rows
from bouncebook.operators.joins import lookup, semi_join, replicate_rows
from bouncebook.operators.sieve import bloom_semi_join, bloom_filter
from bouncebook.report import stored
from bouncebook.report.assembly import assemble_report
from bouncebook.report.episodes import flag_first_nsf, apply_platform_precedence
from bouncebook.report.events import (
    EVENT_KEY,
    HAS_BOTH_IDS,
    extract_event_lines,
    ledger_reversals,
    normalize_charges,
    nsf_events_a,
    platform_b_events,
    union_nsf_events,
    with_event_id,
)
from bouncebook.report.loan_state import index_versions
from bouncebook.report.origination import loan_facts
from bouncebook.report.source_changes import capture_changes
from bouncebook.report.stored import (
    DAILY_PAYMENTS,
    EVENT_LINES,
    EVENTS,
    FLAGGED_EVENTS,
    LOAN_FACTS,
    REPORT,
)
from bouncebook.report.transactions import (
    LOAN_DAY,
    enrich_transactions,
    payment_lines,
    roll_up_payments,
    with_transaction_id,
)
from bouncebook.runtime.concurrent import run_concurrently
from bouncebook.runtime.scratch import materialize, scratch_scope
from bouncebook.settings import DEFAULTS, Settings
from bouncebook.sources.layout import distinct_months
from bouncebook.sources.reader import Sources
from bouncebook.sources.store import TableStore

Arrivals = Mapping[str, DataFrame]

# Table holding the change log of the latest merge.
REPORT_CHANGES = "report_changes"

_ID_AND_DAY = ["transaction_id", "posted_date"]
_EVENT_ID = ["nsf_source", "event_id"]
_FACT_SOURCES = {"adjudications", "loans", "loan_risk", "merchants"}


class Revision(NamedTuple):
    """Report rows for the affected transactions, before and after an update."""

    old: DataFrame
    new: DataFrame


def is_merged(store: TableStore, batch_id: str) -> bool:
    """Return whether ``merge_arrivals`` has already committed the given batch."""
    return f"merged {batch_id}" in store.marks


def merge_arrivals(
    store: TableStore,
    sources: Sources,
    new_lines: DataFrame | None,
    batch_id: str,
    settings: Settings = DEFAULTS,
    before_commit: Callable[[TableStore], object] | None = None,
) -> None:
    """Merge new ledger lines and all changes to the other sources into the report, and commit.

    ``batch_id`` is the idempotency key: an already committed batch is skipped. Changes are logged
    in the ``report_changes`` table. The ``before_commit`` hook may write additional tables.
    """
    stored.require_report(store, settings)
    if is_merged(store, batch_id):
        store.refresh_views()
        return
    with scratch_scope(store.spark):
        arrivals = capture_changes(store, sources, stored.SIDE_SOURCES)
        if new_lines is not None:
            arrivals["ledger"] = materialize(new_lines)
        revision = update_report(store, sources, arrivals, settings)
        store.replace(REPORT_CHANGES, _list_changes(store.read(REPORT), revision))
        if before_commit:
            before_commit(store)
    store.marks[f"merged {batch_id}"] = True
    store.commit()


def _list_changes(report: DataFrame, revision: Revision) -> DataFrame:
    """List changed ids. All null-id rows form one group, including those on dates not restated."""
    count_tasks = [
        rows.filter("transaction_id IS NULL").count for rows in (report, revision.new)
    ]
    total_nulls, restated_nulls = run_concurrently(report.sparkSession, *count_tasks)
    unaffected_count = when(
        isnull("transaction_id"), total_nulls - restated_nulls
    ).otherwise(0)
    return changed_keys(*revision, "transaction_id", unaffected_count)


def update_report(
    store: TableStore, sources: Sources, arrivals: Arrivals, settings: Settings
) -> Revision:
    """Update every stage and the report, reading only the newly arrived lines of the ledger."""
    keys = materialize(_update_stages(store, sources, arrivals, settings).distinct())
    transactions = enrich_transactions(
        stored.stored_transactions(store, settings), settings
    )
    affected = materialize(
        _select_rows_to_restate(keys, transactions).hint("rebalance")
    )
    loans = affected.select("loan_id")
    # Bloom filter false positives are harmless: the extra loan versions are never looked up.
    snapshots = bloom_filter(
        sources["loan_snapshots"], loans.toDF("loan_guid"), ["loan_guid"]
    )
    versions, facts, months = run_concurrently(
        store.spark,
        lambda: index_versions(snapshots, affected, settings).materialized(),
        lambda: _materialize_semi_join(store.read(LOAN_FACTS), loans, ["loan_id"]),
        lambda: distinct_months(
            keys.union(affected.select(_ID_AND_DAY)), "posted_date"
        ),
    )
    old = _select_rows_to_restate(keys, store.read(REPORT, months))
    new = assemble_report(
        affected, versions, facts, sources["portfolio_snapshots"], settings
    )
    return Revision(old, store.upsert(REPORT, new, _ID_AND_DAY, old))


def _select_rows_to_restate(affected_keys: DataFrame, rows: DataFrame) -> DataFrame:
    """Select rows matching an affected transaction by id, or by posting date if the id is null."""
    day = expr("if(transaction_id IS NULL, posted_date, NULL)")
    rows, affected_keys = (df.withColumn("_day", day) for df in (rows, affected_keys))
    return bloom_semi_join(rows, affected_keys, ["transaction_id", "_day"]).drop("_day")


def _update_stages(
    store: TableStore, sources: Sources, arrivals: Arrivals, settings: Settings
) -> DataFrame:
    """Update the intermediate tables and return the id and date of each transaction to restate."""
    if "ledger" in arrivals:
        store.append(EVENT_LINES, extract_event_lines(arrivals["ledger"]))
    sources = sources.replacing({"ledger": store.read(EVENT_LINES)})
    new = _arrivals_as_sources(sources, arrivals)
    events, payments, facts = run_concurrently(
        store.spark,
        lambda: update_bounces(store, sources, arrivals, settings),
        lambda: update_payments(
            store, payment_lines(new["ledger"], settings.report_start)
        ),
        lambda: _update_loan_facts(store, sources, arrivals, settings),
    )
    transactions = stored.stored_transactions(store, settings)
    affected = (
        events,
        payments,
        *_find_affected_transactions(transactions, new, facts, settings),
    )
    return reduce(
        DataFrame.union,
        [with_transaction_id(df).select(_ID_AND_DAY) for df in affected],
    )


def _find_affected_transactions(
    transactions: DataFrame, new: Sources, changed_facts: DataFrame, settings: Settings
) -> list[DataFrame]:
    """Find transactions affected by changes to loan facts, loan versions or portfolio balances."""
    loans = (
        new["loan_snapshots"]
        .selectExpr("loan_guid AS loan_id", "to_date(dbt_valid_from) AS since")
        .union(changed_facts.select("loan_id", lit(settings.report_start)))
        .groupBy("loan_id")
        .agg(F.min("since").alias("since"))
    )
    window = sequence(
        date_sub("as_of_date", settings.portfolio_window_days - 1), "as_of_date"
    )
    days = new["portfolio_snapshots"].select(explode(window).alias("posted_date"))
    candidates = bloom_filter(transactions, loans, ["loan_id"])
    return [
        lookup(candidates, loans, ["loan_id"], "left_semi", "posted_date >= since"),
        # Safe to broadcast: there is at most one row per calendar day.
        lookup(transactions, broadcast(days.distinct()), ["posted_date"], "left_semi"),
    ]


def upsert_changes(
    store: TableStore, name: str, old: DataFrame, new: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Replace the stored rows ``old`` with ``new``, writing and returning only the changed rows.

    Within each input, rows with the same ``key`` must be identical.
    """
    changes = materialize(changed_rows(old, new))
    if not changes.isEmpty():
        duplicates = replicate_rows(changes, "new_rows", first=2).drop("_copy")
        inserts = changes.filter("new_rows > 0").union(duplicates).select(*old.columns)
        store.upsert(name, inserts, key, changes.filter("old_rows > 0"))
    return changes.select(*old.columns)


def update_events(
    store: TableStore, sources: Sources, arrivals: Arrivals, settings: Settings
) -> DataFrame:
    """Recompute events affected by ``arrivals`` and return those inserted, updated or deleted."""
    new = _arrivals_as_sources(sources, arrivals)
    a_ids, a_events = _affected_a_events(sources, new, settings)
    b_ids, b_events = _affected_b_events(sources, new, settings)
    ids = (
        a_ids.selectExpr("'A'", "*")
        .union(b_ids.selectExpr("'B'", "*"))
        .toDF(*_EVENT_ID)
    )
    old = bloom_semi_join(store.read(EVENTS), ids, _EVENT_ID)
    return upsert_changes(
        store,
        EVENTS,
        old,
        with_event_id(union_nsf_events(a_events, b_events)),
        _EVENT_ID,
    )


def update_bounces(
    store: TableStore, sources: Sources, arrivals: Arrivals, settings: Settings
) -> DataFrame:
    """Update the events and recompute episode flags for loans with a changed event or version.

    Only inserted, updated or deleted flagged events are written and returned.
    """
    events = update_events(store, sources, arrivals, settings)
    versions = _arrivals_as_sources(sources, arrivals)["loan_snapshots"]
    loans = materialize(
        events.select("loan_id").union(versions.select("loan_guid")).distinct()
    )
    flagged = flag_first_nsf(
        semi_join(stored.stored_events(store), loans, ["loan_id"]),
        bloom_semi_join(
            sources["loan_snapshots"], loans.toDF("loan_guid"), ["loan_guid"]
        ),
        settings,
    )
    old = semi_join(store.read(FLAGGED_EVENTS), loans, ["loan_id"])
    key = [*EVENT_KEY, "is_first_nsf"]
    return upsert_changes(
        store, FLAGGED_EVENTS, old, apply_platform_precedence(flagged), key
    )


def update_payments(store: TableStore, lines: DataFrame) -> DataFrame:
    """Merge new ``payment_lines`` into daily payments; return the old and new affected rows."""
    if DAILY_PAYMENTS not in store:
        return stored.store_payments(store, roll_up_payments(lines))
    new = materialize(roll_up_payments(lines))
    existing = store.read(DAILY_PAYMENTS, distinct_months(new, "posted_date"))
    old = _materialize_semi_join(bloom_filter(existing, new, LOAN_DAY), new, LOAN_DAY)
    return old.union(
        store.upsert(DAILY_PAYMENTS, roll_up_payments(old.union(new)), LOAN_DAY, old)
    )


def _update_loan_facts(
    store: TableStore, sources: Sources, arrivals: Arrivals, settings: Settings
) -> DataFrame:
    """Recompute loans whose terms, rating, merchant or adjudication changed; return the changes."""
    if not _FACT_SOURCES & arrivals.keys():
        return store.read(LOAN_FACTS).limit(0)
    new = _arrivals_as_sources(sources, arrivals)
    merchants = (
        new["adjudications"]
        .select("merchant_guid")
        .union(new["merchants"].select("guid"))
    )
    merchant_loans = semi_join(sources["loans"], merchants.dropna(), ["merchant_guid"])
    affected = [
        df.select("loan_guid")
        for df in (merchant_loans, new["loans"], new["loan_risk"])
    ]
    loans = materialize(reduce(DataFrame.union, affected).distinct().toDF("loan_id"))

    filtered = _filter_sources_by_key(
        sources, loans, loans="loan_guid", loan_risk="loan_guid"
    )
    borrowers = filtered["loans"].select("merchant_guid")
    filtered = _filter_sources_by_key(
        filtered, borrowers, adjudications="merchant_guid", merchants="guid"
    )
    old = semi_join(store.read(LOAN_FACTS), loans, ["loan_id"])
    key = ["loan_id", "risk_group_combined", "existing_customer"]
    return upsert_changes(store, LOAN_FACTS, old, loan_facts(filtered, settings), key)


def _affected_a_events(
    sources: Sources, new: Sources, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Return the affected platform A ids and their recomputed events.

    A changed transfer affects all its ids, and each id's event may come from a different transfer.
    """
    transfer = ["money_transfer_id"]
    a_id = ["a_transaction_id"]
    charges = normalize_charges(sources["charges_a"], settings.history_start)
    reversals = ledger_reversals(sources["ledger"], settings.history_start).dropna(
        subset=transfer
    )
    new_reversals = ledger_reversals(new["ledger"], settings.history_start).dropna(
        subset=transfer
    )
    newly_reversed = semi_join(charges, new_reversals, transfer).select(transfer)
    changed_transfers = materialize(
        newly_reversed.union(new["charges_a"].select(transfer))
    )
    affected_lines = bloom_semi_join(
        reversals.union(new_reversals), changed_transfers, transfer
    )
    ids = materialize(affected_lines.select(a_id).distinct())

    candidates = _materialize_semi_join(
        bloom_filter(reversals.select(transfer + a_id), ids, a_id), ids, a_id
    )
    events = nsf_events_a(
        semi_join(charges, candidates, transfer),
        bloom_semi_join(reversals, candidates, transfer),
    )
    return ids, semi_join(events, ids, a_id)


def _affected_b_events(
    sources: Sources, new: Sources, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Return the affected platform B ids and their recomputed events.

    Each event depends only on source rows with its own id.
    """
    # Most ids on new lines belong to payments, which have no charge and therefore no event.
    line_ids = (
        new["ledger"]
        .filter(HAS_BOTH_IDS)
        .selectExpr("b_transaction_guid transaction_guid")
    )
    ids = materialize(
        new["charges_b"]
        .select("transaction_guid")
        .union(new["charge_details_b"].select("nsf_transaction_guid"))
        .union(
            bloom_filter(
                sources["charges_b"].select("transaction_guid"),
                line_ids,
                line_ids.columns,
            )
        )
    )
    filtered = _filter_sources_by_key(
        sources,
        ids,
        charges_b="transaction_guid",
        charge_details_b="nsf_transaction_guid",
    )
    # Bloom filter false positives are harmless: lines without a matching charge produce no event.
    lines = bloom_filter(
        sources["ledger"], ids.toDF("b_transaction_guid"), ["b_transaction_guid"]
    )
    return ids, platform_b_events(filtered.replacing({"ledger": lines}), settings)


def _materialize_semi_join(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join a large table to ``keys_df`` and materialize the result in a few files."""
    return materialize(semi_join(rows, keys_df, keys).hint("rebalance"))


def _arrivals_as_sources(sources: Sources, arrivals: Arrivals) -> Sources:
    """Wrap ``arrivals`` as ``Sources``, with an empty DataFrame for each unchanged table."""
    return Sources(lambda name: sources[name].limit(0)).replacing(arrivals)


def _filter_sources_by_key(
    sources: Sources, values: DataFrame, **key_by_table: str
) -> Sources:
    """Return ``sources`` with each named table filtered to rows whose key is in ``values``."""
    return sources.replacing(
        {
            name: semi_join(sources[name], values.toDF(key), [key])
            for name, key in key_by_table.items()
        }
    )
