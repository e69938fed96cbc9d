"""Streaming jobs that update the report and its bounce stages using ``report.incremental``."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from bouncebook.report import stored
from bouncebook.report.events import (
    extract_event_lines,
    build_events_from_lines,
    with_event_id,
)
from bouncebook.report.incremental import (
    Arrivals,
    update_bounces,
    update_events,
    update_report,
)
from bouncebook.report.source_changes import store_source_hashes, capture_changes
from bouncebook.runtime.concurrent import run_concurrently
from bouncebook.runtime.scratch import materialize, scratch_scope
from bouncebook.settings import DEFAULTS, Settings
from bouncebook.sources.reader import Sources
from bouncebook.sources.store import TableStore
from bouncebook.streaming.feeds import combine_feeds, drain, split_feeds


def maintain_events(
    ledger_feed: DataFrame,
    charges_a_feed: DataFrame,
    charges_b_feed: DataFrame,
    charge_details_b_feed: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Match charges, reversals and notes into events, regardless of arrival order or delay."""

    def apply_batch(store: TableStore, batch: DataFrame) -> None:
        arrivals = split_feeds(batch)
        sources = Sources.of(_append_raw_tables(store, arrivals))
        if stored.EVENTS in store:
            update_events(store, sources, arrivals, settings)
        else:
            store.replace(
                stored.EVENTS, with_event_id(build_events_from_lines(sources, settings))
            )

    feeds = {
        "ledger": extract_event_lines(ledger_feed),
        "charges_a": charges_a_feed,
        "charges_b": charges_b_feed,
        "charge_details_b": charge_details_b_feed,
    }
    return stored.stored_events(drain(combine_feeds(feeds), output_dir, apply_batch))


def maintain_flagged_events(
    charges_a_feed: DataFrame,
    charges_b_feed: DataFrame,
    sources: Sources,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Flag episodes as charges arrive, updating a loan's other flags for late-arriving charges.

    ``sources`` provides the ledger, resolution notes and loan versions, which are read in full.
    """
    feeds = {"charges_a": charges_a_feed, "charges_b": charges_b_feed}
    static_sources = sources.replacing(
        {"ledger": materialize(extract_event_lines(sources["ledger"]))}
    )
    static_table_names = ("ledger", "charge_details_b", "loan_snapshots")

    def rebuild(store: TableStore) -> None:
        stored.store_bounces(
            store, static_sources.replacing(_read_raw_tables(store, feeds)), settings
        )
        store_source_hashes(store, static_sources, static_table_names)
        store.marks[stored.RULES] = settings.report_rules

    def update(store: TableStore, arrivals: Arrivals) -> None:
        update_bounces(
            store,
            static_sources.replacing(_read_raw_tables(store, feeds)),
            arrivals,
            settings,
        )

    def apply_batch(store: TableStore, batch: DataFrame) -> None:
        arrivals = split_feeds(batch)
        _append_raw_tables(store, arrivals)
        if stored.FLAGGED_EVENTS in store:
            update(store, arrivals)
        else:
            rebuild(store)

    store = TableStore(charges_a_feed.sparkSession, output_dir)
    _sync_external_changes(
        store, static_sources, static_table_names, settings, rebuild, update
    )
    return drain(combine_feeds(feeds), output_dir, apply_batch).read(
        stored.FLAGGED_EVENTS
    )


def refresh_report(
    ledger_feed: DataFrame,
    sources: Sources,
    output_dir: str,
    settings: Settings = DEFAULTS,
    database: str | None = None,
) -> DataFrame:
    """Update the stored report to match a full build over the ledger lines received so far.

    ``sources`` provides the other raw tables, which are read in full. The first batch builds the
    report. Later batches, and changes to the other tables since the last run, recompute only the
    affected transactions. Temporary views are published at the end of the run. If ``database`` is
    set, its catalog views are refreshed with every batch.
    """

    def rebuild(store: TableStore) -> None:
        stored.derive_report(store, sources, settings)

    def update(store: TableStore, arrivals: Arrivals) -> None:
        update_report(store, sources, arrivals, settings)

    def apply_batch(store: TableStore, lines: DataFrame) -> None:
        if stored.REPORT in store:
            update(store, {"ledger": lines})
        else:
            stored.rebuild_report(store, sources.replacing({"ledger": lines}), settings)
        if database is not None:
            stored.register_stage_views(store, database, settings)

    store = TableStore(ledger_feed.sparkSession, output_dir)
    _sync_external_changes(
        store, sources, stored.SIDE_SOURCES, settings, rebuild, update
    )
    store = drain(ledger_feed, output_dir, apply_batch)
    stored.publish_report(store, settings)
    return store.read(stored.REPORT)


def _read_raw_tables(store: TableStore, names: Iterable[str]) -> dict[str, DataFrame]:
    """Return all rows received so far, keyed by raw table name."""
    return {name: store.read(f"received_{name}") for name in names}


def _append_raw_tables(
    store: TableStore, arrivals: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Append new rows to the stored raw tables and return the full tables."""
    partition_cols = {"ledger": ["transaction_type"]}
    append_tasks = [
        partial(store.append, f"received_{name}", df, partition_cols.get(name, ()))
        for name, df in arrivals.items()
    ]
    run_concurrently(store.spark, *append_tasks)
    return _read_raw_tables(store, arrivals)


def _sync_external_changes(
    store: TableStore,
    sources: Sources,
    static_table_names: Sequence[str],
    settings: Settings,
    rebuild: Callable[[TableStore], None],
    update: Callable[[TableStore, Arrivals], None],
) -> None:
    """Apply changes made outside the feed since the last run, which micro-batches would miss.

    Changed rows in static tables trigger an ``update`` of the affected keys. Changed report rules
    trigger a full ``rebuild``.
    """
    if stored.BUILT_FROM in store.marks:
        raise ValueError(
            f"{store.path} holds a batch report, whose rows a feed would count again"
        )
    if stored.FLAGGED_EVENTS not in store:
        return
    with scratch_scope(store.spark):
        if store.marks.get(stored.RULES) != settings.report_rules:
            rebuild(store)
            store.commit()
        elif changes := capture_changes(store, sources, static_table_names):
            update(store, changes)
            store.commit()
