"""Storage of the report and the intermediate stages needed to refresh it incrementally."""

import hashlib
from collections.abc import Iterable
from functools import partial
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bouncebook.functions.dates import posting_day
from bouncebook.functions.ledger import line_loan_id
from bouncebook.report.assembly import assemble_report
from bouncebook.report.episodes import (
    FLAGGED_COLUMNS,
    flag_first_nsf,
    apply_platform_precedence,
)
from bouncebook.report.events import (
    EVENT_COLUMNS,
    extract_event_lines,
    build_events_from_lines,
    with_event_id,
)
from bouncebook.report.loan_state import index_versions
from bouncebook.report.origination import loan_facts
from bouncebook.report.source_changes import store_source_hashes
from bouncebook.report.transactions import (
    NSF,
    PAYMENT,
    daily_payments,
    enrich_transactions,
    reporting_window,
    union_transactions,
)
from bouncebook.runtime.concurrent import run_concurrently
from bouncebook.runtime.scratch import scratch_path, scratch_scope
from bouncebook.settings import DEFAULTS, Settings
from bouncebook.sources.reader import Sources, require_columns
from bouncebook.sources.schemas import SCHEMAS
from bouncebook.sources.store import LAST_BATCH, TableStore
from bouncebook.sources.views import publish_views

# Table names in the store. Published tables use the same names for their views.
EVENT_LINES = "event_lines"
EVENTS = "nsf_events"
FLAGGED_EVENTS = "first_nsf_events"
DAILY_PAYMENTS = "daily_payments"
LOAN_FACTS = "loan_facts"
REPORT = "report"

TRANSACTIONS_VIEW = "loan_transactions"

REPORT_SOURCES = tuple(name for name in SCHEMAS if name != "payment_plans")
SIDE_SOURCES = tuple(name for name in REPORT_SOURCES if name != "ledger")

# Store metadata keys: the report's rules, and the ledger source used by a batch build.
RULES = "report_rules"
BUILT_FROM = "built_from"

# Per-folder locks, so concurrent jobs in one application share a single scratch report build.
_build_locks: dict[str, RLock] = {}


def materialize_report(store: TableStore, report: DataFrame) -> DataFrame:
    """Overwrite the stored report with ``report`` and return the stored table.

    NSF rows are a small fraction of the table and are all that most dashboards read, so they get
    their own partition. The table is also partitioned by posting month, so that an update reads
    only the affected months.
    """
    return store.replace(
        REPORT, report, ["is_nsf"], monthly_by="posted_date", regroup=False
    )


def store_payments(store: TableStore, payments: DataFrame) -> DataFrame:
    """Overwrite the daily payments table, partitioned by month."""
    return store.replace(
        DAILY_PAYMENTS, payments, monthly_by="posted_date", regroup=False
    )


def stored_transactions(store: TableStore, settings: Settings) -> DataFrame:
    """Build the transactions from the stored flagged events and daily payments."""
    nsfs = reporting_window(store.read(FLAGGED_EVENTS), settings.report_start)
    return union_transactions(nsfs, store.read(DAILY_PAYMENTS))


def stored_events(store: TableStore) -> DataFrame:
    """Read the stored events without their storage key column."""
    return store.read(EVENTS).select(*EVENT_COLUMNS)


def rebuild_report(
    store: TableStore, sources: Sources, settings: Settings = DEFAULTS
) -> None:
    """Fully rebuild every stage and the report. The caller must commit.

    The ledger is by far the largest table and is scanned only here: once for the daily payments and
    once for the event lines. All downstream stages and refreshes start from those two tables.
    """
    ledger = sources["ledger"]
    run_concurrently(
        store.spark,
        lambda: store_payments(store, daily_payments(ledger, settings.report_start)),
        lambda: store.replace(
            EVENT_LINES, extract_event_lines(ledger), partition_by=["transaction_type"]
        ),
    )
    derive_report(store, sources, settings)


def derive_report(store: TableStore, sources: Sources, settings: Settings) -> None:
    """Write the downstream stages and the report from the stored event lines and daily payments."""
    sources = sources.replacing({"ledger": store.read(EVENT_LINES)})
    loan_days = _posting_days(store, sources, settings)
    versions, facts, *_ = run_concurrently(
        store.spark,
        lambda: index_versions(
            sources["loan_snapshots"], loan_days, settings
        ).materialized(),
        lambda: store.replace(LOAN_FACTS, loan_facts(sources, settings)),
        lambda: store_bounces(store, sources, settings),
        lambda: store_source_hashes(store, sources, SIDE_SOURCES),
    )
    transactions = enrich_transactions(stored_transactions(store, settings), settings)
    portfolio = sources["portfolio_snapshots"]
    materialize_report(
        store, assemble_report(transactions, versions, facts, portfolio, settings)
    )
    store.marks[RULES] = settings.report_rules


def store_bounces(store: TableStore, sources: Sources, settings: Settings) -> None:
    """Rebuild and overwrite the events and flagged events tables."""
    store.replace(EVENTS, with_event_id(build_events_from_lines(sources, settings)))
    flagged = flag_first_nsf(stored_events(store), sources["loan_snapshots"], settings)
    store.replace(FLAGGED_EVENTS, apply_platform_precedence(flagged))


def _posting_days(store: TableStore, sources: Sources, settings: Settings) -> DataFrame:
    """Return all (loan, date) pairs that can have a transaction, without computing NSF events."""
    return (
        store.read(DAILY_PAYMENTS)
        .select("loan_id", "posted_date")
        .union(sources["ledger"].select(line_loan_id(), posting_day("posted_at")))
        .union(sources["charges_b"].select("loan_guid", "effective_date"))
        .filter(col("posted_date") >= settings.report_start)
    )


def publish_report(store: TableStore, settings: Settings = DEFAULTS) -> list[str]:
    """Publish the stored events, flagged events, transactions and report; return the view names."""
    views = {
        EVENTS: stored_events(store),
        FLAGGED_EVENTS: store.read(FLAGGED_EVENTS),
        TRANSACTIONS_VIEW: stored_transactions(store, settings),
        REPORT: store.read(REPORT),
    }
    publish_views(views)
    return list(views)


def register_table_views(
    store: TableStore, database: str, names: Iterable[str]
) -> None:
    """Register a persistent view of each table in ``database``, maintained from the next commit."""
    store.views.update(
        {f"{database}.{name}": f"SELECT * FROM {{{name}}}" for name in names}
    )


def register_stage_views(store: TableStore, database: str, settings: Settings) -> None:
    """Register the ``publish_report`` views in the catalog, maintained from the next commit."""
    register_table_views(store, database, [FLAGGED_EVENTS, REPORT])
    payment_columns = (
        "loan_id",
        "a_transaction_id",
        "b_transaction_id",
        "posted_date",
        "amount",
    )
    select_list = ", ".join(
        name if name in payment_columns else "NULL" for name in FLAGGED_COLUMNS
    )
    store.views[f"{database}.{EVENTS}"] = (
        f"SELECT {', '.join(EVENT_COLUMNS)} FROM {{{EVENTS}}}"
    )
    store.views[f"{database}.{TRANSACTIONS_VIEW}"] = (
        f"SELECT *, '{NSF}' AS pymt_type FROM {{{FLAGGED_EVENTS}}}"
        f" WHERE posted_date >= DATE '{settings.report_start}'"
        f" UNION ALL SELECT {select_list}, '{PAYMENT}' FROM {{{DAILY_PAYMENTS}}}"
    )


def require_report(store: TableStore, settings: Settings) -> TableStore:
    """Validate that ``store`` contains a report built with ``settings``, and return the store.

    Raises:
        FileNotFoundError: If the store contains no report.
        ValueError: If the report was built with rules that differ from those in ``settings``.
    """
    if REPORT not in store:
        raise FileNotFoundError(f"{store.path} holds no report; run report_build first")
    if store.marks.get(RULES) != settings.report_rules:
        rules = store.marks.get(RULES)
        raise ValueError(
            f"{store.path} was built under other rules ({rules}) than these settings"
        )
    return store


def report_store(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> TableStore:
    """Open the committed report in ``output_dir`` without refreshing it; see ``require_report``.

    If ``output_dir`` is None, use the application's scratch copy, which is built on first use.
    """
    if output_dir is not None:
        return require_report(TableStore(spark, output_dir), settings)
    folder = _scratch_folder(spark, source_dir, settings)
    with _build_locks.setdefault(folder, RLock()):
        store = TableStore(spark, folder)
        return (
            store
            if REPORT in store
            else commit_new_report(spark, source_dir, None, settings)
        )


def commit_new_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    settings: Settings,
    database: str | None = None,
    **marks: str | int,
) -> TableStore:
    """Rebuild the report and commit it with the ``marks`` metadata and any persistent views."""
    if database is not None and output_dir is None:
        raise ValueError(
            "views in a database outlast the application, so they need an output_dir"
        )
    folder = output_dir or _scratch_folder(spark, source_dir, settings)
    with _build_locks.setdefault(folder, RLock()):
        store = TableStore(spark, folder)
        sources = Sources.in_folder(spark, source_dir)
        checks = [
            partial(require_columns, spark, name, source_dir) for name in REPORT_SOURCES
        ]
        run_concurrently(spark, *checks)
        rebuild_batch_report(store, sources, settings, source_dir)
        if database is not None:
            register_stage_views(store, database, settings)
        store.marks.update(marks)
        store.commit()
        return store


def rebuild_batch_report(
    store: TableStore, sources: Sources, settings: Settings, origin: str
) -> None:
    """Run ``rebuild_report`` on a full ledger and record its ``origin``. The caller must commit."""
    if LAST_BATCH in store.marks:
        raise ValueError(
            f"{store.path} belongs to a stream, which would count its lines again"
        )
    with scratch_scope(store.spark):
        rebuild_report(store, sources, settings)
    store.marks[BUILT_FROM] = origin


def _scratch_folder(spark: SparkSession, source_dir: str, settings: Settings) -> str:
    digest = hashlib.sha256(
        f"{source_dir} {settings.report_rules}".encode()
    ).hexdigest()
    return scratch_path(spark, f"report-{digest}")


def stored_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Read the report table from ``report_store``."""
    return report_store(spark, source_dir, output_dir, settings).read(REPORT)
