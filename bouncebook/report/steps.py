"""Jobs that expose the report's intermediate results, for tracing a figure to its source."""

from pyspark.sql import DataFrame, SparkSession

from bouncebook.functions.documents import legal_province, monthly_sales
from bouncebook.functions.loans import client_type, effective_dpd, percentage_paid
from bouncebook.operators.joins import find_skewed_keys
from bouncebook.operators.ordered import with_folds
from bouncebook.operators.selection import project_except
from bouncebook.report import (
    episodes,
    events,
    loan_state,
    origination,
    stored,
    transactions,
)
from bouncebook.report.assembly import build_report
from bouncebook.report.portfolio_balance import portfolio_calendar, portfolio_range_join
from bouncebook.runtime.concurrent import run_concurrently
from bouncebook.runtime.scratch import materialize
from bouncebook.settings import DEFAULTS, Settings
from bouncebook.sources.reader import (
    Sources,
    conform_to_schema,
    read_raw_source,
    read_source,
)
from bouncebook.sources.views import describe_tables


def validated_source(
    spark: SparkSession, source_dir: str, *, name: str = "ledger"
) -> DataFrame:
    """Read a raw table, validate its columns and conform it to its declared schema."""
    return conform_to_schema(read_raw_source(spark, name, source_dir), name)


def normalized_charges(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return platform A's charges with their resolution status and date."""
    charges = read_source(spark, "charges_a", source_dir)
    return events.normalize_charges(charges, settings.history_start)


def ledger_reversals(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ledger lines that reverse a scheduled instalment."""
    return events.ledger_reversals(
        read_source(spark, "ledger", source_dir), settings.history_start
    )


def events_with_versions(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each event to the closed versions of its loan that the episode rules evaluate."""
    sources = Sources.in_folder(spark, source_dir)
    events_df = events.collect_events(sources, settings)
    return episodes.closed_interval_join(events_df, sources["loan_snapshots"], settings)


def events_with_history(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return events with the previous NSF's resolution date and the loan's earliest NSF date."""
    return with_folds(
        events.collect_events(Sources.in_folder(spark, source_dir), settings),
        ["loan_id"],
        episodes.EVENT_ORDER,
        prev_resolved_date=episodes.previous_resolution(),
        earliest_nsf_date=episodes.earliest_nsf_date(),
    )


def reported_bounces(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the flagged events within the reporting period."""
    flagged = episodes.flagged_events(Sources.in_folder(spark, source_dir), settings)
    return transactions.reporting_window(flagged, settings.report_start)


def identified_transactions(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all transactions with their cross-platform transaction ID."""
    df = transactions.collect_transactions(
        Sources.in_folder(spark, source_dir), settings
    )
    return transactions.with_transaction_id(df)


def _postings(spark: SparkSession, source_dir: str, settings: Settings) -> DataFrame:
    """Select the keys needed for attribute lookups: transaction ID, loan ID and posting date."""
    df = transactions.enriched_transactions(
        Sources.in_folder(spark, source_dir), settings
    )
    return df.select("transaction_id", "loan_id", "posted_date")


def postings_with_state(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each transaction to its point-in-time loan version, before resolving duplicate IDs."""
    postings = materialize(_postings(spark, source_dir, settings))
    snapshots = read_source(spark, "loan_snapshots", source_dir)
    versions = loan_state.index_versions(snapshots, postings, settings)
    return loan_state.point_in_time_join(postings, versions)


def loan_state_attributes(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the report's thirteen loan-state columns, with one row per transaction ID."""
    joined = postings_with_state(spark, source_dir, settings=settings)
    return loan_state.loan_state_attributes(joined)


def postings_with_loans(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each transaction to its loan facts, before resolving duplicate IDs."""
    postings, facts = run_concurrently(
        spark,
        lambda: materialize(_postings(spark, source_dir, settings)),
        lambda: materialize(
            origination.loan_facts(Sources.in_folder(spark, source_dir), settings)
        ),
    )
    return origination.dimension_lookup(
        postings, facts, find_skewed_keys(facts, "loan_id")
    )


def postings_with_portfolio(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each transaction to its portfolio balance, before resolving duplicate IDs."""
    portfolio = read_source(spark, "portfolio_snapshots", source_dir)
    calendar = portfolio_calendar(portfolio, settings.portfolio_window_days)
    return portfolio_range_join(_postings(spark, source_dir, settings), calendar)


def loan_term_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each loan's term in instalments and in months."""
    return origination.term_in_months(read_source(spark, "loans", source_dir)).select(
        "loan_guid",
        "repayment_schedule",
        "loan_term_length",
        "term_quotient",
        "term_months",
    )


def version_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every loan version with its effective days past due and percentage paid."""
    versions = read_source(spark, "loan_snapshots", source_dir).withColumns(
        {
            "dpd": effective_dpd(),
            "percentage_paid": percentage_paid("principal_balance", "new_cash"),
        }
    )
    return project_except(versions, "overridden_dpd", "final_delinquency")


def decision_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract monthly sales from every credit decision, regardless of product."""
    sales = monthly_sales("offer_context").alias("monthly_sales")
    decisions = read_source(spark, "adjudications", source_dir)
    return decisions.select("merchant_guid", "created_at", "target_id", sales)


def merchant_provinces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the province from each merchant's addresses."""
    province = legal_province("addresses").alias("province")
    return read_source(spark, "merchants", source_dir).select("guid", province)


def client_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every risk rating with the merchant's client type (new or existing)."""
    ratings = read_source(spark, "loan_risk", source_dir)
    return ratings.withColumn("client_type", client_type("existing_customer"))


def unstored_report(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the report with ``settings``, without modifying the stored report or its views."""
    return build_report(Sources.in_folder(spark, source_dir), settings)


def published_views(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Register the stored report and its stages as SQL views in this session, and list them."""
    store = stored.report_store(spark, source_dir, output_dir, settings)
    views = stored.publish_report(store, settings)
    return describe_tables({name: spark.table(name) for name in views})
