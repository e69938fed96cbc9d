"""Audits for report rules that duplicate rows, drop history or rely on invalid assumptions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from bouncebook.functions.dates import month_start
from bouncebook.functions.numbers import total
from bouncebook.operators.intervals import SpanIndex
from bouncebook.operators.joins import lookup
from bouncebook.operators.ordered import fold_max, with_folds
from bouncebook.report.episodes import is_superseded
from bouncebook.report.portfolio_balance import portfolio_calendar, portfolio_range_join
from bouncebook.report.transactions import LOAN_DAY, PAYMENT
from bouncebook.report.versions import version_spans
from bouncebook.runtime.scratch import materialize
from bouncebook.settings import Settings
from bouncebook.sources.reader import Sources


def shared_transaction_id_audit(
    transactions: DataFrame, loan_risk: DataFrame
) -> DataFrame:
    """Find transaction IDs with multiple report rows and the excess amount each one adds.

    Every row for an ID is duplicated once per row and risk rating of that ID, so the excess can
    be computed from counts without materializing the fan-out.
    """
    rating_counts = loan_risk.groupBy(col("loan_guid").alias("loan_id")).agg(
        count("*").alias("ratings")
    )
    row_type_filters = {
        "payment_rows": col("pymt_type") == PAYMENT,
        "a_rows": col("nsf_source") == "A",
        "b_rows": col("nsf_source") == "B",
    }
    fan_out = F.sum(coalesce("ratings", lit(1)))
    transactions_with_id = transactions.filter("transaction_id IS NOT NULL")
    return (
        lookup(transactions_with_id, rating_counts.filter("ratings > 1"), ["loan_id"])
        .groupBy("transaction_id")
        .agg(
            (count("*") * fan_out).alias("report_rows"),
            *[
                count_if(condition).alias(name)
                for name, condition in row_type_filters.items()
            ],
            count_distinct("loan_id").alias("loan_count"),
            (total("amount") * (fan_out - 1))
            .cast("decimal(38,2)")
            .alias("excess_amount"),
        )
        .filter("report_rows > 1")
    )


def platform_precedence_audit(classified_events: DataFrame) -> DataFrame:
    """Summarize dropped and kept NSFs for loans that lose events to platform B precedence."""
    is_dropped = is_superseded()
    is_first = col("is_first_nsf")
    posted_date = col("posted_date")
    return (
        classified_events.groupBy("loan_id")
        .agg(
            count_if(is_dropped).alias("dropped_count"),
            count_if(is_dropped & is_first).alias("dropped_first_count"),
            total("amount", where=is_dropped).alias("dropped_amount"),
            count_if(~is_dropped).alias("kept_count"),
            count_if(~is_dropped & is_first).alias("kept_first_count"),
            F.max(when(is_dropped, posted_date)).alias("last_dropped_date"),
            F.min(when(~is_dropped, posted_date)).alias("first_kept_date"),
        )
        .filter("dropped_count > 0")
    )


def resolution_order_audit(events: DataFrame) -> DataFrame:
    """Find loans where an NSF was resolved while one from an earlier day was still open.

    The episode flag only checks the previous NSF, so it assumes this never happens. Events on the
    same day are sorted by resolution date, so they are never out of order relative to each other.
    """
    events_with_history = with_folds(
        events.dropna(subset=list(LOAN_DAY)).select(*LOAN_DAY, "resolved_date"),
        ["loan_id"],
        ["posted_date", "resolved_date"],
        latest_resolution=fold_max("resolved_date"),
        follows_open=fold_max(isnull("resolved_date")),
    )
    is_out_of_order = expr(
        "resolved_date IS NOT NULL AND (follows_open OR latest_resolution > resolved_date)"
    )
    return (
        events_with_history.groupBy("loan_id")
        .agg(
            count("*").alias("event_count"),
            count("resolved_date").alias("resolved_count"),
            count_if(is_out_of_order).alias("out_of_order_count"),
            F.min(when(is_out_of_order, col("posted_date"))).alias(
                "first_out_of_order_date"
            ),
        )
        .filter("out_of_order_count > 0")
    )


def enrichment_coverage(
    transactions: DataFrame, sources: Sources, settings: Settings
) -> DataFrame:
    """Count unmatched transactions for each report lookup, by month and payment type."""
    base_df = materialize(
        transactions.select(
            *LOAN_DAY, "pymt_type", isnotnull("transaction_id").alias("has_id")
        )
    )
    spans = version_spans(sources["loan_snapshots"]).select(
        "loan_id", "first_day", "last_day"
    )
    loan_dates = base_df.select("posted_date", "loan_id")
    version_index = SpanIndex.of_any(
        spans, ["loan_id"], loan_dates, settings.report_period
    )
    calendar = portfolio_calendar(
        sources["portfolio_snapshots"], settings.portfolio_window_days
    )
    enriched_df = lookup(
        version_index.attach(base_df, "posted_date"),
        _get_loan_lookup_coverage(sources),
        ["loan_id"],
    )

    def count_unmatched(match_condition: str) -> Column:
        return count_if(expr(f"({match_condition}) IS NOT TRUE"))

    return (
        portfolio_range_join(enriched_df, calendar)
        .groupBy(month_start("posted_date").alias("month_start"), "pymt_type")
        .agg(
            count("*").alias("row_count"),
            count_unmatched("has_id").alias("no_id"),
            count_unmatched("has_loan").alias("no_loan"),
            count_unmatched("has_merchant").alias("no_merchant"),
            count_unmatched("has_risk").alias("no_risk"),
            count_unmatched("covered").alias("no_version"),
            count_unmatched("as_of_date IS NOT NULL").alias("no_portfolio"),
        )
    )


def _get_loan_lookup_coverage(sources: Sources) -> DataFrame:
    """Return one row per loan, flagging which origination tables have a match for it."""
    merchants = sources["merchants"].selectExpr(
        "guid AS merchant_guid", "true AS has_merchant"
    )
    loans = (
        sources["loans"]
        .join(merchants, "merchant_guid", "left")
        .selectExpr("loan_guid AS loan_id", "true AS has_loan", "has_merchant")
    )
    risk_df = (
        sources["loan_risk"]
        .selectExpr("loan_guid AS loan_id", "true AS has_risk")
        .distinct()
    )
    return loans.join(risk_df, "loan_id", "full")


def double_counted_bounces(flagged_events: DataFrame) -> DataFrame:
    """Find NSFs that are reported twice because an event from each platform is retained.

    Precedence is determined by ID, so a platform A event with a platform B ID is kept along with
    its platform B duplicate. Both are grouped by that ID in one aggregation, avoiding a self-join.
    """
    is_platform_a, is_platform_b = (col("nsf_source") == platform for platform in "AB")
    is_resolved = col("platform_resolved").eqNullSafe(True)
    return (
        flagged_events.filter("b_transaction_id IS NOT NULL")
        .drop("is_first_nsf", "description")
        .distinct()
        .groupBy("b_transaction_id")
        .agg(
            F.max(when(is_platform_b, col("loan_id"))).alias("loan_id"),
            F.max(when(is_platform_b, col("posted_date"))).alias("posted_date"),
            count_if(is_platform_a).alias("a_events"),
            total("amount", where=is_platform_a).alias("a_amount"),
            total("amount", where=is_platform_b).alias("b_amount"),
            (F.min(is_resolved) == F.max(is_resolved)).alias("resolutions_agree"),
            bool_or(is_platform_b).alias("has_b_event"),
        )
        .filter("a_events > 0 AND has_b_event")
        .drop("has_b_event")
    )
