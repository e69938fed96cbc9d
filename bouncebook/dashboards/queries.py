"""Dashboard jobs that run on a directory of raw tables.

Each query only reads the report committed under ``output_dir``, and fails if it is missing or was
built with different rules. Without ``output_dir``, a temporary report is built once per
application. A ``condition`` is a Column or SQL expression over the report's columns.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bouncebook.dashboards import cure_curves, segments, weekly
from bouncebook.dashboards.cure_curves import (
    AMOUNT_CURVE,
    FREQUENCY_CURVE,
    CureCurveConfig,
)
from bouncebook.dashboards.publishing import publish_dashboards
from bouncebook.operators.selection import Condition
from bouncebook.report import stored
from bouncebook.report.stored import stored_report
from bouncebook.runtime.scratch import materialize, scratch_path
from bouncebook.settings import DEFAULTS, Settings
from bouncebook.sources.reader import read_source
from bouncebook.sources.store import LAST_BATCH, TableStore
from bouncebook.sources.views import describe_tables

# Marker key set while a report's dashboards are unpublished. Its value identifies the build run.
_UNFINISHED_RUN = "unfinished_run"


def dashboard_publish(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    database: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the report, plan coverage and the six dashboard datasets, and return their sizes.

    The report is rebuilt and committed first. If the run stops after that commit, the next run
    resumes from that report. A report maintained by a streaming job is used as is. All tables are
    registered as temporary views and, if ``database`` is given, as views in that catalog database.
    """
    if database is not None and output_dir is None:
        raise ValueError(
            "views in a database outlast the application, so they need an output_dir"
        )
    store = TableStore(spark, output_dir or scratch_path(spark))
    run_marker = {_UNFINISHED_RUN: f"{source_dir} {settings.report_rules}"}
    if LAST_BATCH not in store.marks and not run_marker.items() <= store.marks.items():
        store = stored.commit_new_report(
            spark, source_dir, store.path, settings, **run_marker
        )
    stored.publish_report(stored.require_report(store, settings), settings)
    tables = publish_dashboards(
        store, read_source(spark, "payment_plans", source_dir), settings
    )
    if database is not None:
        stored.register_stage_views(store, database, settings)
        stored.register_table_views(store, database, tables)
    store.marks.pop(_UNFINISHED_RUN, None)
    store.commit()
    return describe_tables({"report_build": store.read(stored.REPORT), **tables})


def weekly_amount_rate(
    spark: SparkSession,
    source_dir: str,
    *,
    condition: Condition = weekly.ALL_NSFS,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each week's NSF amount as a share of its payment amount."""
    report = stored_report(spark, source_dir, output_dir, settings)
    return weekly.weekly_amount_rate(report, condition)


def weekly_frequency_rate(
    spark: SparkSession,
    source_dir: str,
    *,
    condition: Condition = weekly.FIRST_NSFS,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the share of each week's payment attempts that started a delinquency episode."""
    report = stored_report(spark, source_dir, output_dir, settings)
    return weekly.weekly_frequency_rate(report, condition)


def weekly_balance_exposure(
    spark: SparkSession,
    source_dir: str,
    *,
    condition: Condition = weekly.UNCURED_FIRST_NSFS,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each at-risk loan's balance as a share of the total portfolio, by week."""
    report = stored_report(spark, source_dir, output_dir, settings)
    return weekly.weekly_balance_exposure(report, condition)


def weekly_portfolio_exposure(
    spark: SparkSession,
    source_dir: str,
    *,
    condition: Condition = weekly.UNCURED_FIRST_NSFS,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each week's at-risk balance and its concentration in the ten largest loans."""
    report = stored_report(spark, source_dir, output_dir, settings)
    return weekly.weekly_portfolio_exposure(
        weekly.weekly_balance_exposure(report, condition)
    )


def weekly_rate_trend(
    spark: SparkSession,
    source_dir: str,
    *,
    condition: Condition = weekly.ALL_NSFS,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare each week's NSF rate with its four-week, year-to-date and prior-year rates."""
    report = stored_report(spark, source_dir, output_dir, settings)
    return weekly.weekly_rate_trend(weekly.weekly_amount_rate(report, condition))


def weekly_rate_alerts(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find weeks in which an industry's first-NSF rate spikes above its recent baseline."""
    return weekly.weekly_rate_alerts(
        stored_report(spark, source_dir, output_dir, settings)
    )


def cure_curve_amount(
    spark: SparkSession,
    source_dir: str,
    *,
    condition: Condition = AMOUNT_CURVE.condition,
    months: Collection[int] | None = AMOUNT_CURVE.months,
    horizon: int = AMOUNT_CURVE.horizon,
    today: date | None = None,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute yearly cure curves as of ``today``, defaulting to all NSFs over 30 days."""
    report = stored_report(spark, source_dir, output_dir, settings)
    curve_config = CureCurveConfig(condition, months, horizon)
    return cure_curves.cure_curve(report, curve_config, today or settings.today)


def cure_curve_frequency(
    spark: SparkSession,
    source_dir: str,
    *,
    condition: Condition = FREQUENCY_CURVE.condition,
    months: Collection[int] | None = FREQUENCY_CURVE.months,
    horizon: int = FREQUENCY_CURVE.horizon,
    today: date | None = None,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute yearly cure curves as of ``today``, defaulting to October-January first NSFs."""
    report = stored_report(spark, source_dir, output_dir, settings)
    curve_config = CureCurveConfig(condition, months, horizon)
    return cure_curves.cure_curve(report, curve_config, today or settings.today)


def cure_curve_by_segment(
    spark: SparkSession,
    source_dir: str,
    *,
    horizon: int = 30,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute first-NSF cure curves by year, platform and FICO bucket."""
    report = stored_report(spark, source_dir, output_dir, settings)
    return cure_curves.cure_curve_by_segment(report, settings.today, horizon)


def nsf_rate_by_segment(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute yearly first-NSF rates for every borrower, loan and risk segment in the report."""
    return segments.nsf_rate_by_segment(
        stored_report(spark, source_dir, output_dir, settings)
    )


def nsf_rate_cube(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute NSF rates with all subtotals across year, industry, province and risk group."""
    return segments.nsf_rate_cube(
        stored_report(spark, source_dir, output_dir, settings)
    )


def top_nsf_merchants(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the top ten merchants per year and industry by NSF amount not cured on time."""
    return segments.top_nsf_merchants(
        stored_report(spark, source_dir, output_dir, settings)
    )


def rate_change_breakdown(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Decompose the year-over-year change in the first-NSF rate into mix and rate effects."""
    rates = nsf_rate_by_segment(
        spark, source_dir, output_dir=output_dir, settings=settings
    )
    return segments.rate_change_breakdown(materialize(rates))
