"""Payment plan jobs that run on a directory of raw tables.

All jobs except the listing read the report committed under ``output_dir`` without modifying it.
Without one, a scratch copy is built once per application.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from bouncebook.operators.ordered import sort_with_rank
from bouncebook.operators.selection import Condition
from bouncebook.plans import attribution, effects, outcomes, uptake
from bouncebook.plans.plan_types import normalize_plans
from bouncebook.plans.rematching import rematch_plans
from bouncebook.report.stored import (
    REPORT,
    report_store,
    stored_report,
    stored_transactions,
)
from bouncebook.runtime.scratch import materialize
from bouncebook.settings import DEFAULTS, Settings
from bouncebook.sources.reader import read_source
from bouncebook.sources.views import publish_view

ATTRIBUTION_VIEW = "plan_attribution"
COVERAGE_VIEW = "plan_coverage"


def _read_plans(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, "payment_plans", source_dir)


def plan_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the normalized payment plans of both platforms, newest first."""
    plans = normalize_plans(_read_plans(spark, source_dir), "start_date")
    return sort_with_rank(plans, "start_date", descending=True).drop("start_date")


def plan_candidates(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return all candidate payment plans for each first NSF."""
    nsfs = attribution.first_nsfs(
        stored_report(spark, source_dir, output_dir, settings)
    )
    plans = attribution.attributable_plans(_read_plans(spark, source_dir))
    return attribution.plan_candidates(nsfs, plans, settings)


def plan_attribution(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Attribute plans to first NSFs and publish the result as the ``plan_attribution`` view."""
    report = stored_report(spark, source_dir, output_dir, settings)
    attributed = attribution.attributed_plans(
        report, _read_plans(spark, source_dir), settings
    )
    return publish_view(ATTRIBUTION_VIEW, attributed)


def plan_rematching(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Repeat attribution until no unmatched plan is eligible for any unmatched first NSF."""
    nsfs = attribution.first_nsfs(
        stored_report(spark, source_dir, output_dir, settings)
    )
    return rematch_plans(
        nsfs, attribution.attributable_plans(_read_plans(spark, source_dir)), settings
    )


def plan_coverage(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish first NSFs and their attributed plans, if any, as the ``plan_coverage`` view."""
    report = stored_report(spark, source_dir, output_dir, settings)
    coverage = uptake.coverage_of_report(
        report, _read_plans(spark, source_dir), settings
    )
    return publish_view(COVERAGE_VIEW, coverage)


def plan_uptake_curve(
    spark: SparkSession,
    source_dir: str,
    *,
    condition: Condition = "true",
    months: Collection[int] | None = None,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute cumulative plan uptake by days since the first NSF, per year and plan category."""
    report = stored_report(spark, source_dir, output_dir, settings)
    coverage = uptake.coverage_of_report(
        report, _read_plans(spark, source_dir), settings
    )
    return uptake.plan_uptake_curve(report, coverage, condition, months, settings)


def plan_outcomes(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute bounce rates in the 60 days before and after attributed plans start, by plan type."""
    store = report_store(spark, source_dir, output_dir, settings)
    plans = attribution.attributed_plans(
        store.read(REPORT), _read_plans(spark, source_dir), settings
    )
    transactions = stored_transactions(store, settings)
    return outcomes.plan_outcomes(materialize(plans), transactions, settings)


def plan_effect_estimate(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate each plan category's effect on later bounces and write-offs versus matched NSFs."""
    report = stored_report(spark, source_dir, output_dir, settings)
    plans = attribution.attributed_plans(
        report, _read_plans(spark, source_dir), settings
    )
    snapshots = read_source(spark, "loan_snapshots", source_dir)
    return effects.plan_effect_estimate(report, plans, snapshots, settings)
