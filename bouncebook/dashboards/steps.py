"""Intermediate cure curve results, each exposed as a job over the stored report."""

from pyspark.sql import DataFrame, SparkSession

from bouncebook.dashboards import cure_curves
from bouncebook.dashboards.cure_curves import AMOUNT_CURVE, CureCurveConfig
from bouncebook.operators import curves
from bouncebook.report.stored import stored_report
from bouncebook.settings import DEFAULTS, Settings


def mature_bounces(
    spark: SparkSession,
    source_dir: str,
    *,
    controls: CureCurveConfig = AMOUNT_CURVE,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the report rows in the curve's mature cohort."""
    report = stored_report(spark, source_dir, output_dir, settings)
    return cure_curves.select_mature_cohort(report, controls, settings.today)


def cohort_totals(
    spark: SparkSession,
    source_dir: str,
    *,
    controls: CureCurveConfig = AMOUNT_CURVE,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the curve's denominators: the cohort's total amount and row count per year."""
    report = stored_report(spark, source_dir, output_dir, settings)
    return curves.cohort_totals(
        cure_curves.select_mature_cohort(report, controls, settings.today)
    )


def cured_by_day(
    spark: SparkSession,
    source_dir: str,
    *,
    controls: CureCurveConfig = AMOUNT_CURVE,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the curve's numerators: the cumulative cured amount and count by day, per year."""
    report = stored_report(spark, source_dir, output_dir, settings)
    cohort = cure_curves.select_mature_cohort(report, controls, settings.today)
    return cure_curves.cured_by_day(cohort, ["posted_year"], controls.horizon)
