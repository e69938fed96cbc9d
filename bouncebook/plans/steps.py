"""Jobs that expose the intermediate results of plan analysis."""

from pyspark.sql import DataFrame, SparkSession

from bouncebook.plans import attribution, uptake
from bouncebook.plans.plan_types import normalize_plans, plan_category
from bouncebook.report.stored import stored_report
from bouncebook.runtime.scratch import materialize
from bouncebook.settings import DEFAULTS, Settings
from bouncebook.sources.reader import read_source


def normalized_plans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the payment plans of both platforms in a common schema."""
    return normalize_plans(read_source(spark, "payment_plans", source_dir))


def categorized_plans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each plan with its reporting category (null for types that are never attributed)."""
    plans = normalized_plans(spark, source_dir)
    return plans.withColumn("plan_category", plan_category("plan_type"))


def first_nsfs(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the stored report rows that are eligible for plan attribution."""
    return attribution.first_nsfs(
        stored_report(spark, source_dir, output_dir, settings)
    )


def nsfs_without_plan(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the first NSFs in the stored report that have no attributed plan."""
    report = stored_report(spark, source_dir, output_dir, settings)
    plans = read_source(spark, "payment_plans", source_dir)
    attributed = materialize(attribution.attributed_plans(report, plans, settings))
    return uptake.nsfs_without_plan(attribution.first_nsfs(report), attributed)
