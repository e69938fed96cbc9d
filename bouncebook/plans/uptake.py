"""Payment plan coverage and uptake curves for first NSFs."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from bouncebook.functions.numbers import safe_divide
from bouncebook.operators.curves import (
    DAY,
    cohort_totals,
    cumulate_over_spine,
    order_curve,
)
from bouncebook.operators.selection import Condition, select_segment
from bouncebook.plans.attribution import attributed_plans, first_nsfs
from bouncebook.runtime.scratch import materialize
from bouncebook.settings import DEFAULTS, Settings


def nsfs_without_plan(nsfs: DataFrame, attributed: DataFrame) -> DataFrame:
    """Return the first NSFs whose id is not in ``attributed``, with SQL NOT IN semantics.

    A comparison with a null id is never true. Spark runs NOT IN by broadcasting all attributed ids,
    so this handles the two null-related cases with a count and otherwise uses a plain anti join.
    """
    row_count, non_null_count = attributed.agg(
        count("*"), count("transaction_id")
    ).first()
    if row_count == 0:
        return nsfs
    if non_null_count < row_count:
        return nsfs.limit(0)
    nsfs_with_id = nsfs.filter("transaction_id IS NOT NULL")
    return nsfs_with_id.join(attributed, "transaction_id", "left_anti").select(
        *nsfs.columns
    )


def plan_coverage(nsfs: DataFrame, attributed: DataFrame) -> DataFrame:
    """Union the first NSFs with and without an attributed plan, flagged by ``has_pp``."""
    without_plan = nsfs_without_plan(nsfs, attributed).withColumn("has_pp", lit(False))
    with_plan = attributed.withColumn("has_pp", lit(True))
    return with_plan.unionByName(without_plan, allowMissingColumns=True)


def coverage_of_report(
    report: DataFrame, payment_plans: DataFrame, settings: Settings
) -> DataFrame:
    """Compute ``plan_coverage`` for all first NSFs in the report."""
    attributed = materialize(attributed_plans(report, payment_plans, settings))
    return plan_coverage(first_nsfs(report), attributed)


def plan_uptake_curve(
    report: DataFrame,
    coverage: DataFrame,
    condition: Condition = "true",
    months: Collection[int] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the share of each year's first NSFs whose plan has started, by day and plan category.

    ``condition`` filters both inputs, so it may only reference columns of ``first_nsfs``. The
    denominator is not split by category, so the category rates sum to the overall uptake.
    """
    last_day = settings.plan_curve_days - 1
    cumulative_starts = cumulate_over_spine(
        select_segment(coverage, condition, months),
        "time_to_payment_plan",
        ["posted_year", "plan_category"],
        0,
        last_day,
        {"started_amount": col("amount"), "started_count": lit(1)},
    )
    cohort = select_segment(first_nsfs(report), condition, months)
    totals = cohort_totals(cohort, count_column="transaction_id")
    rates = cumulative_starts.join(totals, "posted_year", "left").select(
        DAY,
        "posted_year",
        "plan_category",
        safe_divide("started_amount", "cohort_amount").alias("amount_pp_rate"),
        safe_divide("started_count", "cohort_count").alias("count_pp_rate"),
    )
    return order_curve(rates, 0, last_day)
