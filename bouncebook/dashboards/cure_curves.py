"""Vintage curves: cumulative daily cure rates for each yearly NSF cohort."""

from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, sequence

from bouncebook.dashboards.weekly import ALL_NSFS, FIRST_NSFS
from bouncebook.functions.dates import days_before
from bouncebook.functions.numbers import safe_divide
from bouncebook.operators.curves import (
    DAY,
    cohort_totals,
    cumulate_over_spine,
    order_curve,
)
from bouncebook.operators.joins import lookup
from bouncebook.operators.selection import Condition, select_segment


class CureCurveConfig(NamedTuple):
    """Cure curve parameters: row filter, posting months and observation horizon in days."""

    condition: Condition
    months: Collection[int] | None
    horizon: int


# Configurations for the two published curves.
AMOUNT_CURVE = CureCurveConfig(ALL_NSFS, None, 30)
FREQUENCY_CURVE = CureCurveConfig(FIRST_NSFS, (1, 10, 11, 12), 45)


def select_mature_cohort(
    report: DataFrame, controls: CureCurveConfig, today: date
) -> DataFrame:
    """Return the matching rows that are old enough to have been observed for the full horizon."""
    if controls.horizon < 0:
        raise ValueError("the horizon cannot be negative")
    segment_df = select_segment(report, controls.condition, controls.months)
    return segment_df.filter(
        col("posted_date") < days_before(controls.horizon, lit(today))
    )


def cured_by_day(cohort: DataFrame, group_keys: list[str], horizon: int) -> DataFrame:
    """Compute the cumulative amount and count cured on time for each day up to the horizon.

    A row resolved too late contributes zero, but its group still appears from that day onward.
    """
    measures = {
        "cured_amount": expr("if(resolved, amount, 0)"),
        "cured_count": expr("if(resolved, 1, 0)"),
    }
    return cumulate_over_spine(cohort, "time_to_cure", group_keys, 1, horizon, measures)


def cure_curve(report: DataFrame, controls: CureCurveConfig, today: date) -> DataFrame:
    """Compute cumulative cure rates by amount and by count for each day and cohort year."""
    cohort = select_mature_cohort(report, controls, today)
    cumulative_cures = cured_by_day(cohort, ["posted_year"], controls.horizon)
    rates = cumulative_cures.join(cohort_totals(cohort), "posted_year").select(
        DAY,
        "posted_year",
        safe_divide("cured_amount", "cohort_amount").alias("amount_cure_rate"),
        safe_divide("cured_count", "cohort_count").alias("count_cure_rate"),
    )
    return order_curve(rates, 1, controls.horizon)


def cure_curve_by_segment(
    report: DataFrame, today: date, horizon: int = 30
) -> DataFrame:
    """Compute first-NSF cure curves by year, platform and FICO bucket, with a row for every day."""
    group_keys = ["posted_year", "nsf_source", "fico_bucket"]
    cohort = select_mature_cohort(
        report, CureCurveConfig(FIRST_NSFS, None, horizon), today
    )
    day_spine = (
        cohort_totals(cohort, group_keys)
        .withColumn(DAY, explode(sequence(lit(0), lit(horizon))))
        .filter(col(DAY) > 0)
    )
    return (
        lookup(day_spine, cured_by_day(cohort, group_keys, horizon), [*group_keys, DAY])
        .fillna(0, ["cured_amount", "cured_count"])
        .select(
            *group_keys,
            DAY,
            "cohort_count",
            safe_divide("cured_count", "cohort_count").alias("count_cure_rate"),
            safe_divide("cured_amount", "cohort_amount").alias("amount_cure_rate"),
        )
    )
