"""Tests for dashboard datasets and their parameters against hand-computed results."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from bouncebook.dashboards import weekly
from bouncebook.dashboards.cure_curves import (
    CureCurveConfig,
    cure_curve,
    select_mature_cohort,
)
from bouncebook.functions.dates import iso_calendar
from bouncebook.operators.selection import project_except, select_segment
from tests.comparison import values
from tests.made_up import make_df

TODAY = date(2026, 3, 1)


def make_report(spark, rows):
    """Build a report from (date, amount, first-NSF flag or None for payments, days to cure)."""
    schema = (
        "posted_date date, amount decimal(28,2), first_nsf boolean, time_to_cure int"
    )
    return (
        make_df(spark, schema, rows)
        .withColumns(iso_calendar("posted_date"))
        .selectExpr(
            "*",
            "first_nsf IS NOT NULL AS is_nsf",
            "if(first_nsf IS NULL, 'Payment', 'NSF') AS pymt_type",
            "time_to_cure <= 14 AS resolved",
        )
    )


@pytest.fixture
def new_years_week(spark):
    return make_report(
        spark,
        [
            ("2024-12-31", 600, None, None),
            ("2025-01-02", 300, None, None),
            ("2025-01-03", 100, True, None),
            ("2025-01-03", 50, False, None),
        ],
    )


def test_weekly_rates_exclude_filtered_out_bounces(new_years_week):
    week, first_day = ("2025", 1), date(2024, 12, 31)
    assert values(weekly.weekly_amount_rate(new_years_week, "first_nsf")) == [
        (*week, 900, 100, 1000, 0.1, first_day)
    ]
    assert values(weekly.weekly_frequency_rate(new_years_week, col("first_nsf"))) == [
        (*week, 2, 1, 3, 1 / 3, first_day)
    ]


def test_payments_matching_nsf_filter_are_double_counted(new_years_week):
    assert values(
        weekly.weekly_frequency_rate(new_years_week, "true"), "total_count"
    ) == [(6,)]


def test_segment_filters_by_calendar_month(new_years_week):
    assert values(select_segment(new_years_week, "true", [12]), "amount") == [(600,)]
    assert select_segment(new_years_week, "true", []).isEmpty()


def test_invalid_parameters_are_rejected(new_years_week):
    with pytest.raises(ValueError, match="months"):
        select_segment(new_years_week, "true", [0])
    with pytest.raises(ValueError, match="amuont"):
        project_except(new_years_week, "amuont")
    with pytest.raises(ValueError, match="horizon"):
        cure_curve(new_years_week, CureCurveConfig("is_nsf", None, -1), TODAY)


def test_cure_curve_starts_at_first_cure_and_is_flat_after_threshold(spark):
    cures = [(100, 2), (200, 14), (300, 15), (400, None)]
    report = make_report(
        spark, [("2024-03-01", amount, True, days) for amount, days in cures]
    )
    assert values(cure_curve(report, CureCurveConfig("is_nsf", None, 20), TODAY)) == [
        (1, None, None, None),
        *[(day, "2024", 0.1, 0.25) for day in range(2, 14)],
        *[(day, "2024", 0.3, 0.5) for day in range(14, 21)],
    ]
    assert cure_curve(report, CureCurveConfig("is_nsf", None, 0), TODAY).isEmpty()


def test_mature_cohort_cutoff_is_exclusive(spark):
    report = make_report(
        spark, [("2026-01-29", 1, True, 0), ("2026-01-30", 2, True, 0)]
    )
    cohort = select_mature_cohort(report, CureCurveConfig("is_nsf", None, 30), TODAY)
    assert values(cohort, "amount") == [(1,)]
