"""Shuffle volume tests for attributing payment plans to bounced payments."""

import pytest

from bouncebook.plans import attribution
from bouncebook.settings import DEFAULTS
from tests.comparison import values
from tests.volume import measuring


@pytest.fixture
def report(spark):
    return spark.range(measuring.ROW_COUNT).selectExpr(
        "string(id) AS loan_id",
        f"{measuring.LONG_ID} AS transaction_id",
        "'2024' AS posted_year",
        "9 AS posted_week",
        "DATE '2024-03-01' AS posted_date",
        "1 AS amount",
        "false AS resolved",
        "cast(NULL AS timestamp_ntz) AS resolved_date",
        "true AS is_nsf",
        "true AS first_nsf",
    )


@pytest.fixture
def plans(spark):
    plan_columns = {"plan_type": "'deferred'", "start_date": "DATE '2024-03-04'"}
    return measuring.generate_raw_rows(
        spark, "payment_plans", 2, guid="id", loan_guid="id", **plan_columns
    )


def test_prefilter_keeps_only_eligibility_segments_with_a_candidate_plan(report, plans):
    segments = attribution.nsf_eligibility_segments(
        attribution.first_nsfs(report), DEFAULTS
    )
    filtered_segments = attribution.prefilter_eligibility_segments(
        segments, attribution.attributable_plans(plans)
    )
    assert values(filtered_segments, "loan_id") == [("0",), ("1",)]


def test_attribution_does_not_shuffle_the_bounces_of_loans_without_a_plan(
    spark, report, plans
):
    attributed = attribution.attributed_plans(report, plans, DEFAULTS)
    loan_ids, shuffle_ratio = measuring.measure_shuffle_ratio(
        spark, lambda: values(attributed, "loan_id")
    )
    assert loan_ids == [("0",), ("1",)]
    assert shuffle_ratio < 0.1
