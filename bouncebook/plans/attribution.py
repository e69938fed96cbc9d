"""Attribute payment plans to the first NSFs that prompted them.

A first NSF is eligible for plans during a date span that depends on the plan's timing. This makes
attribution an interval join, which finds each plan's best NSF without generating every plan-NSF
pair for a high-volume loan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    desc,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from bouncebook.functions.dates import days_between, last_midnight_before, posting_day
from bouncebook.operators.intervals import (
    SpanIndex,
    split_short_spans,
    interval_join,
    prefilter_segments,
)
from bouncebook.operators.ranking import keep_first
from bouncebook.plans.plan_types import (
    AFTER_RESOLUTION,
    ANY_TIME,
    WHILE_OPEN,
    normalize_plans,
    plan_category,
    plan_timing,
)
from bouncebook.settings import Settings

NSF_COLUMNS = (
    "loan_id",
    "transaction_id",
    "posted_year",
    "posted_week",
    "posted_date",
    "amount",
    "resolved",
    "resolved_date",
)
CANDIDATE_COLUMNS = (
    *NSF_COLUMNS,
    "pp_guid",
    "plan_start",
    "plan_end",
    "plan_type",
    "time_to_payment_plan",
    "plan_category",
)

_SPAN_KEY = ("loan_id", "timing")


def first_nsfs(report: DataFrame) -> DataFrame:
    """Return the first NSF of each episode, with the columns needed for plan analysis."""
    return report.filter("is_nsf AND first_nsf").select(*NSF_COLUMNS)


def attributable_plans(payment_plans: DataFrame) -> DataFrame:
    """Return plans that have an ID, loan, start date and known type, adding category and timing."""
    return (
        normalize_plans(payment_plans)
        .selectExpr(
            "loan_guid AS loan_id", "pp_guid", "plan_start", "plan_end", "plan_type"
        )
        .withColumn("plan_category", plan_category("plan_type"))
        .withColumn("timing", plan_timing("plan_category"))
        .dropna(subset=["pp_guid", "loan_id", "plan_start", "plan_category"])
    )


def plan_candidates(nsfs: DataFrame, plans: DataFrame, settings: Settings) -> DataFrame:
    """Pair each first NSF with every plan on its loan that starts within its eligibility span."""
    spans = nsf_eligibility_spans(nsfs, settings)
    pairs = interval_join(plans, spans, _SPAN_KEY, "plan_start", settings.report_period)
    return _as_candidates(pairs)


def nsf_eligibility_segments(nsfs: DataFrame, settings: Settings) -> DataFrame:
    """Split each NSF's eligibility spans into segments for indexing."""
    return split_short_spans(nsf_eligibility_spans(nsfs, settings), _SPAN_KEY)


def prefilter_eligibility_segments(segments: DataFrame, plans: DataFrame) -> DataFrame:
    """Drop most eligibility segments that match no plan before they are shuffled."""
    return prefilter_segments(segments, plans, _SPAN_KEY, "plan_start")


def best_candidates(segments: DataFrame, plans: DataFrame) -> DataFrame:
    """Return only the top-ranked ``plan_candidates`` match for each plan row."""
    index = SpanIndex.of_best_pieces(
        segments, _SPAN_KEY, [desc("posted_date"), *NSF_COLUMNS]
    )
    return _as_candidates(index.attach(plans, "plan_start", "inner"))


def attribute_plans(candidates: DataFrame) -> DataFrame:
    """Match one-to-one by keeping the latest NSF per plan, then the earliest plan per NSF.

    Plans dropped in the second step are not reassigned to another NSF; ``rematch_plans`` does that.
    """
    latest_first = desc("posted_date")
    latest_per_plan = keep_first(
        candidates, ["pp_guid"], [latest_first, "transaction_id", *CANDIDATE_COLUMNS]
    )
    return keep_first(
        latest_per_plan,
        ["transaction_id"],
        [latest_first, "plan_start", "pp_guid", *CANDIDATE_COLUMNS],
    )


def attributed_plans(
    report: DataFrame, payment_plans: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per plan attributed to a first NSF in the report."""
    plans = attributable_plans(payment_plans)
    segments = prefilter_eligibility_segments(
        nsf_eligibility_segments(first_nsfs(report), settings), plans
    )
    return attribute_plans(best_candidates(segments, plans))


def nsf_eligibility_spans(nsfs: DataFrame, settings: Settings) -> DataFrame:
    """Return the span of eligible plan start dates per NSF and timing. Plans start at midnight."""
    posted = col("posted_date")
    resolved = col("resolved_date")
    deadline = date_add(posted, settings.plan_window_days)
    day_after_resolution = greatest(posted, date_add(posting_day(resolved), 1))

    def build_span(timing: str, first_day: Column, last_day: Column) -> Column:
        return struct(
            lit(timing).alias("timing"),
            first_day.alias("first_day"),
            last_day.alias("last_day"),
        )

    spans = array(
        build_span(WHILE_OPEN, posted, least(deadline, last_midnight_before(resolved))),
        build_span(
            AFTER_RESOLUTION, when(resolved.isNotNull(), day_after_resolution), deadline
        ),
        build_span(ANY_TIME, posted, deadline),
    )
    return nsfs.select("*", inline(spans))


def _as_candidates(pairs: DataFrame) -> DataFrame:
    lag_days = days_between("posted_date", "plan_start")
    return pairs.withColumn("time_to_payment_plan", lag_days).select(*CANDIDATE_COLUMNS)
