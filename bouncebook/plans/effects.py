"""Estimate the effect of payment plans on later bounces and write-offs using matched controls.

Plans go to the riskiest loans, so a naive comparison would suffer from selection bias. Instead, a
plan that started N days after its NSF is compared with NSFs that had no plan, were eligible for the
same category after N days, and whose loans were in the same stratum when they bounced (risk-set
matching). Matching uses no information from after the plan started.

Outcomes are measured from a landmark date, the last day on which a plan could still be attributed,
and only for loans that had not ended by then. This avoids immortal time bias. Unobserved
confounders can still bias the estimate.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    lit,
    sequence,
    sqrt,
    unix_date,
    when,
)

from bouncebook.functions.dates import days_between, posting_day
from bouncebook.functions.numbers import safe_divide, total
from bouncebook.operators.joins import lookup
from bouncebook.plans.attribution import nsf_eligibility_spans
from bouncebook.plans.plan_types import PLAN_CATEGORIES, plan_timing
from bouncebook.portfolio.book import FINAL_STAGES, WRITTEN_OFF
from bouncebook.report.shared_ids import deduplicate_by_id
from bouncebook.runtime.scratch import materialize
from bouncebook.settings import Settings

# Matching covariates as of the bounce date. Null is treated as a separate value.
STRATUM = (
    "struct(risk_group_combined > '3' AS risky, repayment_schedule = 'daily' AS daily,"
    " dpd > 0 AS past_due, fico < 650 AS low_score, outstanding_balance >= 25000 AS large)"
)
OUTCOMES = ["later_bounce", "later_writeoff"]

_CELL_KEYS = ["plan_category", "outcome", "stratum"]
_LAGS = ["first_lag", "last_lag"]
_Z_95 = 1.959964


def plan_effect_estimate(
    report: DataFrame,
    attributed: DataFrame,
    snapshots: DataFrame,
    settings: Settings,
    follow_up_days: int = 120,
) -> DataFrame:
    """Estimate the risk difference among treated NSFs for each plan category and outcome."""
    maturity_cutoff = settings.days_ago(settings.plan_window_days + follow_up_days)
    nsfs = report.filter("is_nsf AND loan_id IS NOT NULL")
    columns = [
        "transaction_id",
        "loan_id",
        "posted_date",
        "resolved_date",
        "first_nsf",
        "is_nsf",
    ]
    cohort = (
        nsfs.filter(col("first_nsf") & (col("posted_date") < maturity_cutoff))
        .selectExpr(*columns, f"{STRATUM} AS stratum")
        .withColumn("day", date_add("posted_date", settings.plan_window_days))
    )
    outcomes = _outcomes_after(
        cohort.select("loan_id", "day"), nsfs, snapshots, follow_up_days
    )
    plans = attributed.select("transaction_id", "plan_category", "time_to_payment_plan")
    episodes = materialize(
        lookup(deduplicate_by_id(cohort), outcomes, ["loan_id", "day"], "inner").join(
            plans, "transaction_id", "left"
        )
    )
    treated = episodes.filter("plan_category IS NOT NULL").withColumns(
        {"has_plan": lit(True), **dict.fromkeys(_LAGS, col("time_to_payment_plan"))}
    )
    controls = _explode_eligible_categories(
        episodes.filter("plan_category IS NULL"), settings
    )
    return matched_effects(treated.unionByName(controls.select(*treated.columns)))


def _explode_eligible_categories(episodes: DataFrame, settings: Settings) -> DataFrame:
    """Explode each episode into one row per eligible plan category, with its eligible lag range."""
    categories = F.filter(
        lit(list(PLAN_CATEGORIES)), lambda c: plan_timing(c) == col("timing")
    )
    lags = [days_between("posted_date", bound) for bound in ("first_day", "last_day")]
    return (
        nsf_eligibility_spans(episodes, settings)
        .filter("first_day <= last_day")
        .withColumn("plan_category", explode(categories))
        .withColumns({"has_plan": lit(False), **dict(zip(_LAGS, lags))})
    )


def _outcomes_after(
    landmarks: DataFrame, nsfs: DataFrame, snapshots: DataFrame, follow_up_days: int
) -> DataFrame:
    """Flag bounces and write-offs in the follow-up window of each date before the loan ended."""
    bounces = nsfs.selectExpr("loan_id", "posted_date AS day", "true AS bounce")
    terminal_events = snapshots.filter(col("state").isin(*FINAL_STAGES)).select(
        col("loan_guid").alias("loan_id"),
        posting_day("dbt_valid_from").alias("day"),
        (col("state") == WRITTEN_OFF).alias("writeoff"),
    )
    loan_days = (
        landmarks.unionByName(bounces, allowMissingColumns=True)
        .unionByName(terminal_events, allowMissingColumns=True)
        .groupBy("loan_id", "day")
        .agg(F.max("bounce").alias("bounce"), F.max("writeoff").alias("writeoff"))
    )
    loan_window = Window.partitionBy("loan_id").orderBy(unix_date("day"))
    follow_up_window = loan_window.rangeBetween(1, follow_up_days)
    return loan_days.select(
        "loan_id",
        "day",
        (count_if("bounce").over(follow_up_window) > 0).alias("later_bounce"),
        (count_if("writeoff").over(follow_up_window) > 0).alias("later_writeoff"),
        count("writeoff").over(loan_window).alias("endings"),
    ).filter("endings = 0")


def matched_effects(episodes: DataFrame) -> DataFrame:
    """Compare treated episodes (``has_plan``) with controls in the same category and ``stratum``.

    A control matches plans whose lag is between its ``first_lag`` and ``last_lag``; for a plan,
    both equal its own lag. Plans with no control stay unmatched. A negative ``effect`` means plans
    reduce risk. The 95% confidence interval is clustered by loan and allows for one extra loan with
    an unexpected outcome, so it has nonzero width even when no cases are observed.
    """
    id_cols = ["loan_id", "plan_category", "stratum", "has_plan", *_LAGS]
    observations = episodes.unpivot(id_cols, OUTCOMES, "outcome", "happened")
    is_matched = expr("has_plan AND weight > 0")
    weight = col("weight")
    loan_totals = (
        lookup(
            observations,
            _match_weights(observations),
            [*_CELL_KEYS, "has_plan", *_LAGS],
        )
        .groupBy("plan_category", "outcome", "loan_id")
        .agg(
            count_if("has_plan").alias("plan_count"),
            count_if(is_matched).alias("matched_count"),
            count_if(weight < 0).alias("control_count"),
            count_if(is_matched & col("happened")).alias("cases"),
            total("expected", where=is_matched).alias("expected_cases"),
            total(weight * col("happened").cast("int") - col("expected")).alias(
                "excess"
            ),
        )
    )
    count_cols = ["plan_count", "matched_count", "control_count"]
    plan_rate, control_rate = (
        safe_divide(F.sum(column), F.sum("matched_count"))
        for column in ("cases", "expected_cases")
    )
    effect = plan_rate - control_rate
    # Expanded form of the sum over loans of (excess - effect * matched_count)^2.
    sum_of_squares = expr("sum(pow(excess, 2))") + effect * (
        effect * expr("sum(pow(matched_count, 2))")
        - expr("2 * sum(excess * matched_count)")
    )
    margin = _Z_95 * safe_divide(sqrt(sum_of_squares + 1), F.sum("matched_count"))
    return (
        loan_totals.groupBy("plan_category", "outcome")
        .agg(
            *[F.sum(column).alias(column) for column in count_cols],
            plan_rate.alias("plan_rate"),
            control_rate.alias("control_rate"),
            effect.alias("effect"),
            (effect - margin).alias("effect_low"),
            (effect + margin).alias("effect_high"),
        )
        .filter("plan_count > 0")
    )


def _match_weights(observations: DataFrame) -> DataFrame:
    """Compute the matching ``weight`` and weighted ``expected`` outcome for each observation group.

    A matched plan has weight 1. A control's weight is the negative sum of its shares of the plans
    it is matched to.
    """
    group_keys = [*_CELL_KEYS, "has_plan", *_LAGS]
    risk_set = Window.partitionBy(*_CELL_KEYS, "lag")
    plan_count, control_count, control_cases = (
        expr(f"sum(if({condition}, {count_col}, 0))").over(risk_set)
        for condition, count_col in (
            ("has_plan", "n"),
            ("NOT has_plan", "n"),
            ("NOT has_plan", "cases"),
        )
    )
    weight = when(col("has_plan"), 1.0).otherwise(
        -safe_divide(plan_count, control_count)
    )
    return (
        observations.groupBy(*group_keys)
        .agg(count("*").alias("n"), count_if("happened").alias("cases"))
        .withColumn("lag", explode(sequence(*_LAGS)))
        .withColumns(
            {"share": weight, "rate": safe_divide(control_cases, control_count)}
        )
        .filter("rate IS NOT NULL")
        .groupBy(*group_keys)
        .agg(F.sum("share").alias("weight"), expr("sum(share * rate) AS expected"))
    )
