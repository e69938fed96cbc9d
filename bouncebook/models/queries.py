"""Modelling jobs over a directory of raw tables.

When given the report's ``output_dir``, a job reuses the stages persisted there.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bouncebook.functions.dates import posting_day
from bouncebook.models import (
    clusters,
    confidence,
    forecast,
    ratings,
    risk_factors,
    scoring,
)
from bouncebook.report.origination import funded_loans
from bouncebook.report.stages import Stages
from bouncebook.report.stored import stored_report
from bouncebook.settings import DEFAULTS, Settings


def cure_propensity_model(
    spark: SparkSession,
    source_dir: str,
    *,
    scored_from: date = date(2025, 7, 1),
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict the probability that each bounce is cured in time, as of its posting date."""
    stages = Stages(spark, source_dir, output_dir, settings)
    events = stages.events()
    return scoring.cure_propensity(events, stages.sources, scored_from, settings)


def next_month_nsf_model(
    spark: SparkSession,
    source_dir: str,
    *,
    scored_from: date = date(2025, 6, 30),
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict, at each month end, the probability that an active loan bounces next month."""
    stages = Stages(spark, source_dir, output_dir, settings)
    events = stages.events()
    return scoring.next_month_bounce_risk(events, stages.sources, scored_from, settings)


def nsf_risk_factors(
    spark: SparkSession,
    source_dir: str,
    *,
    funded_through: date = date(2025, 8, 31),
    within_days: int = 180,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate each origination segment's odds ratio for a bounce soon after funding."""
    stages = Stages(spark, source_dir, output_dir, settings)
    in_period = posting_day("loan_deposited_at").between(
        settings.history_start, funded_through
    )
    sources = stages.sources.replacing(
        {"loans": stages.sources["loans"].filter(in_period)}
    )
    loans = funded_loans(sources, settings)
    events = stages.events()
    return risk_factors.compute_odds_ratios(
        risk_factors.with_early_bounce(loans, events, within_days)
    )


def risk_rating_validation(
    spark: SparkSession,
    source_dir: str,
    *,
    funded_through: date = date(2025, 8, 31),
    within_days: int = 180,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Measure both ratings' early-bounce discrimination and drift by funding quarter."""
    stages = Stages(spark, source_dir, output_dir, settings)
    in_period = posting_day("loan_deposited_at").between(
        settings.history_start, funded_through
    )
    loans = (
        stages.sources["loans"]
        .filter(in_period)
        .withColumnRenamed("loan_guid", "loan_id")
    )
    rated_loans = ratings.loan_ratings(
        stages.sources["loan_risk"], stages.sources["loan_snapshots"]
    )
    outcomes = risk_factors.with_early_bounce(loans, stages.events(), within_days)
    return ratings.validate_ratings(outcomes, rated_loans)


def loan_behaviour_clusters(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Assign each loan that has bounced to one of five behaviour clusters."""
    transactions = Stages(spark, source_dir, output_dir, settings).transactions()
    return clusters.cluster_loans(clusters.compute_behaviour_shares(transactions))


def cure_rate_confidence(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute yearly cure rates with 95% confidence intervals."""
    transactions = Stages(spark, source_dir, output_dir, settings).transactions()
    return confidence.cure_rate_confidence(transactions, settings)


def weekly_rate_forecast(
    spark: SparkSession,
    source_dir: str,
    *,
    first_monday: date = date(2026, 1, 5),
    weeks: int = 8,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast each industry's weekly bounce rate, alongside actuals from the stored report."""
    report = stored_report(spark, source_dir, output_dir, settings)
    return forecast.weekly_rate_forecast(report, first_monday, weeks)
