"""Delinquency and collections jobs that read from a directory of raw tables.

If the report's ``output_dir`` is provided, jobs reuse the intermediate stages stored there.
"""

from pyspark.sql import DataFrame, SparkSession

from bouncebook.delinquency import (
    attempts,
    backlog,
    causes,
    cure_times,
    recoveries,
    relapses,
    schedules,
)
from bouncebook.report.stages import Stages
from bouncebook.settings import DEFAULTS, Settings
from bouncebook.sources.reader import Sources, read_source


def delinquency_episodes(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each loan's delinquency episodes, with their bounce count, amount and cure date."""
    flagged_events = Stages(spark, source_dir, output_dir, settings).flagged_events()
    return relapses.delinquency_episodes(flagged_events)


def repeat_episode_rate(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the share of cured episodes followed by a new one within 30, 60 and 90 days."""
    episodes = delinquency_episodes(
        spark, source_dir, output_dir=output_dir, settings=settings
    )
    return relapses.repeat_episode_rate(episodes, settings.today)


def cure_threshold_sensitivity(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare cure rates across a range of cure thresholds."""
    transactions = Stages(spark, source_dir, output_dir, settings).transactions()
    return cure_times.cure_threshold_sensitivity(transactions, settings)


def time_to_cure_percentiles(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute exact percentiles of days to resolve a bounce, by month and platform."""
    events = Stages(spark, source_dir, output_dir, settings).events()
    return cure_times.time_to_cure_percentiles(events)


def cure_survival_curve(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the time-to-cure survival curve, treating open bounces as censored."""
    events = Stages(spark, source_dir, output_dir, settings).events()
    return cure_times.cure_survival_curve(events, settings)


def open_nsf_backlog(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the daily backlog of unresolved bounces for each platform."""
    events = Stages(spark, source_dir, output_dir, settings).events()
    return backlog.open_nsf_backlog(events, settings)


def collections_worklist(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List active loans with unresolved bounces and no active payment plan, for collections."""
    stages = Stages(spark, source_dir, output_dir, settings)
    return backlog.collections_worklist(
        stages.flagged_events(),
        stages.sources["loan_snapshots"],
        stages.sources["payment_plans"],
        settings,
    )


def running_net_collections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute cash collected per loan and day net of reversals, with running totals."""
    return attempts.running_net_collections(read_source(spark, "ledger", source_dir))


def bounce_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find streaks of two or more consecutive bounced collection attempts for each loan."""
    return attempts.bounce_streaks(read_source(spark, "ledger", source_dir))


def return_reason_outcomes(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute bounce volume and cure rate by bank return reason."""
    events = Stages(spark, source_dir, output_dir, settings).events()
    return causes.return_reason_outcomes(events, settings)


def collection_day_bounce_rates(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the bounce rate of collection attempts by weekday and by day of the month."""
    return causes.collection_day_bounce_rates(
        read_source(spark, "ledger", source_dir), settings
    )


def bounce_recovery_allocation(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the manual payment amount allocated to each bounce, with its recorded resolution."""
    stages = Stages(spark, source_dir, output_dir, settings)
    return recoveries.allocate_recoveries(stages.events(), stages.sources["ledger"])


def instalment_schedule_tracking(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify instalments due in the reporting period as collected, bounced or not attempted."""
    sources = Sources.in_folder(spark, source_dir)
    instalments = schedules.instalments_due(
        sources["loans"], sources["loan_snapshots"], settings
    )
    return schedules.track_instalments(instalments, sources["loans"], sources["ledger"])
