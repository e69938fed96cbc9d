"""Delinquency episodes and repeat delinquency rates for cured loans."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    explode,
    isnotnull,
    lead,
    lit,
    trunc,
    when,
)

from bouncebook.functions.dates import posting_day
from bouncebook.functions.numbers import safe_divide, total
from bouncebook.report.events import EVENT_KEY
from bouncebook.report.transactions import LOAN_DAY


def delinquency_episodes(flagged_events: DataFrame) -> DataFrame:
    """Group each loan's bounces into episodes, starting a new one on each day with a first NSF.

    An episode is cured once all its bounces are resolved. Bounces are aggregated by loan and day
    before the window is applied, so partition size is bounded by the number of days.
    """
    events = (
        flagged_events.dropna(subset=list(LOAN_DAY))
        .groupBy(*LOAN_DAY, *EVENT_KEY, "amount", "resolved_date")
        .agg(bool_or("is_first_nsf").alias("is_first_nsf"))
    )
    loan_days = events.groupBy(*LOAN_DAY).agg(
        bool_or("is_first_nsf").alias("starts_episode"),
        count("*").alias("nsf_count"),
        total("amount").alias("nsf_amount"),
        bool_and(isnotnull("resolved_date")).alias("all_resolved"),
        F.max("resolved_date").alias("last_resolved"),
    )
    episode_number = count_if("starts_episode").over(
        Window.partitionBy("loan_id").orderBy("posted_date")
    )
    cured_date = when(bool_and("all_resolved"), posting_day(F.max("last_resolved")))
    return (
        loan_days.withColumn("episode_number", episode_number.cast("int"))
        .filter("episode_number > 0")
        .groupBy("loan_id", "episode_number")
        .agg(
            F.min("posted_date").alias("start_date"),
            F.sum("nsf_count").alias("nsf_count"),
            F.sum("nsf_amount").alias("nsf_amount"),
            F.max("posted_date").alias("last_nsf_date"),
            cured_date.alias("cured_date"),
        )
        .select(
            "loan_id",
            "start_date",
            "episode_number",
            "nsf_count",
            "nsf_amount",
            "last_nsf_date",
            "cured_date",
        )
    )


def repeat_episode_rate(
    episodes: DataFrame, today: date, horizons: Sequence[int] = (30, 60, 90)
) -> DataFrame:
    """Compute the share of episodes followed by another within each horizon, by cure quarter.

    An episode is included for a horizon only once that horizon has fully elapsed.
    """
    next_start = lead("start_date").over(
        Window.partitionBy("loan_id").orderBy("start_date")
    )
    horizon_end = date_add("cured_date", "horizon_days")
    return (
        episodes.withColumn("next_start", next_start)
        .withColumn("horizon_days", explode(lit(list(horizons))))
        .filter(horizon_end < today)
        .groupBy("horizon_days", trunc("cured_date", "quarter").alias("cure_quarter"))
        .agg(
            count("*").alias("cured_count"),
            count_if(col("next_start") <= horizon_end).alias("relapsed_count"),
        )
        .withColumn("relapse_rate", safe_divide("relapsed_count", "cured_count"))
    )
