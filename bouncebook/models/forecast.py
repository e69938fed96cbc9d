"""Weekly bounce rate forecasts by industry, alongside actuals."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit

from bouncebook.functions.dates import days_between, week_monday
from bouncebook.functions.numbers import safe_divide
from bouncebook.operators.joins import lookup
from bouncebook.runtime.scratch import materialize


def weekly_rate_forecast(
    report: DataFrame,
    first_monday: date,
    weeks: int,
    half_life_weeks: float = 8.0,
    prior_rows: float = 20.0,
) -> DataFrame:
    """Forecast ``weeks`` weeks from ``first_monday``, using only rows posted before that date.

    The forecast is the industry's exponentially weighted historical rate, with a half-life of
    ``half_life_weeks``. It is shrunk towards the overall rate using ``prior_rows``
    pseudo-observations, which stabilises small industries and barely affects large ones.
    """
    if first_monday.weekday() != 0 or weeks < 1:
        raise ValueError(
            "the forecast must start on a Monday and cover at least one week"
        )
    weekly_counts = materialize(
        report.groupBy("industry", week_monday("posted_date").alias("week_monday")).agg(
            count("*").alias("total_count"), count_if("is_nsf").alias("nsf_count")
        )
    )
    weight = F.pow(
        0.5, days_between("week_monday", lit(first_monday)) / (7 * half_life_weeks)
    )
    weighted_nsfs = F.sum(weight * col("nsf_count"))
    weighted_rows = F.sum(weight * col("total_count"))
    history = weekly_counts.filter(col("week_monday") < first_monday)
    overall_rate = (
        history.agg(safe_divide(weighted_nsfs, weighted_rows)).first()[0] or 0.0
    )
    mondays = [first_monday + timedelta(weeks=week) for week in range(weeks)]
    forecast = (
        history.groupBy("industry")
        .agg(
            safe_divide(
                weighted_nsfs + prior_rows * overall_rate, weighted_rows + prior_rows
            ).alias("forecast_rate")
        )
        .withColumn("week_monday", explode(lit(mondays)))
    )
    return (
        lookup(forecast, weekly_counts, ["industry", "week_monday"])
        .fillna(0)
        .select("industry", "week_monday", "total_count", "nsf_count", "forecast_rate")
    )
