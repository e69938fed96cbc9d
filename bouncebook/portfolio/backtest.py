"""Backtest of the loss provision against subsequent write-offs."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, first, lit, when

from bouncebook.functions.dates import calendar_months_between
from bouncebook.functions.numbers import safe_divide, total
from bouncebook.portfolio.book import WRITTEN_OFF, is_live


def provision_backtest(
    book: DataFrame, today: date, horizon_months: int = 12
) -> DataFrame:
    """Compare the provision on live loans with losses within the horizon, by month end and stage.

    A loan's loss is its last positive balance before the write-off, even if the write-off is later
    reversed. Month ends whose horizon has not elapsed by ``today`` are excluded. Window partitions
    hold one row per month, so their size is bounded by the number of months.
    """
    is_written_off = col("stage") == WRITTEN_OFF
    balance = col("outstanding_balance")
    lookahead_window = Window.partitionBy("loan_id").orderBy(desc("month_end"))
    writeoff_window = Window.partitionBy("loan_id", "next_writeoff").orderBy(
        desc("month_end")
    )
    last_positive_balance = first(
        when(~is_written_off & (balance > 0), balance), True
    ).over(writeoff_window)

    has_writeoff_in_horizon = (
        calendar_months_between("month_end", "next_writeoff") <= horizon_months
    )
    has_finite_rate = F.abs("provision_rate") < float("inf")
    return (
        book.withColumn(
            "next_writeoff",
            F.min(when(is_written_off, col("month_end"))).over(lookahead_window),
        )
        .withColumn("last_owed", last_positive_balance)
        .filter(
            is_live()
            & (calendar_months_between("month_end", lit(today)) > horizon_months)
        )
        .groupBy("month_end", "stage")
        .agg(
            count("*").alias("loan_count"),
            count_if(has_writeoff_in_horizon).alias("writeoff_count"),
            total(balance).alias("balance"),
            total(balance * col("provision_rate"), where=has_finite_rate).alias(
                "provision"
            ),
            total("last_owed", where=has_writeoff_in_horizon).alias("loss"),
        )
        .withColumn("coverage", safe_divide("provision", "loss"))
    )
