"""Look up the total portfolio balance reported for the week of each transaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    date_sub,
    desc_nulls_first,
    desc_nulls_last,
    explode,
    lit,
    sequence,
    struct,
)

from bouncebook.operators.ranking import keep_first


def reported_balances(portfolio: DataFrame) -> DataFrame:
    """Return one balance per reporting date, taking the maximum for duplicate dates."""
    return portfolio.groupBy("as_of_date").agg(
        F.max("total_outstanding_balance").alias("portfolio_outstanding")
    )


def portfolio_calendar(portfolio: DataFrame, window_days: int) -> DataFrame:
    """Build a lookup table of balances by posting date, omitting dates that have none.

    The window is forward-looking and uses its latest reporting date rather than the nearest.
    """
    return (
        portfolio.withColumn(
            "days_ahead", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .withColumnRenamed("total_outstanding_balance", "portfolio_outstanding")
        .groupBy(date_sub("as_of_date", "days_ahead").alias("posted_date"))
        .agg(F.max(struct("as_of_date", "portfolio_outstanding")).alias("latest"))
        .select("posted_date", "latest.*")
    )


def portfolio_range_join(transactions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add each row's balance. The calendar has one row per day, so it is safe to broadcast."""
    return transactions.join(broadcast(calendar), "posted_date", "left")


def portfolio_attributes(joined: DataFrame) -> DataFrame:
    """Deduplicate the output of ``portfolio_range_join`` to one balance per transaction id.

    Each id gets the latest balance among its rows, or null if any of them is unmatched.
    """
    order_by = [
        desc_nulls_first("as_of_date"),
        desc_nulls_last("portfolio_outstanding"),
    ]
    latest = keep_first(
        joined.filter("transaction_id IS NOT NULL"), ["transaction_id"], order_by
    )
    return latest.select("transaction_id", "as_of_date", "portfolio_outstanding")
