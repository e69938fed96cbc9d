"""Collection attempts derived from the ledger, including bounce streaks and net collections."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    expr,
    isnotnull,
    lead,
    least,
    struct,
    unix_date,
)

from bouncebook.functions.dates import posting_day
from bouncebook.functions.ledger import REVERSAL_TYPE, is_collection, line_loan_id
from bouncebook.functions.numbers import total
from bouncebook.operators.ordered import fold_sum, with_folds
from bouncebook.report.transactions import LOAN_DAY


def filter_collection_lines(ledger: DataFrame) -> DataFrame:
    """Return payment and reversal lines with a non-null loan ID and posting timestamp."""
    return (
        ledger.filter(is_collection() & isnotnull("posted_at"))
        .select(
            line_loan_id(),
            "money_transfer_id",
            "posted_at",
            posting_day("posted_at").alias("posted_date"),
            "debit_amount",
            (col("transaction_type") == REVERSAL_TYPE).alias("is_reversal"),
        )
        .filter("loan_id IS NOT NULL")
    )


def collection_attempts(ledger: DataFrame) -> DataFrame:
    """Return one row per loan and transfer, with its earliest posting time and a bounce flag."""
    return (
        filter_collection_lines(ledger)
        .filter("money_transfer_id IS NOT NULL")
        .groupBy("loan_id", "money_transfer_id")
        .agg(
            F.min("posted_at").alias("attempted_at"),
            bool_or("is_reversal").alias("bounced"),
        )
    )


def running_net_collections(ledger: DataFrame) -> DataFrame:
    """Compute payments net of reversals per loan and day, as cumulative and rolling 28-day totals.

    The windows run on daily aggregates, so partition size is bounded by the number of days.
    """
    is_reversal = col("is_reversal")
    net = col("paid_amount") - col("reversed_amount")
    window = Window.partitionBy("loan_id").orderBy(unix_date("posted_date"))
    return (
        filter_collection_lines(ledger)
        .groupBy(*LOAN_DAY)
        .agg(
            total("debit_amount", where=~is_reversal).alias("paid_amount"),
            total("debit_amount", where=is_reversal).alias("reversed_amount"),
        )
        .withColumns(
            {
                "net_to_date": F.sum(net).over(window),
                "net_earlier": F.sum(net).over(
                    window.rangeBetween(Window.unboundedPreceding, -28)
                ),
            }
        )
        .selectExpr(
            "* EXCEPT (net_earlier)", "net_to_date - nvl(net_earlier, 0) AS net_28_days"
        )
    )


def bounce_streaks(ledger: DataFrame, min_length: int = 2) -> DataFrame:
    """Find streaks of consecutive bounced transfers for each loan.

    Uses gaps-and-islands grouping: bounces with the same number of prior successful transfers form
    one streak. ``recovered`` is true if a successful transfer follows the streak.
    """
    success_count = fold_sum(expr("if(bounced, 0, 1)"))
    attempts_with_counts = with_folds(
        collection_attempts(ledger),
        ["loan_id"],
        ["attempted_at", "money_transfer_id"],
        successes_before=success_count,
        successes=success_count.over_whole_key(),
    )
    first_attempt = F.min(struct("attempted_at", "money_transfer_id"))
    return (
        attempts_with_counts.filter("bounced")
        .fillna(0, "successes_before")
        .groupBy("loan_id", "successes_before")
        .agg(
            first_attempt["money_transfer_id"].alias("first_transfer_id"),
            F.min("attempted_at").alias("started_at"),
            F.max("attempted_at").alias("ended_at"),
            count("*").alias("streak_length"),
            expr("max(successes > successes_before) AS recovered"),
        )
        .filter(col("streak_length") >= min_length)
        .drop("successes_before")
    )


def bounced_transfers(ledger: DataFrame) -> DataFrame:
    """Return the loan ID, date and transfer ID of each reversal where all three are non-null."""
    reversals = filter_collection_lines(ledger).filter(
        "is_reversal AND money_transfer_id IS NOT NULL"
    )
    return reversals.select(*LOAN_DAY, "money_transfer_id")


def bounce_alerts(
    transfers: DataFrame, window_days: int, min_transfers: int
) -> DataFrame:
    """Return reversal dates where a loan's rolling distinct bounce count meets ``min_transfers``.

    Each reversal emits a +1 delta on its posted date and a -1 delta when it leaves the window or
    the same transfer is reversed again. The running sum of the deltas is the distinct transfer
    count. In both window specs, a partition holds at most one row per day.
    """
    transfer_window = Window.partitionBy("loan_id", "money_transfer_id").orderBy(
        "posted_date"
    )
    expiry_date = least(
        date_add("posted_date", window_days), lead("posted_date").over(transfer_window)
    )
    running_window = Window.partitionBy("loan_id").orderBy("alert_date")
    return (
        transfers.distinct()
        .withColumn("stops", expiry_date)
        .selectExpr(
            "loan_id", "stack(2, posted_date, 1, stops, -1) AS (alert_date, step)"
        )
        .groupBy("loan_id", "alert_date")
        .agg(F.sum("step").alias("change"), expr("max(step) > 0 AS has_reversal"))
        .withColumn("transfer_count", F.sum("change").over(running_window))
        .filter(col("has_reversal") & (col("transfer_count") >= min_transfers))
        .select("loan_id", "alert_date", "transfer_count")
    )
