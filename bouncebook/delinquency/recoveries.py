"""Allocation of merchants' manual payments to bounces, regardless of platform resolution status."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, isnotnull, lit, when

from bouncebook.functions.dates import posting_day
from bouncebook.functions.ledger import is_manual_payment, line_loan_id
from bouncebook.functions.numbers import total
from bouncebook.operators.ordered import fold_max, fold_min, fold_sum, with_folds
from bouncebook.report.episodes import EVENT_ORDER
from bouncebook.report.events import EVENT_KEY
from bouncebook.report.transactions import LOAN_DAY
from bouncebook.runtime.scratch import materialize

_BOUNCE_COLUMNS = (*EVENT_KEY, *LOAN_DAY, "amount", "resolved_date")


def allocate_recoveries(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Allocate each loan's manual payments to its bounces in FIFO order, discarding overpayments.

    Adds ``recovered_amount``, and ``recovered_date`` once a bounce is paid in full. Bounces
    recorded on both platforms are deduplicated, keeping platform B's record.

    Bounces and recoveries are each converted to a cumulative amount per loan, ``level``. Sorting
    their union by ``level`` matches payments to bounces without a range join.
    """
    valid_events = (
        events.filter("amount > 0").dropna(subset=LOAN_DAY).select(*_BOUNCE_COLUMNS)
    )
    a_events, b_events = (
        valid_events.filter(col("nsf_source") == platform) for platform in "AB"
    )
    b_ids = b_events.select("b_transaction_id")
    bounces = materialize(
        b_events.unionByName(a_events.join(b_ids, "b_transaction_id", "left_anti"))
    )

    cumulative_bounces = with_folds(
        bounces, ["loan_id"], EVENT_ORDER, before=fold_sum("amount")
    )
    cumulative_bounces = cumulative_bounces.selectExpr(
        *_BOUNCE_COLUMNS, "nvl(before, 0) + amount AS level"
    )
    matched = with_folds(
        cumulative_bounces.unionByName(
            _compute_cumulative_recoveries(bounces, ledger), allowMissingColumns=True
        ),
        ["loan_id"],
        [desc("level"), "paid_on"],
        recovered_date=fold_min("paid_on"),
        reached=fold_max(when(isnotnull("paid_on"), col("level"))).over_whole_key(),
    )
    recovered_amount_sql = (
        "greatest(least(nvl(reached, 0) - level + amount, amount), 0)"
    )
    return matched.filter("paid_on IS NULL").selectExpr(
        *_BOUNCE_COLUMNS,
        f"cast({recovered_amount_sql} AS decimal(28,2)) AS recovered_amount",
        "recovered_date",
    )


def _compute_cumulative_recoveries(bounces: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute cumulative payments minus the peak overpayment to date, per loan and payment date."""
    manual_payments = ledger.filter(is_manual_payment()).select(
        line_loan_id(), posting_day("posted_at").alias("posted_date"), "debit_amount"
    )
    running_window = Window.partitionBy("loan_id").orderBy("posted_date")
    return (
        bounces.unionByName(manual_payments.dropna(), allowMissingColumns=True)
        .groupBy(*LOAN_DAY)
        .agg(total("amount").alias("bounced"), total("debit_amount").alias("paid"))
        .withColumn("paid_so_far", F.sum("paid").over(running_window))
        .withColumn("ahead", col("paid_so_far") - F.sum("bounced").over(running_window))
        .withColumn("dropped", greatest(F.max("ahead").over(running_window), lit(0)))
        .filter("paid > 0")
        .selectExpr(
            "loan_id", "posted_date AS paid_on", "paid_so_far - dropped AS level"
        )
    )
