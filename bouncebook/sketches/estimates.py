"""Approximate distinct loan counts, quantiles and heavy hitters, using mergeable Spark sketches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from bouncebook.delinquency.attempts import filter_collection_lines
from bouncebook.functions.dates import month_start, posting_day
from bouncebook.functions.ledger import is_collection

# 2**14 HyperLogLog buckets give a standard error of about 0.8 percent.
_HLL_LOG_BUCKETS = 14
# A KLL sketch of this size has a normalized rank error of about 0.04 percent.
_KLL_SIZE = 8192
# With this many counters, the error in a loan's count is below 0.1 percent of all lines.
_LOANS_TRACKED = 4096

PERIOD_KINDS = ("week", "month", "year")


def daily_loan_sketches(ledger: DataFrame) -> DataFrame:
    """Compute daily line counts and HyperLogLog sketches of paying and bounced loans."""
    hashes = {
        "paying_loans": expr("if(is_reversal, NULL, xxhash64(loan_id))"),
        "bounced_loans": expr("if(is_reversal, xxhash64(loan_id), NULL)"),
    }
    return (
        filter_collection_lines(ledger)
        .groupBy("posted_date")
        .agg(
            count("*").alias("line_count"),
            *[
                hll_sketch_agg(col, _HLL_LOG_BUCKETS).alias(name)
                for name, col in hashes.items()
            ],
        )
    )


def _merged_estimates() -> list[Column]:
    return [
        coalesce(F.sum("line_count"), lit(0)).alias("line_count"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in ("paying_loans", "bounced_loans")
        ],
    ]


def loans_between(sketches: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Estimate distinct loan counts for an inclusive date range from ``daily_loan_sketches``."""
    in_range = sketches.filter(F.col("posted_date").between(start_date, end_date))
    return in_range.agg(*_merged_estimates())


def loans_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct loan counts per week, month and year from ``daily_loan_sketches``."""
    return (
        sketches.withColumn("period_kind", explode(lit(list(PERIOD_KINDS))))
        .groupBy("period_kind", expr("trunc(posted_date, period_kind) AS period_start"))
        .agg(*_merged_estimates())
    )


def amount_quantiles(
    ledger: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of line amounts by month and transaction type.

    Amounts are sketched as integer cents, so each estimate is an exact amount from the input.
    """
    sketches = (
        ledger.filter(is_collection() & isnotnull("posted_at"))
        .groupBy(
            month_start(posting_day("posted_at")).alias("month_start"),
            "transaction_type",
        )
        .agg(
            count("*").alias("line_count"),
            kll_sketch_agg_bigint(expr("bigint(debit_amount * 100)"), _KLL_SIZE).alias(
                "cents"
            ),
            F.max("debit_amount").alias("max_amount"),
        )
    )

    def quantile(percent: int) -> Column:
        cents = kll_sketch_get_quantile_bigint("cents", lit(percent / 100))
        return (
            (cents.cast("decimal(18,0)") / 100)
            .cast("decimal(18,2)")
            .alias(f"p{percent}_amount")
        )

    return sketches.select(
        "month_start",
        "transaction_type",
        "line_count",
        *map(quantile, percentiles),
        "max_amount",
    )


def heavy_hitter_loans(ledger: DataFrame) -> DataFrame:
    """Return the loans that account for roughly 1 percent or more of each month's reversals.

    The 0.75 percent threshold leaves a margin well above the sketch's error on both sides: every
    loan with at least 1 percent is reported, and none below 0.5 percent. At most 133 loans can
    qualify per month.
    """
    return (
        filter_collection_lines(ledger)
        .filter("is_reversal")
        .groupBy(month_start("posted_date").alias("month_start"))
        .agg(
            count("*").alias("month_lines"),
            expr(f"approx_top_k(loan_id, 200, {_LOANS_TRACKED}) AS frequent"),
        )
        .selectExpr(
            "month_start",
            "inline(frequent) AS (loan_id, estimated_lines)",
            "month_lines",
        )
        .filter("estimated_lines >= 0.0075 * month_lines")
    )
