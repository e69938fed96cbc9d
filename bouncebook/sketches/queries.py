"""Approximate aggregation jobs over a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from bouncebook.runtime.scratch import scratch_path
from bouncebook.sketches import estimates
from bouncebook.sources.reader import read_source
from bouncebook.sources.store import TableStore

DAILY_SKETCHES = "daily_loan_sketches"


def approx_loans_affected(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct paying and bounced loans per week, month and year.

    The daily sketches are stored so that ``loans_between`` can query other date ranges later.
    """
    store = TableStore(spark, output_dir or scratch_path(spark))
    daily_sketches = estimates.daily_loan_sketches(
        read_source(spark, "ledger", source_dir)
    )
    stored_sketches = store.replace(DAILY_SKETCHES, daily_sketches)
    store.commit()
    return estimates.loans_per_period(stored_sketches)


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate quantiles of ledger line amounts by month and transaction type."""
    return estimates.amount_quantiles(read_source(spark, "ledger", source_dir))


def approx_heavy_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the heavy-hitter loans with enough reversals to skew a month's bounce rate."""
    return estimates.heavy_hitter_loans(read_source(spark, "ledger", source_dir))
