"""Loan book jobs that run on a directory of raw tables.

When given the report's ``output_dir``, a job reuses the stages stored there.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from bouncebook.portfolio import (
    backtest,
    book,
    provisions,
    renewals,
    roll_rates,
    vintages,
)
from bouncebook.report.stages import Stages
from bouncebook.settings import DEFAULTS, Settings
from bouncebook.sources.reader import Sources, read_source


def month_end_loan_book(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each loan's delinquency stage, balance and provision rate at every month end."""
    return book.month_end_loan_book(
        read_source(spark, "loan_snapshots", source_dir), settings
    )


def dpd_roll_rates(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute roll rates between delinquency stages from one month end to the next."""
    last_month_end = settings.today.replace(day=1) - timedelta(days=1)
    loan_book = month_end_loan_book(spark, source_dir, settings=settings)
    return roll_rates.dpd_roll_rates(loan_book, last_month_end)


def eventual_writeoff_probability(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the probability that a loan in each stage ends up closed, settled or written off."""
    transitions = dpd_roll_rates(spark, source_dir, settings=settings)
    return roll_rates.eventual_writeoff_probability(transitions)


def portfolio_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the reported portfolio balance with the balance rebuilt from loan versions."""
    sources = Sources.in_folder(spark, source_dir)
    return book.portfolio_reconciliation(
        sources["loan_snapshots"], sources["portfolio_snapshots"]
    )


def origination_vintage_curve(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the cumulative share of loans that bounced, by funding month and months on book."""
    stages = Stages(spark, source_dir, output_dir, settings)
    events = stages.events()
    return vintages.origination_vintage_curve(stages.sources["loans"], events, settings)


def writeoff_after_first_nsf(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the share of loans written off within a year of their earliest bounce."""
    stages = Stages(spark, source_dir, output_dir, settings)
    events = stages.events()
    return vintages.writeoff_after_first_nsf(
        events, stages.sources["loan_snapshots"], settings
    )


def provision_roll_forward(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each month's change in the loss provision by movement type."""
    loan_book = month_end_loan_book(spark, source_dir, settings=settings)
    return provisions.provision_roll_forward(loan_book, book.month_ends(settings))


def provision_backtest(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each month end's provision with the next 12 months of write-offs, by stage."""
    loan_book = month_end_loan_book(spark, source_dir, settings=settings)
    return backtest.provision_backtest(loan_book, settings.today)


def renewal_risk_review(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report returning merchants' outstanding balance and bounce history as of each new funding."""
    stages = Stages(spark, source_dir, output_dir, settings)
    loans = stages.sources["loans"]
    snapshots = stages.sources["loan_snapshots"]
    return renewals.renewal_risk_review(loans, stages.events(), snapshots, settings)
