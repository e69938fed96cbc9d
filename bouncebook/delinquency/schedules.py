"""Reconciliation of loan instalment schedules with collection attempts in the ledger."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    sequence,
    try_element_at,
    when,
)

from bouncebook.delinquency.attempts import collection_attempts
from bouncebook.functions.dates import days_between, posting_day
from bouncebook.portfolio.book import FINAL_STAGES
from bouncebook.report.origination import loan_terms
from bouncebook.settings import Settings

# Days between instalments for each repayment schedule. Other schedules are not tracked.
PERIOD_DAYS = {"daily": 1, "weekly": 7, "bi-weekly": 14}

_INSTALMENT_KEY = ["loan_id", "instalment_number"]


def _get_loan_schedules(loans: DataFrame) -> DataFrame:
    period_map = map_from_arrays(
        lit(list(PERIOD_DAYS)), lit(list(PERIOD_DAYS.values()))
    )
    period = try_element_at(period_map, "repayment_schedule").alias("period")
    funded_date = posting_day("loan_deposited_at").alias("funded")
    return (
        loan_terms(loans)
        .select("loan_id", funded_date, period, "loan_term_length")
        .dropna()
    )


def _instalment_number_as_of(as_of_date: Column | str) -> Column:
    """Return the number of the latest instalment due on or before ``as_of_date``."""
    return floor(days_between("funded", as_of_date) / col("period")).cast("int")


def instalments_due(
    loans: DataFrame, snapshots: DataFrame, settings: Settings
) -> DataFrame:
    """Generate instalments due in the reporting period, before each loan's first terminal state."""
    loan_end_dates = (
        snapshots.filter(col("state").isin(*FINAL_STAGES))
        .groupBy(col("loan_guid").alias("loan_id"))
        .agg((posting_day(F.min("dbt_valid_from")) - 1).alias("last_live_day"))
    )
    first_instalment = greatest(
        _instalment_number_as_of(lit(settings.report_start) - 1) + 1, lit(1)
    )
    last_day = least("last_live_day", lit(settings.last_day))
    last_instalment = least(_instalment_number_as_of(last_day), "loan_term_length")
    return (
        _get_loan_schedules(loans)
        .join(loan_end_dates, "loan_id", "left")
        .filter(first_instalment <= last_instalment)
        .withColumn(
            "instalment_number", explode(sequence(first_instalment, last_instalment))
        )
        .selectExpr(
            *_INSTALMENT_KEY, "date_add(funded, instalment_number * period) AS due_date"
        )
    )


def track_instalments(
    instalments: DataFrame, loans: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Add attempt counts, a collection status and a running count of uncollected instalments.

    Each attempt is assigned to the latest instalment due at the time. An instalment is
    ``collected`` if any attempt succeeded. A loan has at most one instalment per day, so window
    partition size is bounded by the number of days.
    """
    attempts = (
        collection_attempts(ledger)
        .join(_get_loan_schedules(loans), "loan_id")
        .groupBy(
            "loan_id",
            _instalment_number_as_of("attempted_at").alias("instalment_number"),
        )
        .agg(
            count("*").alias("attempt_count"),
            count_if("bounced").alias("bounced_count"),
        )
    )
    is_missed = col("attempt_count") == col("bounced_count")
    status = when(col("attempt_count") == 0, "not attempted").when(is_missed, "bounced")
    running_window = Window.partitionBy("loan_id").orderBy("instalment_number")
    return (
        instalments.join(attempts, _INSTALMENT_KEY, "left")
        .fillna(0, ["attempt_count", "bounced_count"])
        .withColumn("status", status.otherwise("collected"))
        .withColumn("uncollected_to_date", count_if(is_missed).over(running_window))
    )
