"""Roll rates between delinquency stages, and the long-run outcome probabilities they imply."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, last_day, lead, when

from bouncebook.functions.numbers import safe_divide, total
from bouncebook.operators.literals import create_dataframe
from bouncebook.portfolio.book import DPD_STAGES, FINAL_STAGES, WRITTEN_OFF, is_live

MISSING = "missing"
STAGES = (*DPD_STAGES, "unknown", *FINAL_STAGES)


def dpd_roll_rates(book: DataFrame, last_month_end: date) -> DataFrame:
    """Compute count and balance roll rates from each live stage to the next month end's stage.

    The book has one row per loan and month, which bounds the size of each loan's window partition.
    """
    loan_window = Window.partitionBy("loan_id").orderBy("month_end")
    has_next = lead("month_end").over(loan_window) == last_day(date_add("month_end", 1))
    from_stage_window = Window.partitionBy("month_end", "from_stage")
    return (
        book.withColumn("to_stage", when(has_next, lead("stage").over(loan_window)))
        .fillna(MISSING, "to_stage")
        .filter(is_live() & (col("month_end") < last_month_end))
        .groupBy("month_end", col("stage").alias("from_stage"), "to_stage")
        .agg(
            F.count("*").alias("loan_count"),
            total("outstanding_balance").alias("balance"),
        )
        .withColumns(
            {
                "roll_rate": safe_divide(
                    "loan_count", F.sum("loan_count").over(from_stage_window)
                ),
                "balance_roll_rate": safe_divide(
                    "balance", F.sum("balance").over(from_stage_window)
                ),
            }
        )
    )


def eventual_writeoff_probability(roll_rates: DataFrame) -> DataFrame:
    """Estimate outcome probabilities by stage from a Markov chain of pooled monthly transitions.

    Spark aggregates the transitions, so the driver only handles a matrix of at most 9 x 9 stages.
    """
    pooled_transitions = (
        roll_rates.filter(col("to_stage") != MISSING)
        .groupBy("from_stage", "to_stage")
        .agg(F.sum("loan_count"))
    )
    transition_counts = np.zeros((len(STAGES), len(STAGES)), dtype=np.int64)
    for from_stage, to_stage, count in pooled_transitions.collect():
        transition_counts[STAGES.index(from_stage), STAGES.index(to_stage)] = count
    row_totals = transition_counts.sum(axis=1)
    transition_matrix = _normalize_rows(transition_counts + np.diag(row_totals == 0))
    annual_matrix = np.linalg.matrix_power(transition_matrix, 12)
    limiting_matrix = _limiting_probabilities(transition_matrix)
    rows = [
        (
            stage,
            int(row_totals[i]),
            float(annual_matrix[i, STAGES.index(WRITTEN_OFF)]),
            *[
                float(limiting_matrix[i, STAGES.index(outcome)])
                for outcome in FINAL_STAGES
            ],
        )
        for i, stage in enumerate(STAGES)
        if row_totals[i]
    ]
    outcome_fields = ", ".join(
        f"eventually_{outcome} double" for outcome in FINAL_STAGES
    )
    schema = f"stage string, move_count bigint, writeoff_in_12_months double, {outcome_fields}"
    return create_dataframe(roll_rates.sparkSession, rows, schema)


def _normalize_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)


def _limiting_probabilities(matrix: np.ndarray) -> np.ndarray:
    """Return the 2**64-step transition matrix. Unlike a linear solve, this allows closed cycles."""
    for _ in range(64):
        matrix = _normalize_rows(matrix @ matrix)
    return matrix
