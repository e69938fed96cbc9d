"""Expressions for classifying ledger lines. Comparisons are case- and whitespace-sensitive."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col

from bouncebook.functions.dates import midnight

# Ledger codes for scheduled instalments, manual payments and reversals.
REGULAR_REQUEST = "normal_payments"
MANUAL_REQUEST = "manual_payments"
PAYMENT_TYPES = ("Principal Paid", "Interest Paid")
REVERSAL_TYPE = "Reversal"


def line_loan_id() -> Column:
    """Return the line's ``loan_id``; some lines only record it in ``correlation_id``."""
    return coalesce("loan_guid", "correlation_id").alias("loan_id")


def _is_debit(request_type: str, *transaction_types: str) -> Column:
    return (
        col("transaction_type").isin(*transaction_types)
        & (col("request_type") == request_type)
        & (col("debit_amount") > 0)
    )


def is_payment() -> Column:
    """Return whether the line is a scheduled payment of principal or interest."""
    return _is_debit(REGULAR_REQUEST, *PAYMENT_TYPES)


def is_manual_payment() -> Column:
    """Return whether the line is a manual (unscheduled) payment of principal or interest."""
    return _is_debit(MANUAL_REQUEST, *PAYMENT_TYPES)


def is_reversal() -> Column:
    """Return whether the line reverses a scheduled instalment that bounced."""
    return _is_debit(REGULAR_REQUEST, REVERSAL_TYPE)


def is_collection() -> Column:
    """Return whether the line is a scheduled payment or a reversal."""
    return _is_debit(REGULAR_REQUEST, *PAYMENT_TYPES, REVERSAL_TYPE)


def is_posted_on_or_after(day: date) -> Column:
    """Return whether the line was posted on or after ``day``."""
    return col("posted_at") >= midnight(day)
