"""Columns derived from a loan's terms, rating or state."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_replace,
    substring_index,
    trim,
    try_element_at,
    when,
)

from bouncebook.functions.numbers import as_column, safe_divide

# Instalments per year by repayment schedule. The term in months is undefined for other schedules.
INSTALMENTS_PER_YEAR = {"daily": 365, "weekly": 52, "bi-weekly": 26}


def effective_dpd(
    overridden_dpd: Column | str = "overridden_dpd",
    system_dpd: Column | str = "final_delinquency",
) -> Column:
    """Return days past due, preferring the manual override to the system value."""
    return coalesce(overridden_dpd, system_dpd)


def percentage_paid(principal: Column | str, new_cash: Column | str) -> Column:
    """Return the fraction of disbursed cash that has been repaid, without clamping to 0..1."""
    return 1 - safe_divide(principal, new_cash)


def client_type(existing_customer: Column | str) -> Column:
    """Return 'Existing' for a returning merchant and 'New' otherwise, including for null."""
    return when(as_column(existing_customer) == 1, "Existing").otherwise("New")


def instalments_per_month(schedule: Column | str) -> Column:
    """Return the average number of instalments per month for a repayment schedule."""
    per_month = map_from_arrays(
        lit(list(INSTALMENTS_PER_YEAR)),
        lit([instalments / 12 for instalments in INSTALMENTS_PER_YEAR.values()]),
    )
    return try_element_at(per_month, schedule)


def resolution_time(is_resolved: Column | str, *timestamps: Column | str) -> Column:
    """Return the first non-null timestamp for a resolved bounce, or null if it is unresolved."""
    return when(as_column(is_resolved), coalesce(*timestamps))


def return_reason(description: Column | str) -> Column:
    """Extract the bank's return reason from a bounce description, normalizing case and whitespace.

    Trace numbers are removed, as are agent notes in parentheses or after a ``|``.
    """
    reason = lower(substring_index(description, "|", 1))
    cleaned_reason = regexp_replace(reason, r"\([^()]*\)|[0-9]+", "")
    return nullif(trim(regexp_replace(cleaned_reason, r"\s+", " ")), lit(""))
