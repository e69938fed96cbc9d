"""Date arithmetic that does not depend on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_date,
    date_add,
    date_sub,
    datediff,
    expr,
    extract,
    lit,
    month,
    to_date,
    trunc,
    weekofyear,
    year,
)


def midnight(day: date) -> Column:
    """Return the start of ``day`` as a timestamp without a time zone."""
    return expr(f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'")


def posting_day(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return to_date(timestamp)


def last_midnight_before(timestamp: Column) -> Column:
    """Return the latest date whose midnight is strictly before ``timestamp``."""
    return to_date(timestamp - expr("INTERVAL 1 MICROSECOND"))


def first_midnight_from(timestamp: Column) -> Column:
    """Return the earliest date whose midnight is at or after ``timestamp``."""
    return date_add(last_midnight_before(timestamp), 1)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of days from ``start`` to ``end``, ignoring the time of day."""
    return datediff(end, start)


def days_before(days: int, reference_date: Column | str | None = None) -> Column:
    """Subtract ``days`` from ``reference_date``, which defaults to the current date."""
    return date_sub(current_date() if reference_date is None else reference_date, days)


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of month boundaries from ``start`` to ``end``."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def week_monday(day: Column | str) -> Column:
    """Return the Monday of the ISO week."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(day, "month")


def iso_calendar(day: Column | str) -> dict[str, Column]:
    """Return the reporting calendar columns: ISO week, calendar month and ISO year (a string).

    The ISO and calendar years can differ: 2024-12-30 is week 1 of '2025' but month 12.
    """
    return {
        "posted_week": weekofyear(day),
        "posted_month": month(day),
        "posted_year": extract(lit("YEAROFWEEK"), day).cast("string"),
    }
