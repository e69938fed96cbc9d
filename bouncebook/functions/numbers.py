"""Sums, ratios and casts with consistent null handling across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

_INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint")


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if either operand is null or the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount``, optionally over only the rows matching ``where``. An empty sum is 0."""
    values = amount if where is None else when(where, as_column(amount))
    return coalesce(F.sum(values), lit(0))


def safe_cast(value: Column | str, data_type: str) -> Column:
    """Cast ``value``, returning null if it is invalid or out of range.

    Casts to integral types round half away from zero, whereas Spark's built-in cast truncates.
    """
    value = as_column(value)
    if data_type in _INTEGRAL_TYPES:
        value = value.try_cast("decimal(19,0)")
    return value.try_cast(data_type)
