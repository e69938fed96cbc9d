"""Row filters and column selection that expose dashboard controls as typed arguments."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, month

Condition = Column | str


def as_condition(condition: Condition) -> Column:
    """Normalize a predicate, given as a Column or SQL string, to a Column."""
    return expr(condition) if isinstance(condition, str) else condition


def select_segment(
    df: DataFrame, condition: Condition, months: Collection[int] | None = None
) -> DataFrame:
    """Return the rows that satisfy ``condition`` and were posted in one of the calendar ``months``.

    Rows where the condition is null are excluded. If ``months`` is None, all months are included.
    """
    filtered = df.filter(as_condition(condition))
    if months is None:
        return filtered
    if not set(months) <= set(range(1, 13)):
        raise ValueError(f"months run from 1 to 12, got {list(months)}")
    return filtered.filter(month("posted_date").isin(list(months)))


def project_except(df: DataFrame, *columns: str) -> DataFrame:
    """Drop the given columns. Unlike ``drop``, raise ValueError if a column does not exist."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"no such columns: {', '.join(missing)}")
    return df.drop(*columns)
