"""Top-N row selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, row_number

SortOrder = Sequence[Column | str]


def sort_columns(order: SortOrder) -> list[Column]:
    """Convert ``order`` to sort expressions. Plain column names sort ascending with nulls last."""
    return [
        asc_nulls_last(column) if isinstance(column, str) else column
        for column in order
    ]


def keep_top(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit both before and after the shuffle, so even a skewed key shuffles at most
    ``limit`` rows from each input partition. Null keys form one group.
    """
    window = Window.partitionBy(*keys).orderBy(*sort_columns(order))
    return df.withColumn(rank_col, row_number().over(window)).filter(
        f"`{rank_col}` <= {limit:d}"
    )


def keep_first(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``."""
    return keep_top(df, keys, order, 1, "_rank").drop("_rank")
