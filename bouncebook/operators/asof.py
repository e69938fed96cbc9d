"""Backward as-of join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, col, lit, struct

from bouncebook.operators.ordered import fold_max, with_folds


def asof_join(
    df: DataFrame,
    history: DataFrame,
    key: str,
    time_column: str,
    history_time_column: str,
) -> DataFrame:
    """Join each row to the latest ``history`` entry for its key at or before ``time_column``.

    Both sides are unioned into one timeline and the latest entry is forward-filled, which avoids a
    many-to-many join on the key. Null keys and timestamps never match. Timestamp ties are broken
    by the greatest values in the remaining columns.
    """
    value_columns = [
        column for column in history.columns if column not in (key, history_time_column)
    ]
    entries = history.dropna(subset=[key, history_time_column]).select(
        key,
        col(history_time_column).alias(time_column),
        struct(history_time_column, *value_columns).alias("_entry"),
        lit(False).alias("_is_row"),
    )
    timeline = entries.unionByName(
        df.withColumn("_is_row", lit(True)), allowMissingColumns=True
    )
    order_by = [asc_nulls_first(time_column), "_is_row"]
    forward_filled = with_folds(timeline, [key], order_by, _latest=fold_max("_entry"))
    return forward_filled.filter("_is_row").select(*df.columns, "_latest.*")
