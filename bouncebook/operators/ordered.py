"""Skew-resistant window functions that do not need all rows of a key in one task.

``Window.partitionBy(loan)`` sends each loan to a single task, even if it has a third of the rows.
This module instead range-partitions by key and sort order, which splits a skewed key into
consecutive, normally sized slices. Windows are evaluated within each slice. The carryover from the
key's other slices is computed from one summary row per key and slice, and merged in afterwards.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_first,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from bouncebook.operators.joins import lookup
from bouncebook.operators.ranking import SortOrder, sort_columns
from bouncebook.runtime.scratch import cut_lineage

_SLICE_COL = "_slice"
_POSITION_COL = "_position"


@dataclass(frozen=True)
class Fold:
    """An aggregate over a key's preceding rows that can be merged from partial results.

    Like Spark's built-in aggregates, it ignores nulls and returns null for empty input.
    """

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    whole_key: bool = False

    def over_whole_key(self) -> "Fold":
        """Return this aggregate over all rows of the key, including current and following rows."""
        # In this case the carryover already includes the slice's own rows.
        return replace(
            self,
            whole_key=True,
            combine=lambda partial, total: coalesce(total, partial),
        )

    def along(self, value: Column | str, window: WindowSpec) -> Column:
        """Aggregate ``value`` over an ordered window, using this fold's window frame."""
        frame_end = Window.unboundedFollowing if self.whole_key else -1
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def fold_min(value: Column | str) -> Fold:
    """Return a fold that computes the minimum."""
    return Fold(value, F.min, least)


def fold_max(value: Column | str) -> Fold:
    """Return a fold that computes the maximum."""
    return Fold(value, F.max, greatest)


def fold_sum(value: Column | str) -> Fold:
    """Return a fold that computes the sum."""
    return Fold(value, F.sum, lambda left, right: coalesce(left + right, left, right))


def fold_previous(column: str) -> Fold:
    """Return a fold that gives the previous row's value, even if null, like ``lag``."""
    return Fold(
        struct(_POSITION_COL, column),
        F.max,
        lambda left, right: greatest(left, right)[column],
    )


def with_folds(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, **folds: Fold
) -> DataFrame:
    """Add one column per fold, computed in ``order`` within each key. Null keys form one group."""
    return _apply_folds(_sort_into_slices(rows, [*keys, *order]), keys, folds).drop(
        _SLICE_COL, _POSITION_COL
    )


def sort_with_rank(rows: DataFrame, key: str, descending: bool = False) -> DataFrame:
    """Sort globally by ``key``, treating null as the largest value, and prepend ``sort_rank``.

    The rank is 1 plus the number of rows that sort strictly earlier, so ties share a rank.
    """
    sliced = _sort_into_slices(rows, [desc_nulls_first(key) if descending else key])
    preceding_slices = Window.orderBy(_SLICE_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_count = coalesce(F.sum("size").over(preceding_slices), lit(0))
    # Offsets that convert a position to a global row number. There is one row per slice, so the
    # unpartitioned window and the broadcast are small.
    offsets = (
        sliced.groupBy(_SLICE_COL)
        .agg(count("*").alias("size"), F.min(_POSITION_COL).alias("start"))
        .select(_SLICE_COL, (preceding_count + 1 - col("start")).alias("_shift"))
    )
    first_row = fold_min(struct(_POSITION_COL, _SLICE_COL)).over_whole_key()
    return (
        _apply_folds(sliced, [key], {"_first": first_row})
        .withColumn(_SLICE_COL, col("_first")[_SLICE_COL])
        .join(broadcast(offsets), _SLICE_COL)
        .orderBy(_POSITION_COL)
        .select(expr(f"_first.{_POSITION_COL} + _shift AS sort_rank"), *rows.columns)
    )


def _sort_into_slices(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Sort the rows and add a slice ID and a monotonically increasing position.

    The input partition ID breaks ties, so large groups of equal rows are split too. Range bounds
    are sampled, so the checkpoint ensures all downstream reads and retries see the same slices.
    """
    columns = sort_columns(order)
    return cut_lineage(
        rows.withColumn(_SLICE_COL, spark_partition_id())
        .repartitionByRange(*columns, _SLICE_COL)
        .sortWithinPartitions(*columns)
        .withColumns(
            {
                _SLICE_COL: spark_partition_id(),
                _POSITION_COL: monotonically_increasing_id(),
            }
        )
    )


def _apply_folds(
    sliced: DataFrame, keys: Sequence[str], folds: dict[str, Fold]
) -> DataFrame:
    slice_window = Window.partitionBy(*keys, _SLICE_COL).orderBy(_POSITION_COL)
    partial = sliced.withColumns(
        {name: fold.along(fold.value, slice_window) for name, fold in folds.items()}
    )
    if sliced.rdd.getNumPartitions() > 1:
        partial = lookup(
            partial,
            broadcast(_compute_slice_carryover(sliced, keys, folds)),
            [*keys, _SLICE_COL],
        )
    else:
        partial = partial.withColumns(
            {f"_inherited_{name}": lit(None) for name in folds}
        )
    result_cols = [
        fold.combine(col(name), col(f"_inherited_{name}")).alias(name)
        for name, fold in folds.items()
    ]
    return partial.select(*sliced.columns, *result_cols)


def _compute_slice_carryover(
    sliced: DataFrame, keys: Sequence[str], folds: dict[str, Fold]
) -> DataFrame:
    """Compute each slice's carryover for keys that span multiple slices.

    Only a slice's first and last keys can cross its boundaries, so it yields at most two rows.
    """
    summaries = sliced.groupBy(*keys, _SLICE_COL).agg(
        *[fold.aggregate(fold.value).alias(name) for name, fold in folds.items()]
    )
    key_window = Window.partitionBy(*keys)
    cross_slice_window = key_window.orderBy(_SLICE_COL)
    carryover = {
        f"_inherited_{name}": f.along(name, cross_slice_window)
        for name, f in folds.items()
    }
    return (
        summaries.withColumns({"_slices": count("*").over(key_window), **carryover})
        .filter("_slices > 1")
        .select(*keys, _SLICE_COL, *carryover)
    )
