"""Range joins between dated rows and date spans.

A span has inclusive bounds ``first_day`` and ``last_day``; a null ``last_day`` is open-ended.
Joining on the key alone would compare every row of a high-volume loan with every span of that loan
in a single task. Instead, dates are grouped into 64-day buckets that become part of the join key,
so each row is compared only with nearby spans and a skewed key is distributed across its buckets.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import bit_or, broadcast, col, explode, expr, lit, sequence

from bouncebook.operators.joins import find_skewed_keys, lookup, lookup_with_duplicates
from bouncebook.operators.ranking import SortOrder, keep_first, sort_columns
from bouncebook.operators.sieve import bloom_mask_sql, bloom_filter
from bouncebook.runtime.scratch import materialize

# One day per bit of a bigint, so any set of days in a bucket fits in a single bitmask.
_BUCKET_DAYS = 64
_BUCKET_COL = "_bucket"

# Maximum number of spans per key sent to a single task without being deduplicated first.
_SPANS_PER_TASK = 10_000

# Maximum number of rows in the broadcast table of lookup dates. Must be a power of two.
_SLOTS = 1 << 20

# Inclusive date range expected to contain most dates. Affects performance only.
Period = tuple[date, date]


def _bucket_sql(date_expr: str) -> str:
    """Return SQL for the bucket number of a date."""
    return f"int(floor(unix_date({date_expr}) / {_BUCKET_DAYS}))"


def _covers_day_sql(date_col: str) -> str:
    """Return SQL that checks whether a segment in a date's bucket covers that date."""
    return f"bit_get(_days, pmod(unix_date({date_col}), {_BUCKET_DAYS})) = 1"


def _filter_valid_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the spans that have non-null keys and cover at least one day."""
    return spans.dropna(subset=list(keys)).filter(
        "first_day <= coalesce(last_day, first_day)"
    )


def _prefilter_by_bitmask(
    segments: DataFrame,
    mask_sql: str,
    bucketed: DataFrame,
    keys: Sequence[str],
    date_col: str,
) -> DataFrame:
    """Drop most segments whose bitmask matches no ``bucketed`` row, without shuffling them.

    Keys and buckets are hashed into a fixed number of slots. Each slot holds a bitmask of lookup
    dates and a Bloom mask of lookup keys; on dates alone, a long segment would match any occupied
    slot. Hash collisions only cause false positives, which the subsequent join discards.
    """
    columns = ", ".join([*[f"string(`{key}`)" for key in keys], _BUCKET_COL])
    slot = f"(xxhash64({columns}) & {_SLOTS - 1})"
    key_mask = bloom_mask_sql(f"xxhash64({columns})")
    slot_masks = bucketed.groupBy(expr(f"{slot} AS _slot")).agg(
        expr(
            f"bit_or(shiftleft(1L, pmod(unix_date({date_col}), {_BUCKET_DAYS}))) AS _asked"
        ),
        expr(f"bit_or({key_mask}) AS _askers"),
    )
    may_match = expr(
        f"{slot} = _slot AND ({mask_sql} & _asked) <> 0 AND ({key_mask} & ~_askers) = 0"
    )
    return segments.join(broadcast(slot_masks), may_match, "left_semi")


def _span_bitmask_sql() -> str:
    """Return SQL for a span's day bitmask, ORed across all of its buckets."""
    length = "datediff(last_day, first_day) + 1"
    mask = f"~shiftleft(-1L, {length})"
    offset = f"pmod(unix_date(first_day), {_BUCKET_DAYS})"
    rotated = f"shiftleft({mask}, {offset}) | shiftrightunsigned({mask}, {_BUCKET_DAYS} - {offset})"
    return f"if({length} < {_BUCKET_DAYS}, {rotated}, -1L)"


def interval_join(
    df: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    date_col: str,
    period: Period,
    how: str = "inner",
    few_rows: bool = False,
) -> DataFrame:
    """Join each row to every span of its key that covers ``date_col``. Null keys never match.

    Dates outside ``period`` are clamped to its first or last bucket, so a span ending in the year
    9999 costs no more than one ending today. Set ``few_rows`` when most spans match no row: ``df``
    is then scanned once more to filter those spans out before the shuffle.
    """
    min_bucket, max_bucket = (
        _bucket_sql(f"DATE '{bound.isoformat()}'") for bound in period
    )

    def get_clamped_bucket(column: str) -> Column:
        return expr(
            f"greatest(least({_bucket_sql(column)}, {max_bucket}), {min_bucket})"
        )

    buckets = sequence(get_clamped_bucket("first_day"), get_clamped_bucket("last_day"))
    segments = _filter_valid_spans(spans, keys).withColumn(
        _BUCKET_COL, explode(buckets)
    )
    in_span = (
        f"first_day <= {date_col} AND (last_day IS NULL OR {date_col} <= last_day)"
    )
    bucketed = df.withColumn(_BUCKET_COL, get_clamped_bucket(date_col))
    if few_rows:
        segments = _prefilter_by_bitmask(
            segments, _span_bitmask_sql(), bucketed, keys, date_col
        )
    # Spark's size estimate ignores the explode, so hint a sort-merge join to prevent a broadcast.
    joined = lookup_with_duplicates(
        bucketed.hint("merge"), segments, [*keys, _BUCKET_COL], how, in_span
    )
    return joined.drop(_BUCKET_COL, "first_day", "last_day")


def _explode_requested_buckets(spans: DataFrame, lookup_dates: DataFrame) -> DataFrame:
    """Explode each span into one row per overlapping bucket that contains a lookup date."""
    # Safe to collect: there are only about six buckets per year.
    buckets = lookup_dates.selectExpr(
        f"collect_set({_bucket_sql(lookup_dates.columns[0])})"
    ).first()[0]
    bucket_array = f"cast(array({', '.join(map(str, sorted(buckets)))}) AS array<int>)"
    in_span = (
        f"b BETWEEN {_bucket_sql('first_day')} AND nvl({_bucket_sql('last_day')}, b)"
    )
    return spans.withColumn(
        _BUCKET_COL, expr(f"explode(filter({bucket_array}, b -> {in_span}))")
    )


def _explode_period_buckets(
    spans: DataFrame, lookup_dates: DataFrame, period: Period
) -> DataFrame:
    """Explode each span into one row per overlapping bucket in the period.

    Outlier dates, such as mistyped years, add buckets only for the keys that have them. They are
    found with a filter that the scan can evaluate from file statistics.
    """
    date_col, *keys = lookup_dates.columns
    epoch = date(1970, 1, 1)
    min_bucket, max_bucket = ((bound - epoch).days // _BUCKET_DAYS for bound in period)
    low = f"greatest({_bucket_sql('first_day')}, {min_bucket})"
    high = f"least({_bucket_sql('last_day')}, {max_bucket})"
    period_spans = spans.filter(f"{low} <= {high}").withColumn(
        _BUCKET_COL, expr(f"explode(sequence({low}, {high}))")
    )
    start, end = (
        epoch + timedelta(days=_BUCKET_DAYS * bucket)
        for bucket in (min_bucket, max_bucket + 1)
    )
    outliers = (
        lookup_dates.filter((col(date_col) < start) | (col(date_col) >= end))
        .selectExpr(*keys, f"{_bucket_sql(date_col)} AS {_BUCKET_COL}")
        .distinct()
    )
    return (
        period_spans
        if outliers.isEmpty()
        else period_spans.unionByName(spans.join(outliers, keys))
    )


def _split_into_segments(
    spans: DataFrame,
    keys: Sequence[str],
    lookup_dates: DataFrame,
    period: Period | None = None,
) -> DataFrame:
    """Split each span into one segment per bucket that may be queried, with a bitmask of its days.

    Without ``period``, ``lookup_dates`` is a single date column that is scanned in full and applies
    to every key. With ``period``, it is a date column followed by the key columns.
    """
    spans = _filter_valid_spans(spans, keys)
    if period is None:
        return _to_segments(_explode_requested_buckets(spans, lookup_dates))
    return _to_segments(_explode_period_buckets(spans, lookup_dates, period))


def split_short_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split spans known to be short into all their segments, without needing lookup dates."""
    buckets = (
        f"explode(sequence({_bucket_sql('first_day')}, {_bucket_sql('last_day')}))"
    )
    return _to_segments(
        _filter_valid_spans(spans, keys).withColumn(_BUCKET_COL, expr(buckets))
    )


def prefilter_segments(
    segments: DataFrame, df: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Keep the segments that match a key and date in ``df``. May include false positives."""
    return _prefilter_by_bitmask(
        segments,
        "_days",
        df.withColumn(_BUCKET_COL, expr(_bucket_sql(date_col))),
        keys,
        date_col,
    )


def _to_segments(bucketed: DataFrame) -> DataFrame:
    bucket_start = f"{_BUCKET_COL} * {_BUCKET_DAYS}"
    start_offset, end_offset = (
        f"unix_date({bound}) - {bucket_start}" for bound in ("first_day", "last_day")
    )
    start_mask = f"shiftleft(-1L, greatest({start_offset}, 0))"
    end_mask = (
        f"shiftrightunsigned(-1L, greatest({_BUCKET_DAYS - 1} - ({end_offset}), 0))"
    )
    return bucketed.filter(
        f"{start_offset} < {_BUCKET_DAYS} AND nvl({end_offset}, 0) >= 0"
    ).selectExpr(
        "* EXCEPT (first_day, last_day)", f"{start_mask} & {end_mask} AS _days"
    )


@dataclass(frozen=True)
class SpanIndex:
    """An index of spans with overlaps resolved, so each key and date maps to at most one span.

    A lookup is then a many-to-one join, with no row fan-out and no extra shuffle to choose among
    matches. The index is valid only for the lookup dates it was built for.
    """

    pieces: DataFrame
    keys: Sequence[str]

    @classmethod
    def of_best(
        cls,
        spans: DataFrame,
        keys: Sequence[str],
        order: SortOrder,
        lookup_dates: DataFrame,
        period: Period | None = None,
        own_days_only: bool = False,
    ) -> "SpanIndex":
        """Build an index that assigns each date to the first span, by ``order``, that covers it.

        Segments of non-skewed keys are shuffled once for both steps of ``of_best_pieces``. Only
        skewed keys need a shuffle per step.

        Set ``own_days_only`` when each key is queried only for its own ``lookup_dates``, which must
        then include the key columns. Most segments in other buckets are dropped before the shuffle.
        """
        segments, key = _split_into_segments(spans, keys, lookup_dates, period), keys[0]
        if own_days_only:
            lookup_buckets = lookup_dates.withColumn(
                _BUCKET_COL, expr(_bucket_sql(lookup_dates.columns[0]))
            )
            segments = bloom_filter(segments, lookup_buckets, [*keys, _BUCKET_COL])
        skewed_keys = find_skewed_keys(spans, key, _SPANS_PER_TASK)
        if skewed_keys is None:
            return cls.of_best_pieces(segments.repartition(key), keys, order)
        unskewed, skewed = (
            lookup(segments, skewed_keys, [key], how)
            for how in ("left_anti", "left_semi")
        )
        unskewed, skewed = (
            cls.of_best_pieces(subset, keys, order)
            for subset in (unskewed.repartition(key), skewed)
        )
        return cls(unskewed.pieces.unionByName(skewed.pieces), keys)

    @classmethod
    def of_best_pieces(
        cls, segments: DataFrame, keys: Sequence[str], order: SortOrder
    ) -> "SpanIndex":
        """Build the same index as ``of_best`` from spans already split into segments.

        Segments with the same bitmask are first deduplicated by ``order``, leaving at most 2,080
        per key and bucket. Each then keeps only the days that no higher-ranked segment covers.
        """
        preceding_window = (
            Window.partitionBy(*keys, _BUCKET_COL)
            .orderBy(*sort_columns(order))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        disjoint_segments = (
            keep_first(segments, [*keys, _BUCKET_COL, "_days"], order)
            .withColumn("_taken", bit_or("_days").over(preceding_window))
            .selectExpr("* EXCEPT (_days, _taken)", "_days & ~nvl(_taken, 0) AS _days")
            .filter("_days <> 0")
        )
        return cls(disjoint_segments, keys)

    @classmethod
    def of_any(
        cls,
        spans: DataFrame,
        keys: Sequence[str],
        lookup_dates: DataFrame,
        period: Period | None = None,
    ) -> "SpanIndex":
        """Build an index that records only whether any span covers a date, in ``covered``."""
        merged = (
            _split_into_segments(spans, keys, lookup_dates, period)
            .groupBy(*keys, _BUCKET_COL)
            .agg(bit_or("_days").alias("_days"), lit(True).alias("covered"))
        )
        return cls(merged, keys)

    def materialized(self) -> "SpanIndex":
        """Return a materialized copy of the index for reuse across lookups."""
        return replace(self, pieces=materialize(self.pieces))

    def near(self, df: DataFrame, date_col: str) -> "SpanIndex":
        """Return a pruned index that gives the same lookup results for ``df``."""
        return replace(
            self, pieces=prefilter_segments(self.pieces, df, self.keys, date_col)
        )

    def attach(self, df: DataFrame, date_col: str, how: str = "left") -> DataFrame:
        """Add the columns of the span that matches each row's key and ``date_col``."""
        return self._join(df, self.keys, date_col, how)

    def attach_daily(self, df: DataFrame, date_col: str) -> DataFrame:
        """Like ``attach``, for input with at most one row per key and date.

        The date range then bounds the rows per key on both sides, so the key alone is the join key.
        The result stays partitioned by it, so a subsequent join on the key needs no shuffle.
        """
        right_keys = {key: f"_right_{key}" for key in self.keys}
        keys_match = " AND ".join(
            f"`{left}` = `{right}`" for left, right in right_keys.items()
        )
        offset = f"unix_date({date_col}) - {_BUCKET_COL} * {_BUCKET_DAYS}"
        condition = f"{keys_match} AND {offset} >= 0 AND {offset} < {_BUCKET_DAYS} AND {_covers_day_sql(date_col)}"
        segments = self.pieces.withColumnsRenamed(right_keys)
        joined = df.repartition(*self.keys).join(segments, expr(condition), "left")
        return joined.drop(*right_keys.values(), _BUCKET_COL, "_days")

    def on_days(self, lookup_dates: DataFrame) -> DataFrame:
        """Return one row per covered key and date. Distinct dates are few enough to broadcast."""
        return self._join(
            broadcast(lookup_dates.distinct()), [], lookup_dates.columns[0], "inner"
        )

    def _join(
        self, df: DataFrame, keys: Sequence[str], date_col: str, how: str
    ) -> DataFrame:
        bucketed = df.withColumn(_BUCKET_COL, expr(_bucket_sql(date_col)))
        joined = lookup(
            bucketed, self.pieces, [*keys, _BUCKET_COL], how, _covers_day_sql(date_col)
        )
        return joined.drop(_BUCKET_COL, "_days")
