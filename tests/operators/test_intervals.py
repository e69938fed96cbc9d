"""Test bucketed interval joins against a nested-loop reference."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest

from bouncebook.operators.intervals import SpanIndex, interval_join
from tests.comparison import values
from tests.made_up import make_df

_rng = random.Random(3)
KEYS = ["hot", "hot", "hot", "a", "b", None]


def _random_date() -> date:
    # Sample around the Unix epoch to cover both negative and positive day numbers.
    return date(1970, 1, 1) + timedelta(days=_rng.randint(-200, 200))


def _random_interval(rank: int) -> tuple:
    start = _random_date()
    end_dates = [
        start + timedelta(days=length) for length in (-1, 0, 1, 20, 63, 64, 65, 130)
    ]
    return (
        _rng.choice(KEYS),
        start,
        _rng.choice([*end_dates, *end_dates, None, date.max]),
        rank,
    )


INTERVALS = [_random_interval(rank) for rank in range(80)] + [("a", None, date.max, 80)]
ROWS = [(_rng.choice(KEYS), _random_date()) for _ in range(700)] + [
    ("hot", None),
    ("hot", date.max),
]


def get_covering_interval_ranks(key: str | None, day: date | None) -> list[int]:
    return [
        rank
        for interval_key, start, end, rank in INTERVALS
        if key
        and day
        and start
        and interval_key == key
        and start <= day <= (end or date.max)
    ]


@pytest.fixture
def rows(scattered_spark):
    return make_df(scattered_spark, "key string, day date", ROWS)


@pytest.fixture
def spans(scattered_spark):
    return make_df(
        scattered_spark,
        "key string, first_day date, last_day date, rank int",
        INTERVALS,
    )


@pytest.mark.parametrize("years", [(1969, 1971), (1970, 1970), (2024, 2026)])
def test_join_finds_all_covering_intervals_for_any_period(rows, spans, years):
    period = (date(years[0], 1, 1), date(years[1], 3, 1))
    joined_df = interval_join(rows, spans, ["key"], "day", period, "left")
    expected = [
        (*row, rank)
        for row in ROWS
        for rank in get_covering_interval_ranks(*row) or [None]
    ]
    assert Counter(values(joined_df)) == Counter(expected)


def test_index_attaches_top_ranked_interval_once_per_row(rows, spans):
    index = SpanIndex.of_best(spans.union(spans), ["key"], ["rank"], rows.select("day"))
    expected = [
        (*row, min(get_covering_interval_ranks(*row), default=None)) for row in ROWS
    ]
    assert Counter(values(index.attach(rows, "day"))) == Counter(expected)


@pytest.mark.parametrize("years", [(1969, 1971), (1970, 1970), (2024, 2026)])
def test_index_finds_top_ranked_interval_for_any_period(rows, spans, years):
    period = (date(years[0], 1, 1), date(years[1], 3, 1))
    index = SpanIndex.of_best(
        spans, ["key"], ["rank"], rows.select("day", "key"), period
    )
    expected = [
        (*row, min(get_covering_interval_ranks(*row), default=None)) for row in ROWS
    ]
    assert Counter(values(index.attach(rows, "day"))) == Counter(expected)


def test_on_days_returns_top_ranked_interval_per_key_and_day(rows, spans):
    days_df = rows.select("day")
    result_df = SpanIndex.of_best(spans, ["key"], ["rank"], days_df).on_days(days_df)
    key_day_pairs = {(key, day) for key in KEYS for _, day in ROWS}
    expected = [
        (*pair, min(get_covering_interval_ranks(*pair)))
        for pair in key_day_pairs
        if get_covering_interval_ranks(*pair)
    ]
    assert values(result_df, "key", "day", "rank") == sorted(expected)


def test_coverage_index_flags_rows_matching_any_interval(rows, spans):
    index = SpanIndex.of_any(spans, ["key"], rows.select("day"))
    expected = [
        (*row, True if get_covering_interval_ranks(*row) else None) for row in ROWS
    ]
    assert Counter(values(index.attach(rows, "day"))) == Counter(expected)


def test_index_size_is_bounded_with_overlapping_intervals(spark):
    intervals_df = spark.range(50_000).selectExpr(
        "'hot' AS key",
        "date_from_unix_date(int(id % 61)) AS first_day",
        "date_from_unix_date(int(id % 64)) AS last_day",
        "id AS rank",
    )
    days_df = make_df(spark, "day date", [("1970-01-05",)])
    assert (
        SpanIndex.of_best(intervals_df, ["key"], ["rank"], days_df).pieces.count() <= 64
    )


def test_outlier_dates_match_without_growing_index_for_other_keys(spark):
    keys = [f"loan {number}" for number in range(20)]
    schema = "key string, first_day date, last_day date, rank int"
    intervals_df = make_df(
        spark, schema, [(key, "2024-01-01", None, 1) for key in keys]
    )
    outlier_rows = [(keys[0], date(year, 1, 1)) for year in range(2100, 2600)]
    df = make_df(
        spark,
        "key string, day date",
        [(key, "2024-03-01") for key in keys] + outlier_rows,
    )
    period = (date(2024, 1, 1), date(2026, 3, 1))
    index = SpanIndex.of_best(
        intervals_df, ["key"], ["rank"], df.select("day", "key"), period
    )
    assert values(index.attach(df, "day"), "rank") == [(1,)] * 520
    assert index.pieces.count() < 20 * 32 + 500


@pytest.mark.parametrize("years", [(1969, 1971), (2024, 2026)])
def test_few_rows_mode_finds_all_covering_intervals(scattered_spark, spans, years):
    sample_rows = ROWS[-25:]
    period = (date(years[0], 1, 1), date(years[1], 3, 1))
    df = make_df(scattered_spark, "key string, day date", sample_rows)
    joined_df = interval_join(df, spans, ["key"], "day", period, "left", few_rows=True)
    expected = [
        (*row, rank)
        for row in sample_rows
        for rank in get_covering_interval_ranks(*row) or [None]
    ]
    assert Counter(values(joined_df)) == Counter(expected)


def test_attach_daily_and_pruned_index_find_top_ranked_interval_with_skewed_key(
    rows, spans
):
    duplicates_df = spans.filter("key = 'hot'").selectExpr(
        "*", "explode(sequence(1, 400)) AS copy"
    )
    index = SpanIndex.of_best(
        spans.union(duplicates_df.drop("copy")), ["key"], ["rank"], rows[["day"]]
    )
    daily_df = rows.distinct()
    expected = Counter(
        (*row, min(get_covering_interval_ranks(*row), default=None))
        for row in set(ROWS)
    )
    assert Counter(values(index.attach_daily(daily_df, "day"))) == expected
    assert (
        Counter(values(index.near(daily_df, "day").attach(daily_df, "day"))) == expected
    )
