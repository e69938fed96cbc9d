"""Test Bloom filter operators against exact joins and counts, including with saturated filters."""

from collections import Counter

import pytest

from bouncebook.operators import sieve
from tests.comparison import values
from tests.made_up import make_df

ROWS = [(number, None) for number in range(300)] * 2 + [
    (None, 1),
    (None, None),
    (None, None),
]
ROWS += [(number, number) for number in range(300)]


@pytest.fixture(params=[1, 1 << 20])
def rows(request, scattered_spark, monkeypatch):
    monkeypatch.setattr(sieve, "_WORDS", request.param)
    return make_df(scattered_spark, "one bigint, other bigint", ROWS)


def test_bloom_semi_join_is_exact_with_mismatched_key_types(rows):
    join_keys = [
        (None, None),
        (1, None),
        *[(number, number) for number in range(0, 900, 3)],
    ]
    keys_df = make_df(rows.sparkSession, "one int, other int", join_keys)
    matched_df = sieve.bloom_semi_join(rows, keys_df, ["one", "other"])
    assert Counter(values(matched_df)) == Counter(
        row for row in ROWS if row in join_keys
    )


def test_duplicate_counts_are_exact(rows):
    expected = [(*row, count) for row, count in Counter(ROWS).items()]
    assert Counter(values(sieve.deduplicate_with_counts(rows, "copies"))) == Counter(
        expected
    )


def test_positive_and_negative_zero_are_duplicates(spark):
    zeros_df = make_df(spark, "rate double", [(0.0,), (-0.0,)])
    assert values(sieve.deduplicate_with_counts(zeros_df, "copies")) == [(0.0, 2)]
