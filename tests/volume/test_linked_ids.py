"""Shuffle volume tests for linking ledger transaction IDs."""

from bouncebook.audits.ledger import linked_transaction_ids
from tests.comparison import values
from tests.volume.measuring import ROW_COUNT, measure_shuffle_ratio, generate_payments


def test_unlinked_ids_are_shuffled_once(spark):
    groups, shuffle_ratio = measure_shuffle_ratio(
        spark, lambda: linked_transaction_ids(generate_payments(spark)).toArrow()
    )
    assert values(groups, "group_size") == [(1,)] * ROW_COUNT
    assert shuffle_ratio < 1.6


def test_single_line_group_sizes_are_computed_without_a_shuffle(spark):
    groups = linked_transaction_ids(generate_payments(spark))
    result, shuffle_ratio = measure_shuffle_ratio(spark, groups.toArrow)
    assert result.num_rows == ROW_COUNT
    assert shuffle_ratio < 0.1
