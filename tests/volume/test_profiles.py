"""Shuffle volume tests for raw table profiling."""

from bouncebook.audits.raw_tables import profile_table
from tests.comparison import values
from tests.volume.measuring import ROW_COUNT, measure_shuffle_ratio, generate_payments


def test_unique_rows_are_not_grouped_by_all_columns(spark):
    lines = generate_payments(spark)
    profile = profile_table(lines.union(lines.filter("loan_guid = '7'")), "ledger")
    counts, shuffle_ratio = measure_shuffle_ratio(
        spark, lambda: values(profile, "row_count", "repeated_rows")
    )
    assert set(counts) == {(ROW_COUNT + 30, 30)}
    assert shuffle_ratio < 0.5
