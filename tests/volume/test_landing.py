"""Shuffle volume tests for ledger ingestion."""

from bouncebook.streaming.feeds import read_feed
from bouncebook.streaming.ledger_jobs import land_ledger
from tests.comparison import values
from tests.volume.measuring import ROW_COUNT, measure_shuffle_ratio, generate_payments


def test_lines_without_duplicates_are_shuffled_once(spark, tmp_path):
    lines = generate_payments(spark)
    lines.union(lines.filter("loan_guid = '7'")).write.parquet(str(tmp_path / "feed"))
    feed = read_feed(spark, "ledger", str(tmp_path / "feed"))
    totals, shuffle_ratio = measure_shuffle_ratio(
        spark, lambda: land_ledger(feed, str(tmp_path / "out"))
    )
    assert values(totals, "status", "line_count") == [("accepted", ROW_COUNT)]
    assert shuffle_ratio < 1.6
