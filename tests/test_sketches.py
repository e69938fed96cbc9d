"""Validate sketch-based estimates against exact aggregates."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest

from bouncebook.sketches import estimates, queries
from bouncebook.sources.store import TableStore
from tests.comparison import run_sql_definition, to_records, values
from tests.made_up import make_ledger_line, make_raw_df


@pytest.fixture(scope="module", params=["large_sample_dir", "awkward_dir"])
def book(request):
    """Return a source directory and its regular ledger lines."""
    source_dir = request.getfixturevalue(request.param)
    columns = [
        "loan_id",
        "posted_date",
        "is_reversal",
        "transaction_type",
        "debit_amount",
    ]
    return source_dir, to_records(
        run_sql_definition(source_dir, "regular_lines").select(columns)
    )


def assert_close_to_exact(estimate: dict, lines: list[dict]) -> None:
    assert estimate["line_count"] == len(lines)
    for column, is_reversal in (("paying_loans", False), ("bounced_loans", True)):
        exact = len(
            {line["loan_id"] for line in lines if line["is_reversal"] == is_reversal}
        )
        assert abs(estimate[column] - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_approx_distinct_loan_counts_for_periods_and_custom_range(
    spark, book, tmp_path
):
    source_dir, lines = book
    lines = [line for line in lines if line["loan_id"] is not None]
    periods = defaultdict(list)
    for line in lines:
        day = line["posted_date"]
        periods["week", day - timedelta(days=day.weekday())].append(line)
        periods["month", day.replace(day=1)].append(line)
        periods["year", day.replace(month=1, day=1)].append(line)
    actual = to_records(
        queries.approx_loans_affected(spark, source_dir, output_dir=str(tmp_path))
    )
    assert sorted(
        (row["period_kind"], row["period_start"]) for row in actual
    ) == sorted(periods)
    for row in actual:
        assert_close_to_exact(row, periods[row["period_kind"], row["period_start"]])

    sketches = TableStore(spark, str(tmp_path)).read(queries.DAILY_SKETCHES)
    start, end = date(2024, 2, 10), date(2025, 1, 5)
    (estimate,) = to_records(estimates.loans_between(sketches, start, end))
    assert_close_to_exact(
        estimate, [x for x in lines if start <= x["posted_date"] <= end]
    )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, book):
    source_dir, lines = book
    groups = defaultdict(list)
    for line in lines:
        month = line["posted_date"].replace(day=1)
        groups[month, line["transaction_type"]].append(line["debit_amount"])
    actual = to_records(queries.approx_amount_quantiles(spark, source_dir))
    assert len(actual) == len(groups)
    for row in actual:
        amounts = sorted(groups[row["month_start"], row["transaction_type"]])
        assert (row["line_count"], row["max_amount"]) == (len(amounts), amounts[-1])
        tolerance = 0.002 * len(amounts) + 1
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}_amount"]
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= percentile / 100 * len(amounts)
                <= max_rank + tolerance
            )


def test_quantiles_preserve_decimal_precision_for_large_amounts(spark):
    amount = Decimal("9999999999999999.99")
    ledger = make_raw_df(
        spark, "ledger", make_ledger_line("Reversal", "2024-03-01", amount)
    )
    assert values(estimates.amount_quantiles(ledger), "p50_amount") == [(amount,)]


def test_reports_all_heavy_hitters_and_excludes_low_frequency_loans(spark, book):
    source_dir, lines = book
    reversals = [
        line for line in lines if line["is_reversal"] and line["loan_id"] is not None
    ]
    exact = Counter(
        (line["posted_date"].replace(day=1), line["loan_id"]) for line in reversals
    )
    monthly_totals = Counter(month for month, _ in exact.elements())
    actual = values(queries.approx_heavy_loans(spark, source_dir))
    heavy_hitters = {
        key for key, count in exact.items() if count * 100 >= monthly_totals[key[0]]
    }
    assert heavy_hitters <= {row[:2] for row in actual}
    for month, loan, estimate, month_total in actual:
        assert month_total == monthly_totals[month]
        assert (
            abs(estimate - exact[month, loan])
            <= 0.005 * month_total
            <= exact[month, loan]
        )


def test_estimates_stay_within_tolerance_when_input_exceeds_sketch_capacity(spark):
    ledger = spark.range(1, 400_001, numPartitions=8).selectExpr(
        "CASE WHEN id % 100 = 0 THEN 'heavy' WHEN id % 250 = 1 THEN 'light' ELSE string(id) END"
        " AS loan_guid",
        "string(NULL) AS correlation_id",
        "string(NULL) AS money_transfer_id",
        "TIMESTAMP_NTZ '2024-03-01 00:00:00' AS posted_at",
        "cast(id AS decimal(18,2)) AS debit_amount",
        "'Reversal' AS transaction_type",
        "'normal_payments' AS request_type",
    )
    assert values(
        estimates.heavy_hitter_loans(ledger), "loan_id", "estimated_lines"
    ) == [("heavy", pytest.approx(4000, abs=2000))]
    (quantiles,) = values(
        estimates.amount_quantiles(ledger), "p50_amount", "p99_amount"
    )
    assert tuple(map(int, quantiles)) == pytest.approx((200_000, 396_000), abs=800)
