"""Test the loan portfolio jobs against hand-calculated results."""

from datetime import date

from bouncebook.models.ratings import validate_ratings
from bouncebook.portfolio import (
    backtest,
    book,
    provisions,
    renewals,
    roll_rates,
    vintages,
)
from bouncebook.settings import DEFAULTS
from tests.comparison import to_normalized_tuples
from tests.made_up import make_nsf_events, make_df, make_raw_df_from_tuples

VALIDITY_COLUMNS = "loan_guid dbt_valid_from dbt_valid_to dbt_updated_at"


def make_month_end_snapshots(spark, rows):
    """Build a loan book from (loan, month end, stage, balance, provision rate) tuples."""
    measure_schema = "outstanding_balance decimal(18,2), provision_rate double"
    return make_df(
        spark, f"loan_id string, month_end date, stage string, {measure_schema}", rows
    )


def test_loan_book_uses_latest_version_valid_at_midnight(spark):
    versions = [
        ("L1", "2024-01-31", "2024-03-31", "2024-06-01", 2),
        ("L1", "2024-01-31 00:01", "2024-02-29", None, 31),
        ("L2", "2026-02-28", None, "2026-02-28", None),
    ]
    snapshots = make_raw_df_from_tuples(
        spark, "loan_snapshots", f"{VALIDITY_COLUMNS} final_delinquency", versions
    )
    loans = book.month_end_loan_book(snapshots, DEFAULTS)
    assert to_normalized_tuples(loans, "loan_id", "month_end", "stage") == [
        ("L1", "2024-01-31", "current"),
        ("L1", "2024-02-29", "31-60"),
        ("L1", "2024-03-31", "current"),
        ("L2", "2026-02-28", "unknown"),
    ]


def test_loan_absent_at_next_month_end_rolls_to_missing(spark):
    rows = [
        ("L1", "2024-01-31", "current", 30, 0),
        ("L1", "2024-02-29", "closed", 0, 0),
        ("L2", "2024-01-31", "current", 10, 0),
        ("L2", "2024-03-31", "3-30", 10, 0),
    ]
    assert to_normalized_tuples(
        roll_rates.dpd_roll_rates(
            make_month_end_snapshots(spark, rows), date(2024, 3, 31)
        )
    ) == [
        ("2024-01-31", "current", "closed", 1, 30, 0.5, 0.75),
        ("2024-01-31", "current", "missing", 1, 10, 0.5, 0.25),
    ]


def test_reconciliation_includes_negative_balances_in_total_but_not_loan_count(spark):
    versions = [
        ("L1", "2024-03-03", None, None, 100),
        ("L2", "2024-03-01", "2024-03-03", None, -5),
    ]
    snapshots = make_raw_df_from_tuples(
        spark, "loan_snapshots", f"{VALIDITY_COLUMNS} outstanding_balance", versions
    )
    reported_totals = [("2024-02-25", None), ("2024-03-03", 90), ("2024-03-03", 120)]
    portfolio = make_raw_df_from_tuples(
        spark,
        "portfolio_snapshots",
        "as_of_date total_outstanding_balance",
        reported_totals,
    )
    assert to_normalized_tuples(
        book.portfolio_reconciliation(snapshots, portfolio)
    ) == [
        ("2024-02-25", None, 0, 0, None),
        ("2024-03-03", 120, 95, 1, 25),
    ]


def test_months_on_book_are_calendar_months_and_never_negative(spark):
    loan_rows = [
        ("early", "2026-01-31", 10),
        ("next day", "2026-01-31", 30),
        ("never", "2026-01-01", 60),
    ]
    loans = make_raw_df_from_tuples(
        spark, "loans", "loan_guid loan_deposited_at principal_amount", loan_rows
    )
    events = make_nsf_events(
        spark, [("early", "2025-11-01", None), ("next day", "2026-02-01", None)]
    )
    assert to_normalized_tuples(
        vintages.origination_vintage_curve(loans, events, DEFAULTS)
    ) == [
        ("2026-01-01", 0, 3, 1, 0.3333, 0.1),
        ("2026-01-01", 1, 3, 2, 0.6667, 0.4),
    ]


def test_writeoffs_are_counted_through_day_365_after_first_nsf(spark):
    rows = [("L1", "2023-02-01", "2023-02-15 23:00"), ("L1", "2023-02-02", None)]
    rows += [("L2", "2023-02-01", "2023-02-16"), ("too recent", "2025-03-01", None)]
    rows += [("L3", "2023-02-01", "2023-02-02"), ("L3", "2023-02-01", None)]
    versions = [
        ("L1", "writtenoff", "2024-02-01 23:00"),
        ("L2", "writtenoff", "2024-02-02"),
    ]
    snapshots = make_raw_df_from_tuples(
        spark, "loan_snapshots", "loan_guid state dbt_valid_from", versions * 2
    )
    assert to_normalized_tuples(
        vintages.writeoff_after_first_nsf(
            make_nsf_events(spark, rows), snapshots, DEFAULTS
        )
    ) == [
        (2023, "in time", 1, 1, 1),
        (2023, "late", 1, 0, 0),
        (2023, "not cured", 1, 0, 0),
    ]


def test_roll_forward_reconciles_opening_and_closing_provision(spark):
    rows = [
        (loan, "2024-01-31", "current", 100, 0.1)
        for loan in ("stays", "lost", "repaid")
    ]
    rows += [
        ("stays", "2024-02-29", "3-30", 80, 0.5),
        ("lost", "2024-02-29", "writtenoff", 0, 1),
    ]
    rows += [("new", "2024-02-29", "current", 50, 0.1)]
    month_ends = [date(2024, 1, 31), date(2024, 2, 29)]
    roll_forward = provisions.provision_roll_forward(
        make_month_end_snapshots(spark, rows), month_ends
    )
    assert to_normalized_tuples(roll_forward) == [
        ("2024-02-29", 30, 5, -2, 32, -10, -10, 45)
    ]


def test_backtest_loss_is_last_positive_balance_for_writeoffs_within_twelve_months(
    spark,
):
    rows = [
        ("month 12", "2025-01-31", "current", 100, 0.1),
        ("month 12", "2025-03-31", "3-30", 80, 0.5),
        ("month 12", "2025-12-31", "over 90", 0, 1),
        ("month 12", "2026-01-31", "writtenoff", 7, 1),
        ("month 13", "2025-01-31", "current", 50, float("nan")),
        ("month 13", "2026-02-28", "writtenoff", 0, 1),
    ]
    actual = backtest.provision_backtest(
        make_month_end_snapshots(spark, rows), DEFAULTS.today
    )
    assert to_normalized_tuples(actual) == [
        ("2025-01-31", "current", 2, 1, 150, 10, 80, 0.125)
    ]


def test_renewal_review_uses_data_as_of_funding_time(spark):
    funded_at = "2024-06-01 12:00"
    loan_rows = [
        ("old", "M1", "2024-01-01"),
        ("new", "M1", funded_at),
        ("twin", "M1", funded_at),
    ]
    loans = make_raw_df_from_tuples(
        spark, "loans", "loan_guid merchant_guid loan_deposited_at", loan_rows
    )
    nsf_rows = [
        ("old", "2024-05-01", funded_at),
        ("old", "2024-05-31", f"{funded_at}:01"),
        ("old", "2024-06-01", None),
    ]
    versions = [
        ("old", "2024-01-01", None, "2024-01-01", 900),
        ("old", "2024-05-01", funded_at, "2024-05-01", 400),
        ("twin", "2024-05-01", None, None, 5),
    ]
    snapshots = make_raw_df_from_tuples(
        spark, "loan_snapshots", f"{VALIDITY_COLUMNS} outstanding_balance", versions
    )
    review = renewals.renewal_risk_review(
        loans, make_nsf_events(spark, nsf_rows), snapshots, DEFAULTS
    )
    assert to_normalized_tuples(review) == [
        (loan, "M1", 1, 2, "2024-05-31", 1, 100, 400) for loan in ("new", "twin")
    ]


def test_rating_auc_counts_ties_as_half_and_drift_uses_all_prior_quarters(spark):
    rows = [("2024-01-01", 1, False), ("2024-02-01", 2, False), ("2024-03-31", 2, True)]
    rows += [("2024-07-01", 1, False), ("2024-07-01", 3, False)]
    schema = (
        "loan_id int, loan_deposited_at timestamp_ntz, badness int, bounced boolean"
    )
    loans = make_df(
        spark, schema, [(loan_id, *row) for loan_id, row in enumerate(rows)]
    )
    ratings = loans.selectExpr("loan_id", "'risk_group' AS rating", "badness")
    assert to_normalized_tuples(validate_ratings(loans.drop("badness"), ratings)) == [
        ("risk_group", "2024-01-01", 3, 1, 0.75, 0.5, None),
        ("risk_group", "2024-07-01", 2, 0, None, None, 0.5),
    ]
