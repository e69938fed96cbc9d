"""Test the report's business rules against hand-computed expected results."""

from datetime import date

from bouncebook.report import episodes, events, origination, transactions
from bouncebook.report.assembly import build_report
from bouncebook.report.portfolio_balance import portfolio_calendar, portfolio_range_join
from bouncebook.settings import DEFAULTS
from bouncebook.sources.reader import Sources
from tests.comparison import values
from tests.made_up import make_df, make_ledger_line, make_raw_df, write_sources


def make_events(spark, rows):
    """Build NSF events from (loan ID, platform B ID, posting date, resolution time) tuples."""
    base_schema = "loan_id string, b_transaction_id string, posted_date date"
    return make_df(
        spark, f"{base_schema}, resolved_date timestamp_ntz", rows
    ).selectExpr(
        "*",
        "string(posted_date) AS a_transaction_id",
        "100 AS amount",
        "resolved_date IS NOT NULL AS platform_resolved",
        "'' AS description",
        "'A' AS nsf_source",
    )


def test_each_platform_a_id_gets_total_transfer_amount(spark):
    def make_reversal(transfer_id, a_id, posted_at, amount):
        ids = {"money_transfer_id": transfer_id, "correlation_guid": a_id}
        return make_ledger_line("Reversal", posted_at, amount, **ids)

    ledger_df = make_raw_df(
        spark,
        "ledger",
        make_reversal("t1", "a1", "2024-03-01", 80),
        make_reversal("t1", "a1", "2024-03-02", 20),
        make_reversal("t2", "a2", "2024-03-05", 30),
        make_reversal("t2", "a3", "2024-03-05", 40),
        make_reversal("uncharged", "a4", "2024-03-05", 10),
        make_reversal("charged at the cut-off", "a5", "2024-03-05", 10),
    )
    charges_df = make_raw_df(
        spark,
        "charges_a",
        *[
            {"money_transfer_id": t, "created_at": "2024-03-06"}
            for t in ("t1", "t1", "t2", "t3")
        ],
        {"money_transfer_id": "charged at the cut-off", "created_at": "2023-01-01"},
    )
    events_df = events.platform_a_events(
        Sources.of({"ledger": ledger_df, "charges_a": charges_df}), DEFAULTS
    )
    assert values(
        events_df, "a_transaction_id", "posted_date", "amount", "platform_resolved"
    ) == [
        ("a1", date(2024, 3, 1), 100, False),
        ("a2", date(2024, 3, 5), 70, False),
        ("a3", date(2024, 3, 5), 70, False),
    ]


def test_episode_rules_apply_in_priority_order(spark):
    history = [
        ("2024-01-10", None),
        ("2024-01-20", "2024-02-01"),
        ("2024-02-01", "2024-02-03"),
        ("2024-03-01", "2024-03-02"),
        ("2024-04-01", "2024-04-02"),
        ("2024-05-01", "2024-05-02"),
        ("2024-06-01", None),
    ]

    def make_snapshot(valid_from, valid_to, **columns):
        return {
            "loan_guid": "L1",
            "dbt_valid_from": valid_from,
            "dbt_valid_to": valid_to,
            **columns,
        }

    snapshots_df = make_raw_df(
        spark,
        "loan_snapshots",
        make_snapshot("2024-02-20", "2024-03-10", state="suspended"),
        make_snapshot("2024-03-20", "2024-04-10", final_delinquency=3),
        make_snapshot(
            "2024-04-20", "2024-05-10", final_delinquency=9, overridden_dpd=2
        ),
        make_snapshot("2024-05-20", None, state="writtenoff"),
    )
    events_df = make_events(spark, [("L1", None, *event) for event in history])
    flagged_df = episodes.flag_first_nsf(events_df, snapshots_df, DEFAULTS)
    assert [
        row[1:]
        for row in values(flagged_df, "posted_date", "rule_number", "is_first_nsf")
    ] == [
        (1, True),
        (2, False),
        (3, False),
        (4, False),
        (5, False),
        (6, True),
        (6, True),
    ]


def test_event_dropped_by_platform_precedence_still_affects_first_nsf_flag(spark):
    events_df = make_events(
        spark,
        [
            ("moved", None, "2024-01-05", None),
            ("moved", "b1", "2024-02-05", None),
            ("stayed", None, "2024-01-05", None),
        ],
    )
    flagged_df = episodes.flag_first_nsf(
        events_df, make_raw_df(spark, "loan_snapshots"), DEFAULTS
    )
    filtered_df = episodes.apply_platform_precedence(flagged_df)
    assert values(filtered_df, "loan_id", "is_first_nsf") == [
        ("moved", False),
        ("stayed", True),
    ]


def test_daily_payment_uses_max_id_per_platform(spark):
    def make_line(transaction_type, posted_at, amount, a_id, b_id):
        return make_ledger_line(
            transaction_type,
            posted_at,
            amount,
            correlation_guid=a_id,
            b_transaction_guid=b_id,
        )

    ledger_df = make_raw_df(
        spark,
        "ledger",
        make_line("Principal Paid", "2024-01-01 00:00", 90, "a1", "b9"),
        make_line("Interest Paid", "2024-01-01 23:59", 10, "a2", "b3"),
        make_line("Reversal", "2024-01-01 12:00", 100, "a3", "b3"),
        make_line("Interest Paid", "2023-12-31 23:59", 10, "a0", "b0"),
    )
    payments_df = transactions.daily_payments(ledger_df, DEFAULTS.report_start)
    assert values(transactions.with_transaction_id(payments_df)) == [
        ("L1", date(2024, 1, 1), "a2", "b9", 100, "b9")
    ]


def test_resolved_flag_uses_three_valued_logic(spark):
    cases = [
        (True, "2024-03-15 23:00", 14, True),
        (True, "2024-03-16", 15, False),
        (True, "2024-02-28", -2, True),
        (True, None, None, None),
        (False, None, None, False),
        (None, None, None, None),
    ]
    schema = "platform_resolved boolean, resolved_date timestamp_ntz, days int, in_time boolean"
    events_df = make_df(spark, schema, cases).selectExpr(
        "*", "DATE '2024-03-01' AS posted_date", "'NSF' AS pymt_type"
    )
    status_df = transactions.cure_status(events_df, threshold_days=14)
    for row in values(status_df, "time_to_cure", "resolved", "days", "in_time"):
        assert row[:2] == row[2:]


def test_sales_use_latest_adjudication_as_of_funding(spark):
    loans_df = make_df(
        spark,
        "merchant_guid string, loan_deposited_at timestamp_ntz",
        [("m", "2024-02-01")],
    )
    sales_df = make_df(
        spark,
        "merchant_guid string, adjudication_date timestamp_ntz, avg_monthly_sales bigint",
        [
            ("m", "2024-01-01", 40000),
            ("m", "2024-02-01", 60000),
            ("m", "2024-02-02", 90000),
        ],
    )
    joined_df = origination.sales_asof_funding(loans_df, sales_df)
    assert values(joined_df, "avg_monthly_sales", "sales_bucket") == [
        (60000, "$50K-$100k")
    ]


def test_portfolio_range_join_picks_latest_snapshot_within_seven_day_window(spark):
    snapshot_dates = ("2024-03-03", "2024-03-06", "2024-03-10")
    portfolio_df = make_raw_df(
        spark, "portfolio_snapshots", *[{"as_of_date": day} for day in snapshot_dates]
    )
    expected = [
        (date(2024, 2, 25), None),
        (date(2024, 2, 26), date(2024, 3, 3)),
        (date(2024, 3, 3), date(2024, 3, 6)),
        (date(2024, 3, 4), date(2024, 3, 10)),
        (date(2024, 3, 11), None),
    ]
    postings_df = make_df(spark, "posted_date date", [row[:1] for row in expected])
    joined_df = portfolio_range_join(
        postings_df, portfolio_calendar(portfolio_df, window_days=7)
    )
    assert values(joined_df, "posted_date", "as_of_date") == expected


def test_duplicate_ids_fan_out_unless_deduplicated_and_null_ids_are_not_enriched(
    spark, tmp_path
):
    ledger_rows = [
        make_ledger_line("Principal Paid", "2024-03-01", 10, correlation_guid="shared"),
        make_ledger_line("Principal Paid", "2024-03-02", 20, correlation_guid="shared"),
        make_ledger_line("Principal Paid", "2024-03-03", 30),
    ]
    sources = Sources.in_folder(spark, write_sources(tmp_path, {"ledger": ledger_rows}))
    all_rows, deduplicated_rows = (
        values(
            build_report(sources, dedupe_transactions=dedupe), "amount", "client_type"
        )
        for dedupe in (False, True)
    )
    assert all_rows == [(10, "New"), (10, "New"), (20, "New"), (20, "New"), (30, None)]
    assert deduplicated_rows == [(10, "New"), (30, None)]
