"""Tests for the delinquency and collections jobs against hand-computed results."""

from datetime import date

from pyspark.sql.functions import lit

from bouncebook.delinquency import (
    attempts,
    backlog,
    causes,
    cure_times,
    queries,
    recoveries,
    relapses,
    schedules,
)
from bouncebook.report.transactions import enrich_transactions
from bouncebook.settings import DEFAULTS
from tests.comparison import to_normalized_tuples
from tests.made_up import (
    make_nsf_events,
    make_df,
    make_ledger_line,
    make_raw_df,
    make_raw_df_from_tuples,
)


def make_transfer_ledger(spark, *transfers):
    """Build a ledger for loan L1 from (day, bounced) transfers, reversing bounces a day later."""
    lines = []
    for i, (day, bounced) in enumerate(transfers):
        lines.append(
            make_ledger_line("Interest Paid", day, 10, money_transfer_id=f"T{i}")
        )
        if bounced:
            next_day = str(
                date.fromordinal(date.fromisoformat(day[:10]).toordinal() + 1)
            )
            lines.append(
                make_ledger_line("Reversal", next_day, 10, money_transfer_id=f"T{i}")
            )
    return make_raw_df(spark, "ledger", *lines, *lines)


def test_episode_ends_the_day_before_next_episode_starts(spark):
    rows = [
        ("L1", "2024-01-01", None, False),
        ("L1", "2024-02-01", "2024-02-20 15:00", True),
        ("L1", "2024-02-29", "2024-02-03", False),
        ("L1", "2024-03-01", "2024-03-02", False),
        ("L1", "2024-03-01", None, True),
        (None, "2024-03-01", None, True),
    ]
    events = make_nsf_events(spark, rows, "is_first_nsf boolean")
    assert to_normalized_tuples(
        relapses.delinquency_episodes(events.union(events))
    ) == [
        ("L1", "2024-02-01", 1, 2, 200, "2024-02-29", "2024-02-20"),
        ("L1", "2024-03-01", 2, 2, 200, "2024-03-01", None),
    ]


def test_repeat_episode_rate_includes_last_day_of_fully_observed_horizon(spark):
    rows = [
        ("day 30", "2025-03-01", 1, "2025-04-01"),
        ("day 30", "2025-05-01", 2, None),
        ("day 31", "2025-03-01", 1, "2025-04-01"),
        ("day 31", "2025-05-02", 2, None),
        ("just observed", "2026-01-01", 1, "2026-01-29"),
        ("too recent", "2026-01-01", 1, "2026-01-30"),
    ]
    episodes = make_df(
        spark,
        "loan_id string, start_date date, episode_number int, cured_date date",
        rows,
    )
    assert to_normalized_tuples(
        relapses.repeat_episode_rate(episodes, DEFAULTS.today, horizons=(30, 60))
    ) == [
        (30, "2025-04-01", 2, 1, 0.5),
        (30, "2026-01-01", 1, 0, 0),
        (60, "2025-04-01", 2, 2, 1),
    ]


def test_cure_rate_includes_cures_on_threshold_day_or_before_bounce(spark):
    resolution_times = ["2025-02-27", "2025-03-04 23:59", "2025-03-05", None]
    rows = [("L1", "2025-03-01", ts) for ts in resolution_times] + [
        ("too recent", "2025-12-31", None)
    ]
    events = make_nsf_events(spark, rows).selectExpr(
        "*", "true AS is_first_nsf", "'NSF' AS pymt_type"
    )
    rates = cure_times.cure_threshold_sensitivity(
        enrich_transactions(events, DEFAULTS), DEFAULTS, (3, 60)
    )
    assert to_normalized_tuples(rates) == [
        ("2025", True, 3, 4, 2, 0.5, 0.5),
        ("2025", True, 60, 4, 3, 0.75, 0.75),
    ]


def test_time_to_cure_percentiles_are_not_interpolated(spark):
    resolution_times = [
        f"2024-03-{day:02d}" for day in (1, 3, 4, 5, 6, 7, 8, 9, 10, 27)
    ] + [None]
    events = make_nsf_events(
        spark, [("L1", "2024-03-02", ts) for ts in resolution_times]
    )
    assert to_normalized_tuples(cure_times.time_to_cure_percentiles(events)) == [
        ("2024-03-01", "B", 10, 6, 4, 8, 25, 25)
    ]


def test_survival_curve_censors_open_bounces_at_last_complete_day(spark):
    rows = [
        ("cured before it bounced", "2026-02-10", "2026-02-01"),
        ("cured on the last day", "2026-02-26", "2026-02-28 23:00"),
        ("cured too late to know", "2026-02-26", "2026-03-01"),
        ("open", "2026-02-20", None),
        ("too recent", "2026-03-01", None),
    ]
    assert to_normalized_tuples(
        cure_times.cure_survival_curve(make_nsf_events(spark, rows), DEFAULTS)
    ) == [
        ("B", 2026, 0, 4, 1, 0, 0.75),
        ("B", 2026, 2, 3, 1, 1, 0.5),
        ("B", 2026, 8, 1, 0, 1, 0.5),
    ]


def test_bounce_is_overdue_from_day_15_until_resolution_date(spark):
    rows = [
        ("L1", "2023-12-18", "2024-01-03 09:00"),
        ("never open", "2024-01-02", "2024-01-02 18:00"),
    ]
    backlog_df = backlog.open_nsf_backlog(make_nsf_events(spark, rows), DEFAULTS)
    assert to_normalized_tuples(
        backlog_df.filter("backlog_date <= '2024-01-03' AND nsf_source = 'B'")
    ) == [
        ("2024-01-01", "B", 0, 1, 100, 0),
        ("2024-01-02", "B", 1, 1, 100, 1),
        ("2024-01-03", "B", 0, 0, 0, 0),
    ]


def test_worklist_excludes_closed_loans_and_loans_with_active_plans(spark):
    plans = [
        ("plan ended", "2026-01-01", "2026-02-28 23:00"),
        ("plan ends today", "2026-01-01", "2026-03-01"),
        ("plan starts today", "2026-03-01 17:00", None),
        ("plan to come", "2026-03-02", None),
    ]
    versions = [
        ("closed", "2026-02-28", "closed", 0, 0),
        ("plan ended", "2026-01-01", "active", 3, 70),
    ]
    rows = [
        (loan, "2026-02-19", None, True)
        for loan in ["closed", *(plan[0] for plan in plans)]
    ]
    rows += [
        ("plan ended", "2026-03-01", None, True),
        ("plan ended", "2026-01-01", "2026-01-02", True),
    ]
    version_columns = (
        "loan_guid dbt_valid_from state final_delinquency outstanding_balance"
    )
    worklist = backlog.collections_worklist(
        make_nsf_events(spark, rows, "is_first_nsf boolean"),
        make_raw_df_from_tuples(spark, "loan_snapshots", version_columns, versions),
        make_raw_df_from_tuples(
            spark, "payment_plans", "loan_guid start_date end_date", plans
        ),
        DEFAULTS,
    )
    assert to_normalized_tuples(worklist) == [
        ("plan ended", 1, 100, 10, "3-30", 70),
        ("plan to come", 1, 100, 10, None, None),
    ]


def test_net_collections_rolling_window_spans_28_days(spark):
    lines = [
        make_ledger_line("Principal Paid", "2024-03-01", 100),
        make_ledger_line("Reversal", "2024-03-28", 30),
        make_ledger_line("Reversal", "2024-03-29", 5),
        make_ledger_line("Return Fee", "2024-03-29", 9),
    ]
    assert to_normalized_tuples(
        attempts.running_net_collections(make_raw_df(spark, "ledger", *lines))
    ) == [
        ("L1", "2024-03-01", 100, 0, 100, 100),
        ("L1", "2024-03-28", 0, 30, 70, 70),
        ("L1", "2024-03-29", 0, 5, 65, -35),
    ]


def test_streak_requires_two_bounces_and_recovers_on_any_later_attempt(spark):
    transfers = [
        (f"2024-03-0{day}", outcome == "x") for day, outcome in enumerate("x.xx.xxx", 1)
    ]
    streaks = attempts.bounce_streaks(make_transfer_ledger(spark, *transfers))
    assert to_normalized_tuples(
        streaks, "first_transfer_id", "ended_at", "streak_length", "recovered"
    ) == [
        ("T2", "2024-03-04 00:00:00", 2, True),
        ("T5", "2024-03-08 00:00:00", 3, False),
    ]


def test_bounce_is_attributed_to_weekday_of_attempt(spark):
    ledger = make_transfer_ledger(
        spark, ("2024-03-04", True), ("2024-03-11", False), ("2024-03-10", False)
    )
    rates = causes.collection_day_bounce_rates(ledger, DEFAULTS).filter(
        "calendar = 'weekday'"
    )
    assert to_normalized_tuples(rates) == [
        ("weekday", 1, 2, 1, 0.5, 1.5),
        ("weekday", 7, 1, 0, 0, 0),
    ]


def test_bounces_with_agent_notes_are_grouped_by_normalized_reason(
    spark, large_sample_dir
):
    rows = [
        ("L1", "2024-03-01", "2024-03-15", "Account closed"),
        ("L1", "2024-03-01", "2024-03-16", "ACCOUNT CLOSED | agent notes: rang twice"),
        ("L1", "2024-03-01", None, "Account closed (trace 7)"),
    ]
    outcomes = causes.return_reason_outcomes(
        make_nsf_events(spark, rows, "description string"), DEFAULTS
    )
    assert to_normalized_tuples(outcomes) == [
        ("account closed", 3, 300, 1, 1, 14.5, 0.3333)
    ]
    assert queries.return_reason_outcomes(spark, large_sample_dir).count() == 8


def test_recoveries_are_allocated_fifo_without_carry_forward(spark):
    events = make_nsf_events(
        spark, [("L1", f"2024-03-{day}", None) for day in (10, 10, 20, 25)]
    )
    duplicate_a = events.filter("b_transaction_id = 'b0'").withColumn(
        "nsf_source", lit("A")
    )
    payments_by_day = {"09": 500, "10": 150, "15": 80, "20": 40}
    lines = [
        make_ledger_line(
            "Principal Paid", f"2024-03-{day}", amount, request_type="manual_payments"
        )
        for day, amount in payments_by_day.items()
    ]
    allocations = recoveries.allocate_recoveries(
        events.union(duplicate_a), make_raw_df(spark, "ledger", *lines)
    )
    assert to_normalized_tuples(
        allocations, "b_transaction_id", "recovered_amount", "recovered_date"
    ) == [
        ("b0", 100, "2024-03-10"),
        ("b1", 100, "2024-03-15"),
        ("b2", 40, None),
        ("b3", 0, None),
    ]


def test_attempts_are_attributed_to_instalment_until_next_due_date(spark):
    loan_rows = [("L1", "2023-12-18 15:00", "weekly", 52)]
    loans = make_raw_df_from_tuples(
        spark,
        "loans",
        "loan_guid loan_deposited_at repayment_schedule loan_term",
        loan_rows,
    )
    snapshot_rows = [("L1", "settled", "2024-01-22 09:00")]
    snapshots = make_raw_df_from_tuples(
        spark, "loan_snapshots", "loan_guid state dbt_valid_from", snapshot_rows
    )
    ledger = make_transfer_ledger(
        spark, ("2024-01-01", True), ("2024-01-07 23:59", False), ("2024-01-08", True)
    )
    instalments = schedules.instalments_due(loans, snapshots, DEFAULTS)
    assert to_normalized_tuples(
        schedules.track_instalments(instalments, loans, ledger)
    ) == [
        ("L1", 2, "2024-01-01", 2, 1, "collected", 0),
        ("L1", 3, "2024-01-08", 1, 1, "bounced", 1),
        ("L1", 4, "2024-01-15", 0, 0, "not attempted", 2),
    ]
