"""Tests for the audits against hand-computed results."""

from pyspark.sql.functions import lit

from bouncebook.audits import ledger, raw_tables, report_rules
from bouncebook.settings import DEFAULTS
from bouncebook.sources.reader import Sources
from tests.comparison import to_normalized_tuples
from tests.made_up import (
    make_nsf_events,
    make_ledger_line,
    make_raw_df,
    make_raw_df_from_tuples,
)


def test_profile_counts_nulls_and_duplicate_rows(spark):
    merchants = make_raw_df_from_tuples(
        spark, "merchants", "guid macro_industry", [("M1", None)] * 3 + [("M1", "")]
    )
    assert to_normalized_tuples(raw_tables.profile_table(merchants, "merchants")) == [
        ("merchants", "addresses", 4, 4, 2),
        ("merchants", "guid", 4, 0, 2),
        ("merchants", "macro_industry", 4, 3, 2),
    ]


def test_snapshot_versions_are_compared_with_max_preceding_valid_to(spark):
    versions = [
        ("clean", 1, 5),
        ("clean", 5, None),
        ("odd", 1, 6),
        ("odd", 2, 3),
        ("odd", 4, 5),
    ]
    versions += [("odd", 7, None), ("odd", 9, 8)]
    rows = [
        (loan, *[day and f"2024-03-0{day}" for day in bounds])
        for loan, *bounds in versions
    ]
    snapshots = make_raw_df_from_tuples(
        spark, "loan_snapshots", "loan_guid dbt_valid_from dbt_valid_to", rows
    )
    assert to_normalized_tuples(raw_tables.snapshot_history_audit(snapshots)) == [
        ("clean", 2, 1, 0, 0, 0, True),
        ("odd", 5, 1, 1, 1, 2, False),
    ]


def test_charges_and_reversals_must_reconcile_to_the_cent(spark):
    start, later = "2023-01-01", "2024-03-01"
    lines = [
        make_ledger_line("Reversal", start, 10, money_transfer_id=key)
        for key in ("T1", "T2", None)
    ]
    lines.append(
        make_ledger_line(
            "Reversal", later, 10, money_transfer_id="T3", b_transaction_guid="b1"
        )
    )
    charges_a = [("T1", start, 10), ("T2", later, 10.01), ("T3", later, 10)]
    reconciled_df = ledger.charge_ledger_reconciliation(
        make_raw_df(spark, "ledger", *lines),
        make_raw_df_from_tuples(
            spark, "charges_a", "money_transfer_id created_at amount", charges_a
        ),
        make_raw_df_from_tuples(
            spark,
            "charges_b",
            "transaction_guid created_at effective_amount",
            [("b1", later, 10)],
        ),
        DEFAULTS.history_start,
    )
    assert to_normalized_tuples(reconciled_df, "platform", "match_key", "status") == [
        ("A", "T1", "no charge"),
        ("A", "T2", "amount differs"),
        ("A", "T3", "no reversal"),
        ("A", None, "no key"),
        ("B", "b1", "matched"),
    ]


def test_late_arrival_requires_load_delay_over_one_day(spark):
    lines = [
        make_ledger_line(
            "Interest Paid", "2024-03-10 09:00", 30, loaded_at="2024-03-11 09:00:00"
        ),
        make_ledger_line(
            "Interest Paid", "2024-03-04 09:00", 10, loaded_at="2024-03-05 09:00:01"
        ),
    ]
    restatements = ledger.late_arrival_restatement(
        make_raw_df(spark, "ledger", *lines), DEFAULTS.report_start
    )
    assert to_normalized_tuples(restatements) == [
        ("2024-03-04", "payment", 2, 40, 1, 10, 0.25, "2024-03-11 09:00:00")
    ]


def test_ids_link_transitively_but_not_by_equal_values_across_id_types(spark):
    rows = [
        ("1", "x", None),
        ("2", "x", None),
        ("2", None, "y"),
        (None, None, "x"),
        (None, None, None),
    ]
    ledger_df = make_raw_df_from_tuples(
        spark, "ledger", "money_transfer_id correlation_guid b_transaction_guid", rows
    )
    assert to_normalized_tuples(ledger.linked_transaction_ids(ledger_df)) == [
        ("A", "x", "A:x", 4),
        ("B", "x", "B:x", 1),
        ("B", "y", "A:x", 4),
        ("T", "1", "A:x", 4),
        ("T", "2", "A:x", 4),
    ]


def test_shared_ids_and_duplicate_ratings_both_cause_join_fanout(spark):
    id_by_loan = {
        "L1": "shared",
        "L2": "shared",
        "twice rated": "own",
        "L3": "plain",
        "L4": None,
        "L5": None,
    }
    rows = [
        (loan, "2024-03-01", None, key, "NSF", True) for loan, key in id_by_loan.items()
    ]
    transactions = make_nsf_events(
        spark, rows, "transaction_id string, pymt_type string, is_nsf boolean"
    )
    ratings = make_raw_df_from_tuples(
        spark, "loan_risk", "loan_guid", [("twice rated",)] * 2
    )
    assert to_normalized_tuples(
        report_rules.shared_transaction_id_audit(transactions, ratings)
    ) == [
        ("own", 2, 0, 0, 1, 1, 100),
        ("shared", 4, 0, 0, 2, 2, 200),
    ]


def test_platform_precedence_drops_bounces_only_for_loans_with_a_b_id(spark):
    rows = [
        ("L1", "2024-03-01", None, True, True),
        ("L1", "2024-04-01", None, False, True),
    ]
    rows += [("L2", "2024-03-01", None, True, False)]
    flagged_events = make_nsf_events(
        spark, rows, "is_first_nsf boolean, loan_has_b_id boolean"
    )
    flagged_events = flagged_events.replace(["b0", "b2"], None, "b_transaction_id")
    audit = report_rules.platform_precedence_audit(flagged_events)
    assert to_normalized_tuples(audit) == [
        ("L1", 1, 1, 100, 1, 0, "2024-03-01", "2024-04-01")
    ]


def test_bounce_duplicated_on_platform_a_is_reported_as_double_counted(spark):
    events_b = make_nsf_events(
        spark, [("L1", "2024-03-01", None), ("L2", "2024-03-01", None)]
    )
    duplicate_a = events_b.filter("loan_id = 'L1'").withColumns(
        {"nsf_source": lit("A"), "platform_resolved": lit(True)}
    )
    audit = report_rules.double_counted_bounces(
        events_b.union(duplicate_a).union(duplicate_a)
    )
    assert to_normalized_tuples(audit) == [
        ("b0", "L1", "2024-03-01", 1, 100, 100, False)
    ]


def test_out_of_order_resolution_requires_strictly_earlier_bounce_resolved_strictly_later(
    spark,
):
    rows = [("same day", "2024-03-01", None), ("same day", "2024-03-01", "2024-03-02")]
    rows += [
        ("same time", "2024-03-01", "2024-03-09"),
        ("same time", "2024-03-02", "2024-03-09"),
    ]
    rows += [
        ("L1", "2024-03-01", "2024-03-09 00:01"),
        ("L1", "2024-03-02", "2024-03-09"),
    ]
    rows += [("L1", "2024-03-03", None), ("L1", "2024-03-04", "2025-01-01")]
    audit = report_rules.resolution_order_audit(make_nsf_events(spark, rows))
    assert to_normalized_tuples(audit) == [("L1", 4, 3, 2, "2024-03-02")]


def test_each_failed_lookup_is_counted_once(spark):
    rows = [
        ("L1", "2024-03-04", None, "a", "NSF"),
        ("L1", "2024-03-03", None, "b", "NSF"),
    ]
    rows += [(None, "2024-03-10", None, None, "NSF")]
    tables = {
        "loans": ("loan_guid merchant_guid", [("L1", "unknown")]),
        "merchants": ("guid", [("M1",)]),
        "loan_risk": ("loan_guid", [("L1",)] * 2),
        "loan_snapshots": (
            "loan_guid dbt_valid_from",
            [("L1", "2024-03-03 00:01")] * 2,
        ),
        "portfolio_snapshots": ("as_of_date", [("2024-03-10",)]),
    }
    sources = Sources.of(
        {
            name: make_raw_df_from_tuples(spark, name, *table)
            for name, table in tables.items()
        }
    )
    transactions = make_nsf_events(
        spark, rows, "transaction_id string, pymt_type string"
    )
    coverage = report_rules.enrichment_coverage(transactions, sources, DEFAULTS)
    assert to_normalized_tuples(coverage) == [
        ("2024-03-01", "NSF", 3, 1, 1, 3, 1, 2, 1)
    ]
