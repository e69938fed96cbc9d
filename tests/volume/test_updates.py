"""Shuffle volume tests for small incremental updates to a large report."""

from bouncebook.operators.changes import changed_keys
from bouncebook.report import incremental
from bouncebook.report.source_changes import store_source_hashes, capture_changes
from bouncebook.report.transactions import payment_lines
from bouncebook.settings import DEFAULTS
from bouncebook.sources.reader import Sources
from bouncebook.sources.store import TableStore
from tests.comparison import to_normalized_tuples
from tests.volume.measuring import (
    LONG_ID,
    ROW_COUNT,
    measure_shuffle_ratio,
    generate_raw_rows,
    generate_payments,
)


def test_late_lines_do_not_shuffle_unaffected_payments(scattered_spark, tmp_path):
    store = TableStore(scattered_spark, str(tmp_path))
    lines = payment_lines(generate_payments(scattered_spark), DEFAULTS.report_start)
    incremental.update_payments(store, lines)
    late_lines = lines.filter("loan_id = '7' AND posted_date = '2024-03-02'")
    changes, shuffle_ratio = measure_shuffle_ratio(
        store.spark, lambda: incremental.update_payments(store, late_lines)
    )
    assert to_normalized_tuples(changes, "amount") == [(1,), (2,)]
    assert shuffle_ratio < 0.1


def test_only_a_changed_source_is_compared_row_by_row(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    table_names = ["loans", "merchants"]
    loans = generate_raw_rows(spark, "loans", loan_guid=LONG_ID)
    old_sources, new_sources = (
        Sources.of(
            {
                "loans": loans,
                "merchants": generate_raw_rows(spark, "merchants", 2, guid=guid),
            }
        )
        for guid in ("id", "id + 1")
    )
    store_source_hashes(store, old_sources, table_names)
    changes, shuffle_ratio = measure_shuffle_ratio(
        spark, lambda: capture_changes(store, new_sources, table_names)
    )
    assert {name: to_normalized_tuples(df) for name, df in changes.items()} == {
        "merchants": [("0",), ("2",)]
    }
    assert shuffle_ratio < 0.1
    assert capture_changes(store, new_sources, table_names) == {}


def test_new_versions_and_balances_do_not_shuffle_unaffected_transactions(
    scattered_spark,
):
    spark = scattered_spark
    transactions = payment_lines(generate_payments(spark), DEFAULTS.report_start)
    columns = {
        "loan_guid": "7",
        "dbt_valid_from": "'2024-03-30'",
        "as_of_date": "'2024-03-01'",
    }
    source_changes = Sources(lambda name: generate_raw_rows(spark, name, 1, **columns))
    affected = incremental._find_affected_transactions(
        transactions, source_changes, transactions.limit(0), DEFAULTS
    )
    counts, shuffle_ratio = measure_shuffle_ratio(
        spark, lambda: [len(to_normalized_tuples(df)) for df in affected]
    )
    assert counts == [1, 1000]
    assert shuffle_ratio < 0.1


def test_change_capture_shuffles_only_hashes_of_unchanged_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    old_sources, new_sources = (
        Sources.of(
            {"loans": generate_raw_rows(spark, "loans", count, loan_guid=LONG_ID)}
        )
        for count in (ROW_COUNT, ROW_COUNT + 1)
    )
    store_source_hashes(store, old_sources, ["loans"])
    changes, shuffle_ratio = measure_shuffle_ratio(
        spark, lambda: capture_changes(store, new_sources, ["loans"])
    )
    assert to_normalized_tuples(changes["loans"]) == to_normalized_tuples(
        spark.range(ROW_COUNT, ROW_COUNT + 1).selectExpr(LONG_ID)
    )
    assert shuffle_ratio < 0.5


def test_inserts_are_detected_without_shuffling_value_columns(spark):
    new_df = spark.range(ROW_COUNT).selectExpr(
        "nullif(id, 0) AS key", f"{LONG_ID} AS value"
    )
    old_df = spark.range(-1, 3).selectExpr(
        "nullif(id, 0) AS key", f"if(id = 1, '', {LONG_ID}) value"
    )
    changes, shuffle_ratio = measure_shuffle_ratio(
        spark, lambda: to_normalized_tuples(changed_keys(old_df, new_df, "key"))
    )
    inserts = [(key, "insert", 0, 1) for key in range(3, ROW_COUNT)]
    assert changes == [(-1, "delete", 1, 0), (1, "update", 1, 1), *inserts]
    assert shuffle_ratio < 0.2
