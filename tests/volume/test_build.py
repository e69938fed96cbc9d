"""Shuffle volume tests for the report build."""

from pyspark.sql.functions import lit, sha2

from bouncebook.report.assembly import assemble_report
from bouncebook.report.episodes import closed_interval_join
from bouncebook.report.events import nsf_events_b
from bouncebook.report.loan_state import index_versions
from bouncebook.report.origination import loan_facts
from bouncebook.report.stored import REPORT, rebuild_report
from bouncebook.report.transactions import daily_payments, enriched_transactions
from bouncebook.runtime.scratch import materialize
from bouncebook.settings import DEFAULTS
from bouncebook.sources.reader import Sources
from bouncebook.sources.store import TableStore
from tests.comparison import values
from tests.made_up import make_df, write_sources
from tests.volume.measuring import (
    LONG_ID,
    ROW_COUNT,
    measure_shuffle_ratio,
    generate_raw_rows,
    generate_payments,
)


def test_payments_are_shuffled_once_each_for_aggregation_and_enrichment(
    spark, tmp_path
):
    sources = Sources.in_folder(spark, write_sources(tmp_path / "raw", {}))
    sources = sources.replacing({"ledger": generate_payments(spark)})
    store = TableStore(spark, str(tmp_path / "out"))
    _, shuffle_ratio = measure_shuffle_ratio(
        spark, lambda: rebuild_report(store, sources)
    )
    assert store.read(REPORT).count() == ROW_COUNT
    assert shuffle_ratio < 3


def test_versions_without_matching_bounce_are_not_shuffled(spark):
    date_expr = "date_add(DATE '2024-03-01', int(id % 30))"
    validity = {"dbt_valid_from": date_expr, "dbt_valid_to": date_expr}
    snapshots = generate_raw_rows(
        spark, "loan_snapshots", loan_guid="id DIV 30", state=LONG_ID, **validity
    )
    bounces = [(str(loan_id), "2024-03-05") for loan_id in range(1000)]
    events = make_df(spark, "loan_id string, posted_date date", bounces)
    joined = closed_interval_join(events, snapshots, DEFAULTS)
    states, shuffle_ratio = measure_shuffle_ratio(
        spark, lambda: values(joined, "state")
    )
    assert len(set(states)) == len(states) == 1000
    assert shuffle_ratio < 0.5


def test_loan_id_is_shuffled_about_once_per_month_of_payments(spark):
    ledger = generate_payments(spark).withColumns(
        {"loan_guid": sha2("loan_guid", 512), "correlation_guid": lit("a")}
    )
    daily_totals = daily_payments(ledger, DEFAULTS.report_start)
    loan_days, shuffle_ratio = measure_shuffle_ratio(
        spark, lambda: values(daily_totals, "loan_id", "posted_date")
    )
    assert len(set(loan_days)) == len(loan_days) == ROW_COUNT
    assert shuffle_ratio < 0.2


def test_shared_ids_above_broadcast_threshold_add_no_payment_shuffle(
    scattered_spark, tmp_path
):
    spark = scattered_spark
    ledger = generate_payments(scattered_spark)
    shared_id_lines = ledger.filter("loan_guid = '7'").withColumn(
        "loan_guid", lit("twin")
    )
    sources = Sources.in_folder(spark, write_sources(tmp_path / "raw", {}))
    sources = sources.replacing({"ledger": ledger.union(shared_id_lines)})
    store = TableStore(spark, str(tmp_path / "out"))
    _, shuffle_ratio = measure_shuffle_ratio(
        spark, lambda: rebuild_report(store, sources)
    )
    assert store.read(REPORT).count() == ROW_COUNT + 3 * 30
    assert shuffle_ratio < 3


def test_long_lived_versions_without_bounces_are_not_shuffled_when_all_slots_are_used(
    spark, monkeypatch
):
    monkeypatch.setattr("bouncebook.operators.intervals._SLOTS", 64)
    validity = {"dbt_valid_from": "'2024-01-01'", "dbt_valid_to": "'2024-06-01'"}
    snapshots = generate_raw_rows(
        spark, "loan_snapshots", loan_guid="id", state=LONG_ID, **validity
    )
    bounces = [(str(loan_id), "2024-03-05") for loan_id in range(256)]
    events = make_df(spark, "loan_id string, posted_date date", bounces)
    joined = closed_interval_join(events, snapshots, DEFAULTS)
    states, shuffle_ratio = measure_shuffle_ratio(
        spark, lambda: values(joined, "state")
    )
    assert len(set(states)) == len(states) == 256
    assert shuffle_ratio < 0.5


def test_transaction_id_lookup_does_not_shuffle_lines_without_a_charge(spark):
    ledger = generate_raw_rows(
        spark, "ledger", b_transaction_guid=LONG_ID, correlation_guid="id"
    )
    charge_columns = {"transaction_guid": LONG_ID, "created_at": "'2024-03-01'"}
    charges = generate_raw_rows(spark, "charges_b", 3, **charge_columns)
    details = generate_raw_rows(spark, "charge_details_b", 0)
    events = nsf_events_b(charges, details, ledger, DEFAULTS.history_start)
    transaction_ids, shuffle_ratio = measure_shuffle_ratio(
        spark, lambda: values(events, "a_transaction_id")
    )
    assert transaction_ids == [("0",), ("1",), ("2",)]
    assert shuffle_ratio < 0.1


def test_facts_of_loans_without_bounces_are_shuffled_only_for_payments(scattered_spark):
    spark, date_expr = scattered_spark, "'2024-03-01'"
    charge_columns = {
        "transaction_guid": "id",
        "loan_guid": "7",
        "effective_date": date_expr,
        "created_at": date_expr,
    }
    tables = {
        "ledger": generate_payments(spark).filter("loan_guid = '7'"),
        "charges_b": generate_raw_rows(spark, "charges_b", 1, **charge_columns),
        "loans": generate_raw_rows(
            spark, "loans", loan_guid="id", merchant_guid=LONG_ID
        ),
    }
    sources = Sources(lambda name: generate_raw_rows(spark, name, 0)).replacing(tables)
    transactions = enriched_transactions(sources, DEFAULTS)
    transactions = materialize(
        transactions.union(transactions.filter("posted_date = '2024-03-02'"))
    )
    versions = index_versions(
        sources["loan_snapshots"], transactions, DEFAULTS
    ).materialized()
    inputs = (
        versions,
        materialize(loan_facts(sources, DEFAULTS)),
        sources["portfolio_snapshots"],
    )
    merchants, shuffle_ratio = measure_shuffle_ratio(
        spark,
        lambda: values(
            assemble_report(transactions, *inputs, DEFAULTS), "merchant_guid"
        ),
    )
    assert merchants == values(spark.range(7, 8).selectExpr(LONG_ID)) * 34
    assert shuffle_ratio < 1.5


def test_loan_versions_without_nearby_transactions_are_not_indexed(spark):
    version_columns = {
        "loan_guid": "id",
        "account_status": LONG_ID,
        "dbt_valid_from": "'2024-01-01'",
    }
    snapshots = generate_raw_rows(
        spark, "loan_snapshots", beacon_score="id", **version_columns
    )
    transactions = make_df(
        spark, "loan_id string, posted_date date", [("7", "2024-03-05")]
    )
    index = index_versions(snapshots, transactions, DEFAULTS)
    index, shuffle_ratio = measure_shuffle_ratio(spark, index.materialized)
    assert values(index.attach(transactions, "posted_date"), "fico") == [(7,)]
    assert shuffle_ratio < 0.1
