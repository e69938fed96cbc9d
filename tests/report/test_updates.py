"""Incremental upserts to a deployed report: data scanned, rows written and view contents."""

import re
from datetime import date

import pytest

from bouncebook.dashboards.deployment import Deployment
from bouncebook.report import incremental, stored
from bouncebook.report.queries import report_build
from bouncebook.settings import DEFAULTS
from bouncebook.sources.reader import Sources, source_path
from bouncebook.sources.schemas import SCHEMAS
from bouncebook.sources.store import TableStore
from bouncebook.streaming.feeds import read_feed
from tests.comparison import (
    assert_same_rows,
    run_sql_definition,
    get_physical_plan,
    values,
)
from tests.made_up import EdgeCaseLoanBook, make_ledger_line, make_raw_df, write_sources

VIEWS = (
    "nsf_events",
    "first_nsf_events",
    "loan_transactions",
    "report",
    "plan_attribution",
    "plan_coverage",
)


def test_persistent_views_reflect_inserts_updates_and_deletes_in_all_sources(
    spark, tmp_path, awkward_tables
):
    spark.sql("CREATE DATABASE deployed")
    reader = spark.newSession()
    table_names = {name: f"deployed.raw_{name}" for name in SCHEMAS}
    lines = awkward_tables["ledger"]
    tables = {**awkward_tables, "ledger": lines[:-40]}
    source_dir = write_sources(tmp_path / "raw", tables)
    for name, table in table_names.items():
        spark.catalog.createTable(table, source_path(source_dir, name))
    deployment = Deployment(spark, table_names, "deployed", str(tmp_path / "out"))
    deployment.build()
    assert_same_rows(
        reader.table("deployed.report"), run_sql_definition(source_dir, "report")
    )

    updates = EdgeCaseLoanBook(seed=2).tables()
    tables |= {
        name: tables[name][:-4] + updates[name][-3:]
        for name in SCHEMAS
        if name != "ledger"
    }
    write_sources(tmp_path / "raw", tables)
    deployment.merge("corrections")
    assert_same_rows(
        reader.table("deployed.report"), run_sql_definition(source_dir, "report")
    )

    make_raw_df(spark, "ledger", *lines[-40:]).write.parquet(str(tmp_path / "feed"))
    deployment.follow(read_feed(spark, "ledger", str(tmp_path / "feed")))
    full_dir = write_sources(tmp_path / "all", {**tables, "ledger": lines})
    for view in VIEWS:
        assert_same_rows(
            reader.table(f"deployed.{view}"), run_sql_definition(full_dir, view)
        )
    curve = deployment.cure_curve(today=DEFAULTS.today)
    assert_same_rows(curve, run_sql_definition(full_dir, "cure_curve_amount"))


def make_payment(day: str, transaction_id: str | None) -> dict:
    return make_ledger_line("Interest Paid", day, 10, correlation_guid=transaction_id)


def make_charge(day: str) -> dict:
    return {
        "transaction_guid": f"b {day}",
        "loan_guid": "L1",
        "effective_date": day,
        "created_at": day,
    }


def test_small_merge_prunes_partitions_and_writes_only_affected_rows(spark, tmp_path):
    days = ["2024-03-01", "2024-04-01", "2025-03-01"]
    ledger = [make_payment(day, f"a {day}") for day in days] + [
        make_payment("2024-05-01", None)
    ]
    tables = {"ledger": ledger, "charges_b": [make_charge(day) for day in days]}
    source_dir = write_sources(tmp_path / "raw", tables)
    output_dir = str(tmp_path / "out")
    files_before = set(
        report_build(spark, source_dir, output_dir=output_dir).inputFiles()
    )

    tables["charges_b"].append(make_charge("2025-03-02"))
    sources = Sources.in_folder(spark, write_sources(tmp_path / "raw", tables))
    new_lines = make_raw_df(
        spark,
        "ledger",
        make_payment("2025-03-01", "a"),
        make_payment("2025-03-02", None),
    )
    store = TableStore(spark, output_dir)
    written_dates = {}
    plans = {}
    original_upsert = store.upsert
    original_read = store.read

    def spy_upsert(name, rows, key, replaced):
        plans[name, "withdrawn"] = get_physical_plan(replaced.select(*key))
        upserted_df = original_upsert(name, rows, key, replaced)
        written_dates[name] = values(upserted_df, "posted_date")
        return upserted_df

    def spy_read(name, months=None):
        if months is not None:
            plans[name, "searched"] = get_physical_plan(original_read(name, months))
        return original_read(name, months)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(store, "upsert", spy_upsert)
        patch.setattr(store, "read", spy_read)
        incremental.merge_arrivals(store, sources, new_lines, "two days")

    assert values(store.read(incremental.REPORT_CHANGES)) == [
        ("a 2025-03-01", "update", 1, 1),
        ("b 2025-03-02", "insert", 0, 1),
        (None, "update", 1, 2),
    ]
    assert files_before < set(store.read(stored.REPORT).inputFiles())
    assert len(written_dates[stored.REPORT]) == 3
    assert written_dates[stored.FLAGGED_EVENTS] == [(date(2025, 3, 2),)]
    for table in (stored.REPORT, stored.DAILY_PAYMENTS):
        assert re.search(
            r"PartitionFilters: \[.*year_month#\d+ = 202503", plans[table, "searched"]
        )
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plans[stored.REPORT, "withdrawn"])
    assert scans and not any("amount" in columns for columns in scans)
