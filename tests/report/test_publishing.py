"""Test report storage, publishing and incremental merges, including crash recovery."""

from collections import Counter, defaultdict
from datetime import date

import pytest

from bouncebook.dashboards import publishing
from bouncebook.dashboards.queries import dashboard_publish, weekly_amount_rate
from bouncebook.report import incremental, stored
from bouncebook.report.queries import (
    ROWS_WITHOUT_ID,
    EXCLUDED_DIR,
    report_build,
    report_deduplicated,
    report_incremental_merge,
)
from bouncebook.report.steps import published_views
from bouncebook.settings import DEFAULTS, Settings
from bouncebook.sources.schemas import ARRIVAL_TIME
from bouncebook.sources.store import LAST_BATCH, TableStore
from tests.comparison import (
    assert_same_rows,
    run_sql_definition,
    get_physical_plan,
    to_records,
    values,
)
from tests.made_up import make_ledger_line, write_sources

ALTERNATE_SETTINGS = Settings(cure_threshold_days=3)


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def stop(*_args, **_kwargs):
    raise SimulatedCrash


def test_build_publishes_report_and_intermediate_views(spark, sample_dir):
    assert_same_rows(
        report_build(spark, sample_dir), run_sql_definition(sample_dir, "report")
    )
    for view_name, row_count, column_count in values(
        published_views(spark, sample_dir)
    ):
        expected = run_sql_definition(sample_dir, view_name)
        assert_same_rows(spark.sql(f"SELECT * FROM {view_name}"), expected)
        assert (row_count, column_count) == expected.shape
    nsf_df = spark.sql("SELECT amount FROM report WHERE is_nsf")
    assert "PartitionFilters: [isnotnull(is_nsf" in get_physical_plan(nsf_df)


def test_only_completed_build_updates_stored_report(spark, tmp_path, monkeypatch):
    source_dir = write_sources(tmp_path / "in", {})
    output_dir = str(tmp_path / "out")
    with pytest.raises(FileNotFoundError):
        weekly_amount_rate(spark, source_dir, output_dir=output_dir)
    assert report_build(spark, source_dir, output_dir=output_dir).isEmpty()

    write_sources(
        tmp_path / "in",
        {"ledger": [make_ledger_line("Interest Paid", "2024-03-01", 7)]},
    )
    files_before = set((tmp_path / "out").rglob("*"))
    for input_dir in (source_dir, "no such folder"):
        assert weekly_amount_rate(spark, input_dir, output_dir=output_dir).isEmpty()
    with pytest.raises(ValueError, match="other rules"):
        weekly_amount_rate(
            spark, source_dir, output_dir=output_dir, settings=ALTERNATE_SETTINGS
        )
    assert set((tmp_path / "out").rglob("*")) == files_before

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(stored, "derive_report", stop)
        report_build(spark, source_dir, output_dir=output_dir)
    assert TableStore(spark, output_dir).read(stored.DAILY_PAYMENTS).isEmpty()
    report_build(spark, source_dir, output_dir=output_dir)
    assert values(stored.stored_report(spark, source_dir, output_dir), "amount") == [
        (7,)
    ]

    assert report_deduplicated(spark, source_dir, output_dir=output_dir).isEmpty()
    excluded_store = TableStore(spark, f"{output_dir}/{EXCLUDED_DIR}")
    assert values(excluded_store.read(ROWS_WITHOUT_ID), "amount") == [(7,)]


def test_interrupted_publish_resumes_from_stored_report(
    spark, awkward_dir, tmp_path, monkeypatch, database
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(publishing, "plan_uptake_curve", stop)
        dashboard_publish(spark, awkward_dir, output_dir=str(tmp_path))
    assert "weekly_amount_rate" not in TableStore(spark, str(tmp_path))

    monkeypatch.setattr(stored, "rebuild_report", stop)
    summary_df = dashboard_publish(
        spark, awkward_dir, output_dir=str(tmp_path), database=database
    )
    outputs = values(summary_df)
    assert len(outputs) == 8
    store = TableStore(spark, str(tmp_path))
    for output, row_count, column_count in outputs:
        table_name = stored.REPORT if output == "report_build" else output
        expected = run_sql_definition(awkward_dir, table_name)
        assert_same_rows(store.read(table_name), expected)
        assert_same_rows(spark.table(f"{database}.{table_name}"), expected)
        assert (row_count, column_count) == expected.shape


def test_streaming_report_is_readable_but_cannot_be_rebuilt(
    spark, awkward_dir, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    store.replace(stored.REPORT, spark.range(3))
    store.marks.update({LAST_BATCH: 0, stored.RULES: DEFAULTS.report_rules})
    store.commit()
    assert stored.stored_report(spark, awkward_dir, str(tmp_path)).count() == 3
    with pytest.raises(ValueError, match="other rules"):
        stored.stored_report(spark, awkward_dir, str(tmp_path), ALTERNATE_SETTINGS)
    with pytest.raises(ValueError, match="belongs to a stream"):
        report_build(spark, awkward_dir, output_dir=str(tmp_path))


def compute_expected_changes(old_report, new_report) -> set[tuple]:
    rows_by_id = defaultdict(lambda: (Counter(), Counter()))
    for side, table in enumerate((old_report, new_report)):
        for row in to_records(table):
            rows_by_id[row["transaction_id"]][side][tuple(row.values())] += 1
    return {
        (
            key,
            "insert" if not old_rows else "delete" if not new_rows else "update",
            old_rows.total(),
            new_rows.total(),
        )
        for key, (old_rows, new_rows) in rows_by_id.items()
        if old_rows != new_rows
    }


@pytest.mark.parametrize(
    ("book", "cut_off"), [("sample_dir", None), ("awkward_dir", date(2026, 3, 20))]
)
def test_incremental_merge_matches_full_rebuild_and_returns_changes(
    spark, request, tmp_path, book, cut_off
):
    source_dir = request.getfixturevalue(book)
    arrival_filters = {
        table_name: f"{arrival_col} < '{cut_off or '2026-02-01'}'"
        for table_name, arrival_col in ARRIVAL_TIME.items()
    }
    old_report = run_sql_definition(source_dir, "report", **arrival_filters)
    new_report = run_sql_definition(source_dir, "report")

    def run_merge():
        return report_incremental_merge(
            spark, source_dir, known_before=cut_off, output_dir=str(tmp_path)
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(incremental, "update_bounces", stop)
        run_merge()
    assert_same_rows(TableStore(spark, str(tmp_path)).read(stored.REPORT), old_report)
    for _ in range(2):
        assert Counter(values(run_merge())) == Counter(
            compute_expected_changes(old_report, new_report)
        )
        assert_same_rows(
            TableStore(spark, str(tmp_path)).read(stored.REPORT), new_report
        )
