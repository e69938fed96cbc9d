"""Test streaming jobs against the SQL definitions of their output tables.

Rows are delivered in random order, so most arrive late, and jobs restart between deliveries.
"""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bouncebook.report.stored import BUILT_FROM
from bouncebook.sources.reader import Sources
from bouncebook.sources.store import TableStore
from bouncebook.streaming import ledger_jobs, loan_state_job, report_jobs
from bouncebook.streaming.feeds import drain, read_feed
from tests.comparison import assert_same_rows, run_sql_definition, values
from tests.made_up import make_ledger_line, make_raw_table, write_sources

SINGLE_FEED_JOBS = {
    "landed_line_totals": ("ledger", ledger_jobs.land_ledger),
    "daily_payments": ("ledger", ledger_jobs.maintain_daily_payments),
    "weekly_reversal_rates": ("ledger", ledger_jobs.maintain_weekly_rates),
    "bounce_alerts": ("ledger", ledger_jobs.raise_bounce_alerts),
    "current_loan_state": ("loan_snapshots", loan_state_job.maintain_loan_state),
}


class FeedSimulator:
    """Write raw tables to feed directories incrementally and compute the expected job output."""

    def __init__(
        self, spark, base_dir: Path, tables: dict[str, list[dict]], *feed_names: str
    ):
        self.spark, self.folder = spark, base_dir
        self.output_dir = str(base_dir / "output")
        self.known = {
            name: [] if name in feed_names else rows for name, rows in tables.items()
        }
        self.waiting = {
            n: random.Random(7).sample(tables[n], len(tables[n])) for n in feed_names
        }
        for name in feed_names:
            (base_dir / name).mkdir()

    def deliver(self, fraction: float, *feed_names: str) -> None:
        """Write a fraction of the pending rows to a new file for each given feed (default: all)."""
        for name in feed_names or self.waiting:
            count = round(fraction * len(self.waiting[name]))
            rows, self.waiting[name] = (
                self.waiting[name][:count],
                self.waiting[name][count:],
            )
            self.known[name] = self.known[name] + rows
            file = self.folder / name / f"{len(self.known[name])}.parquet"
            pq.write_table(make_raw_table(name, rows), file)

    def feeds(self) -> list:
        return [
            read_feed(self.spark, name, str(self.folder / name), 1)
            for name in self.waiting
        ]

    def expected(self, table_name: str):
        return run_sql_definition(
            write_sources(self.folder / "known", self.known), table_name
        )


@pytest.mark.parametrize("table", SINGLE_FEED_JOBS)
def test_table_matches_sql_definition_after_each_run(
    spark, tmp_path, awkward_tables, table
):
    feed_name, job = SINGLE_FEED_JOBS[table]
    simulator = FeedSimulator(spark, tmp_path, awkward_tables, feed_name)
    for fractions in ([], [0.6], [0.8, 1], []):
        for fraction in fractions:
            simulator.deliver(fraction)
        assert_same_rows(
            job(*simulator.feeds(), simulator.output_dir), simulator.expected(table)
        )


@pytest.mark.parametrize("table", ["daily_payments", "weekly_reversal_rates"])
@pytest.mark.parametrize(
    "committed", [False, True], ids=["before commit", "after commit"]
)
def test_interrupted_batch_is_applied_exactly_once(
    spark, tmp_path, awkward_tables, table, committed
):
    feed_name, job = SINGLE_FEED_JOBS[table]
    simulator = FeedSimulator(spark, tmp_path, awkward_tables, feed_name)
    simulator.deliver(0.5)
    original_commit = TableStore.commit

    def failing_commit(store: TableStore) -> None:
        if committed:
            original_commit(store)
        raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "commit", failing_commit)
        job(*simulator.feeds(), simulator.output_dir)
    simulator.deliver(1)
    assert_same_rows(
        job(*simulator.feeds(), simulator.output_dir), simulator.expected(table)
    )


def test_rejects_tables_written_from_another_checkpoint(
    spark, tmp_path, awkward_tables
):
    simulator = FeedSimulator(spark, tmp_path, awkward_tables, "loans")
    simulator.deliver(1)
    store = TableStore(spark, simulator.output_dir)
    store.marks.update(stream_id="a lost checkpoint", last_batch=5)
    store.commit()
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        drain(*simulator.feeds(), simulator.output_dir, lambda store, batch: None)


def test_rejects_streaming_into_batch_report(
    spark, tmp_path, awkward_tables, awkward_dir
):
    simulator = FeedSimulator(spark, tmp_path, awkward_tables, "ledger")
    store = TableStore(spark, simulator.output_dir)
    store.marks[BUILT_FROM] = "the whole ledger"
    store.commit()
    sources = Sources.in_folder(spark, awkward_dir)
    with pytest.raises(ValueError, match="batch report"):
        report_jobs.refresh_report(*simulator.feeds(), sources, simulator.output_dir)


def test_invalid_lines_are_quarantined_once(spark, tmp_path):
    valid_line = make_ledger_line("Reversal", "2024-03-01", 5, correlation_guid="a1")
    lines = [
        valid_line,
        {**valid_line, "posted_at": None},
        {**valid_line, "debit_amount": None},
    ]
    redelivered = [{**line, "loaded_at": "2026-01-01"} for line in lines]
    simulator = FeedSimulator(
        spark, tmp_path, {"ledger": lines + redelivered}, "ledger"
    )
    simulator.deliver(0.5)
    simulator.deliver(1)
    ledger_jobs.land_ledger(*simulator.feeds(), simulator.output_dir)
    store = TableStore(spark, simulator.output_dir)
    assert values(store.read(ledger_jobs.ACCEPTED_LINES), "status") == [("accepted",)]
    quarantined = store.read(ledger_jobs.QUARANTINED_LINES)
    assert values(quarantined, "status") == [("no amount",), ("no time",)]


def test_events_are_matched_regardless_of_arrival_order(
    spark, tmp_path, awkward_tables
):
    feed_names = ("ledger", "charges_a", "charges_b", "charge_details_b")
    simulator = FeedSimulator(spark, tmp_path, awkward_tables, *feed_names)
    for fraction, names in (
        (0.7, feed_names[:3]),
        (0.5, ["ledger"]),
        (1, feed_names[1:]),
        (1, ["ledger"]),
    ):
        simulator.deliver(fraction, *names)
        events = report_jobs.maintain_events(*simulator.feeds(), simulator.output_dir)
        assert_same_rows(events, simulator.expected("nsf_events"))


@pytest.mark.parametrize(
    ("job", "fed", "table"),
    [
        (
            report_jobs.maintain_flagged_events,
            ("charges_a", "charges_b"),
            "first_nsf_events",
        ),
        (report_jobs.refresh_report, ("ledger",), "report"),
    ],
)
def test_history_is_restated_for_late_rows_and_changed_tables(
    spark, tmp_path, awkward_tables, job, fed, table
):
    simulator = FeedSimulator(spark, tmp_path, awkward_tables, *fed)
    source_dir = write_sources(tmp_path / "whole", simulator.known)

    def run_and_check():
        result = job(
            *simulator.feeds(),
            Sources.in_folder(spark, source_dir),
            simulator.output_dir,
        )
        assert_same_rows(result, simulator.expected(table))
        return sorted(result.inputFiles())

    simulator.deliver(0.9)
    run_and_check()
    simulator.deliver(1)
    assert run_and_check() == run_and_check()
    simulator.known["loan_snapshots"] = awkward_tables["loan_snapshots"][::2]
    write_sources(tmp_path / "whole", simulator.known)
    run_and_check()
