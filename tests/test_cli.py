"""Tests for the command-line interface."""

from datetime import date

import pytest

from bouncebook.cli import build_parser, main
from bouncebook.jobs import BATCH_JOBS, STREAMING_JOBS
from tests.comparison import values
from tests.made_up import make_ledger_line, make_raw_df, write_sources

LINES = [
    make_ledger_line("Interest Paid", day, 5) for day in ("2024-03-01", "2025-03-01")
]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert {*BATCH_JOBS, *STREAMING_JOBS} <= set(help_tokens)


def test_batch_job_applies_settings_and_writes_result(spark, tmp_path):
    source_dir = write_sources(tmp_path / "in", {"ledger": LINES})
    result_dir = str(tmp_path / "result")
    options = [
        "--source-dir",
        source_dir,
        "--report-start",
        "2025-01-01",
        "--result",
        result_dir,
    ]
    main(["daily_payments", *options], spark)
    assert values(spark.read.parquet(result_dir).selectExpr("year(posted_date)")) == [
        (2025,)
    ]


def test_streaming_job_reads_feed_and_prints_output_table(spark, tmp_path, capsys):
    feed_dir = str(tmp_path / "feed")
    output_dir = str(tmp_path / "out")
    make_raw_df(spark, "ledger", *LINES).write.parquet(feed_dir)
    main(
        [
            "maintain_daily_payments",
            "--ledger-feed",
            feed_dir,
            "--output-dir",
            output_dir,
        ],
        spark,
    )
    assert "2025-03-01" in capsys.readouterr().out


def test_today_defaults_to_current_date():
    args = build_parser().parse_args(["cure_curve_amount", "--source-dir", "anywhere"])
    assert args.today == date.today()


def test_job_reads_raw_tables_from_catalog_database(spark, capsys):
    spark.sql("CREATE DATABASE raw_tables")
    make_raw_df(spark, "ledger", *LINES).write.saveAsTable("raw_tables.ledger")
    main(["daily_payments", "--source-dir", "catalog:raw_tables"], spark)
    assert "2025-03-01" in capsys.readouterr().out
