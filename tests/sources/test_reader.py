"""Tests for reading and validating the raw tables."""

import pyarrow.parquet as pq
import pytest

from bouncebook.audits.queries import source_validation
from bouncebook.report.queries import report_build
from bouncebook.report.steps import validated_source
from bouncebook.sources.reader import SchemaError, Sources, conform_to_schema
from bouncebook.sources.schemas import SCHEMAS
from tests.comparison import assert_same_rows, run_sql, values
from tests.made_up import make_df, make_raw_table, write_sources


def test_validated_source_preserves_all_rows(spark, awkward_dir):
    assert_same_rows(
        validated_source(spark, awkward_dir), run_sql(awkward_dir, "FROM ledger")
    )


def test_catalog_table_columns_are_reordered_and_upcast(spark):
    schema = "extra int, TOTAL_OUTSTANDING_BALANCE decimal(9,1), as_of_date date"
    make_df(spark, schema, [(1, 2.5, "2024-01-07")]).createOrReplaceTempView(
        "finance_balances"
    )
    sources = Sources.in_catalog(spark, {"portfolio_snapshots": "finance_balances"})
    row = {"as_of_date": "2024-01-07", "total_outstanding_balance": 2.5}
    assert_same_rows(
        sources["portfolio_snapshots"], make_raw_table("portfolio_snapshots", [row])
    )


@pytest.mark.parametrize(
    "stored_type", ["string", "double", "decimal(18,3)", "decimal(20,2)"]
)
def test_lossy_cast_raises_schema_error(spark, stored_type):
    df = make_df(spark, f"as_of_date date, total_outstanding_balance {stored_type}", [])
    with pytest.raises(
        SchemaError, match="portfolio_snapshots.total_outstanding_balance"
    ):
        conform_to_schema(df, "portfolio_snapshots")


@pytest.mark.parametrize("job", [source_validation, report_build])
def test_schema_error_names_missing_column(spark, tmp_path, job):
    source_dir = write_sources(tmp_path, {})
    pq.write_table(
        make_raw_table("loans", []).drop_columns("loan_term"),
        tmp_path / "loans.parquet",
    )
    with pytest.raises(SchemaError, match="loans.loan_term is missing"):
        job(spark, source_dir)


def test_validation_reports_zero_counts_for_empty_tables(spark, tmp_path):
    profile = source_validation(spark, write_sources(tmp_path, {}))
    counts = values(profile, "row_count", "null_count", "repeated_rows")
    assert counts == [(0, 0, 0)] * sum(len(schema) for schema in SCHEMAS.values())
