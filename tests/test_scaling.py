"""Tests for predicate pushdown, scan pruning, data skew and recovery from lost shuffle output."""

import re

import pytest
from pyspark.sql.functions import lit

from bouncebook.dashboards.queries import weekly_balance_exposure
from bouncebook.jobs import BATCH_JOBS
from bouncebook.operators.ordered import fold_sum, with_folds
from bouncebook.plans import attribution
from bouncebook.report import events, origination, queries
from bouncebook.report.assembly import build_report
from bouncebook.report.stored import report_store
from bouncebook.settings import DEFAULTS
from bouncebook.sources.layout import MONTH, WRITE
from bouncebook.sources.reader import Sources
from tests.comparison import (
    assert_same_rows,
    run_sql_definition,
    get_physical_plan,
    values,
)
from tests.made_up import make_ledger_line, write_sources

# Large enough that a many-to-many join on one key would take far longer than any test run.
HOT_KEY_ROW_COUNT = 200_000


@pytest.fixture
def full_plans(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def get_scan_details(df) -> tuple[set[str], str]:
    """Return the columns and remaining metadata of the physical plan's only Parquet scan."""
    ((columns, details),) = re.findall(
        r"FileScan parquet \[(.*?)\](.*)", get_physical_plan(df)
    )
    return set(re.sub(r"#\d+L?", "", columns).split(",")), details


def test_ledger_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, full_plans
):
    columns, details = get_scan_details(queries.reversal_totals(spark, sample_dir))
    assert not columns & {
        "loan_guid",
        "correlation_guid",
        "b_transaction_guid",
        "loaded_at",
    }
    assert "EqualTo(transaction_type,Reversal)" in details
    assert "GreaterThanOrEqual(posted_at,2023-01-01T00:00)" in details


def test_dashboard_scan_prunes_columns_and_payment_partitions(
    spark, sample_dir, full_plans
):
    columns, details = get_scan_details(weekly_balance_exposure(spark, sample_dir))
    partition_columns = {WRITE, MONTH, "is_nsf"}
    assert len(columns - partition_columns) <= 7
    assert re.search(r"PartitionFilters: \[[^\]]*is_nsf", details)


@pytest.mark.parametrize(
    "job",
    ["time_to_cure_percentiles", "delinquency_episodes", "shared_transaction_id_audit"],
)
def test_analysis_of_stored_stages_does_not_scan_ledger(spark, sample_dir, job):
    df = BATCH_JOBS[job](
        spark, sample_dir, output_dir=report_store(spark, sample_dir).path
    )
    assert_same_rows(df, run_sql_definition(sample_dir, job))
    assert df.inputFiles() and not [
        file for file in df.inputFiles() if "ledger" in file
    ]


def test_event_matching_does_not_rescan_ledger(spark, sample_dir):
    files = queries.nsf_events(spark, sample_dir).inputFiles()
    assert files and not [file for file in files if "ledger.parquet" in file]


def test_charge_reversal_matching_handles_skewed_transfer_key(spark):
    skewed_df = spark.range(HOT_KEY_ROW_COUNT).withColumn(
        "money_transfer_id", lit("hot")
    )
    charges = skewed_df.selectExpr(
        "money_transfer_id",
        "true AS platform_resolved",
        "string(id) AS description",
        "TIMESTAMP_NTZ '2024-03-05' + make_dt_interval(0, 0, 0, id) AS resolved_date",
    )
    reversals = skewed_df.selectExpr(
        "money_transfer_id",
        "'L1' AS loan_id",
        "string(id) AS a_transaction_id",
        "string(NULL) AS b_transaction_id",
        "DATE '2024-03-01' AS posted_date",
        "1 AS debit_amount",
    )
    actual = (
        events.nsf_events_a(charges, reversals).groupBy("amount", "description").count()
    )
    assert values(actual) == [(HOT_KEY_ROW_COUNT, "0", HOT_KEY_ROW_COUNT)]


def test_sales_asof_join_handles_skewed_merchant_key(spark):
    timestamp_expr = "TIMESTAMP_NTZ '2024-03-05' + make_dt_interval(0, 0, 0, id)"
    skewed_df = spark.range(HOT_KEY_ROW_COUNT).withColumn("merchant_guid", lit("hot"))
    loans = skewed_df.selectExpr("*", f"{timestamp_expr} AS loan_deposited_at")
    sales = loans.toDF("avg_monthly_sales", "merchant_guid", "adjudication_date")
    loans_with_sales = origination.sales_asof_funding(loans, sales)
    assert (
        loans_with_sales.filter("avg_monthly_sales = id").count() == HOT_KEY_ROW_COUNT
    )


def test_plan_attribution_handles_skewed_loan_key(spark):
    skewed_df = spark.range(HOT_KEY_ROW_COUNT).selectExpr(
        "'hot' AS loan_id",
        "format_string('%06d', id) AS number",
        "date_add(DATE '2024-03-01', int(id % 40)) AS day",
    )
    nsfs = skewed_df.toDF("loan_id", "transaction_id", "posted_date").selectExpr(
        "*",
        "'2024' AS posted_year",
        "1 AS posted_week",
        "1 AS amount",
        "false AS resolved",
        "cast(NULL AS timestamp_ntz) AS resolved_date",
    )
    plans = attribution.attributable_plans(
        skewed_df.toDF("loan_guid", "guid", "start_date").selectExpr(
            "*",
            "guid AS b_guid",
            "'m' AS merchant_guid",
            "'deferred' AS plan_type",
            "start_date AS end_date",
        )
    )
    segments = attribution.nsf_eligibility_segments(nsfs, DEFAULTS)
    attributed = attribution.attribute_plans(
        attribution.best_candidates(segments, plans)
    )
    expected = [(f"{day:06d}", f"{day:06d}") for day in range(40)]
    assert values(attributed, "pp_guid", "transaction_id") == expected


def test_report_preserves_join_fanout_from_duplicate_ids_and_ratings(spark, tmp_path):
    def make_payment(loan_id: str, transaction_id: str) -> dict:
        ids = {"loan_guid": loan_id, "correlation_guid": transaction_id}
        return make_ledger_line("Interest Paid", "2024-03-01", 1, **ids)

    tables = {
        "ledger": [make_payment(f"L{i}", "placeholder") for i in range(510)]
        + [make_payment("much rated", "ordinary"), make_payment("unrated", "plain")],
        "loan_risk": [{"loan_guid": "much rated", "risk_group_combined": 3}] * 700,
    }
    report = build_report(Sources.in_folder(spark, write_sources(tmp_path, tables)))
    assert values(report.groupBy("transaction_id", "risk_group_combined").count()) == [
        ("ordinary", "3", 700),
        ("placeholder", None, 510 * 510),
        ("plain", None, 1),
    ]


def test_window_folds_are_deterministic_after_shuffle_output_loss(scattered_spark):
    df = scattered_spark.range(5000, numPartitions=7).selectExpr(
        "'hot' AS key", "id % 3 t", "id"
    )
    numbered_df = with_folds(df, ["key"], ["t"], before=fold_sum(lit(1)))
    expected = values(numbered_df)
    spark_env = scattered_spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert values(numbered_df) == expected
