"""Audit jobs that run on a directory of raw tables.

When given the report's ``output_dir``, a job reuses the stages stored there.
"""

from pyspark.sql import DataFrame, SparkSession

from bouncebook.audits import ledger, raw_tables, report_rules
from bouncebook.report.stages import Stages
from bouncebook.settings import DEFAULTS, Settings
from bouncebook.sources.reader import Sources, read_source


def source_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate all raw tables against their declared schemas and count nulls and duplicate rows."""
    return raw_tables.validate_sources(spark, source_dir)


def snapshot_history_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check each loan's snapshot history for gaps, overlaps and multiple open versions."""
    return raw_tables.snapshot_history_audit(
        read_source(spark, "loan_snapshots", source_dir)
    )


def charge_ledger_reconciliation(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile charges from both platforms with ledger reversals."""
    sources = Sources.in_folder(spark, source_dir)
    return ledger.charge_ledger_reconciliation(
        sources["ledger"],
        sources["charges_a"],
        sources["charges_b"],
        settings.history_start,
    )


def late_arrival_restatement(
    spark: SparkSession, source_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how much of each week's payments and reversals arrived over a day after posting."""
    ledger_df = read_source(spark, "ledger", source_dir)
    return ledger.late_arrival_restatement(ledger_df, settings.report_start)


def linked_transaction_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a crosswalk of the IDs that belong to the same payment and its retries."""
    return ledger.linked_transaction_ids(read_source(spark, "ledger", source_dir))


def shared_transaction_id_audit(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find transaction IDs that fan out in the report and the excess amount each one adds."""
    stages = Stages(spark, source_dir, output_dir, settings)
    transactions = stages.transactions()
    return report_rules.shared_transaction_id_audit(
        transactions, stages.sources["loan_risk"]
    )


def platform_precedence_audit(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find loans that lose NSF history because platform B's records take precedence."""
    classified_events = Stages(spark, source_dir, output_dir, settings).judged_events()
    return report_rules.platform_precedence_audit(classified_events)


def resolution_order_audit(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find loans whose NSFs were not resolved oldest first."""
    events = Stages(spark, source_dir, output_dir, settings).events()
    return report_rules.resolution_order_audit(events)


def enrichment_coverage(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count unmatched transactions per month for each of the report's enrichment lookups."""
    stages = Stages(spark, source_dir, output_dir, settings)
    transactions = stages.transactions()
    return report_rules.enrichment_coverage(transactions, stages.sources, settings)


def double_counted_bounces(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find NSFs recorded by both platforms where both records remain in the flagged events."""
    flagged_events = Stages(spark, source_dir, output_dir, settings).flagged_events()
    return report_rules.double_counted_bounces(flagged_events)
