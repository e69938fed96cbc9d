"""Find and deduplicate rows that share a transaction id, such as a payment and its reversal."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, desc_nulls_last, lit

from bouncebook.operators.ranking import keep_first
from bouncebook.runtime.scratch import materialize


def find_duplicate_ids(df: DataFrame) -> DataFrame:
    """Return the non-null transaction ids that occur more than once, with their ``count``."""
    rows_with_id = df.filter("transaction_id IS NOT NULL")
    return rows_with_id.groupBy("transaction_id").count().filter("count > 1")


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep one row per transaction id, preferring episode starts, then NSFs, then payments."""
    order_by = [desc_nulls_last("first_nsf"), desc("is_nsf"), *df.columns]
    return keep_first(
        df.filter("transaction_id IS NOT NULL"), ["transaction_id"], order_by
    )


def deduplicate_report(report: DataFrame) -> DataFrame:
    """Return one row per transaction id, with the original row count in ``report_rows``.

    Only rows with duplicate ids are regrouped; rows with unique ids skip that step.
    """
    duplicates = materialize(
        find_duplicate_ids(report).withColumnRenamed("count", "report_rows")
    )
    rows_with_id = report.filter("transaction_id IS NOT NULL")
    unique_rows = rows_with_id.join(duplicates, "transaction_id", "left_anti")
    return (
        unique_rows.withColumn("report_rows", lit(1).cast("bigint"))
        .unionByName(deduplicate_by_id(rows_with_id.join(duplicates, "transaction_id")))
        .select(*report.columns, "report_rows")
    )
