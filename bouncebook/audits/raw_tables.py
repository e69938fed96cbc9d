"""Data quality checks for the raw tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr, isnull, lit

from bouncebook.functions.numbers import total
from bouncebook.operators.ordered import fold_max, with_folds
from bouncebook.operators.sieve import deduplicate_with_counts
from bouncebook.runtime.concurrent import run_concurrently
from bouncebook.sources.reader import conform_to_schema, read_raw_source
from bouncebook.sources.schemas import SCHEMAS


def profile_table(df: DataFrame, name: str) -> DataFrame:
    """Return one row per column with its null count and the table's row and duplicate counts.

    Tasks hold full rows only for potential duplicates, and just a hash for every other row.
    """
    counts = deduplicate_with_counts(df, "_copies").agg(
        total("_copies").alias("row_count"),
        (total("_copies") - count("*")).alias("repeated_rows"),
        *[
            total("_copies", where=isnull(column)).alias(column)
            for column in df.columns
        ],
    )
    return counts.unpivot(
        ["row_count", "repeated_rows"], df.columns, "column_name", "null_count"
    ).select(
        lit(name).alias("table_name"),
        "column_name",
        "row_count",
        "null_count",
        "repeated_rows",
    )


def validate_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate each raw table against its declared schema, then profile it.

    Raises:
        SchemaError: If a declared column is missing or has an incompatible type.
    """

    def validate_and_profile(name: str) -> DataFrame:
        return profile_table(
            conform_to_schema(read_raw_source(spark, name, source_dir), name), name
        )

    profiles = run_concurrently(
        spark, *[partial(validate_and_profile, name) for name in SCHEMAS]
    )
    return reduce(DataFrame.unionByName, profiles)


def snapshot_history_audit(snapshots: DataFrame) -> DataFrame:
    """Count gaps, overlaps, inverted validity ranges and open versions for each loan.

    These can corrupt point-in-time lookups. Each version is compared with the latest end time of
    all versions that start before it. A null end time means the version is open-ended.
    """
    versions = snapshots.selectExpr(
        "loan_guid AS loan_id",
        "dbt_valid_from AS starts",
        "dbt_valid_to AS ends",
        "(dbt_valid_to < dbt_valid_from) IS TRUE AS inverted",
    )
    versions_with_history = with_folds(
        versions,
        ["loan_id"],
        ["starts", "ends"],
        latest_end=fold_max(expr("if(inverted, NULL, ends)")),
        follows_open=fold_max(isnull("ends")),
    )
    return (
        versions_with_history.groupBy("loan_id")
        .agg(
            count("*").alias("version_count"),
            count_if(isnull("ends")).alias("open_count"),
            count_if("inverted").alias("inverted_count"),
            count_if(
                expr("NOT inverted AND NOT follows_open AND starts > latest_end")
            ).alias("gap_count"),
            count_if(
                expr("NOT inverted AND (follows_open OR starts < latest_end)")
            ).alias("overlap_count"),
        )
        .withColumn(
            "is_clean",
            expr("open_count <= 1 AND inverted_count + gap_count + overlap_count = 0"),
        )
    )
