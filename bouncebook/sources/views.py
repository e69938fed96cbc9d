"""Named views that expose results to dashboards and analysts through SQL."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit


def publish_view(name: str, df: DataFrame) -> DataFrame:
    """Create or replace the temporary view ``name`` and return a DataFrame that reads from it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_views(stages: Mapping[str, DataFrame]) -> None:
    """Create or replace a temporary view for each stage."""
    for name, df in stages.items():
        publish_view(name, df)


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each table."""
    table_stats = [
        df.agg(
            lit(name).alias("output_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, table_stats)
