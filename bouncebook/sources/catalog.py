"""Register stored tables in the Spark catalog so dashboards can query them from other sessions."""

import hashlib

from pyspark.sql import SparkSession

from bouncebook.runtime import files
from bouncebook.sources.layout import REPLACED, ROWS, WRITE, TableLayout


def current_rows_sql(
    spark: SparkSession, prefix: str, path: str, layout: TableLayout
) -> str:
    """Build a SQL query that returns the current rows of the table at ``path``.

    The query filters external tables, whose names start with ``prefix``, to the write IDs in
    ``layout``. Any session that shares the catalog can run it.
    """

    def build_subquery(subdir: str, write_ids: list[str]) -> str:
        table = _external_table(
            spark, prefix, files.qualify_path(spark, path), layout, subdir
        )
        return f"(SELECT * FROM {table} WHERE {WRITE} IN ({', '.join(map(repr, write_ids))}))"

    query = f"SELECT {', '.join(layout.struct.names)} FROM {build_subquery(ROWS, layout.writes)} AS added"
    if layout.upserts:
        join_condition = " AND ".join(
            f"added.{key} <=> gone.{key}" for key in layout.key
        )
        query += (
            f" LEFT ANTI JOIN {build_subquery(REPLACED, layout.upserts)} AS gone"
            f" ON {join_condition} AND added.{WRITE} < gone.{WRITE}"
        )
    return query


def _external_table(
    spark: SparkSession, prefix: str, path: str, layout: TableLayout, subdir: str
) -> str:
    """Register an external table over all writes in ``subdir`` and return its name.

    The name includes a hash of the definition, so a new location or schema gets a new table.
    """
    columns = layout.stored_struct(subdir).toNullable().toDDL()
    location = f"{path}/{subdir}"
    partitions = ", ".join([WRITE, *layout.partitions(subdir)])
    definition = (
        f"({columns}) USING parquet PARTITIONED BY ({partitions}) LOCATION {location!r}"
    )
    table = f"{prefix}_{subdir}_{hashlib.sha256(definition.encode()).hexdigest()[:8]}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} {definition}")
    spark.catalog.recoverPartitions(table)
    return table
