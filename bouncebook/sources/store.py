"""Parquet output tables with atomic commits.

Plain Parquet supports neither atomic overwrites nor merges, so each write goes to a new directory
and a small commit record lists the directories that make up each table::

    <path>/<table>/rows/write=<id>/       rows added by one write, in plain Parquet partitions
    <path>/<table>/replaced/write=<id>/   tombstones: keys whose earlier rows the write deletes
    <path>/_commits/<number>.json         the highest number is the current snapshot

A job that stops before committing leaves the previous snapshot intact, and readers of that
snapshot are never affected. No files are deleted here; ``unused_folders`` lists the directories
that a retention job can remove.
"""

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bouncebook.operators.joins import lookup
from bouncebook.runtime import files
from bouncebook.runtime.concurrent import run_concurrently
from bouncebook.runtime.scratch import PARQUET_OPTIONS
from bouncebook.sources.catalog import current_rows_sql
from bouncebook.sources.layout import (
    MONTH,
    REPLACED,
    ROWS,
    WRITE,
    TableLayout,
    year_month,
)

# Commit metadata key for the ID of the last micro-batch applied. Set only by streaming jobs.
LAST_BATCH = "last_batch"


class TableStore:
    """Single-writer store for the tables in one output directory.

    Writes are visible to this instance immediately, and to other readers after ``commit``.

    Rows for a month-partitioned table are rebalanced by month before writing. If they have just
    been shuffled, pass ``regroup=False`` to skip the extra shuffle; each task then writes one file
    per month it holds. Upserts always skip the rebalance because their rows come from few tasks.

    Attributes:
        marks: Metadata saved with each commit, such as the last micro-batch applied, so that a
            restarted job can recover its progress.
        views: Persistent catalog views, refreshed on every commit. Maps ``database.name`` to a
            query template in which ``{table}`` is a placeholder for a stored table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.marks: dict[str, str | int] = {}
        self.views: dict[str, str] = {}
        self._tables: dict[str, TableLayout] = {}
        names = files.list_names(spark, f"{self.path}/_commits")
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        self._commit_number = max(versions, default=0)
        if versions:
            state = json.loads(
                files.read_text(spark, self._commit_file(self._commit_number))
            )
            self.marks = state["marks"]
            self.views = state.get("views", {})
            self._tables = {
                name: TableLayout(**layout) for name, layout in state["tables"].items()
            }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str, months: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot that later writes do not affect, optionally filtered to ``months``."""
        layout = self._tables[name]
        df = self._scan(name, ROWS, layout.writes)
        if months is not None:
            df = df.filter(col(MONTH).isin(*months))
        if layout.upserts:
            tombstones = self._scan(name, REPLACED, layout.upserts)
            latest = tombstones.groupBy(*layout.key).agg(
                F.max(WRITE).alias("replaced_by")
            )
            df = lookup(df, latest, layout.key, "left_anti", f"{WRITE} < replaced_by")
        return df.select(*layout.struct.names)

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        monthly_by: str | None = None,
        regroup: bool = True,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        layout = TableLayout(df.schema.jsonValue(), list(partition_by), monthly_by)
        return self._add(name, layout, df, regroup)

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        monthly_by: str | None = None,
        regroup: bool = True,
    ) -> DataFrame:
        """Append ``df`` to the table, creating it if needed, and return the written rows."""
        if name not in self:
            return self.replace(name, df, partition_by, monthly_by, regroup)
        return self._add(name, self._tables[name], df, regroup)

    def upsert(
        self, name: str, df: DataFrame, key_cols: Sequence[str], replaced: DataFrame
    ) -> DataFrame:
        """Delete rows whose key is in ``replaced``, insert ``df``, and return the inserted rows.

        Key comparison is null-safe. The table is not scanned: the caller supplies the rows to
        replace, and only their keys are written, as tombstones. Updates therefore add
        merge-on-read overhead, but inserts do not.
        """
        layout = self._tables[name]
        if layout.upserts and layout.key != list(key_cols):
            raise ValueError(
                f"{name} is keyed by {layout.key}, not by {list(key_cols)}"
            )
        layout.key = list(key_cols)
        tombstones = replaced.select(*key_cols).distinct()
        return self._add(name, layout, df, regroup=False, withdrawn=tombstones)

    def compact(self) -> list[str]:
        """Compact each table with multiple writes into a single write and return their names."""
        fragmented = {
            name: layout
            for name, layout in self._tables.items()
            if len(layout.writes) > 1
        }
        for name, layout in fragmented.items():
            self.replace(name, self.read(name), layout.partition_by, layout.monthly_by)
        return list(fragmented)

    def commit(self) -> None:
        """Publish all changes to tables, metadata and views since the last commit.

        Raises:
            FileExistsError: If another writer has committed in the meantime.
        """
        tables = {name: asdict(layout) for name, layout in self._tables.items()}
        record = json.dumps(
            {"marks": self.marks, "views": self.views, "tables": tables}
        )
        files.create_file(
            self.spark, self._commit_file(self._commit_number + 1), record.encode()
        )
        self._commit_number += 1
        self.refresh_views()

    def refresh_views(self) -> None:
        """Point persistent views at the current snapshot, e.g. after a post-commit failure."""
        run_concurrently(
            self.spark,
            *[partial(self._refresh_view, *view) for view in self.views.items()],
        )

    def unused_folders(self) -> list[str]:
        """List superseded or orphaned write directories, safe to delete while no job is running."""
        unused = []
        for name, layout in self._tables.items():
            for subdir, active_ids in (
                (ROWS, layout.writes),
                (REPLACED, layout.upserts),
            ):
                parent = f"{self.path}/{name}/{subdir}"
                existing = {
                    f"{parent}/{child}"
                    for child in files.list_names(self.spark, parent)
                }
                unused += sorted(
                    existing
                    - {self._folder(name, subdir, write_id) for write_id in active_ids}
                )
        return unused

    def _refresh_view(self, view: str, query: str) -> None:
        subqueries = {
            name: f"({current_rows_sql(self.spark, view, f'{self.path}/{name}', layout)})"
            for name, layout in self._tables.items()
            if f"{{{name}}}" in query
        }
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query.format(**subqueries)}")

    def _add(
        self,
        name: str,
        layout: TableLayout,
        df: DataFrame,
        regroup: bool,
        withdrawn: DataFrame | None = None,
    ) -> DataFrame:
        if dict(df.dtypes) != {
            f.name: f.dataType.simpleString() for f in layout.struct
        }:
            raise ValueError(
                f"{name} holds {layout.struct.simpleString()}, not {df.dtypes}"
            )
        if layout.monthly_by:
            df = df.withColumn(MONTH, year_month(layout.monthly_by))
            if regroup:
                df = df.hint("rebalance", *layout.partitions(ROWS))
        write_id = f"{len(layout.writes):08d}-{uuid.uuid4().hex}"

        def write(subdir: str, output_df: DataFrame) -> None:
            folder = self._folder(name, subdir, write_id)
            writer = output_df.write.options(**PARQUET_OPTIONS)
            writer.partitionBy(*layout.partitions(subdir)).parquet(folder)

        if withdrawn is None:
            write(ROWS, df)
        else:
            run_concurrently(
                self.spark,
                partial(write, ROWS, df),
                partial(write, REPLACED, withdrawn),
            )
            layout.upserts.append(write_id)
        layout.writes.append(write_id)
        self._tables[name] = layout
        return self._scan(name, ROWS, [write_id]).select(*layout.struct.names)

    def _scan(self, name: str, subdir: str, write_ids: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self._tables[name].stored_struct(subdir))
        folders = [self._folder(name, subdir, write_id) for write_id in write_ids]
        return reader.option("basePath", f"{self.path}/{name}/{subdir}").parquet(
            *folders
        )

    def _folder(self, name: str, subdir: str, write_id: str) -> str:
        return f"{self.path}/{name}/{subdir}/{WRITE}={write_id}"

    def _commit_file(self, commit_number: int) -> str:
        return f"{self.path}/_commits/{commit_number:08d}.json"
