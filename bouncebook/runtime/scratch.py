"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from bouncebook.runtime import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Random IDs make up most of every table. Zstandard halves their size; Snappy cannot compress them.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    context = spark.sparkContext
    base_dir = spark.conf.get(CHECKPOINT_DIR, None)
    active_dir = context.getCheckpointDir()
    if base_dir:
        if active_dir is None or not active_dir.startswith(
            files.qualify_path(spark, base_dir) + "/"
        ):
            context.setCheckpointDir(base_dir)
    elif active_dir is None:
        if context.master.split("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="bouncebook-"))
    return context.getCheckpointDir()


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` with an eager, reliable checkpoint."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_path(spark: SparkSession, name: str | None = None) -> str:
    """Return an application-scoped temporary path, which is unique unless ``name`` is given."""
    root = files.ensure_temp_subfolder(spark, shared_folder(spark))
    return f"{root}/{name or uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``materialize`` writes inside this context when it exits.

    Use it around work whose results are stored elsewhere by then, such as a streaming micro-batch.
    """
    with files.temporary_subfolder(spark, shared_folder(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write ``rows`` to a scratch Parquet table and read it back with ``spark``.

    Unlike a checkpoint, the table supports column pruning and has accurate size statistics, so
    Spark broadcasts it when it is small enough and shuffles it otherwise.
    """
    spark = spark or rows.sparkSession
    return _write_and_read(spark, rows, _new_table_path(spark))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    path = _new_table_path(spark)
    with scratch_scope(spark):
        return _write_and_read(spark, compute(), path)


def _new_table_path(spark: SparkSession) -> str:
    scope_dir = _scope_folder.get()
    return (
        scratch_path(spark) if scope_dir is None else f"{scope_dir}/{uuid.uuid4().hex}"
    )


def _write_and_read(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
