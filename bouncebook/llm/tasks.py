"""Helpers for applying vectorized functions to DataFrames in Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bouncebook.llm.corpus import make_unique_column_name
from bouncebook.llm.text import Texts, iter_chunks
from bouncebook.runtime.shipping import ship_library

Batches = Iterator[pa.RecordBatch]
Columns = Iterable
Item = TypeVar("Item")

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    typed_columns = [
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
        for values, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(typed_columns, schema=schema)


def _prepare_arrow_execution(df: DataFrame, schema: str) -> pa.Schema:
    """Configure the session for Python tasks and convert the output schema to Arrow.

    Sending a batch of texts to Python holds several copies of it off-heap, so the batch size limit
    is lowered from Spark's default unless the session already sets one.
    """
    spark = df.sparkSession
    ship_library(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "4m")
    return to_arrow_schema(StructType.fromDDL(schema))


def with_text_columns(
    documents: DataFrame, func: Callable[..., Columns], schema: str, *extra_cols: Column
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to each chunk of ``Texts``.

    Only the text and ``extra_cols`` are sent to Python workers. No shuffle is required.
    """
    arrow_schema = _prepare_arrow_execution(documents, schema)

    @arrow_udf(StructType.fromDDL(schema))
    def compute_columns(text: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(
                func(texts, *[array[rows] for array in extra_arrays]), arrow_schema
            )
            for rows, texts in iter_chunks(text)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Marked nondeterministic only so Spark does not inline the UDF into a filter and run it twice.
    result = compute_columns.asNondeterministic()(
        col("text").cast("string"), *extra_cols
    )
    struct_col = make_unique_column_name(documents, "computed")
    fields = {name: col(struct_col)[name] for name in arrow_schema.names}
    return documents.withColumn(struct_col, result).withColumns(fields).drop(struct_col)


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns in ``schema`` order."""
    arrow_schema = _prepare_arrow_execution(df, schema)

    def process_partition(batches: Batches) -> Batches:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        # Workers are reused, so release this task's peak allocation before the next task runs.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[Batches], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group's batches, as in ``map_partitions``."""
    arrow_schema = _prepare_arrow_execution(df, schema)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def iter_text_chunks(batches: Batches) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield a partition's rows in small chunks, each with its ``text`` column as ``Texts``."""
    for batch in batches:
        for rows, texts in iter_chunks(batch["text"]):
            yield batch[rows], texts


def batch_by_size(
    items: Iterable[Item], size_func: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch once its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_func(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
