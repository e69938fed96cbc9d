"""Read file feeds and apply their micro-batches to stored tables exactly once."""

import json
import uuid
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, struct
from pyspark.sql.streaming import DataStreamWriter

from bouncebook.operators.literals import create_dataframe
from bouncebook.runtime import files
from bouncebook.runtime.scratch import scratch_scope
from bouncebook.sources.schemas import SCHEMAS
from bouncebook.sources.store import LAST_BATCH, TableStore

_STREAM_ID = "stream_id"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def read_feed(
    spark: SparkSession, name: str, feed_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a raw table from the Parquet files arriving under ``feed_dir``, oldest first."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(feed_dir)


def combine_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union feeds into one stream, with a struct column per feed, so they share micro-batches."""
    wrapped = [feed.select(struct("*").alias(name)) for name, feed in feeds.items()]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), wrapped
    )


def split_feeds(batch: DataFrame) -> dict[str, DataFrame]:
    """Split a micro-batch from ``combine_feeds`` into one DataFrame per feed."""
    return {
        name: batch.filter(isnotnull(name)).select(f"{name}.*")
        for name in batch.columns
    }


def drain(
    stream: DataFrame,
    output_dir: str,
    apply_batch: Callable[[TableStore, DataFrame], object],
    state_partitions: int | None = None,
) -> TableStore:
    """Apply all data received since the last run to the store at ``output_dir``, then stop.

    Each batch's writes are committed atomically with its batch ID, which makes replays idempotent:
    after a restart, an uncommitted batch is reapplied and a committed one is skipped.

    Streaming aggregations must set ``state_partitions``. They run in complete output mode, so each
    batch contains the full aggregate.
    """
    spark = stream.sparkSession
    checkpoint = f"{output_dir.rstrip('/')}/_stream"
    empty_df = create_dataframe(spark, [], stream.schema.toDDL())
    store = TableStore(spark, output_dir)

    def apply_batch_once(batch: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(files.read_text(spark, f"{checkpoint}/metadata"))["id"]
        if store.marks.get(_STREAM_ID, stream_id) != stream_id:
            raise RuntimeError(
                f"{output_dir} was filled from another checkpoint than {checkpoint}"
            )
        if batch_id <= store.marks.get(LAST_BATCH, -1):
            # A skipped batch must still be evaluated, or Spark will not commit its state.
            batch.write.format("noop").mode("append").save()
            store.refresh_views()
            return
        with scratch_scope(spark):
            # The union rebinds the batch from the stream's private session to the caller's.
            apply_batch(store, empty_df.union(batch))
        store.marks.update({_STREAM_ID: stream_id, LAST_BATCH: batch_id})
        store.commit()

    writer = _create_stream_writer(stream, state_partitions).option(
        "checkpointLocation", checkpoint
    )
    query = writer.foreachBatch(apply_batch_once).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

    if LAST_BATCH not in store.marks:
        # No data has arrived yet. Create empty tables so that readers can still query them.
        apply_batch(store, empty_df)
        store.marks[LAST_BATCH] = -1
        store.commit()
    return store


def _create_stream_writer(
    stream: DataFrame, state_partitions: int | None
) -> DataStreamWriter:
    """Create a stream writer, using a separate session for stateful streams.

    Spark fixes the state partition count to the session's shuffle partition count at startup. That
    setting is sized for the ledger and would create thousands of files per batch for a small state,
    so a stateful stream is moved to its own session through a global temporary view.
    """
    if state_partitions is None:
        return stream.writeStream
    session = stream.sparkSession.newSession()
    view = f"stream_{uuid.uuid4().hex}"
    session.conf.set(_SHUFFLE_PARTITIONS, state_partitions)
    stream.createGlobalTempView(view)
    isolated_stream = session.readStream.table(
        f"{session.conf.get('spark.sql.globalTempDatabase')}.{view}"
    )
    session.catalog.dropGlobalTempView(view)
    return isolated_stream.writeStream.outputMode("complete")
