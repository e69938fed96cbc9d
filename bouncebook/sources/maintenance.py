"""Table maintenance for an output directory. Run between merges or streaming runs."""

from pyspark.sql import DataFrame, SparkSession

from bouncebook.operators.literals import create_dataframe
from bouncebook.sources.store import TableStore


def compact_tables(spark: SparkSession, output_dir: str) -> DataFrame:
    """Compact fragmented tables and return the directories that can then be deleted.

    Every batch adds a directory to each table it changes, so run this every few dozen batches.
    """
    store = TableStore(spark, output_dir)
    if store.compact():
        store.commit()
    unused_folders = [(folder,) for folder in store.unused_folders()]
    return create_dataframe(spark, unused_folders, "unused_folder string")
