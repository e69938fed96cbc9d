"""Helpers for measuring a job's shuffle volume, using high-entropy IDs that resist compression."""

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bouncebook.sources.schemas import SCHEMAS

ROW_COUNT = 30_000
LONG_ID, ID_BYTES = "sha2(string(id), 512)", 128


def measure_shuffle_ratio(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[object, float]:
    """Return the result of ``action`` and its shuffle bytes divided by ``ROW_COUNT * ID_BYTES``."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files() -> set[Path]:
        local_dirs = [Path(local_dir) for local_dir in disk_manager.localDirsString()]
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    def get_file_size(file: Path) -> int:
        try:
            return file.stat().st_size
        except FileNotFoundError:
            return 0

    existing_files = list_shuffle_files()
    result = action()
    return result, sum(map(get_file_size, list_shuffle_files() - existing_files)) / (
        ROW_COUNT * ID_BYTES
    )


def generate_raw_rows(
    spark: SparkSession, name: str, count: int = ROW_COUNT, **columns: str
) -> DataFrame:
    """Generate raw table rows from SQL expressions over the row ``id``. Other columns are null."""
    return spark.range(count, numPartitions=2).select(
        [
            expr(columns.get(f.name, "NULL")).cast(f.dataType).alias(f.name)
            for f in SCHEMAS[name]
        ]
    )


def generate_payments(spark: SparkSession) -> DataFrame:
    """Generate one synthetic ledger line per loan per day, for 1,000 loans over 30 days."""
    return generate_raw_rows(
        spark,
        "ledger",
        loan_guid="id DIV 30",
        correlation_guid=LONG_ID,
        posted_at="date_add(DATE '2024-03-01', int(id % 30))",
        debit_amount="1",
        transaction_type="'Interest Paid'",
        request_type="'normal_payments'",
        loaded_at="DATE '2024-04-01'",
    )
