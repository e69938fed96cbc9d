"""Directory layout and partitioning of stored Parquet tables."""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, expr
from pyspark.sql.types import IntegerType, StringType, StructType

# Table subdirectories for data rows and tombstones (the keys of replaced rows).
ROWS = "rows"
REPLACED = "replaced"

# Partition columns for the write ID and the month.
WRITE = "write"
MONTH = "year_month"


@dataclass
class TableLayout:
    """Table metadata recorded in each commit.

    ``writes`` lists the write IDs, oldest first, and ``upserts`` lists those that were upserts.
    ``monthly_by`` is the optional date column used to partition rows by month.
    """

    schema: dict
    partition_by: list[str]
    monthly_by: str | None = None
    writes: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)

    @property
    def struct(self) -> StructType:
        """The table schema as a ``StructType``."""
        return StructType.fromJson(self.schema)

    def partitions(self, subdir: str) -> list[str]:
        """Return the partition columns used within each write to ``subdir``."""
        return (
            []
            if subdir == REPLACED
            else self.partition_by + [MONTH] * bool(self.monthly_by)
        )

    def stored_struct(self, subdir: str) -> StructType:
        """Return the read schema for ``subdir``, including partition columns."""
        read_schema = StructType(
            [f for f in self.struct if subdir == ROWS or f.name in self.key]
        )
        if MONTH in self.partitions(subdir):
            read_schema.add(MONTH, IntegerType())
        return read_schema.add(WRITE, StringType())


def year_month(date_col: str) -> Column:
    """Convert a date to a yyyyMM integer such as 202603, or 0 if the date is null."""
    return expr(f"nvl(year({date_col}) * 100 + month({date_col}), 0)")


def distinct_months(df: DataFrame, date_col: str) -> list[int]:
    """Collect the distinct months in ``date_col``. Low cardinality keeps the result small."""
    return df.agg(collect_set(year_month(date_col))).first()[0]
