"""Read raw tables from a Parquet directory or a catalog.

Any job that takes a ``source_dir`` also accepts ``catalog:<database>`` to read the tables from
that database.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import ByteType, DataType, DecimalType, FloatType, ShortType

from bouncebook.sources.schemas import DOUBLE, INT, SCHEMAS

CATALOG_PREFIX = "catalog:"

# Source types that can be losslessly widened to each declared type.
_NARROWER_TYPES = {
    INT: (ByteType(), ShortType()),
    DOUBLE: (ByteType(), ShortType(), INT, FloatType()),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a raw table or has an incompatible type."""


def source_path(source_dir: str, name: str) -> str:
    """Return the path of a source table, which may be a single file or a directory."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw_source(spark: SparkSession, name: str, source_dir: str) -> DataFrame:
    """Read a raw table without enforcing its declared schema."""
    if source_dir.startswith(CATALOG_PREFIX):
        return spark.table(f"{source_dir.removeprefix(CATALOG_PREFIX)}.{name}")
    return spark.read.parquet(source_path(source_dir, name))


def read_source(spark: SparkSession, name: str, source_dir: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    if source_dir.startswith(CATALOG_PREFIX):
        return conform_to_schema(read_raw_source(spark, name, source_dir), name)
    return spark.read.schema(SCHEMAS[name]).parquet(source_path(source_dir, name))


def require_columns(spark: SparkSession, name: str, source_dir: str) -> None:
    """Fail if a raw table lacks a declared column, which ``read_source`` would fill with nulls."""
    actual_cols = {
        column.lower() for column in read_raw_source(spark, name, source_dir).columns
    }
    missing_cols = [
        column for column in SCHEMAS[name].names if column not in actual_cols
    ]
    if missing_cols:
        raise SchemaError(
            "; ".join(f"{name}.{column} is missing" for column in missing_cols)
        )


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the columns of ``df`` to match the declared schema of raw table ``name``.

    Raises:
        SchemaError: If columns are missing or have incompatible types. The message names the
            table and every such column.
    """
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in SCHEMAS[name]:
        if field.name not in actual_types:
            errors.append(f"{name}.{field.name} is missing")
        elif not _is_compatible_type(actual_types[field.name], field.dataType):
            errors.append(
                f"{name}.{field.name} is {actual_types[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError("; ".join(errors))
    return df.select(
        [col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name]]
    )


def _is_compatible_type(actual: DataType, declared: DataType) -> bool:
    if isinstance(actual, DecimalType) and isinstance(declared, DecimalType):
        integer_digits_fit = (
            actual.precision - actual.scale <= declared.precision - declared.scale
        )
        return integer_digits_fit and actual.scale <= declared.scale
    return actual == declared or actual in _NARROWER_TYPES.get(declared, ())


class Sources:
    """Raw tables indexed by name, as in ``sources["ledger"]``.

    Tables are loaded lazily, so only the tables a job reads need to exist.
    """

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> "Sources":
        """Create sources from DataFrames that already have the declared schemas."""
        return cls(lambda name: tables[name])

    @classmethod
    def in_folder(cls, spark: SparkSession, source_dir: str) -> "Sources":
        """Create sources that read from ``<source_dir>/<name>.parquet``."""
        return cls(lambda name: read_source(spark, name, source_dir))

    @classmethod
    def in_catalog(
        cls, spark: SparkSession, table_names: Mapping[str, str]
    ) -> "Sources":
        """Create sources from catalog tables or views, given each raw table's qualified name."""
        return cls(lambda name: conform_to_schema(spark.table(table_names[name]), name))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    def replacing(self, overrides: Mapping[str, DataFrame]) -> "Sources":
        """Return new sources with the given tables overridden."""
        return Sources(
            lambda name: overrides[name] if name in overrides else self[name]
        )
