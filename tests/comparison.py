"""Helpers for comparing Spark results with each other and with their SQL definitions."""

import math
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from bouncebook.definitions import build_definition_sql
from bouncebook.sources.reader import source_path
from bouncebook.sources.schemas import SCHEMAS

Rows = DataFrame | pa.Table


def run_sql(source_dir: str, query: str, **row_filters: str) -> pa.Table:
    """Run a DuckDB query on the source tables, applying optional per-table row filters."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = source_path(source_dir, name)
            if Path(path).exists():
                condition = row_filters.get(name, "true")
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path}' WHERE {condition}"
                )
        return connection.sql(query).to_arrow_table()


def run_sql_definition(source_dir: str, name: str, **row_filters: str) -> pa.Table:
    """Run the named SQL definition in DuckDB and return its result."""
    return run_sql(source_dir, build_definition_sql(name), **row_filters)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. It is final only once the DataFrame is collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def to_arrow_table(rows: Rows) -> pa.Table:
    return rows if isinstance(rows, pa.Table) else rows.toArrow()


def to_records(rows: Rows) -> list[dict]:
    return to_arrow_table(rows).to_pylist()


def values(rows: Rows, *columns: str) -> list[tuple]:
    """Return sorted tuples of the given (or all) columns, with nulls last and floats as tie-breakers."""
    table = to_arrow_table(rows)
    table = table.select(list(columns)) if columns else table
    exact_mask = [not pa.types.is_floating(dtype) for dtype in table.schema.types]

    def sort_key(row: tuple) -> list[tuple]:
        exact_keys = [value for value, is_exact in zip(row, exact_mask) if is_exact]
        float_keys = [
            value and round(value, 7)
            for value, is_exact in zip(row, exact_mask)
            if not is_exact
        ]
        return [
            (value is None, 0 if value is None else value)
            for value in exact_keys + float_keys
        ]

    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=sort_key)


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that column names, order and types match, as do rows (with duplicates, in any order)."""
    actual, expected = to_arrow_table(actual), to_arrow_table(expected)
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(values(actual), values(expected)):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def to_normalized_tuples(rows: Rows, *columns: str) -> list[tuple]:
    """Return ``values`` with dates as strings and numbers rounded to four decimal places."""

    def normalize(value: object) -> object:
        if isinstance(value, Decimal | float):
            return round(float(value), 4)
        return str(value) if isinstance(value, date) else value

    return [tuple(map(normalize, row)) for row in values(rows, *columns)]
