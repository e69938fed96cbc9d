"""Change detection for the source tables, relative to the last stored report.

Only the ledger arrives as an append-only feed. The other tables are much smaller, are read in
full, and can be updated in place. A hash of each of their rows is therefore stored with the report,
along with the few columns that identify what the row can affect. Comparing the hashes detects
every inserted, updated and deleted row.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get

from bouncebook.operators.sieve import bloom_filter
from bouncebook.runtime.scratch import materialize
from bouncebook.sources.reader import Sources
from bouncebook.sources.schemas import SCHEMAS
from bouncebook.sources.store import TableStore

ROW_HASHES = "source_row_hashes"

# The columns of a changed row that an incremental update needs.
CHANGE_SCOPE_COLUMNS = {
    "ledger": [name for name in SCHEMAS["ledger"].names if name != "loaded_at"],
    "charges_a": ["money_transfer_id"],
    "charges_b": ["transaction_guid"],
    "charge_details_b": ["nsf_transaction_guid"],
    "loan_snapshots": ["loan_guid", "dbt_valid_from"],
    "adjudications": ["merchant_guid"],
    "loans": ["loan_guid"],
    "loan_risk": ["loan_guid"],
    "merchants": ["guid"],
    "portfolio_snapshots": ["as_of_date"],
}


def store_source_hashes(
    store: TableStore, sources: Sources, names: Sequence[str]
) -> None:
    """Store the current row hashes of the named tables as the baseline for change detection."""
    store.replace(ROW_HASHES, _hashes(sources, names))


def capture_changes(
    store: TableStore, sources: Sources, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Return the ``CHANGE_SCOPE_COLUMNS`` of the changed rows for each table that has changed.

    This also updates the stored hashes, so the caller must either apply the changes or not commit.
    """
    negated_baseline = store.read(ROW_HASHES).withColumn("copies", -col("copies"))
    combined = _hashes(sources, names).union(negated_baseline)
    changed_tables = _find_changed_tables(combined)
    if not changed_tables:
        return {}
    combined = combined.filter(col("source").isin(changed_tables))
    candidates = bloom_filter(
        combined, _nonzero_hash_counts(combined, "source", "hash"), ["hash"]
    )
    changes = materialize(_nonzero_hash_counts(candidates, "source", "reach", "hash"))
    store.append(ROW_HASHES, changes)
    return {name: _select_change_scope(changes, name) for name in changed_tables}


def _nonzero_hash_counts(hashes: DataFrame, *keys: str) -> DataFrame:
    return (
        hashes.groupBy(*keys).agg(F.sum("copies").alias("copies")).filter("copies <> 0")
    )


def _find_changed_tables(hashes: DataFrame) -> list[str]:
    """Return tables whose current and stored hash sums differ. Only partial sums are shuffled."""
    checksum_diff = expr(
        "sum(cast(hash AS decimal(19,0)) * cast(copies AS decimal(18,0)))"
    )
    changed = (
        hashes.groupBy("source")
        .agg(checksum_diff.alias("balance"))
        .filter("balance <> 0")
    )
    return [row.source for row in changed.collect()]


def _hashes(sources: Sources, names: Sequence[str]) -> DataFrame:
    def hash_rows(name: str) -> DataFrame:
        scope_values = ", ".join(
            f"string({column})" for column in CHANGE_SCOPE_COLUMNS[name]
        )
        # xxhash64 skips nulls, so include a null indicator for each column.
        hash_inputs = ", ".join(
            f"{column}, {column} IS NULL" for column in sources[name].columns
        )
        columns = (
            f"'{name}'",
            f"array({scope_values})",
            f"xxhash64({hash_inputs})",
            "1L",
        )
        return (
            sources[name].selectExpr(*columns).toDF("source", "reach", "hash", "copies")
        )

    return reduce(DataFrame.union, map(hash_rows, names))


def _select_change_scope(changes: DataFrame, name: str) -> DataFrame:
    columns = [
        get("reach", index).try_cast(SCHEMAS[name][column].dataType).alias(column)
        for index, column in enumerate(CHANGE_SCOPE_COLUMNS[name])
    ]
    return changes.filter(col("source") == name).select(*columns)
