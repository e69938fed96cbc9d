"""Bloom filters that avoid shuffling a large table when few rows have a join match or duplicate.

``Sieve`` is a Bloom filter stored as a small table. It has no false negatives but allows false
positives, so an exact join or aggregation must follow. Its size is bounded, so it can always be
broadcast, but it becomes less selective as more keys are added.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnotnull, lit

from bouncebook.operators.joins import semi_join

# Maximum number of 64-bit words (one per row) in a Bloom filter. Must be a power of two.
_WORDS = 1 << 20


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})"


def bloom_mask_sql(hash_sql: str) -> str:
    """Return SQL for a hash's three-bit Bloom mask. The low 40 bits of the hash are not used."""
    bits = [
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (40, 46, 52)
    ]
    return f"({' | '.join(bits)})"


def _bloom_position_sql(hash_sql: str) -> tuple[str, str]:
    """Return SQL for a hash's word index and its three-bit mask within that word."""
    return f"({hash_sql} & {_WORDS - 1})", bloom_mask_sql(hash_sql)


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter of keys. Allows false positives; probe and build key types must match."""

    words: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "Sieve":
        """Build a filter from all keys in ``rows``. Null is treated as a regular value."""
        return cls._of_hashes(rows.selectExpr(f"{_key_hash_sql(keys)} AS _hash"))

    @classmethod
    def of_repeated(cls, rows: DataFrame, keys: Sequence[str]) -> "Sieve":
        """Build a filter from the duplicate keys in ``rows``, shuffling only key hashes."""
        hash_counts = rows.groupBy(expr(f"{_key_hash_sql(keys)} AS _hash")).count()
        return cls._of_hashes(hash_counts.filter("count > 1"))

    @classmethod
    def _of_hashes(cls, hashes: DataFrame) -> "Sieve":
        word_index, mask = _bloom_position_sql("_hash")
        by_word = hashes.groupBy(expr(f"{word_index} AS _word"))
        return cls(by_word.agg(expr(f"bit_or({mask}) AS _bits")))

    def passing(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._join(rows, keys, "left_semi")

    def rejected(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._join(rows, keys, "left_anti")

    def mark(self, rows: DataFrame, keys: Sequence[str], flag_col: str) -> DataFrame:
        """Add a boolean ``flag_col`` indicating whether the row's key may be in the filter."""
        flagged = self._join(rows, keys, "left").withColumn(
            flag_col, isnotnull("_word")
        )
        return flagged.drop("_word", "_bits")

    def _join(self, rows: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
        word_index, mask = _bloom_position_sql(_key_hash_sql(keys))
        may_match = expr(f"{word_index} = _word AND ({mask} & ~_bits) = 0")
        return rows.join(broadcast(self.words), may_match, how)


def bloom_filter(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is in ``other_df``, plus false positives, without shuffling ``rows``."""
    cast_keys = other_df.select(
        *[col(key).try_cast(rows.schema[key].dataType) for key in keys]
    )
    return Sieve.of(cast_keys.toDF(*keys), keys).passing(rows, keys)


def bloom_semi_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run ``semi_join`` with a Bloom prefilter, for low match rates. Scans ``other_df`` twice."""
    return semi_join(bloom_filter(rows, other_df, keys), other_df, keys)


def deduplicate_with_counts(rows: DataFrame, count: str) -> DataFrame:
    """Return each distinct row with its ``count``. Only potential duplicates are shuffled."""
    duplicate_filter = Sieve.of_repeated(rows, rows.columns)
    unique_rows = duplicate_filter.rejected(rows, rows.columns).withColumn(
        count, lit(1).cast("bigint")
    )
    grouped = duplicate_filter.passing(rows, rows.columns).groupBy(*rows.columns)
    return unique_rows.unionByName(grouped.agg(F.count("*").alias(count)))
