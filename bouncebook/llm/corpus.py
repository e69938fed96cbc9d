"""Row keys for joining shuffled results back to their source documents."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    struct,
    xxhash64,
)

ROW_KEY = ["doc", "variant"]
NULL_ID_SENTINEL = 2**63 - 1


def make_unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name longer than any in ``df``, so that it cannot collide."""
    return prefix + "_" * max(map(len, df.columns))


def _doc_id_or_sentinel() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL))


@dataclass(frozen=True)
class Corpus:
    """Documents with a join key shared only by rows with the same id and text.

    The key consists of ``doc``, the id with nulls sorted last, and ``variant``, which distinguishes
    texts with the same id. If ids are unique, ``variant`` is a constant with no shuffle overhead.
    """

    documents: DataFrame
    ids_repeat: bool

    @classmethod
    def of(cls, documents: DataFrame) -> Self:
        duplicate_ids = (
            documents.groupBy(_doc_id_or_sentinel())
            .agg(count("*").alias("n"))
            .filter("n > 1")
        )
        return cls(documents, duplicate_ids.count() > 0)

    def texts(self) -> DataFrame:
        """Return ``doc``, ``variant`` and ``text`` for every row."""
        columns = _doc_id_or_sentinel(), self._variant(), col("text").cast("string")
        return self.documents.select(*columns).toDF(*ROW_KEY, "text")

    def distinct_texts(self) -> DataFrame:
        """Return ``texts()`` deduplicated to one row per key."""
        return self.texts().distinct() if self.ids_repeat else self.texts()

    @cached_property
    def size(self) -> int:
        """Total size of all texts in bytes."""
        return self.texts().agg(F.sum(octet_length("text"))).first()[0] or 0

    def attach(self, results: DataFrame, how: str = "left") -> DataFrame:
        """Join the documents with ``results``, which must have at most one row per key."""
        temp_name = make_unique_column_name(self.documents, "attached")
        result_col = col(temp_name)
        join_condition = (_doc_id_or_sentinel() == result_col["doc"]) & (
            self._variant() == result_col["variant"]
        )
        fields = {
            name: result_col[name] for name in results.columns if name not in ROW_KEY
        }
        joined = self.documents.join(
            results.select(struct("*").alias(temp_name)), join_condition, how
        )
        return joined.withColumns(fields).drop(temp_name)

    def attach_lists(self, results: DataFrame) -> DataFrame:
        """Attach results containing large arrays using a sort-merge join.

        Their small size on disk could otherwise trigger a broadcast join.
        """
        return self.attach(results.hint("merge"))

    def _variant(self) -> Column:
        if not self.ids_repeat:
            return lit(0).cast("long")
        return xxhash64("doc_id", col("text").cast("string"))
