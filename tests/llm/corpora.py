"""Synthetic test corpora and helpers for collecting and comparing results."""

import random
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bouncebook.operators.literals import create_dataframe

Document = tuple[int | None, str | None]

# Names that collide with the operators' internal columns, plus two that require quoting.
PASSTHROUGH_COLUMNS = [
    "doc",
    "variant",
    "start",
    "size",
    "label",
    "bucket",
    "words",
    "a.b",
    "odd name",
]


def words(seed: object, num_words: int, vocabulary: int = 100_000) -> list[str]:
    rng = random.Random(repr(seed))
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def generate_text(seed: object, num_words: int, vocabulary: int = 100_000) -> str:
    return " ".join(words(seed, num_words, vocabulary))


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Replace up to ``num_edits`` randomly chosen words with new ones."""
    rng = random.Random(repr(seed))
    tokens = text.split(" ")
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"x{rng.randrange(10**9)}"
    return " ".join(tokens)


def make_edge_case_documents() -> list[Document]:
    """Return documents with null, empty and very long texts, special characters, and null or duplicate IDs."""
    shared_text = generate_text("odd", 90)
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c "),
        (9003, "one"),
        (9004, "ONE"),
        (9005, "Ünï códe 日本語 \U0001f600 \x00 nul \x1f unit line"),
        (9006, "12345 !!! ???"),
        (9007, shared_text),
        (9007, shared_text),
        (9007, generate_text("same id", 80)),
        (9008, f"  {shared_text}\n\n".replace(" ", "\t ")),
        (None, shared_text),
        (None, generate_text("no id", 80)),
        (None, None),
        (-5, generate_text("negative", 80)),
        (2**63 - 1, generate_text("negative", 80)),
        (9009, generate_text("long", 60_000) + " " + shared_text),
    ]


def make_documents_df(
    spark: SparkSession, documents: Iterable[Document], *extra_columns: str
) -> DataFrame:
    """Build a three-partition DataFrame with a sentinel value in each passthrough and extra column."""
    df = create_dataframe(spark, documents, "doc_id long, text string").repartition(3)
    return df.withColumns(
        {name: lit("untouched") for name in (*PASSTHROUGH_COLUMNS, *extra_columns)}
    )


def collect_results(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, asserting that passthrough columns are unchanged."""
    table = df.toArrow()
    assert len(set(table.column_names)) == len(table.column_names)
    assert all(
        set(table[name].to_pylist()) <= {"untouched"} for name in PASSTHROUGH_COLUMNS
    )
    return list(zip(*(table[name].to_pylist() for name in columns)))


def assert_same_multiset(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual, expected = Counter(actual), Counter(expected)
    differences = [repr(row)[:300] for row in (actual - expected) + (expected - actual)]
    assert not differences, differences[:10]


def run_sql_on_documents(source_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{source_dir}/documents.parquet'"
        )
        return connection.sql(query).to_arrow_table()
