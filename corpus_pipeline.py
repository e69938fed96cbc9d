"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the input columns. Null and empty texts pass every filter unless
classified as toxic, and are packed as a single end-of-document token. Duplicate rows are reduced
to one. Rows with a null ID are filtered normally but skip substring deduplication. Empty input
produces empty output.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, size

from bouncebook.llm.decontamination import find_benchmark_items
from bouncebook.llm.jaccard import drop_near_duplicates
from bouncebook.llm.packing import pack_documents
from bouncebook.llm.queries import (
    END_OF_DOCUMENT,
    default_tokenizer_file,
    read_table,
    training_labels,
)
from bouncebook.llm.substring_dedup import remove_repeated_windows
from bouncebook.llm.toxicity import score_toxicity, train_toxicity_model
from bouncebook.runtime.scratch import materialize_result


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on ``labels`` and drop the documents it flags as toxic."""
    model = train_toxicity_model(docs, training_labels(spark, sf_dir))
    return _apply_preserving_columns(
        docs, lambda df: score_toxicity(df, model).filter("NOT is_toxic")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word windows seen in earlier documents, and drop documents that lose all words."""
    deduplicated = _apply_preserving_columns(
        docs,
        lambda df: remove_repeated_windows(df).filter(
            "n_removed < n_words OR n_words = 0"
        ),
    )
    if "n_chars" not in docs.columns:
        return deduplicated
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    return deduplicated.withColumn("n_chars", coalesce(text_length, "n_chars"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    is_clean = size("benchmark_matches") == 0
    return _apply_preserving_columns(
        docs, lambda df: find_benchmark_items(df, benchmark).filter(is_clean)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the chunks, with their IDs, into 2048-token sequences."""
    return pack_documents(docs, default_tokenizer_file(), END_OF_DOCUMENT)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` and return only the original columns.

    Columns other than ``doc_id`` and ``text`` are temporarily renamed so that the transform's
    output columns cannot overwrite them.
    """
    temp_names = [
        name if name in ("doc_id", "text") else f"other_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*temp_names)).select(*temp_names).toDF(*docs.columns)
