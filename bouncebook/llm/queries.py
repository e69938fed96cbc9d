"""Corpus processing jobs. Each takes a SparkSession and a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). The jobs output digests
instead of full texts; call the operators directly to get cleaned texts, spans and token ids.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from bouncebook.llm import neighbours
from bouncebook.llm.decontamination import find_benchmark_items
from bouncebook.llm.jaccard import group_near_duplicates
from bouncebook.llm.language import identify_languages, train_language_profiles
from bouncebook.llm.license_templates import LICENSE_NAMES
from bouncebook.llm.licenses import scan_licenses
from bouncebook.llm.packing import pack_documents
from bouncebook.llm.quality import grade_quality, train_quality_model
from bouncebook.llm.substring_dedup import remove_repeated_windows
from bouncebook.llm.suffix_dedup import remove_repeated_bytes
from bouncebook.llm.toxicity import score_toxicity, train_toxicity_model

TOKENIZER_NAME = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
TOP_GRADE = 2


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag the 25% of documents that are held out from training for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "labels").filter(~held_out())


def default_tokenizer_file() -> str:
    """Return the path to the production tokenizer under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}")
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it is classified as toxic."""
    documents = read_table(spark, source_dir, "documents")
    model = train_toxicity_model(documents, training_labels(spark, source_dir))
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out(),
        col("toxicity").alias("score"),
        col("is_toxic").cast("int").alias("predicted"),
    )


def quality_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's expected grade, top-grade probability and selection flag.

    A labelled document's grade is one point for being well written plus one for being non-toxic.
    """
    documents = read_table(spark, source_dir, "documents")
    ratings = training_labels(spark, source_dir).selectExpr(
        "doc_id", "quality + 1 - toxic AS grade"
    )
    graded_df = grade_quality(
        documents, train_quality_model(documents, ratings), TOP_GRADE
    )
    return graded_df.select(
        "doc_id", held_out(), "expected_grade", "tail_probability", "selected"
    )


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language from its text alone."""
    documents = read_table(spark, source_dir, "documents")
    profiles = train_language_profiles(documents.filter(~held_out()))
    return identify_languages(documents, profiles).select(
        "doc_id",
        held_out(),
        col("language").alias("lang_pred"),
        col("language_score").alias("score"),
    )


def license_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's license labels, with the highest template coverage as ``score``.

    The ``base`` columns and word positions cover only plain-name matches for the three most
    common licenses; ``labels`` also includes other license names and recognised notices.
    """

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    spans = col("license_spans")
    base_spans = F.filter(
        spans, lambda span: span["template"].isin([t.name for t in LICENSE_NAMES])
    )
    return scan_licenses(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans["first_word"]).alias("first_word"),
        array_max(base_spans["first_word"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        coalesce(array_max(spans["coverage"]), lit(0.0)).alias("score"),
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and highest containment."""
    documents, benchmark = (
        read_table(spark, source_dir, t) for t in ("documents", "benchmark")
    )
    matches = col("benchmark_matches")
    return find_benchmark_items(documents, benchmark).select(
        "doc_id",
        (size(matches) > 0).alias("contaminated"),
        size(matches).cast("long").alias("n_items"),
        coalesce(array_max(matches["containment"]), lit(0.0)).alias("containment"),
        array_join(matches["item_id"].cast("array<string>"), ",").alias("items"),
    )


def packed_pieces(
    spark: SparkSession, source_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    documents = read_table(spark, source_dir, "documents")
    pieces_df = pack_documents(
        documents, tokenizer_file or default_tokenizer_file(), END_OF_DOCUMENT
    )
    return pieces_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and near-duplicate group (Jaccard >= 0.8)."""
    grouped_df = group_near_duplicates(read_table(spark, source_dir, "documents"))
    return grouped_df.select("doc_id", "n_shingles", "component_id")


def repeated_words_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate 13-word windows, keeping the first occurrence.

    Returns the number of words removed from each document and a digest of the remaining text.
    """
    deduped_df = remove_repeated_windows(read_table(spark, source_dir, "documents"))
    normalized_text = trim(regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    digest = sha2(coalesce(normalized_text, lit("")), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def repeated_bytes_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings.

    Returns the number of bytes removed from each document and a digest of the remaining bytes.
    """
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_repeated_bytes(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine for each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, source_dir, "embeddings")
    index = neighbours.build_index(embeddings)
    return neighbours.search(index, embeddings.filter("vec_id % 50 = 0"), count=5)
