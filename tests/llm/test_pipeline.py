"""Tests for the corpus pipeline. All texts are synthetic; ``slur0`` is a placeholder for a slur."""

from pyspark.sql.functions import length

import corpus_pipeline
from bouncebook.operators.literals import create_dataframe
from tests.comparison import values
from tests.llm.corpora import (
    replace_random_words,
    make_documents_df,
    generate_text,
    collect_results,
)


def write_tables(spark, output_dir, documents, labels, items):
    documents_df = make_documents_df(
        spark, documents, "toxicity", "n_words", "benchmark_matches"
    )
    tables = {
        "documents": documents_df.withColumn("n_chars", length("text").cast("long")),
        "labels": create_dataframe(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_dataframe(spark, items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    passage = generate_text("passage", 60)
    benchmark_text = generate_text("item", 25)
    clean = {n: generate_text(n, 80).replace(" ", "\n", 3) for n in range(100)}
    clean |= {
        100: f"{generate_text(100, 50)} {passage}",
        101: None,
        102: "",
        None: generate_text("no id", 30_000),
    }
    toxic = {200 + n: f"{generate_text(-n - 1, 40)} slur0" for n in range(30)}
    duplicates = {300: clean[1], 301: replace_random_words(clean[2], 0, 1)}
    repeated_passages = {
        400: f"{generate_text(400, 50)} {passage} the end",
        401: passage,
    }
    contaminated = {500: f"{generate_text(500, 200)} {benchmark_text}"}
    documents = [
        *(clean | toxic | duplicates | repeated_passages | contaminated).items(),
        (5, clean[5]),
    ]
    labels = [(n, int(n in toxic)) for n in (*range(100), *range(200, 225))]
    source_dir = write_tables(spark, tmp_path, documents, labels, [(1, benchmark_text)])

    trimmed = {400: f"{generate_text(400, 50)} the end"}
    expected_by_stage = [
        [row for row in documents if row[0] not in toxic],
        (clean | repeated_passages | contaminated).items(),
        (clean | trimmed | contaminated).items(),
        (clean | trimmed).items(),
    ]
    documents_df = spark.read.parquet(f"{source_dir}/documents.parquet")
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        stage(spark, documents_df, source_dir).write.parquet(f"{source_dir}/{name}")
        input_df = documents_df
        documents_df = spark.read.parquet(f"{source_dir}/{name}")
        actual = collect_results(documents_df, "doc_id", "text", "n_chars", "n_words")
        assert documents_df.dtypes == input_df.dtypes and len(actual) == len(expected)
        expected_with_lengths = {
            (doc_id, text, None if text is None else len(text))
            for doc_id, text in expected
        }
        assert set(actual) == {(*row, "untouched") for row in expected_with_lengths}

    pieces_df = corpus_pipeline.pack_sequences(spark, documents_df, source_dir)
    assert {doc_id for (doc_id,) in values(pieces_df, "doc_id")} == set(clean | trimmed)


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [], [], [])
    ).isEmpty()
