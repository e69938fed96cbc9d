"""Tests for the toxicity, quality and language models on held-out data and edge cases.

All texts are synthetic; ``slur0`` and ``group0`` are placeholders for slurs and group names.
"""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from bouncebook.llm import queries
from bouncebook.llm.language import identify_languages, train_language_profiles
from bouncebook.llm.quality import grade_quality, train_quality_model
from bouncebook.llm.terms import SampleLimits, build_training_set, word_terms
from bouncebook.llm.text import Texts
from bouncebook.llm.toxicity import (
    FactorizationMachine,
    score_toxicity,
    train_toxicity_model,
)
from bouncebook.operators.literals import create_dataframe
from tests.comparison import values
from tests.llm.corpora import (
    assert_same_multiset,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    collect_results,
)


def labels(spark, label_column, rows):
    return create_dataframe(spark, rows, f"doc_id long, {label_column} int").withColumn(
        "text", lit(0)
    )


def collect_held_out_rows(spark, source_dir, job, label_table):
    labels_df = queries.read_table(spark, source_dir, label_table).drop("text")
    return job(spark, source_dir).where("held_out").join(labels_df, "doc_id").toPandas()


def test_factorization_machine_learns_interaction_that_linear_model_cannot(spark):
    rng = random.Random(0)
    pairs = [(rng.randrange(4), rng.randrange(4)) for _ in range(1500)]
    texts = [
        f"slur{a} {generate_text(n, 12, 200)} group{b}"
        for n, (a, b) in enumerate(pairs)
    ]
    is_toxic = np.array([a % 2 == b % 2 for a, b in pairs])
    labels_df = labels(spark, "label", enumerate(is_toxic[:1200].astype(int).tolist()))
    training_set = build_training_set(
        make_documents_df(spark, enumerate(texts)),
        labels_df,
        word_terms,
        SampleLimits(),
    )

    def compute_accuracy(rank):
        scores = FactorizationMachine.fit(training_set, rank, steps=600).score(
            Texts.of(texts[1200:])
        )
        return np.mean((scores >= 0.5) == is_toxic[1200:])

    assert compute_accuracy(rank=8) >= 0.97
    assert compute_accuracy(rank=0) <= 0.65


def test_toxicity_handles_edge_cases_and_toxic_word_at_end_of_long_text(spark):
    examples = [(n, generate_text(n, 20) + " slur0" * (n % 5 == 0)) for n in range(300)]
    label_rows = [(n, int(n % 5 == 0)) for n in range(300)]
    label_rows += [
        (0, 0),
        (1, None),
        (None, 1),
        (9000, 0),
        (9007, 0),
        (9007, 0),
        (777_777, 1),
    ]
    documents = [
        *examples,
        *make_edge_case_documents(),
        (500, generate_text("long", 50_000) + " SLUR0."),
    ]
    df = make_documents_df(spark, documents, "toxicity", "is_toxic", "family", "bits")
    model = train_toxicity_model(
        df, labels(spark, "toxic", label_rows), limits=SampleLimits(rows=250)
    )
    actual = collect_results(
        score_toxicity(df, model), "doc_id", "is_toxic", "toxicity"
    )
    expected = [(doc_id, "slur0" in (text or "").lower()) for doc_id, text in documents]
    assert_same_multiset([row[:2] for row in actual], expected)
    assert all(0 <= score <= 1 for *_, score in actual)


def test_models_handle_empty_training_data_and_empty_input(spark):
    empty_df = make_documents_df(spark, [], "lang")
    single_row_df = make_documents_df(spark, [(1, "some text")])
    toxicity_model = train_toxicity_model(empty_df, labels(spark, "toxic", []))
    quality_model = train_quality_model(empty_df, labels(spark, "grade", [(1, 3)]))
    profiles = train_language_profiles(empty_df)

    def apply_models(df):
        df = identify_languages(
            grade_quality(score_toxicity(df, toxicity_model), quality_model, 1),
            profiles,
        )
        return collect_results(df, "toxicity", "expected_grade", "selected", "language")

    assert apply_models(empty_df) == []
    assert apply_models(single_row_df) == [(pytest.approx(0.1), None, True, "und")]


def test_ordinal_model_learns_five_grades_with_increasing_thresholds(spark):
    rng = random.Random(1)
    quality_terms = [
        rng.sample(["clear", "sourced", "complete", "neutral"], n % 5)
        for n in range(700)
    ]
    documents = [
        (n, " ".join([generate_text(n, 15), *terms]))
        for n, terms in enumerate(quality_terms)
    ]
    ratings = [(n, 1 + n % 5) for n in range(600)] + [
        (2, 2),
        (2, 4),
        (3, None),
        (None, 5),
    ]
    df = make_documents_df(
        spark, documents + make_edge_case_documents(), "expected_grade", "selected"
    )
    model = train_quality_model(df, labels(spark, "grade", ratings))
    assert (
        model.grades.tolist() == [1, 2, 3, 4, 5]
        and (np.diff(model.thresholds) > 0).all()
    )

    graded_df = grade_quality(df, model, min_grade=4)
    actual = collect_results(
        graded_df, "doc_id", "expected_grade", "tail_probability", "selected"
    )
    assert len(actual) == len(documents + make_edge_case_documents())
    for doc_id, expected_grade, tail_probability, selected in actual:
        assert 1 <= round(expected_grade, 9) <= 5 and 0 <= tail_probability <= 1
        if doc_id in range(600, 700):
            assert (round(expected_grade), selected) == (
                1 + doc_id % 5,
                doc_id % 5 >= 3,
            )


def test_out_of_place_distance_matches_hand_computed_values(spark):
    training_rows = [
        ("aab", "x"),
        ("bbb", "y"),
        ("zzz", None),
        (None, "no text"),
        ("42", "no letter"),
    ]
    profiles = train_language_profiles(
        create_dataframe(spark, training_rows, "text string, lang string"), 3
    )
    # The top n-grams are "a", "b", " a" for language x and "b", " b", "a" for the text "ba b".
    assert profiles.names == ["x", "y"]
    assert profiles.identify("AAB!", 3) == ("x", 1.0)
    assert profiles.identify("ba b", 3) == ("y", pytest.approx(1 - (0 + 1 + 3) / 9))
    assert profiles.identify("ж", 3) == ("x", 0.0)

    documents = make_edge_case_documents()
    predictions_df = identify_languages(
        make_documents_df(spark, documents, "language"), profiles
    )
    undetermined_flags = [
        (text, language == "und")
        for text, language in collect_results(predictions_df, "text", "language")
    ]
    assert_same_multiset(
        undetermined_flags,
        [(t, not any(map(str.isalpha, t or ""))) for _, t in documents],
    )


def test_language_identification_uses_full_text(spark):
    training_df = create_dataframe(
        spark, [("the cat", "en"), ("да нет", "ru")], "text string, lang string"
    )
    text = "the cat " * 5000 + "да нет " * 50_000
    predictions_df = identify_languages(
        make_documents_df(spark, [(1, text)]), train_language_profiles(training_df), 15
    )
    assert values(predictions_df, "language") == [("ru",)]


def test_held_out_toxicity_recall_and_false_positive_rate(spark, large_sample_dir):
    results = collect_held_out_rows(
        spark, large_sample_dir, queries.toxicity_scores, "labels"
    )
    assert (results.predicted == (results.score >= 0.3)).all()
    assert results.predicted[results.toxic == 1].mean() >= 0.85
    assert results.predicted[results.toxic == 0].mean() <= 0.01


def test_held_out_quality_accuracy(spark, large_sample_dir):
    results = collect_held_out_rows(
        spark, large_sample_dir, queries.quality_grades, "labels"
    )
    true_grades = results.quality + 1 - results.toxic
    assert (results.selected == (true_grades == 2)).mean() >= 0.95
    assert (results.expected_grade - true_grades).abs().mean() <= 0.1


def test_held_out_language_accuracy(spark, sample_dir):
    results = collect_held_out_rows(
        spark, sample_dir, queries.predicted_languages, "documents"
    )
    assert (results.lang_pred == results.lang).mean() >= 0.98
    assert results.score.between(0, 1).all()
