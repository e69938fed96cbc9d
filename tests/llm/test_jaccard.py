"""Tests for the Jaccard similarity join and its R-tree against an all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from bouncebook.llm import arrays, definitions, queries
from bouncebook.llm.jaccard import drop_near_duplicates, group_near_duplicates
from bouncebook.llm.rtree import CountVectorTree
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    assert_same_multiset,
    replace_random_words,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    collect_results,
    run_sql_on_documents,
)

COLUMNS = "doc_id", "text", "n_shingles", "component_id"


def brute_force_component_labels(sets, threshold):
    labels = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        overlap = len(sets[i] & sets[j])
        if overlap and overlap >= threshold * (len(sets[i]) + len(sets[j]) - overlap):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def brute_force_jaccard_dedup(documents, threshold=Fraction(4, 5), width=5):
    tokenized_docs = [(text or "").encode().lower().split() for _, text in documents]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in tokenized_docs
    ]
    labels = brute_force_component_labels(shingle_sets, threshold)
    for (doc_id, text), shingles, label in zip(documents, shingle_sets, labels):
        member_ids = [
            other_id
            for (other_id, _), other_label in zip(documents, labels)
            if other_label == label
        ]
        yield doc_id, text, len(shingles), min(set(member_ids) - {None}, default=None)


def hash_token_sets(token_sets):
    return [
        np.sort(arrays.mix64(np.array(list(tokens), np.uint64)))
        for tokens in token_sets
    ]


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_rtree_components_match_brute_force(threshold):
    rng = random.Random(1)
    base_sets = [
        rng.sample(range(400), rng.choice([3, 20, 90, 300])) for _ in range(12)
    ]
    token_sets = [
        {t for t in rng.choice(base_sets) if rng.random() < 0.87} | {999}
        for _ in range(150)
    ]
    labels = CountVectorTree(hash_token_sets(token_sets)).connect(
        np.arange(len(token_sets)), threshold
    )
    assert labels.tolist() == brute_force_component_labels(token_sets, threshold)


def test_rtree_prunes_candidate_pairs(monkeypatch):
    verify_calls = []
    original_verify = CountVectorTree._verify
    monkeypatch.setattr(
        CountVectorTree,
        "_verify",
        lambda *args: verify_calls.append(args) or original_verify(*args),
    )
    similar_sets = [{*range(100), 1000 + n} for n in range(300)]
    dissimilar_sets = [
        {*range(50), *range(10**4 * n, 10**4 * n + 50)} for n in range(1, 301)
    ]
    labels = CountVectorTree(hash_token_sets(similar_sets + dissimilar_sets)).connect(
        np.arange(600), Fraction(4, 5)
    )
    assert labels.tolist() == [0] * 300 + list(range(300, 600))
    assert len(verify_calls) < 600


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    documents = make_edge_case_documents()
    # A Jaccard similarity of 8/10 exactly meets the threshold; 7/9 is below it.
    documents += [
        (1, generate_text("a", 14)),
        (2, generate_text("a", 12)),
        (3, generate_text("b", 13)),
        (4, generate_text("b", 11)),
    ]
    chain_words = generate_text("chain", 400).split()
    documents += [
        (50 - n, " ".join(chain_words[8 * n : 8 * n + 100])) for n in range(25)
    ]
    grouped_df = group_near_duplicates(
        make_documents_df(spark, documents, "n_shingles", "component_id")
    )
    actual = collect_results(grouped_df, *COLUMNS)
    assert_same_multiset(actual, brute_force_jaccard_dedup(documents))
    assert {(1, 1), (2, 1), (3, 3), (4, 4), (50, 26)} <= {
        (row[0], row[3]) for row in actual
    }


def test_skewed_blocks_with_small_tiles_match_brute_force(scattered_spark):
    documents = [
        (n, replace_random_words(generate_text("crowd", 90), n, n % 4))
        for n in range(300)
    ]
    borderline_texts = [
        replace_random_words(generate_text("crowd", 90), -n, 2) for n in range(40)
    ]
    documents += [
        (400 + n, f"{borderline_texts[n % 40]} {generate_text(n, 3)}")
        for n in range(80)
    ]
    documents += [
        (600 + n, f"{generate_text('passage', 50)} {generate_text(n, 4 + n % 12)}")
        for n in range(120)
    ]
    documents += [(800 + n, generate_text(n, 45, vocabulary=2)) for n in range(120)]
    grouped_df = group_near_duplicates(
        make_documents_df(scattered_spark, documents), tile_shingles=400
    )
    assert_same_multiset(
        collect_results(grouped_df, *COLUMNS), brute_force_jaccard_dedup(documents)
    )


def test_duplicates_with_many_common_passages_yield_one_row_per_document(spark):
    rng = random.Random(2)
    passages = [generate_text(("common", n), 12) for n in range(30)]
    texts = [" ".join(rng.sample(passages, 20)) for _ in range(500)]
    grouped_df = group_near_duplicates(make_documents_df(spark, enumerate(texts * 4)))
    assert sorted(collect_results(grouped_df, "doc_id", "component_id")) == [
        (n, n % 500) for n in range(2000)
    ]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text("kept", 100)
    documents = [
        (2, text),
        (2, text),
        (3, replace_random_words(text, 1, 1)),
        (None, text),
        (4, ""),
        (5, None),
    ]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, documents))
    assert sorted(collect_results(deduplicated_df, "doc_id", "text")) == [
        (2, text),
        (4, ""),
        (5, None),
    ]


def test_handles_empty_input(spark):
    assert (
        collect_results(group_near_duplicates(make_documents_df(spark, [])), *COLUMNS)
        == []
    )


def test_job_matches_sql_definition(spark, sample_dir):
    expected = run_sql_on_documents(sample_dir, definitions.NEAR_DUPLICATE_GROUPS)
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)
