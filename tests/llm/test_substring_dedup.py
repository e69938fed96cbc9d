"""Tests for super-k-mer partitioned substring deduplication against a brute-force reference."""

import re

from bouncebook.llm import definitions, queries, substring_dedup
from bouncebook.llm.corpus import Corpus
from bouncebook.llm.substring_dedup import remove_repeated_windows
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

COLUMNS = "doc_id", "text", "n_words", "n_removed"


def brute_force_substring_dedup(documents, width):
    tokenized_docs = [
        re.findall(r"([^ \t-\r]+)([ \t-\r]*)", text or "") for _, text in documents
    ]
    windows = [
        (
            [
                tuple(word for word, _ in tokens[i : i + width])
                for i in range(len(tokens) - width + 1)
            ]
            if doc_id is not None
            else []
        )
        for (doc_id, _), tokens in zip(documents, tokenized_docs)
    ]
    min_doc_id_by_window = {}
    for (doc_id, _), doc_windows in zip(documents, windows):
        for window in doc_windows:
            min_doc_id_by_window[window] = min(
                min_doc_id_by_window.get(window, doc_id), doc_id
            )
    for (doc_id, text), tokens, doc_windows in zip(documents, tokenized_docs, windows):
        duplicate_starts = [
            i
            for i, window in enumerate(doc_windows)
            if min_doc_id_by_window[window] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        remaining_text = "".join(
            word + space
            for i, (word, space) in enumerate(tokens)
            if i not in removed_positions
        )
        yield doc_id, text and re.match(r"[ \t-\r]*", text)[0] + remaining_text, len(
            tokens
        ), len(removed_positions)


def test_keeps_passage_in_first_document_and_preserves_whitespace(spark):
    documents = [
        (1, "a b c d"),
        (2, " x\na  b\tc y\n"),
        (3, "p q r p q r"),
        (4, "A b c"),
    ]
    deduplicated_df = remove_repeated_windows(
        make_documents_df(spark, documents), window_words=3
    )
    assert sorted(collect_results(deduplicated_df, *COLUMNS)) == [
        (1, "a b c d", 4, 0),
        (2, " x\ny\n", 5, 3),
        (3, "p q r p q r", 6, 0),
        (4, "A b c", 3, 0),
    ]


def test_handles_edge_cases_near_duplicates_and_small_vocabulary(scattered_spark):
    documents = make_edge_case_documents()
    documents += [
        (n, replace_random_words(generate_text("family", 200), n, 4)) for n in range(30)
    ]
    documents += [(100 + n, generate_text(n, 150, vocabulary=2)) for n in range(30)]
    documents += [
        (200, generate_text("edge", 12)),
        (201, generate_text("edge", 13)),
        (202, generate_text("edge", 13)),
    ]
    deduplicated_df = remove_repeated_windows(
        make_documents_df(scattered_spark, documents, "n_words", "n_removed")
    )
    assert_same_multiset(
        collect_results(deduplicated_df, *COLUMNS),
        brute_force_substring_dedup(documents, 13),
    )


def test_splits_skewed_buckets_and_matches_brute_force(spark):
    documents = [
        (
            n,
            f"{generate_text(n, 9)} {generate_text('hot', 30)} {generate_text(-n - 1, 9)}",
        )
        for n in range(600)
    ]
    df = make_documents_df(spark, documents)
    assert (
        len(substring_dedup._build_partitioner(Corpus.of(df), 13, 3, 1 << 20).crowded)
        > 0
    )
    assert_same_multiset(
        collect_results(remove_repeated_windows(df), *COLUMNS),
        brute_force_substring_dedup(documents, 13),
    )


def test_handles_empty_input_and_input_without_windows(spark):
    assert (
        collect_results(remove_repeated_windows(make_documents_df(spark, [])), *COLUMNS)
        == []
    )
    assert collect_results(
        remove_repeated_windows(make_documents_df(spark, [(1, None)])), *COLUMNS
    ) == [(1, None, 0, 0)]


def test_job_matches_sql_definition(spark, sample_dir):
    expected = run_sql_on_documents(sample_dir, definitions.REPEATED_WORDS_REMOVED)
    assert_same_rows(queries.repeated_words_removed(spark, sample_dir), expected)
