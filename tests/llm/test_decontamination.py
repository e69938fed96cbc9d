"""Tests for the benchmark containment search against a brute-force reference."""

import re

import pyarrow.parquet as pq
import pytest

from bouncebook.llm import queries
from bouncebook.llm.decontamination import find_benchmark_items
from bouncebook.operators.literals import create_dataframe
from tests.comparison import values
from tests.llm.corpora import (
    assert_same_multiset,
    replace_random_words,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    collect_results,
)


def shingles(text, width):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    width = width or min(len(words), 5)
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1) if width}


def brute_force_contamination(documents, items):
    shingled_items = [(item_id, shingles(text, None)) for item_id, text in set(items)]
    shingled_items = [
        (item_id, item_shingles, len(min(item_shingles)))
        for item_id, item_shingles in shingled_items
        if item_shingles
    ]
    for doc_id, text in documents:
        doc_shingles = {
            width: shingles(text, width)
            for width in {width for *_, width in shingled_items}
        }
        containment_scores = [
            (item_id, len(item_shingles & doc_shingles[width]) / len(item_shingles))
            for item_id, item_shingles, width in shingled_items
        ]
        yield doc_id, frozenset(
            match for match in containment_scores if match[1] >= 0.8
        )


def search(spark, documents, items, **options):
    benchmark_df = create_dataframe(spark, items, "item_id long, text string")
    matches_df = find_benchmark_items(
        make_documents_df(spark, documents, "benchmark_matches"),
        benchmark_df,
        **options,
    )
    rows = collect_results(matches_df, "doc_id", "benchmark_matches")
    assert all(matches.count(match) == 1 for _, matches in rows for match in matches)
    return [
        (doc_id, frozenset(tuple(m.values()) for m in matches))
        for doc_id, matches in rows
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 4000])
def test_search_matches_brute_force_across_item_sizes_positions_and_edge_cases(
    spark, block_bytes
):
    items = [
        (size, generate_text(size, size))
        for size in (2, 5, 9, 12, 13, 20, 21, 37, 68, 300)
    ]
    documents = make_edge_case_documents()
    for size, text in items:
        documents += [
            (
                size,
                f"{generate_text('before', 7 * size)} {text.upper().replace(' ', ', ')}",
            ),
            (
                size,
                f"{generate_text('long', 20_000)} {replace_random_words(text, size, 1)} {generate_text('after', 99)}",
            ),
            (size, text.rpartition(" ")[0]),
            (size, text[: len(text) // 2]),
        ]
    items += [
        items[3],
        (None, generate_text("odd", 30)),
        (400, None),
        (401, ""),
        (402, "?!"),
    ]
    actual = search(spark, documents, items, block_bytes=block_bytes)
    assert_same_multiset(actual, brute_force_contamination(documents, items))
    assert (9, frozenset({(9, 0.8)})) in actual


def test_handles_empty_documents_or_benchmark(spark):
    assert search(spark, [], [(1, "an item")]) == []
    assert search(spark, [(1, "a text")], []) == [(1, frozenset())]


def test_contamination_job_matches_brute_force(spark, sample_dir):
    documents = values(
        pq.read_table(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    items = values(pq.read_table(f"{sample_dir}/benchmark.parquet"), "item_id", "text")
    expected = [
        (doc_id, bool(matches), len(matches))
        for doc_id, matches in brute_force_contamination(documents, items)
    ]
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert values(result_df, "doc_id", "contaminated", "n_items") == expected
    assert any(contaminated for _, contaminated, _ in expected)
