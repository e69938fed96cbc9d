"""Test induced sorting and suffix-array deduplication against brute-force references."""

import hashlib
import os
import tracemalloc
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from bouncebook.llm import queries
from bouncebook.llm.induced_sort import iter_sorted_suffixes
from bouncebook.llm.spill import BucketQueue, SpillWorkspace
from bouncebook.llm.suffix_dedup import remove_repeated_bytes
from tests.comparison import values
from tests.llm.corpora import (
    assert_same_multiset,
    replace_random_words,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    collect_results,
)


def brute_force_suffix_dedup(documents, window_bytes):
    texts = [(text or "").encode() for _, text in documents]
    window_hashes = [
        [
            hash(text[offset : offset + window_bytes])
            for offset in range(len(text) - window_bytes + 1)
        ]
        for text in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for (doc_id, _), text, doc_hashes in zip(documents, texts, window_hashes):
        removal_mask = bytearray(len(text))
        for offset, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                removal_mask[offset : offset + window_bytes] = b"\1" * window_bytes
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, tuple((run[0], run[-1] + 1) for run in runs), retained_bytes


def collect_dedup_results(df):
    return [
        (doc_id, tuple((span["start"], span["stop"]) for span in spans), retained_bytes)
        for doc_id, spans, retained_bytes in collect_results(
            df, "doc_id", "removed_spans", "kept"
        )
    ]


@pytest.mark.parametrize("memory_bytes", [256, 2048, 1 << 20])
@pytest.mark.parametrize("alphabet", [1, 2, 3, 40])
def test_induced_sort_builds_suffix_and_lcp_arrays(tmp_path, alphabet, memory_bytes):
    rng = np.random.default_rng(alphabet)
    for length, repeats, max_lcp in [
        (0, 1, 5),
        (1, 1, 5),
        (150, 1, 3),
        (150, 1, 999),
        (23, 7, 40),
    ]:
        text = [*rng.integers(1, alphabet + 1, length).tolist() * repeats, 0]
        workspace = SpillWorkspace(str(tmp_path), memory_bytes)
        runs = iter_sorted_suffixes(
            np.array(text, np.uint16), alphabet + 1, max_lcp, workspace
        )
        suffix_array, lcp_array = (
            np.concatenate(parts).tolist() for parts in zip(*runs)
        )
        assert suffix_array == sorted(
            range(len(text)), key=lambda offset: text[offset:]
        )
        prefix_lengths = [
            len(os.path.commonprefix([text[a:], text[b:]]))
            for a, b in pairwise(suffix_array)
        ]
        assert lcp_array == [0, *(min(length, max_lcp) for length in prefix_lengths)]


def test_sort_uses_less_memory_than_suffix_array_and_removes_spill_files(tmp_path):
    text = np.append(np.random.default_rng(0).integers(1, 5, 300_000), 0).astype(
        np.uint16
    )
    tracemalloc.start()
    runs = iter_sorted_suffixes(text, 5, 400, SpillWorkspace(str(tmp_path), 128 << 10))
    position_sum = sum(int(run.positions.sum()) for run in runs)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert position_sum == sum(range(len(text)))
    assert peak_bytes < 8 * len(text)
    assert not os.listdir(tmp_path)


def test_bucket_queue_preserves_order_when_spilling_to_disk(tmp_path):
    with BucketQueue(SpillWorkspace(str(tmp_path), 64), np.int64, 1) as queue:
        for item in range(100):
            queue.push(item % 2, np.array([[item]]))
        assert queue.pop_all(1).ravel().tolist() == list(range(1, 100, 2))


def test_removes_all_occurrences_without_crossing_document_boundaries(spark):
    documents = [
        (1, "xabcdy"),
        (2, "abcd"),
        (3, "aaaaa"),
        (4, "pq"),
        (5, "rs"),
        (6, "pqrs bbbb"),
    ]
    assert sorted(
        collect_dedup_results(
            remove_repeated_bytes(make_documents_df(spark, documents), window_bytes=4)
        )
    ) == [
        (1, ((1, 5),), b"xy"),
        (2, ((0, 4),), b""),
        (3, ((0, 5),), b""),
        (4, (), b"pq"),
        (5, (), b"rs"),
        (6, (), b"pqrs bbbb"),
    ]


def test_handles_edge_cases_near_duplicates_and_window_size_boundary(spark):
    documents = make_edge_case_documents()
    documents += [
        (n, replace_random_words(generate_text("family", 400), n, 3)) for n in range(25)
    ]
    documents += [
        (30 + n, f"{n}{generate_text(n // 2, 99)[: 399 + n // 2]}{n}") for n in range(4)
    ]
    documents += [
        (40, "ab" * 700),
        (41, "é" + generate_text("cut", 80)),
        (42, "©" + generate_text("cut", 80)),
    ]
    deduplicated_df = remove_repeated_bytes(
        make_documents_df(spark, documents, "kept", "removed_spans")
    )
    assert_same_multiset(
        collect_dedup_results(deduplicated_df), brute_force_suffix_dedup(documents, 400)
    )


def test_resplitting_skewed_anchors_preserves_exact_results(scattered_spark, tmp_path):
    shared_line = generate_text("common line", 5)
    documents = [
        (n, f"{generate_text(n, 4, 3)} {shared_line} {generate_text(-n - 1, 4, 3)}")
        for n in range(150)
    ]
    deduplicated_df = remove_repeated_bytes(
        make_documents_df(scattered_spark, documents),
        48,
        1500,
        SpillWorkspace(str(tmp_path), 8192),
    )
    assert_same_multiset(
        collect_dedup_results(deduplicated_df), brute_force_suffix_dedup(documents, 48)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_dedup_results(remove_repeated_bytes(make_documents_df(spark, []))) == []
    )


def test_dedup_job_matches_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    expected = []
    for doc_id, spans, retained_bytes in brute_force_suffix_dedup(
        values(table, "doc_id", "text"), 400
    ):
        removed_count = sum(stop - start for start, stop in spans)
        expected.append(
            (
                doc_id,
                len(retained_bytes) + removed_count,
                removed_count,
                len(spans),
                hashlib.sha256(retained_bytes).hexdigest(),
            )
        )
    assert_same_multiset(
        values(queries.repeated_bytes_removed(spark, sample_dir)), expected
    )
