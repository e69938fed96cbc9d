"""Tests for diagonal-voting license detection on edited notices and against a naive name search."""

import re

import pyarrow.parquet as pq

from bouncebook.llm import queries
from bouncebook.llm.license_templates import LICENSE_NAMES, NOTICES, LicenseTemplate
from bouncebook.llm.licenses import WORD_PATTERN, scan_licenses
from tests.comparison import get_physical_plan, values
from tests.llm.corpora import (
    assert_same_multiset,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    collect_results,
)

LICENSE_NOTICE_WORDS = [f"term{i}" for i in range(40)]


def split(text):
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def collect_spans(scanned_df, *fields):
    return [
        (
            doc_id,
            n_words,
            tuple(tuple(span[field] for field in fields) for span in spans),
        )
        for doc_id, n_words, spans in collect_results(
            scanned_df, "doc_id", "n_words", "license_spans"
        )
    ]


def test_merges_adjacent_diagonals_and_verifies_spans(spark):
    words_by_doc_id = {
        1: ["intro", *LICENSE_NOTICE_WORDS],
        2: [
            *LICENSE_NOTICE_WORDS[:10],
            "two",
            "more",
            *LICENSE_NOTICE_WORDS[10:25],
            *LICENSE_NOTICE_WORDS[26:],
        ],
        3: [*LICENSE_NOTICE_WORDS[:20], *["far"] * 30, *LICENSE_NOTICE_WORDS[20:]],
        4: [*LICENSE_NOTICE_WORDS[20:], *LICENSE_NOTICE_WORDS[:20]],
        5: [*LICENSE_NOTICE_WORDS, *LICENSE_NOTICE_WORDS[:32]],
        6: LICENSE_NOTICE_WORDS[:31],
    }
    documents_df = make_documents_df(
        spark,
        [(doc_id, "\n * ".join(words)) for doc_id, words in words_by_doc_id.items()],
    )
    scanned_df = scan_licenses(
        documents_df,
        [LicenseTemplate("made up", "made-up", " ".join(LICENSE_NOTICE_WORDS))],
    )
    assert sorted(collect_spans(scanned_df, "first_word", "last_word", "coverage")) == [
        (1, 41, ((1, 40, 1.0),)),
        (2, 41, ((0, 40, 39 / 40),)),
        (3, 70, ()),
        (4, 40, ()),
        (5, 72, ((0, 39, 1.0), (40, 71, 0.8))),
        (6, 31, ()),
    ]


def test_handles_edge_cases_and_adjacent_license_names(scattered_spark):
    (bsd_notice,) = [template.text for template in NOTICES if template.label == "bsd"]
    expected_spans = {
        "MIT license, mit-LICENSE": ((0, "mit"), (2, "mit")),
        "general public the license mit": (),
        "MİT license mit licenseé mit license": (),
        bsd_notice.replace("binary", "compiled"): ((0, "bsd"),),
        generate_text("long", 50_000) + " Apache License": ((50_000, "apache"),),
    }
    documents = make_edge_case_documents() + [(1, text) for text in expected_spans] * 2
    scanned_df = scan_licenses(
        make_documents_df(scattered_spark, documents, "n_words", "license_spans")
    )
    expected = [
        (doc_id, len(split(text)), expected_spans.get(text, ()))
        for doc_id, text in documents
    ]
    assert_same_multiset(collect_spans(scanned_df, "first_word", "label"), expected)


def test_handles_empty_input(spark):
    assert collect_spans(scan_licenses(make_documents_df(spark, []))) == []


def test_job_finds_all_license_names_without_python_udfs(spark, sample_dir):
    expected = []
    for doc_id, text in values(
        pq.read_table(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    ):
        words = split(text)
        matches = [
            (pos, template.label)
            for template in LICENSE_NAMES
            for phrase in [split(template.text)]
            for pos in range(len(words))
            if words[pos : pos + len(phrase)] == phrase
        ]
        positions = [pos for pos, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        position_bounds = min(positions, default=None), max(positions, default=None)
        expected.append((doc_id, len(words), len(matches), *position_bounds, labels))
    findings_df = queries.license_findings(spark, sample_dir)
    rows = values(findings_df)
    assert [row[:6] for row in rows] == expected
    assert {"mit", "cc-by-nc", "proprietary"} <= {row[6] for row in rows}
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(findings_df))
