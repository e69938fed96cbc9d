"""Tests for sequence packing using hand-computed cases and an exact token round trip."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from bouncebook.llm import queries
from bouncebook.llm.packing import (
    BoundedPacker,
    PackingConfig,
    Piece,
    assemble_sequences,
    pack_documents,
)
from bouncebook.llm.text import Texts, Words
from bouncebook.llm.tokens import Encoder
from tests.comparison import to_records, values
from tests.llm.corpora import (
    assert_same_multiset,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.default_tokenizer_file()


def tokenize_documents(tokenizer_file, documents):
    texts = [text or "" for _, text in documents]
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        texts, add_special_tokens=False
    )
    return [
        (doc_id, [*encoding.ids, 1])
        for (doc_id, _), encoding in zip(documents, encodings)
    ]


def get_sequence_lengths(pieces):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]] and piece["length"] > 0
        lengths[piece["sequence_id"]] += piece["length"]
    return lengths


def pack_lengths(lengths, **config_options):
    packer = BoundedPacker(PackingConfig(capacity=10, open_windows=2, **config_options))
    emitted = list(
        packer.pack(Piece(0, 0, length, bytes(4 * length)) for length in lengths)
    )
    return [
        [[p.length for p in pieces] for pieces in sequences]
        for sequences in (emitted, packer.leftovers())
    ]


def test_packer_uses_best_fit_and_emits_fullest_window():
    assert pack_lengths([5, 7, 2, 6, 4, 23], max_padding=10) == [
        [[7, 2], [6, 4], [10], [10]],
        [[5, 3]],
    ]
    assert pack_lengths([5, 7, 6], max_padding=2) == [[[7, 3]], [[5, 3]]]


@pytest.mark.parametrize("name", [queries.TOKENIZER_NAME, "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(tokenizer_file, name):
    tokenizer = Tokenizer.from_file(os.path.join(os.path.dirname(tokenizer_file), name))
    fragments = [
        *"  \n\n\t\r\x0b\x1c\x85\xa0 　à.1'",
        "word",
        "'s",
        "日本",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    encoder = Encoder(tokenizer.to_str())
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)
        ]
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [ids.tolist() for ids in encoder.encode(Texts.of(texts))] == expected


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer_file):
    documents = make_edge_case_documents() + [
        (n, generate_text(n, n % 70)) for n in range(300)
    ]
    df = make_documents_df(
        spark, documents, "ids", "offset", "sequence_id"
    ).repartition(20)
    pieces = pack_documents(
        df, tokenizer_file, 1, PackingConfig(capacity=128, open_windows=4)
    )
    sequences = {
        row["sequence_id"]: row
        for row in to_records(assemble_sequences(pieces, 0, 128))
    }
    pieces = to_records(pieces)

    assert get_sequence_lengths(pieces) == {
        sequence_id: row["length"] for sequence_id, row in sequences.items()
    }
    assert sum(row["length"] < 120 for row in sequences.values()) <= 2
    tokens = []
    for piece in pieces:
        sequence = sequences[piece["sequence_id"]]
        ids = np.frombuffer(sequence["ids"], "<u4")
        assert len(ids) == (
            sequence["length"] if sequence["length"].bit_count() == 1 else 128
        )
        piece_token_ids = ids[piece["offset"] :][: piece["length"]].tolist()
        tokens += [
            (piece["doc_id"], piece["doc_tokens"], *t)
            for t in enumerate(piece_token_ids, piece["start"])
        ]
    expected = tokenize_documents(tokenizer_file, documents)
    assert_same_multiset(
        tokens,
        [(doc_id, len(ids), *t) for doc_id, ids in expected for t in enumerate(ids)],
    )


def test_handles_empty_input(spark, tokenizer_file):
    assert (
        to_records(pack_documents(make_documents_df(spark, []), tokenizer_file, 1))
        == []
    )


def test_job_packs_each_token_once_with_low_padding(spark, sample_dir, tokenizer_file):
    documents = values(
        pq.read_table(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    remaining_tokens = dict(tokenize_documents(tokenizer_file, documents))
    pieces = to_records(queries.packed_pieces(spark, sample_dir))
    for piece in sorted(pieces, key=lambda piece: -piece["start"]):
        ids = remaining_tokens[piece["doc_id"]]
        assert piece["start"] + piece["length"] == len(ids)
        assert piece["ids_crc32"] == zlib.crc32(np.array(ids[piece["start"] :], "<u4"))
        del ids[piece["start"] :]
    assert not any(remaining_tokens.values())
    lengths = list(get_sequence_lengths(pieces).values())
    assert max(lengths) == 2048 and np.mean(lengths) > 0.995 * 2048


def test_encoder_reuses_cached_words_in_new_contexts(tokenizer_file, monkeypatch):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoder = Encoder(tokenizer.to_str())
    text = " voilà pear, apple. voilà apple"
    encoder.encode(Texts.of([" apple, pear. voilà"]))
    monkeypatch.setattr(encoder, "tokenizer", None)
    assert encoder.encode(Texts.of([text]))[0].tolist() == tokenizer.encode(text).ids


@pytest.mark.parametrize(
    "hardship", ["none", "full memory", "equal hashes", "added tokens"]
)
def test_splitting_on_punctuation_matches_reference_tokenizer(
    tokenizer_file, monkeypatch, hardship
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    if hardship == "full memory":
        monkeypatch.setattr("bouncebook.llm.tokens._REMEMBERED_BYTES", 100_000)
    elif hardship == "equal hashes":
        monkeypatch.setattr(
            Words, "hashes", property(lambda w: np.uint64(w.stops - w.starts))
        )
    elif hardship == "added tokens":
        tokenizer.add_tokens(["a.a", "a)"])
    fragments = [
        *"   \n\t\x00\x85\xa0\u2003àß.,;:!?)\"'_1a",
        "word",
        "'ll",
        "日本",
        "<|endoftext|>",
    ]
    rng = random.Random(1)
    encoder = Encoder(tokenizer.to_str())
    for length_limit in (1, 2, 30, 30, 30, 1):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(length_limit)))
            for _ in range(1000)
        ]
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [ids.tolist() for ids in encoder.encode(Texts.of(texts))] == expected
