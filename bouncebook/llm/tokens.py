"""Encode texts as token IDs using a tokenizer definition from the ``tokenizers`` library."""

import os
import re
import sys
from collections.abc import Callable
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from bouncebook.llm import arrays
from bouncebook.llm.text import Texts, Words, iter_chunks

ID_BYTES = 4

# Size limit for an encoder's cache of words and IDs. Uncached words are encoded once per batch.
_REMEMBERED_BYTES = 32 << 20

_BYTES_PER_CALL = 1 << 14
_CLOSING_PUNCTUATION = b'.,;:!?)"'
_IS_ASCII_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


@cache
def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    suffixes = np.zeros((256, 256), bool)
    for space in re.findall(r"\s", characters):
        suffixes[..., *space.encode()[-2:]] = True
    return suffixes


class _WordTokenCache:
    """Cache of token IDs by word. Lookups search by hash, then compare the full word."""

    def __init__(self):
        # The empty word is a sentinel with the maximum hash, so searches always stay in bounds.
        self._words = self._ids = pa.array([b""])
        self._hashes = ~np.zeros(1, np.uint64)
        self._rows = np.zeros(1, np.int32)

    def recall(self, words: pa.Array, encode: Callable[[Texts], pa.Array]) -> pa.Array:
        """Return each distinct word's token IDs as bytes, calling ``encode`` on cache misses."""
        texts = Texts.from_arrow(words)
        spans = Words(
            texts, texts.offsets[:-1], texts.offsets[1:], np.arange(len(texts) + 1)
        )
        order = np.argsort(spans.hashes)
        words = words.take(order)
        hashes = spans.hashes[order]
        positions = np.searchsorted(self._hashes, hashes)
        rows = self._rows[positions]
        misses = np.flatnonzero(pc.not_equal(self._words.take(rows), words))
        new_words = words.take(misses).cast(pa.binary())
        new_ids = [
            encode(chunk) for _, chunk in iter_chunks(new_words, _BYTES_PER_CALL)
        ]

        if (
            sum(a.nbytes for a in (self._words, self._ids, new_words, *new_ids))
            < _REMEMBERED_BYTES
        ):
            new_rows = len(self._words) + np.arange(len(misses))
            self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
            self._rows = np.insert(self._rows, positions[misses], new_rows)
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays(
                [self._ids, *[ids.cast(pa.binary()) for ids in new_ids]]
            )

        indices = np.empty_like(order)
        indices[order] = np.arange(len(order))
        indices[order[misses]] = len(order) + np.arange(len(misses))
        cached_ids = self._ids.take(rows).cast(pa.large_binary())
        return pa.concat_arrays([cached_ids, *new_ids]).take(indices)


class Encoder:
    """Encode texts to exactly the tokenizer's IDs, without adding special tokens.

    A byte-level BPE never merges a visible character with a following space, or a letter or digit
    with punctuation. Texts can therefore be split at these boundaries and each distinct word
    encoded only once, which is several times faster.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._by_word = self._is_plain_byte_level(vocabulary)
        added_text = "".join(
            t.content for t in self.tokenizer.get_added_tokens_decoder().values()
        )
        start_bytes = set(b" \n") | set(_CLOSING_PUNCTUATION) - set(added_text.encode())
        self._may_open_word = bytes(byte in start_bytes for byte in range(256))
        self._memory = _WordTokenCache()

    def encode(self, texts: Texts) -> list[np.ndarray]:
        """Return each text's token IDs as little-endian unsigned 32-bit integers."""
        if not self._by_word:
            return [self._call(text) for text in texts.strings()]
        words = self._cut_into_words(texts)
        dict_encoded = words.to_arrow().dictionary_encode()
        ids_by_word = self._memory.recall(dict_encoded.dictionary, self._encode_words)
        ids = Texts.from_arrow(ids_by_word.take(dict_encoded.indices))
        first_words = np.searchsorted(words.offsets, texts.offsets[1:-1])
        return np.split(ids.data.view("<u4"), ids.offsets[first_words] // ID_BYTES)

    def _is_plain_byte_level(self, vocabulary: dict[str, int]) -> bool:
        model = self.tokenizer.model
        pre_tokenizer = self.tokenizer.pre_tokenizer
        return (
            self.tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(model, models.BPE)
            and not (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and vocabulary.keys() >= set(pre_tokenizer.alphabet())
            and all(
                token.content.isascii()
                and token.content.split() == [token.content]
                and not (token.lstrip or token.rstrip)
                for token in self.tokenizer.get_added_tokens_decoder().values()
            )
        )

    def _call(self, text: str | list[str]) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")

    def _cut_into_words(self, texts: Texts) -> Texts:
        positions = np.flatnonzero(texts.flags(self._may_open_word)[2:])
        second_last, last, start_byte = (
            texts.data[shift:][positions] for shift in range(3)
        )
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[2:][positions] = np.where(
            start_byte <= ord(" "),
            ~_build_whitespace_suffix_table()[second_last, last],
            _IS_ASCII_ALPHANUMERIC[last],
        )
        is_boundary[texts.offsets] = True
        return Texts(texts.data, np.flatnonzero(is_boundary))

    def _encode_words(self, words: Texts) -> pa.Array:
        """Encode words, concatenating those the tokenizer re-splits to save per-string overhead."""
        boundaries = self._cut_into_words(
            Texts(words.data, words.offsets[[0, -1]])
        ).offsets[1:-1]
        runs = Texts(
            words.data, np.setdiff1d(words.offsets, boundaries, assume_unique=True)
        )
        ids = self._call(runs.strings())
        offsets = np.searchsorted(
            arrays.lengths_to_offsets(self._token_bytes[ids]), words.offsets
        )
        return Texts(ids.view(np.uint8), offsets * ID_BYTES).to_arrow()


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return one encoder per Python worker, so that its tasks share the word cache."""
    return Encoder(definition)
