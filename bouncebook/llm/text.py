"""Text batches stored as flat byte arrays, with tokenization and word shingle hashing."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa

from bouncebook.llm import arrays

# Chunks of this size fit in the CPU cache and keep memory usage low.
CHUNK_BYTES = 1 << 18

# Tokenizer lookup tables marking which byte values can be part of a word.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte > 127 for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored in a contiguous UTF-8 byte buffer."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array) -> Self:
        """Build a batch from an Arrow string or binary array, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @classmethod
    def of(cls, strings: Iterable[str | None]) -> Self:
        return cls.from_arrow(pa.array(strings, pa.large_string()))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def strings(self) -> list[str]:
        raw = self.data.tobytes()
        return [
            raw[start:stop].decode(errors="replace")
            for start, stop in pairwise(self.offsets)
        ]

    def lower(self) -> "Texts":
        return Texts.of([text.lower() for text in self.strings()])

    def lower_ascii(self) -> "Texts":
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> "Texts":
        """Extract each byte span as a separate text. Spans may overlap."""
        lengths = stops - starts
        offsets = arrays.lengths_to_offsets(lengths)
        data = np.empty(offsets[-1], np.uint8)
        for start, stop in pairwise(
            arrays.find_run_offsets(offsets[:-1] // CHUNK_BYTES).tolist()
        ):
            byte_idx = arrays.concat_ranges(starts[start:stop], lengths[start:stop])
            data[offsets[start] : offsets[stop]] = self.data[byte_idx]
        return Texts(data, offsets)

    def select(self, mask: np.ndarray) -> "Texts":
        """Filter each text to the bytes where ``mask`` is true."""
        return Texts(self.data[mask], arrays.lengths_to_offsets(mask)[self.offsets])

    def flags(self, lookup_table: bytes) -> np.ndarray:
        """Map each byte to a boolean using a 256-entry lookup table."""
        return np.frombuffer(self.data.tobytes().translate(lookup_table), bool)

    @cached_property
    def octets(self) -> np.ndarray:
        """The eight bytes starting at each position, as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def leading_bytes(
        self, starts: np.ndarray | slice, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Pack up to eight leading bytes of each span into a uint64."""
        return self.octets[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def words(self, alphabet: bytes = NOT_SPACE) -> "Words":
        """Tokenize each text into maximal runs of bytes in ``alphabet``."""
        return Words(self, *arrays.find_true_runs(self.flags(alphabet), self.offsets))


@dataclass(frozen=True)
class Words:
    """Word byte spans for a batch of texts. ``offsets`` delimits the words of each text."""

    texts: Texts
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all bytes of each word."""
        lengths = self.stops - self.starts
        hashes = self.texts.leading_bytes(self.starts, lengths)
        hashes += lengths.view(np.uint64) * arrays.GOLDEN_GAMMA

        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) >> 3
        word_idx = np.repeat(long_words, extra_blocks)
        block_offsets = 8 * arrays.concat_ranges(np.ones_like(long_words), extra_blocks)
        blocks = self.texts.leading_bytes(
            self.starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets
        )
        blocks += block_offsets.view(np.uint64) * arrays.GOLDEN_GAMMA
        hashes[long_words] += arrays.segmented_sum(
            arrays.mix64(blocks), arrays.lengths_to_offsets(extra_blocks)
        )
        return arrays.mix64(hashes)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each ``width``-word window in a text, and per-text offsets."""
        counts = np.maximum(self.counts - width + 1, 0)
        return arrays.concat_ranges(
            self.offsets[:-1], counts
        ), arrays.lengths_to_offsets(counts)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each window in text order, and per-text offsets."""
        window_starts, offsets = self.windows(width)
        return arrays.sliding_hash(self.hashes, width)[window_starts], offsets

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text.

        If a text has fewer than ``width`` words, those words form a single shingle.
        """
        shingles = arrays.sliding_hash(self.hashes, width)
        return [
            (
                arrays.distinct(shingles[start : stop - width + 1])
                if stop - start >= width
                else arrays.sliding_hash(self.hashes[start:stop], max(stop - start, 1))
            )
            for start, stop in pairwise(self.offsets.tolist())
        ]


def iter_chunks(
    column: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Yield (row slice, texts) pairs of about ``chunk_bytes`` each, without splitting any text."""
    texts = Texts.from_arrow(column)
    for start, stop in pairwise(
        arrays.find_run_offsets(texts.offsets[:-1] // chunk_bytes).tolist()
    ):
        offsets = texts.offsets[start : stop + 1]
        yield slice(start, stop), Texts(
            texts.data[offsets[0] : offsets[-1]], offsets - offsets[0]
        )


def build_span_mask(spans: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the flattened list elements covered by their list's ``start``-``stop`` spans."""
    shift = np.repeat(offsets[:-1], spans.value_lengths().fill_null(0).to_numpy())
    starts, stops = (
        spans.flatten().field(name).to_numpy() + shift for name in ("start", "stop")
    )
    boundaries = np.column_stack(arrays.merge_spans(starts, stops)).ravel()
    lengths = np.diff(boundaries, prepend=0, append=offsets[-1])
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)
