"""Pack tokenized documents into training sequences using online, bounded-space bin packing.

Each partition streams its documents into a fixed number of open windows (bins). A document goes
into the best-fitting window; if none fits, the fullest window is flushed to free a slot
(Best-k-Fit; Csirik and Johnson, 2001). Only the windows still open at the end are shuffled, to be
merged with those of a few other partitions.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import chain
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from bouncebook.llm import tasks
from bouncebook.llm.text import iter_chunks
from bouncebook.llm.tokens import ID_BYTES, shared_encoder
from bouncebook.runtime.scratch import materialize

_PIECES_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary, sequence_id long, offset long"
_ENCODE_BATCH_BYTES = 5 << 20
_PARTITIONS_PER_MERGE = 16
_MERGED_ID_OFFSET = 1 << 62


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    Attributes:
        capacity: Maximum number of tokens per sequence.
        open_windows: Maximum number of sequences a partition keeps open at a time.
        max_padding: If a window must be flushed with more free capacity than this, it is first
            filled with a prefix of the next document. Set it to ``capacity`` to avoid splitting
            documents that fit in one sequence.
    """

    capacity: int = 2048
    open_windows: int = 32
    max_padding: int = 8


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, stop: int) -> "Piece":
        ids = self.ids[start * ID_BYTES : stop * ID_BYTES]
        return Piece(self.doc_id, self.start + start, self.doc_tokens, ids)


@dataclass
class _Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)


_get_remaining_capacity = attrgetter("room")


class BoundedPacker:
    """Best-fit packer for a stream of pieces. Open windows are kept sorted, fullest first."""

    def __init__(self, rule: PackingConfig):
        self.rule = rule
        self._windows: list[_Window] = []

    def pack(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack the pieces, yielding each sequence as it is completed."""
        for piece in pieces:
            for start in range(0, piece.length, self.rule.capacity):
                yield from self._place(piece.part(start, start + self.rule.capacity))

    def leftovers(self) -> Iterator[list[Piece]]:
        """Flush the remaining open windows."""
        while self._windows:
            yield self._windows.pop(0).pieces

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        if piece.length == self.rule.capacity:
            yield [piece]
            return
        if (
            len(self._windows) == self.rule.open_windows
            and self._windows[-1].room < piece.length
        ):
            fullest = self._windows.pop(0)
            if fullest.room > self.rule.max_padding:
                fullest.pieces.append(piece.part(0, fullest.room))
                piece = piece.part(fullest.room, piece.length)
            yield fullest.pieces

        index = bisect_left(self._windows, piece.length, key=_get_remaining_capacity)
        window = (
            self._windows.pop(index)
            if index < len(self._windows)
            else _Window(self.rule.capacity)
        )
        window.pieces.append(piece)
        window.room -= piece.length
        if window.room:
            insort(self._windows, window, key=_get_remaining_capacity)
        else:
            yield window.pieces


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    rule: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each, and pack them into sequences.

    Returns one row per piece with ``doc_id``; ``start``, its token offset in the document;
    ``length``; ``ids``, as little-endian unsigned 32-bit integers; ``doc_tokens``; ``sequence_id``;
    and its ``offset`` in that sequence. Sequence ids are unique but not consecutive. Other input
    columns are dropped.

    Null or empty text produces only ``end_id``, and invalid UTF-8 is replaced. Every row is treated
    as a separate document, even if its id is null or duplicated. Pieces are materialized to shared
    storage as they are packed, so the packing is stable across repeated reads.

    Args:
        tokenizer_file: Path to a ``tokenizers`` JSON file on the machine that submits the job.
    """
    sc = documents.sparkSession.sparkContext
    definition = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    texts_df = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(string(text)) AS text"
    )
    packed_df = tasks.map_partitions(
        texts_df, partial(_pack_partition, definition, end_id, rule), _PIECES_SCHEMA
    )
    merge_group = floor(spark_partition_id() / _PARTITIONS_PER_MERGE)
    packed_df = materialize(packed_df.withColumn("merge_group", merge_group))

    unassigned_df = packed_df.filter("sequence_id IS NULL")
    merged_df = tasks.map_groups(
        unassigned_df, ["merge_group"], partial(_merge_leftovers, rule), _PIECES_SCHEMA
    )
    pieces_df = (
        packed_df.filter("sequence_id IS NOT NULL")
        .drop("merge_group")
        .unionByName(merged_df)
    )
    length = (octet_length("ids") / ID_BYTES).cast("long").alias("length")
    return pieces_df.select(
        "doc_id", "start", length, "ids", "doc_tokens", "sequence_id", "offset"
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, token ``ids`` and piece start ``offsets``.

    ``length`` is the token count before padding. Sequences are padded to ``capacity`` unless their
    length is a power of two.
    """
    parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_length = when(bit_count("length") == 1, col("length")).otherwise(capacity)
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    padded_ids = rpad(ids, (padded_length * ID_BYTES).cast("int"), padding)
    return (
        pieces.groupBy("sequence_id")
        .agg(parts, F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            padded_ids.alias("ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _tokenize_batches(
    definition: str, end_id: int, batches: tasks.Batches
) -> Iterator[Piece]:
    end_token = end_id.to_bytes(ID_BYTES, "little")
    for batch in batches:
        for rows, texts in iter_chunks(batch["text"], _ENCODE_BATCH_BYTES):
            encoded = shared_encoder(definition).encode(texts)
            for doc_id, ids in zip(batch["doc_id"][rows].to_pylist(), encoded):
                yield Piece(doc_id, 0, len(ids) + 1, ids.tobytes() + end_token)


def _pack_partition(
    definition: Broadcast, end_id: int, rule: PackingConfig, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    packer = BoundedPacker(rule)
    sequences = packer.pack(_tokenize_batches(definition.value, end_id, batches))
    yield from _rows(enumerate(sequences, TaskContext.get().partitionId() << 32))
    yield from _rows((None, pieces) for pieces in packer.leftovers())


def _merge_leftovers(
    rule: PackingConfig, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    """Repack pieces longest first, then compact the windows still open in a single-window pass."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    pieces = [Piece(*(row[name] for name in Piece._fields)) for row in rows]
    pieces.sort(key=lambda piece: (-piece.length, repr(piece.doc_id), piece[1:]))
    packer = BoundedPacker(rule)
    compactor = BoundedPacker(replace(rule, open_windows=1))
    compacted = compactor.pack(chain.from_iterable(packer.leftovers()))
    sequences = chain(packer.pack(pieces), compacted, compactor.leftovers())
    return _rows(enumerate(sequences, _MERGED_ID_OFFSET | rows[0]["merge_group"] << 32))


def _rows(
    sequences: Iterable[tuple[int | None, list[Piece]]],
) -> Iterator[tasks.Columns]:
    for batch in tasks.batch_by_size(sequences, lambda sequence: len(sequence[1]), 512):
        rows = []
        for sequence_id, pieces in batch:
            offset = 0
            for piece in pieces:
                rows.append((*piece, sequence_id, offset))
                offset += piece.length
        yield zip(*rows)
