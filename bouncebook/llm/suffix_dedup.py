"""Remove long repeated byte strings using sharded suffix arrays (Lee et al., ACL 2022).

All occurrences of a repeat must be in the same shard, so the corpus is partitioned by content. A
window's *anchor* is the minimum hash of its shorter substrings, and a *segment* is a range of text
whose windows share an anchor. Identical windows have the same anchor, and segments are sharded by
anchor. A window is repeated if and only if its suffix shares a prefix of at least the window length
with an adjacent entry in the shard's suffix array.

Segments are counted before any text is shuffled. Identical segments, identified by anchor and a
96-bit digest, are all marked as duplicates and only one copy is sent to the shard. Anchors with no
unresolved windows are skipped. Segments of a skewed anchor, such as one inside a very common line,
are re-segmented with progressively longer anchors, ending with one anchor per window.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import pairwise
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    floor,
    inline,
    lag,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from bouncebook.llm import arrays, parcels, tasks
from bouncebook.llm.corpus import ROW_KEY, Corpus, make_unique_column_name
from bouncebook.llm.induced_sort import iter_sorted_suffixes
from bouncebook.llm.spill import BucketQueue, SpillWorkspace
from bouncebook.llm.text import Texts, build_span_mask
from bouncebook.operators.joins import lookup
from bouncebook.runtime.scratch import materialize, materialize_result, shared_folder

# Identifies a whole document, or a fragment starting at byte offset ``origin``.
_TEXT_KEY = [*ROW_KEY, "origin"]
_SPANS_SCHEMA = "doc long, variant long, start int, stop int"
_SEPARATOR, _FIRST_BYTE = 1, 2

# Range, in window lengths, within which anchors in the same text are considered nearby.
_LOCALITY_RANGE = 16


@dataclass(frozen=True)
class _DedupPlan:
    window: int
    shard_bytes: int
    workspace: SpillWorkspace


def remove_repeated_bytes(
    documents: DataFrame,
    window_bytes: int = 400,
    shard_bytes: int = 2 << 20,
    workspace: SpillWorkspace | None = None,
) -> DataFrame:
    """Find all bytes covered by a substring of length ``window_bytes`` that occurs more than once.

    Adds ``removed_spans`` (maximal runs of those bytes, as ``start`` and ``stop``) and ``kept``
    (the remaining bytes). ``kept`` is binary because a span may split a multi-byte character.

    Every occurrence is removed, including the first, overlapping ones and those within a single
    document. Matches never cross document boundaries and are computed on the original input. Ids
    do not affect matching: rows with a null id are processed normally, and repeated rows count as
    duplicates. Null text is treated as empty.

    Args:
        shard_bytes: Approximate bytes of text per suffix array. Does not affect the result.
        workspace: Spill location and threshold for sorting. Defaults to the shared checkpoint
            directory if it is on a mounted file system. Otherwise, provide a mounted directory to
            sort shards larger than memory; without one, each task needs about 30 times
            ``shard_bytes`` of memory.
    """
    spark = documents.sparkSession
    corpus = Corpus.of(documents)
    plan = _DedupPlan(
        window_bytes, shard_bytes, workspace or _get_shared_workspace(spark)
    )
    anchor_sizes = sorted(
        {max(int(window_bytes * ratio), 1) for ratio in (0.16, 0.64, 0.92, 1)}
    )
    spans_col = make_unique_column_name(documents, "spans")

    def find_document_spans() -> DataFrame:
        all_texts, distinct_texts = (
            texts.select(*ROW_KEY, lit(0).alias("origin"), col("text").cast("binary"))
            for texts in (corpus.texts(), corpus.distinct_texts())
        )
        spans = _find_repeated_spans(all_texts, distinct_texts, anchor_sizes, plan)
        return spans.groupBy(*ROW_KEY).agg(
            collect_set(struct("start", "stop")).alias(spans_col)
        )

    annotated_df = corpus.attach_lists(materialize_result(spark, find_document_spans))
    schema = "removed_spans array<struct<start: long, stop: long>>, kept binary"
    return tasks.with_text_columns(
        annotated_df, _remove_byte_spans, schema, col(spans_col)
    ).drop(spans_col)


def _get_shared_workspace(spark: SparkSession) -> SpillWorkspace:
    shared_url = urlsplit(shared_folder(spark))
    return SpillWorkspace(shared_url.path if shared_url.scheme == "file" else None)


def _find_repeated_spans(
    texts: DataFrame,
    distinct_texts: DataFrame,
    anchor_sizes: list[int],
    plan: _DedupPlan,
) -> DataFrame:
    """Return document byte spans that together cover all repeated windows in ``texts``."""
    schema = f"{_SPANS_SCHEMA}, origin int, anchor long, places int, digest binary"
    segments = materialize(
        tasks.map_partitions(
            texts, partial(_extract_segments, plan.window, anchor_sizes[0]), schema
        )
    )
    repeated_anchors = (
        segments.groupBy("anchor").agg(F.sum("places").alias("n")).filter("n > 1")
    )
    segments = materialize(lookup(segments, repeated_anchors, ["anchor"], "left_semi"))
    distinct_segments = materialize(
        segments.groupBy("anchor", "places", "digest")
        .agg(
            count("*").alias("copies"),
            F.min(struct(*_TEXT_KEY, "start", "stop")).alias("one"),
        )
        .select("anchor", "places", "digest", "copies", "one.*")
    )
    duplicates_df = segments.join(
        distinct_segments.filter("copies > 1"), ["anchor", "digest"], "left_semi"
    )

    unresolved_df = materialize(
        _attach_segment_text(
            _select_unresolved_segments(distinct_segments, plan), distinct_texts
        )
    )
    is_skewed = (col("load") > plan.shard_bytes // 4) & lit(len(anchor_sizes) > 1)
    total_bytes, skewed_count = unresolved_df.agg(
        F.sum("size"), count_if(is_skewed)
    ).first()
    num_shards = parcels.compute_bucket_count(
        texts.sparkSession, total_bytes or 0, plan.shard_bytes, least=1
    )
    shard = pmod(xxhash64("route"), lit(num_shards)).alias("shard")
    non_skewed_df = unresolved_df.filter(~is_skewed).select(shard, *_TEXT_KEY, "text")
    spans = tasks.map_groups(
        non_skewed_df, ["shard"], partial(_search_shard, plan), _SPANS_SCHEMA
    )
    if skewed_count:
        skewed_df = unresolved_df.filter(is_skewed).select(*_TEXT_KEY, "text")
        spans = spans.unionByName(
            _find_repeated_spans(skewed_df, skewed_df, anchor_sizes[1:], plan)
        )
    return spans.unionByName(duplicates_df.select(spans.columns))


def _select_unresolved_segments(
    distinct_segments: DataFrame, plan: _DedupPlan
) -> DataFrame:
    """Select the distinct segments of anchors that still have unresolved windows.

    Low-volume anchors whose first occurrences are nearby get the same shard key (``route``).
    Consecutive segments overlap by nearly a window, so this lets them be merged and their overlap
    sorted only once.
    """
    anchor_load = F.sum(col("stop") - col("start"))
    first_seen = F.min(
        struct(*_TEXT_KEY, floor(col("start") / (_LOCALITY_RANGE * plan.window)))
    )
    is_low_volume = anchor_load * _LOCALITY_RANGE < plan.shard_bytes // 2
    shard_keys = (
        distinct_segments.groupBy("anchor")
        .agg(
            anchor_load.alias("load"),
            when(is_low_volume, xxhash64(first_seen))
            .otherwise(col("anchor"))
            .alias("route"),
            expr("sum(places) > 1 AND min(copies) = 1 AS undecided"),
        )
        .filter("undecided")
    )
    window_spec = Window.partitionBy(*_TEXT_KEY).orderBy("start")
    extends_previous = (lag("route").over(window_spec) == col("route")) & (
        lag("stop").over(window_spec) == col("start") + plan.window - 1
    )
    return (
        lookup(distinct_segments, shard_keys, ["anchor"], "inner")
        .withColumn("opens", ~extends_previous.eqNullSafe(True))
        .withColumn("stretch", count_if("opens").over(window_spec))
        .groupBy(*_TEXT_KEY, "stretch", "route")
        .agg(
            F.max("load").alias("load"),
            F.min("start").alias("start"),
            (F.max("stop") - F.min("start")).alias("size"),
        )
    )


def _attach_segment_text(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Join segments to their source texts and return one row per segment with its substring."""
    segment_list = collect_list(struct("route", "load", "start", "size")).alias(
        "wanted"
    )
    segment_text = substring("text", col("start") - col("origin") + 1, col("size"))
    return (
        texts.join(
            segments.groupBy(*_TEXT_KEY).agg(segment_list).hint("merge"), _TEXT_KEY
        )
        .select(*_TEXT_KEY, "text", inline("wanted"))
        .withColumns({"origin": col("start"), "text": segment_text})
        .drop("start")
    )


def _substring_hashes(texts: Texts, length: int) -> np.ndarray:
    """Hash the ``length``-byte substring at every position, using prefix doubling."""
    prefix_length = min(length, 8)
    hashes = texts.leading_bytes(slice(None), prefix_length)
    while prefix_length < length:
        step = min(prefix_length, length - prefix_length)
        shifted_hashes = hashes[step:]
        hashes = hashes[:-step] * (arrays.GOLDEN_GAMMA + np.uint64(2 * prefix_length))
        hashes += shifted_hashes
        prefix_length += step
    return arrays.mix64(hashes)


def _segment_bounds(
    anchors: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's text index, start and stop. Segments are at most two windows long."""
    runs = np.union1d(arrays.find_run_offsets(anchors), offsets)
    segment_counts = -(-np.diff(runs) // window)
    starts = np.repeat(runs[:-1], segment_counts) + window * arrays.concat_ranges(
        np.zeros_like(segment_counts), segment_counts
    )
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts, offsets[-1])[1:] + window - 1, offsets[text_idx + 1]
    )
    has_full_window = stops - starts >= window
    return text_idx[has_full_window], starts[has_full_window], stops[has_full_window]


def _extract_segments(
    window: int, anchor_bytes: int, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    """Yield one row per segment.

    A segment whose anchor occurs more than once (``places`` > 1) may contain internal repeats.
    """
    for rows, texts in tasks.iter_text_chunks(batches):
        hashes = _substring_hashes(texts, anchor_bytes)
        anchors = arrays.sliding_min(hashes, window - anchor_bytes + 1)
        text_idx, starts, stops = _segment_bounds(anchors, texts.offsets, window)
        anchor_starts = np.flatnonzero(hashes[: len(anchors)] == anchors)
        anchor_counts = (
            1
            + np.searchsorted(anchor_starts, stops - window)
            - np.searchsorted(anchor_starts, starts)
        )

        data, origins = memoryview(texts.data), rows["origin"].to_numpy()[text_idx]
        digests = [
            blake2b(data[start:stop], digest_size=12).digest()
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]
        shift = origins - texts.offsets[text_idx]
        span = (
            *(rows[name].take(text_idx) for name in ROW_KEY),
            starts + shift,
            stops + shift,
        )
        yield *span, origins, anchors[starts].view(np.int64), anchor_counts, digests


def _search_shard(plan: _DedupPlan, batches: tasks.Batches) -> Iterator[tasks.Columns]:
    """Sort the suffixes of one shard and yield the spans of its repeated windows."""
    text, segments = _load_shard(plan.workspace, batches)
    is_duplicate = plan.workspace.zeros(len(text), bool)
    prev_position = 0
    for positions, lcp in iter_sorted_suffixes(
        text, 256 + _FIRST_BYTE, plan.window, plan.workspace
    ):
        matches = np.flatnonzero(lcp >= plan.window)
        is_duplicate[positions[matches]] = is_duplicate[
            np.append(prev_position, positions)[matches]
        ] = True
        prev_position = positions[-1]

    bounds = arrays.lengths_to_offsets(segments[:, -1] + 1)
    for start, stop in pairwise(
        arrays.find_run_offsets(bounds[:-1] // plan.workspace.step)
    ):
        offsets = bounds[start : stop + 1] - bounds[start]
        starts, stops, span_offsets = arrays.find_true_runs(
            is_duplicate[bounds[start] : bounds[stop]], offsets
        )
        segment_idx = arrays.offsets_to_parent_indices(span_offsets)
        # A window that includes the separator is invalid, regardless of the match length.
        stops = np.minimum(stops + plan.window - 1, offsets[segment_idx + 1] - 1)
        has_full_window = stops - starts >= plan.window
        doc, variant, origin, _ = segments[start + segment_idx[has_full_window]].T
        shift = origin - offsets[segment_idx[has_full_window]]
        yield doc, variant, starts[has_full_window] + shift, stops[
            has_full_window
        ] + shift


def _load_shard(
    workspace: SpillWorkspace, batches: tasks.Batches
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segments as one delimited, zero-terminated array, plus their keys and sizes."""
    segments = []
    with BucketQueue(workspace, np.uint16, 1) as queue:
        length = 0
        for rows, texts in tasks.iter_text_chunks(batches):
            symbols = np.insert(
                texts.data + np.uint16(_FIRST_BYTE), texts.offsets[1:], _SEPARATOR
            )
            queue.push(0, symbols)
            length += len(symbols)
            segments.append(
                np.column_stack(
                    [*(rows[name] for name in _TEXT_KEY), np.diff(texts.offsets)]
                )
            )
        text, offset = workspace.zeros(length + 1, np.uint16), 0
        for symbols in queue.drain(0):
            text[offset : offset + len(symbols)] = symbols.ravel()
            offset += len(symbols)
    return text, np.concatenate(segments)


def _remove_byte_spans(texts: Texts, spans: pa.ListArray) -> tasks.Columns:
    is_removed = build_span_mask(spans, texts.offsets)
    starts, stops, offsets = arrays.find_true_runs(is_removed, texts.offsets)
    shift = texts.offsets[arrays.offsets_to_parent_indices(offsets)]
    merged_spans = pa.StructArray.from_arrays(
        [starts - shift, stops - shift], ["start", "stop"]
    )
    return (
        pa.ListArray.from_arrays(offsets.astype(np.int32), merged_spans),
        texts.select(~is_removed).to_arrow(),
    )
