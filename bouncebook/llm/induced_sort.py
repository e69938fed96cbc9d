"""Suffix and LCP arrays by external induced sorting (Bingmann, Fischer and Osipov, 2013).

A suffix is S-type if it is smaller than the next suffix, and L-type otherwise. An LMS (leftmost
S-type) suffix, or "valley", is an S-type suffix preceded by an L-type suffix. Once the LMS suffixes
are sorted, an ascending pass sorts the L-type suffixes and a descending pass sorts the S-type
suffixes: each suffix popped from a priority queue pushes its predecessor. The LMS suffixes are
sorted recursively, on a reduced text of at most half the length with one name per LMS substring.

The queues are disk-backed. Each entry holds a suffix and the length of its longest common prefix
(LCP) with the previous entry, so LCP values are induced along with the order. For vectorization,
priorities are *blocks* of consecutive symbols: a frequent symbol gets its own block and is
streamed, while rare symbols share a block small enough to sort in memory. Texts and other arrays
that need random access are memory-mapped files.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np

from bouncebook.llm import arrays
from bouncebook.llm.spill import BucketQueue, SpillWorkspace

_L, _S = 0, 1


class SuffixRun(NamedTuple):
    """A batch of a sorted suffix stream. ``common`` is each suffix's LCP with the previous one."""

    positions: np.ndarray
    common: np.ndarray


def iter_sorted_suffixes(
    text: np.ndarray, alphabet_size: int, max_lcp: int, workspace: SpillWorkspace
) -> Iterator[SuffixRun]:
    """Iterate over all suffixes in ascending order, with LCP values capped at ``max_lcp``.

    Symbols must be less than ``alphabet_size``, and the text must end with a unique 0 sentinel.
    """
    if len(text) == 1:
        return iter([SuffixRun(np.zeros(1, np.int64), np.zeros(1, np.int64))])
    level = _RecursionLevel(text, alphabet_size, workspace)
    return level.reversed(level.induce(level.sorted_valleys(max_lcp), max_lcp))


class _RecursionLevel:
    """State for one recursion level. ``codes`` holds ``2 * block + type`` for each position."""

    def __init__(self, text: np.ndarray, alphabet_size: int, workspace: SpillWorkspace):
        self.text, self.workspace = text, workspace
        self.index_type = np.int32 if len(text) < 2**31 else np.int64
        symbol_to_block, self.streams = self._divide_alphabet(alphabet_size)
        self.codes = workspace.zeros(
            len(text), np.min_scalar_type(2 * len(self.streams))
        )
        next_type = _S
        for chunk in workspace.steps(len(text))[::-1]:
            signs = np.sign(
                np.diff(text[chunk.start : chunk.stop + 1].astype(np.int64))
            )
            run_ends = np.flatnonzero(signs)
            run_lengths = np.diff(
                run_ends, prepend=-1, append=chunk.stop - chunk.start - 1
            )
            types = np.repeat(np.append(signs[run_ends] > 0, next_type), run_lengths)
            self.codes[chunk], next_type = (
                2 * symbol_to_block[text[chunk]] + types,
                types[0],
            )

    def _divide_alphabet(self, alphabet_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's block and a mask of the blocks holding a single frequent symbol."""
        step = self.workspace.step
        table = self.workspace.zeros(alphabet_size, self.index_type)
        for chunk in self.workspace.steps(len(self.text)):
            np.add.at(table, self.text[chunk], self.index_type(1))
        is_streamed, total, prev_slot = [], 0, -1
        for chunk in self.workspace.steps(alphabet_size):
            offsets = total + arrays.lengths_to_offsets(table[chunk])
            slots = offsets[:-1] // step
            is_frequent = table[chunk] > step
            is_block_start = is_frequent | (np.diff(slots, prepend=prev_slot) > 0)
            table[chunk] = len(is_streamed) - 1 + np.cumsum(is_block_start)
            is_streamed += is_frequent[is_block_start].tolist()
            total, prev_slot = offsets[-1], slots[-1]
        return table, np.array(is_streamed)

    def is_valley(self, positions: np.ndarray) -> np.ndarray:
        return self.codes[positions] & 1 > self.codes[positions - 1] & 1

    def induce(
        self, lms_runs: Iterable[SuffixRun], max_lcp: int
    ) -> Iterator[SuffixRun]:
        """Induce all suffixes in descending order from the LMS suffixes in ascending order."""
        ascending = _InductionPass(self, _L, max_lcp).run(lms_runs)
        l_runs = _filter_suffixes(
            ascending, lambda positions: self.codes[positions] & 1 == _L
        )
        return _InductionPass(self, _S, max_lcp).run(self.reversed(l_runs))

    def reversed(self, runs: Iterable[SuffixRun]) -> Iterator[SuffixRun]:
        with BucketQueue(self.workspace, self.index_type, 2) as stack:
            count = 0
            for count, run in enumerate(runs, 1):
                stack.push(count, np.column_stack(run))
            boundary_lcp = 0
            for run_id in range(count, 0, -1):
                positions, lcp = stack.pop_all(run_id)[::-1].T
                yield SuffixRun(
                    positions.astype(np.int64), np.append(boundary_lcp, lcp[:-1])
                )
                boundary_lcp = lcp[-1]

    def sorted_valleys(self, max_lcp: int) -> Iterator[SuffixRun]:
        """Sort the LMS suffixes recursively and convert their LCP values from names to symbols."""
        lms = self._valleys()
        names, alphabet_size = self._name_stretches(lms)
        if alphabet_size < len(names):
            runs = iter_sorted_suffixes(
                names, alphabet_size, max_lcp // 2 + 1, self.workspace
            )
        else:
            runs = self._by_unique_name(names)
        prev_position = len(self.text) - 1
        for lms_indices, reduced_lcp in runs:
            positions = lms[lms_indices].astype(np.int64)
            lcp = np.minimum(lms[lms_indices + reduced_lcp] - positions, max_lcp)
            preceding = np.append(prev_position, positions[:-1])
            yield SuffixRun(
                positions,
                self.extend(
                    preceding, positions, lcp, max_lcp * (preceding != positions)
                ),
            )
            prev_position = positions[-1]

    def _valleys(self) -> np.ndarray:
        lms = self.workspace.zeros(len(self.text) // 2, self.index_type)
        count = 0
        for chunk in self.workspace.steps(len(self.text)):
            found = chunk.start + np.flatnonzero(
                self.is_valley(np.arange(chunk.start, chunk.stop))
            )
            lms[count : count + len(found)] = found
            count += len(found)
        return lms[:count]

    def _name_stretches(self, lms: np.ndarray) -> tuple[np.ndarray, int]:
        """Name each LMS substring by its rank. Inducing from any seed order sorts them."""
        chunks = self.workspace.steps(len(lms))
        lms_lookup = self.workspace.zeros(len(self.text) // 2 + 1, self.index_type)
        for chunk in chunks:
            lms_lookup[lms[chunk] >> 1] = np.arange(chunk.start, chunk.stop)
        unsorted_runs = (
            SuffixRun(lms[chunk], np.zeros_like(lms[chunk])) for chunk in chunks
        )

        names = self.workspace.zeros(len(lms), self.index_type)
        count = 0
        prev_position, prev_length = 0, 0
        for positions, _ in _filter_suffixes(
            self.induce(unsorted_runs, 0), self.is_valley
        ):
            lms_indices = lms_lookup[positions >> 1]
            lengths = lms[np.minimum(lms_indices + 1, len(lms) - 1)] - positions + 1
            limits = lengths * (lengths == np.append(prev_length, lengths[:-1]))
            preceding = np.append(prev_position, positions[:-1])
            is_new = (
                self.extend(preceding, positions, np.zeros_like(lengths), limits)
                < lengths
            )
            names[lms_indices] = count + np.cumsum(is_new)
            count = count + is_new.sum()
            prev_position = positions[-1]
            prev_length = lengths[-1]
        for chunk in chunks:
            names[chunk] = count - names[chunk]
        return names, int(count)

    def _by_unique_name(self, names: np.ndarray) -> Iterator[SuffixRun]:
        chunks = self.workspace.steps(len(names))
        order = self.workspace.zeros(len(names), self.index_type)
        for chunk in chunks:
            order[names[chunk]] = np.arange(chunk.start, chunk.stop)
        return (
            SuffixRun(order[chunk], np.zeros_like(order[chunk])) for chunk in chunks
        )

    def extend(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Extend the known ``lcp`` of each suffix pair in place by comparing symbols."""
        active = np.flatnonzero(lcp < limits)
        while len(active):
            offsets = lcp[active]
            active = active[
                self.text[left[active] + offsets] == self.text[right[active] + offsets]
            ]
            lcp[active] += 1
            active = active[lcp[active] < limits[active]]
        return lcp


class _SuffixQueue(BucketQueue):
    """Partitions a sorted suffix stream by block, maintaining the LCP between adjacent entries."""

    def __init__(self, level: _RecursionLevel, max_lcp: int):
        super().__init__(level.workspace, level.index_type, 2)
        self._level, self._limit = level, max_lcp
        self._least_since_push = np.zeros(len(level.streams), np.int64)

    def deal(self, run: SuffixRun, selected: np.ndarray, shift: int) -> None:
        """Push the suffixes that start ``shift`` symbols before the run's selected suffixes.

        The stored LCP values assume those symbols match, as they will for adjacent suffixes.
        """
        positions = run.positions[selected] - shift
        positions[positions < 0] = len(self._level.text) - 1
        blocks = self._level.codes[positions] >> 1
        order = np.argsort(blocks, kind="stable")
        selected = selected[order]
        offsets = arrays.find_run_offsets(blocks[order])
        blocks = blocks[order[offsets[:-1]]]
        entries = np.zeros((len(selected), 2), self._level.index_type)
        entries[:, 0] = positions[order]

        if self._limit:
            range_starts = np.roll(selected, 1) + 1
            range_starts[offsets[:-1]] = 0
            lcp = _range_minima(run.common, range_starts, selected)
            lcp[offsets[:-1]] = np.minimum(
                lcp[offsets[:-1]], self._least_since_push[blocks]
            )
            entries[:, 1] = np.minimum(lcp + shift, self._limit)
            tail_minima = np.minimum.accumulate(
                np.append(run.common, self._limit)[::-1]
            )[::-1]
            np.minimum(
                self._least_since_push, tail_minima[0], out=self._least_since_push
            )
            self._least_since_push[blocks] = tail_minima[selected[offsets[1:] - 1] + 1]
        for block, (start, stop) in zip(blocks.tolist(), pairwise(offsets.tolist())):
            self.push(block, entries[start:stop])


class _InductionPass:
    """Merges sorted seed suffixes with the suffixes of one type that they induce.

    Among suffixes with the same first symbol, both passes visit induced suffixes before seeds.
    The text is treated as cyclic, so its last suffix is induced by its first.
    """

    def __init__(self, level: _RecursionLevel, induced_type: int, max_lcp: int):
        self.level = level
        self.type = induced_type
        self.limit = max_lcp

    def run(self, seeds: Iterable[SuffixRun]) -> Iterator[SuffixRun]:
        level, prev_position = self.level, None
        with _SuffixQueue(level, self.limit) as pending, _SuffixQueue(
            level, self.limit
        ) as induced:
            for run in seeds:
                pending.deal(run, np.arange(len(run.positions)), 0)
            for block in sorted(range(len(level.streams)), reverse=self.type == _S):
                if level.streams[block]:
                    batches = chain(induced.drain(block), pending.drain(block))
                    runs = (
                        SuffixRun(*batch.T.astype(np.int64, order="C"))
                        for batch in batches
                    )
                else:
                    runs = self._finish(
                        block, induced.pop_all(block), pending.pop_all(block)
                    )
                for run in runs:
                    run.common[0] = self._common_prefix(prev_position, run.positions[0])
                    prev_position, pred_codes = (
                        run.positions[-1],
                        level.codes[run.positions - 1],
                    )
                    can_push = (pred_codes >> 1 != block) | level.streams[block]
                    induced.deal(
                        run, np.flatnonzero((pred_codes & 1 == self.type) & can_push), 1
                    )
                    yield run

    def _common_prefix(self, left: int | None, right: int) -> int:
        if left is None:
            return 0
        text = self.level.text
        length = min(self.limit, len(text) - max(left, right))
        return np.append(
            text[left : left + length] != text[right : right + length], True
        ).argmax()

    def _finish(
        self, block: int, induced: np.ndarray, seeds: np.ndarray
    ) -> Iterator[SuffixRun]:
        """Sort a block in memory: its queued suffixes (roots) and the chains they induce in it."""
        starts, root_lcp = np.concatenate([induced, seeds]).T.astype(
            np.int64, order="C"
        )
        if not len(starts):
            return
        roots, depths, parents = self._chains(starts, 2 * block + self.type)
        positions = (starts[roots] - depths) % len(self.level.text)
        symbols = self.level.text[positions].astype(np.int64)
        symbols = (
            symbols - symbols.min() if self.type == _L else symbols.max() - symbols
        )
        tiebreakers = np.repeat(
            [0, 2, 1], [len(induced), len(seeds), len(roots) - len(starts)]
        )
        order = _argsort_chains(3 * symbols + tiebreakers, parents)
        positions = positions[order]
        roots = roots[order]
        depths = depths[order]

        lcp = np.zeros(len(order), np.int64)
        if self.limit:
            # If adjacent suffixes match up to two roots from the same queue, reuse the roots' LCP.
            is_aligned = (np.diff(depths) == 0) & ~np.diff(roots < len(induced))
            limits = np.minimum(
                np.where(is_aligned, depths[1:] + 1, self.limit), self.limit
            )
            self.level.extend(positions[:-1], positions[1:], lcp[1:], limits)
            matched = 1 + np.flatnonzero(is_aligned & (lcp[1:] > depths[1:]))
            remaining_lcp = _range_minima(
                root_lcp, roots[matched - 1] + 1, roots[matched]
            )
            lcp[matched] = np.minimum(depths[matched] + remaining_lcp, self.limit)
        yield SuffixRun(positions, lcp)

    def _chains(self, starts: np.ndarray, code: int) -> tuple[np.ndarray, ...]:
        """Return each suffix's root, depth and inducing parent. A root is its own parent."""
        roots = [np.arange(len(starts))]
        parents = [np.arange(len(starts))]
        offset = 0
        while len(roots[-1]):
            active = np.flatnonzero(
                self.level.codes[starts[roots[-1]] - len(roots)] == code
            )
            parents.append(offset + active)
            offset += len(roots[-1])
            roots.append(roots[-1][active])
        depths = np.repeat(np.arange(len(roots)), list(map(len, roots)))
        return np.concatenate(roots), depths, np.concatenate(parents)


def _argsort_chains(keys: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Argsort by key, stably for roots. Break other ties by parent rank, using prefix doubling."""
    order = arrays.stable_argsort(keys)
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    slots = np.flatnonzero(parents[order] != order)
    keys = keys[order[slots]]
    while len(slots):
        tie_offsets = arrays.find_run_offsets(keys)
        ranks[order[slots]] = np.repeat(slots[tie_offsets[:-1]], np.diff(tie_offsets))
        slots = slots[np.repeat(np.diff(tie_offsets) > 1, np.diff(tie_offsets))]
        tied = order[slots]
        keys = ranks[tied] * len(order) + ranks[parents[tied]]
        tie_order = np.argsort(keys)
        order[slots], keys, parents = tied[tie_order], keys[tie_order], parents[parents]
    return order


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values[start:end + 1]`` for each range, using a sparse table."""
    levels = np.frexp(ends - starts + 1)[1].astype(np.int64) - 1
    table = np.empty(
        (levels.max(initial=0) + 1, len(values)), np.min_scalar_type(values.max())
    )
    table[:] = values.astype(table.dtype)
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    rows, flat = levels * len(values), table.ravel()
    return np.minimum(
        flat[rows + starts], flat[rows + ends + 1 - (1 << levels)]
    ).astype(np.int64)


def _filter_suffixes(
    runs: Iterable[SuffixRun], predicate: Callable[[np.ndarray], np.ndarray]
) -> Iterator[SuffixRun]:
    """Filter a sorted suffix stream, recomputing each LCP as the minimum over the skipped range."""
    carry_lcp = np.zeros(0, np.int64)
    for run in runs:
        selected = np.flatnonzero(predicate(run.positions))
        lcp = np.concatenate([carry_lcp, run.common])
        ends = np.append(0, len(carry_lcp) + selected + 1)
        if len(selected):
            yield SuffixRun(
                run.positions[selected], np.minimum.reduceat(lcp[: ends[-1]], ends[:-1])
            )
        tail_lcp = lcp[ends[-1] :]
        carry_lcp = tail_lcp.min(keepdims=True) if len(tail_lcp) else tail_lcp
