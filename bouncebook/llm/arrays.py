"""Array idioms shared by the code that runs inside tasks.

Lists of varying length are held flat, with *offsets*: list ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

import numpy as np

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, so that every bit affects every other."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of lists with these lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For every element, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segmented_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each list of integers, zero for an empty one. Unsigned sums wrap around."""
    running = np.cumsum(values)
    return np.diff(np.concatenate([np.zeros(1, running.dtype), running])[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ...`` of the given lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of consecutive rows that are equal in all columns."""
    edges = np.ones(len(columns[0]) + 1, bool)
    edges[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(edges)


def find_true_runs(flags: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """The starts and stops of the maximal runs of true flags in each list, and offsets by list."""
    joined = np.zeros(len(flags) + 1, bool)
    joined[1:-1] = flags[1:] & flags[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(flags & ~joined[:-1])
    stops = np.flatnonzero(flags & ~joined[1:]) + 1
    return starts, stops, np.searchsorted(starts, offsets)


def reduce_and_broadcast(
    reduction: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """For every element, a reduction over its list. No list may be empty."""
    return np.repeat(reduction.reduceat(values, offsets[:-1]), np.diff(offsets))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, ascending."""
    ordered = np.sort(values)
    is_new = np.ones(len(ordered), bool)
    is_new[1:] = ordered[1:] != ordered[:-1]
    return ordered[is_new]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable argsort of unsigned keys below 2**32, by the much faster plain sort."""
    tagged = keys.astype(np.uint64) << 32
    tagged |= np.arange(len(keys), dtype=np.uint64)
    tagged.sort()
    tagged &= 0xFFFFFFFF
    return tagged.view(np.int64)


def find_sorted(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Where each value first stands in an ascending table, or -1."""
    if not len(table):
        return np.full(len(values), -1)
    places = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[places] == values, places, -1)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values along the last axis."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[..., :-step], values[..., step:])
        covered += step
    return values


def sliding_hash(hashes: np.ndarray, width: int, stride: int = 1) -> np.ndarray:
    """For every start, one order-sensitive hash of ``width`` hashes that lie ``stride`` apart."""
    count = max(len(hashes) - (width - 1) * stride, 0)
    combined = hashes[:count].copy()
    for shift in range(stride, width * stride, stride):
        combined *= GOLDEN_GAMMA
        combined += hashes[shift : shift + count]
    return mix64(combined)


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans, as ascending spans that neither overlap nor touch."""
    starts, stops = np.sort(starts), np.sort(stops)
    apart = np.ones(len(starts) + 1, bool)
    apart[1:-1] = starts[1:] > stops[:-1]
    return starts[apart[:-1]], stops[apart[1:]]
