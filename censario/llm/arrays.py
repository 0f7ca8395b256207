"""NumPy helpers for ragged arrays: many short segments stored contiguously in a flat array.

``offsets`` holds the boundaries: segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator

import numpy as np

# Odd 64-bit constants of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of every position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_ids_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the segment index of each of the given positions."""
    return np.searchsorted(offsets, positions, side="right") - 1


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first position and every position that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in all columns."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Stably argsort non-negative keys, using a much faster plain sort if key and index fit in 63 bits."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64, copy=False) << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    after_gap = np.ones(len(starts), bool)
    after_gap[1:] = starts[1:] > ends[:-1]
    return starts[after_gap], ends[np.roll(after_gap, -1)]


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total weight at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(start + 1, int(segment_ids_at(offsets, offsets[start] + limit)))
        yield slice(start, stop)
        start = stop


def hash_columns(*columns: np.ndarray) -> np.ndarray:
    """Compute an unsigned 64-bit hash of each row of the integer columns."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = hashes + column.astype(np.uint64) + GOLDEN
        hashes = (hashes ^ hashes >> 30) * _MIX_1
        hashes = (hashes ^ hashes >> 27) * _MIX_2
        hashes ^= hashes >> 31
    return hashes


def ngram_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of every n-gram of ``width`` symbols. Only the high bits are well mixed."""

    def combine(left: np.ndarray, right: np.ndarray, window_size: int) -> np.ndarray:
        return left * pow(GOLDEN, window_size, 1 << 64) + right

    return _sliding_reduce(symbols.astype(np.uint64) * _MIX_1, width, combine)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    return _sliding_reduce(
        values, width, lambda left, right, _: np.minimum(left, right)
    )


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce every sliding window in log2(width) passes, each combining two half-width windows."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = combine(values[:-step], values[step:], window_size)
        window_size += step
    return values
