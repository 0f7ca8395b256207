"""Suffix arrays and longest common prefix (LCP) arrays for text that fits in a single task."""

from collections.abc import Iterator

import numpy as np

from censario.llm.arrays import concat_ranges, run_start_mask, stable_argsort


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP length of each suffix with its predecessor.

    The last symbol must be a unique sentinel.
    """
    levels = []
    for order, rank in _prefix_doubling(symbols):
        levels.append(rank.astype(np.int32))
    lcp = np.zeros(len(symbols), np.int64)
    rows = np.flatnonzero(~run_start_mask(symbols[order]))
    left, right = order[rows - 1], order[rows]
    for level in reversed(range(len(levels) - 1)):
        step = (levels[level][left] == levels[level][right]) << level
        left, right = left + step, right + step
    lcp[rows] = right - order[rows]
    return order, lcp


def burrows_wheeler_transform(
    data: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort rotations by at least ``depth`` bytes and return their order and preceding bytes.

    Backward search for strings of up to ``depth`` bytes works as it does on the fully sorted
    transform, since it only counts bytes up to the boundaries of those strings' intervals.
    """
    rank = np.cumsum(np.bincount(data) > 0).take(data) - 1
    sorted_depth = 1
    while True:
        # Pack as many ranks into each sort key as fit in 64 bits alongside a position.
        bits = max(int(rank.max()).bit_length(), 1)
        keys = rank
        n_parts = max((63 - len(data).bit_length()) // bits, 2)
        for part in range(1, n_parts):
            keys = keys << bits | np.roll(rank, -part * sorted_depth)
        order = stable_argsort(keys)
        sorted_depth = sorted_depth * n_parts
        if sorted_depth >= depth:
            return order, data.take(order - 1)
        rank[order] = np.cumsum(run_start_mask(keys.take(order))) - 1


def bounded_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each sorted rotation with its predecessor, capped at ``limit``.

    Rotations that start with a given string form an interval, and the BWT gives the intervals for
    that string with each byte prepended. Intervals are extended breadth first. The row just past
    the interval of an (n + 1)-byte string has an LCP of n, unless the interval of a shorter string
    already ended there; only intervals that set a new value are extended further. Values are thus
    found in increasing order, so the search can stop at ``limit`` (Beller, Gog, Ohlebusch and
    Schnattinger, "Computing the Longest Common Prefix Array Based on the Burrows-Wheeler
    Transform", 2013).
    """
    size = len(bwt)
    by_byte = np.argsort(bwt, kind="stable")
    is_run_start = run_start_mask(bwt[by_byte])
    # For each row: its LF mapping, and the previous and next rows with the same byte.
    lf_mapping, prev_row, next_row = np.empty((3, size), np.int32)
    lf_mapping[by_byte] = np.arange(size)
    prev_row[by_byte] = np.where(is_run_start, -1, np.roll(by_byte, 1))
    next_row[by_byte] = np.where(np.roll(is_run_start, -1), size, np.roll(by_byte, -1))

    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(limit):
        sizes = ends - starts
        rows = concat_ranges(starts, sizes)
        first_rows = rows.compress(prev_row.take(rows) < np.repeat(starts, sizes))
        last_rows = rows.compress(next_row.take(rows) >= np.repeat(ends, sizes))
        # The new intervals are disjoint, so sorting aligns each start with its end.
        starts = np.sort(lf_mapping.take(first_rows))
        ends = np.sort(lf_mapping.take(last_rows)) + 1
        is_new = lcp.take(ends) == limit
        starts = starts.compress(is_new)
        ends = ends.compress(is_new)
        lcp[ends] = length
    return lcp[:size]


def _prefix_doubling(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sort suffixes by prefixes of length 1, 2, 4 and so on, until no ties remain.

    Yields the order and each suffix's rank, updated in place. Only tied suffixes are re-sorted.
    """
    size = len(keys)
    order = np.arange(size)
    rank = np.empty(size, np.int64)
    rows = np.arange(size)
    positions, depth = rows, 1
    while len(rows):
        by_key = stable_argsort(keys)
        order[rows] = positions = positions.take(by_key)
        is_run_start = run_start_mask(keys.take(by_key))
        rank[positions] = np.maximum.accumulate(rows * is_run_start)
        yield order, rank
        is_tied = ~(is_run_start & np.roll(is_run_start, -1))
        rows = rows.compress(is_tied)
        positions = positions.compress(is_tied)
        keys = rank.take(positions) * size + rank.take(positions + depth)
        depth *= 2
