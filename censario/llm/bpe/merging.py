"""Byte-pair merging with a heap of adjacent pairs over a doubly linked list of symbols."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import pyarrow as pa

# Vocabularies are broadcast to every executor. Published ones are a few megabytes.
MAX_VOCABULARY_BYTES = 64 << 20

# Limits of each Python worker's pre-token cache: number of entries and length of a cached pre-token.
_MAX_CACHED_PRETOKENS = 170_000
_MAX_CACHED_PRETOKEN_BYTES = 64

# Larger than the default, since each distinct pre-token is looked up once per slice.
SLICE_SIZE = 1 << 19

# Sentinel for a symbol that was merged into its left neighbour, and for both ends of the list.
NO_SYMBOL = -1


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file on the driver. A bare file name is resolved against ``TOKENIZER_DIR``."""
    vocab_file = (
        Path(path)
        if os.path.dirname(path)
        else Path(os.environ.get("TOKENIZER_DIR", ""), path)
    )
    if vocab_file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{vocab_file} is too large to be sent to every executor")
    return vocab_file.read_bytes()


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: each byte's symbol, each mergeable pair's rank, and each rank's merged symbol."""

    byte_symbols: list[int]
    ranks: dict[tuple[int, int], int]
    products: list[int]

    def apply(self, pretoken: bytes) -> tuple[list[int], int]:
        """Repeatedly merge the lowest-ranked adjacent pair, leftmost first, until none can be merged.

        Return the symbols, with ``NO_SYMBOL`` in vacated positions, and the number of merges. Runs
        in O(n log n) time, so a very long word is not a bottleneck.
        """
        get_rank = self.ranks.get
        merged_symbols = self.products
        symbols = [*map(self.byte_symbols.__getitem__, pretoken), NO_SYMBOL]
        prev_links = [*range(-1, len(symbols))]
        next_links = [*range(1, len(symbols))]
        ranks = enumerate(map(get_rank, zip(symbols, symbols[1:])))
        heap = [(rank, left) for left, rank in ranks if rank is not None]
        heapify(heap)
        n_merges = 0
        while heap:
            rank, left = heappop(heap)
            right = next_links[left]
            if get_rank((symbols[left], symbols[right])) != rank:
                continue
            n_merges += 1
            symbols[left] = merged = merged_symbols[rank]
            symbols[right] = NO_SYMBOL
            prev_pos = prev_links[left]
            next_pos = next_links[right]
            next_links[left], prev_links[next_pos] = next_pos, left
            if (rank := get_rank((symbols[prev_pos], merged))) is not None:
                heappush(heap, (rank, prev_pos))
            if (rank := get_rank((merged, symbols[next_pos]))) is not None:
                heappush(heap, (rank, left))
        return symbols, n_merges


class PretokenCache[T]:
    """Applies a function to pre-tokens, memoizing the results for short ones in an LRU cache."""

    def __init__(self, function: Callable[[bytes], T]):
        self._function = function
        self._cached = lru_cache(_MAX_CACHED_PRETOKENS)(function)

    def of_each(self, pretokens: pa.Array) -> list[T]:
        return [
            (
                self._cached(pretoken)
                if len(pretoken) <= _MAX_CACHED_PRETOKEN_BYTES
                else self._function(pretoken)
            )
            for pretoken in pretokens.to_numpy(False)
        ]

    def __reduce__(self):
        return PretokenCache, (self._function,)
