"""Find repeated windows in a batch of shards using a Burrows-Wheeler transform of their segments.

Longest common prefix (LCP) values are capped at the window length. Each interval delimited by
smaller values holds all occurrences of one window; those outside its earliest document are repeats.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from censario.llm import arrays
from censario.llm.suffixes import bounded_lcp_array, burrows_wheeler_transform
from censario.llm.tasks import to_record_batch
from censario.llm.text import to_binary_array, flatten_bytes, list_offsets

# A segment is ``length`` bytes at each position in ``places`` within a block, in a document of the
# given rank. ``text`` becomes null once the segment is a confirmed repeat. ``is_split`` means that
# identical windows may have been routed to other shards.
SEGMENTS_SCHEMA = pa.schema(
    [
        ("shard", pa.int64()),
        ("is_split", pa.bool_()),
        ("rank", pa.int64()),
        ("block", pa.int32()),
        ("places", pa.list_(pa.int64())),
        ("length", pa.int64()),
        ("text", pa.binary()),
    ]
)
MAX_RANK = np.iinfo(np.int64).max

# Target index size in bytes. Small shards are batched into one index.
_INDEX_BYTES = 1 << 17


def build_segment_batch(
    shards: np.ndarray,
    is_split: np.ndarray,
    ranks: np.ndarray,
    blocks: np.ndarray,
    positions: pa.Array,
    text: pa.Array,
) -> pa.RecordBatch:
    columns = [
        shards.view(np.int64),
        is_split,
        ranks,
        blocks,
        positions,
        pc.binary_length(text),
        text,
    ]
    return to_record_batch(columns, SEGMENTS_SCHEMA)


def search(
    batches: Iterator[pa.RecordBatch], window: int, n_parts: int
) -> Iterator[pa.RecordBatch]:
    """Yield confirmed repeats and the unresolved windows of split shards.

    Input segments must be sorted by shard. Each unresolved window is spread over its own
    ``n_parts`` shards for the next round. Repeats from earlier rounds pass through unchanged.
    """
    for rows in _rebatch_by_shard(batches):
        is_unresolved = pc.is_valid(rows["text"])
        results = [rows.filter(pc.invert(is_unresolved))]
        if segments := _drop_single_document_shards(rows.filter(is_unresolved)):
            index = _WindowIndex(segments, window)
            results += [index.repeats(), index.undecided(n_parts)]
        yield pa.concat_batches(results)


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into batches of about ``_INDEX_BYTES`` without splitting a shard."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch.cast(SEGMENTS_SCHEMA)])
        shard_offsets = arrays.run_offsets(rows["shard"].to_numpy())
        parts = arrays.slice_by_weight(
            arrays.segment_sums(rows["length"].to_numpy(), shard_offsets), _INDEX_BYTES
        )
        *complete, last = (
            rows[shard_offsets[part.start] : shard_offsets[part.stop]] for part in parts
        )
        yield from complete
        pending = [last]
    yield from pending


def _drop_single_document_shards(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Drop unsplit shards with a single document, since there is no earlier one to match."""
    shards = segments["shard"].to_numpy()
    ranks = segments["rank"].to_numpy()
    offsets = arrays.run_offsets(shards)
    is_multi_doc = (
        arrays.segment_sums(arrays.run_start_mask(shards, ranks), offsets) > 1
    )
    return segments.filter(
        pc.or_(np.repeat(is_multi_doc, np.diff(offsets)), segments["is_split"])
    )


class _WindowIndex:
    """Index of each window's LCP interval and whether it also occurs in an earlier document."""

    def __init__(self, segments: pa.RecordBatch, window: int):
        # Dictionary-encode the text so that identical segments are indexed once.
        encoded = segments["text"].dictionary_encode()
        data, offsets = flatten_bytes(encoded.dictionary)
        order, bwt = burrows_wheeler_transform(data, window)
        intervals = np.empty(len(data), np.int64)
        intervals[order] = np.cumsum(bounded_lcp_array(bwt, window) < window) - 1

        n_windows = segments["length"].to_numpy() - window + 1
        self._segments = segments
        self._window = window
        self._data = data
        self._starts = offsets[encoded.indices.to_numpy()]
        self._segment = np.repeat(np.arange(len(segments)), n_windows)
        self._position = arrays.concat_ranges(self._starts, n_windows)
        self._interval = intervals[self._position]
        rank = np.repeat(segments["rank"].to_numpy(), n_windows)
        min_rank = np.full(len(data), MAX_RANK)
        np.minimum.at(min_rank, self._interval, rank)
        self._is_repeat = min_rank[self._interval] < rank

    def repeats(self) -> pa.RecordBatch:
        """Return the byte range covered by each run of repeated windows."""
        runs = arrays.run_offsets(self._segment, self._is_repeat)
        is_repeat = self._is_repeat[runs[:-1]]
        first = runs[:-1][is_repeat]
        lengths = np.diff(runs)[is_repeat] + self._window - 1
        rows = self._segments.drop_columns("text").take(self._segment[first])
        shifts = self._position[first] - self._starts[self._segment[first]]
        positions = pa.ListArray.from_arrays(*_shift_positions(rows["places"], shifts))
        metadata = [rows[name] for name in ("shard", "is_split", "rank", "block")]
        return to_record_batch(
            [*metadata, positions, lengths, pa.nulls(len(first))], SEGMENTS_SCHEMA
        )

    def undecided(self, n_parts: int) -> pa.RecordBatch:
        """Return the earliest occurrences in split shards, with one row per window and block."""
        ranks = self._segments["rank"].to_numpy()
        blocks = self._segments["block"].to_numpy()
        is_split = self._segments["is_split"].to_numpy(False)[self._segment]
        windows = np.flatnonzero(is_split & ~self._is_repeat)
        windows = windows[
            np.lexsort((blocks[self._segment[windows]], self._interval[windows]))
        ]
        segment_idx = self._segment[windows]
        data_idx = self._position[windows]
        group_offsets = arrays.run_offsets(self._interval[windows], blocks[segment_idx])
        shifts = data_idx - self._starts[segment_idx]
        offsets, positions = _shift_positions(
            self._segments["places"].take(segment_idx), shifts
        )

        segment_idx = segment_idx[group_offsets[:-1]]
        data_idx = data_idx[group_offsets[:-1]]
        text = np.lib.stride_tricks.sliding_window_view(self._data, self._window)[
            data_idx
        ]
        hashes = arrays.ngram_hashes(self._data, self._window)[data_idx]
        return build_segment_batch(
            arrays.hash_columns(hashes, blocks[segment_idx] % n_parts),
            np.full(len(segment_idx), n_parts > 1),
            ranks[segment_idx],
            blocks[segment_idx],
            pa.ListArray.from_arrays(offsets[group_offsets], positions),
            to_binary_array(text.ravel(), np.arange(len(group_offsets)) * self._window),
        )


def _shift_positions(
    positions: pa.Array, shifts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add a shift to each list of positions and return the list offsets and flattened values."""
    offsets = list_offsets(positions)
    return offsets, positions.flatten().to_numpy() + np.repeat(shifts, np.diff(offsets))
