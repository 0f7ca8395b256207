"""Partition a corpus into small shards so that identical windows land in the same shard.

A *window* is a substring of the minimum length. Its *anchor* (minimizer) is the smallest hash of
its half-length n-grams, so identical windows share an anchor and adjacent windows usually do. A
counting pass finds the anchors that occur more than once, and the first occurrence of each. All
windows with an anchor are routed to the *shard* of that first occurrence. The anchors of a copied
passage first occur close together, so it is shuffled in long *segments*, while text with only
unique anchors is not sent to any shard.

Hash collisions only send extra text to a shard. Actual matches are determined by the search step.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from censario.llm import arrays
from censario.llm.substrings.search import SEGMENTS_SCHEMA, build_segment_batch
from censario.llm.tasks import to_record_batch
from censario.llm.text import to_binary_array, flatten_bytes

# Anchors are shuffled as packed arrays, with one row per block and anchor bucket.
_ADDRESS_FIELDS = [("block", pa.int32()), ("bucket", pa.int32())]
ANCHOR_COUNTS_SCHEMA = pa.schema(
    _ADDRESS_FIELDS + [(name, pa.binary()) for name in ("keys", "stretches", "counts")]
)
ROUTES_SCHEMA = pa.schema(
    _ADDRESS_FIELDS + [(name, pa.binary()) for name in ("keys", "homes", "halvings")]
)

# Anchors that first occur in the same chunk of this many bytes share a shard. Several consecutive
# chunks also share a shard, except for anchors that are frequent enough to be split.
_CHUNK_SIZE = 128
_CHUNKS_PER_SHARD = 4

# Number of windows hashed per batch.
_STEP = 1 << 15


@dataclass(frozen=True)
class ShardRouter:
    """Route windows to shards, splitting anchors above ``max_occurrences`` across several."""

    window: int
    n_buckets: int
    max_occurrences: int

    def census(
        self, block: int, data: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        """Return each distinct anchor in a block with its first chunk and occurrence count."""
        starts, ends, anchors = self._runs(data, offsets)
        order = arrays.stable_argsort(anchors)
        group_offsets = arrays.run_offsets(anchors[order])
        first = order[group_offsets[:-1]]
        # One occurrence covers at most ``_candidates`` windows, so a longer run implies more.
        counts = arrays.segment_sums(
            -((starts - ends) // self._candidates)[order], group_offsets
        )
        buckets = anchors[first] >> 32
        row_offsets = arrays.run_offsets(buckets)
        packed = [
            anchors[first].astype(np.uint32),
            (starts[first] // _CHUNK_SIZE).astype(np.uint16),
            counts.astype(np.uint32),
        ]
        key_columns = [np.full(len(row_offsets) - 1, block), buckets[row_offsets[:-1]]]
        return to_record_batch(
            key_columns + [to_binary_array(values, row_offsets) for values in packed],
            ANCHOR_COUNTS_SCHEMA,
        )

    def routes(self, anchor_counts: pa.Table) -> pa.RecordBatch:
        """Assign shards to the repeated anchors of one bucket, returning one row per block."""
        anchor_counts = anchor_counts.sort_by("block")
        keys = _unpack(anchor_counts, "keys", np.uint32)
        blocks = _repeat_per_anchor(anchor_counts, "block")
        order = arrays.stable_argsort(keys)
        group_offsets = arrays.run_offsets(keys[order])
        anchor_ids = np.empty(len(keys), np.int64)
        anchor_ids[order] = arrays.segment_ids(group_offsets)
        totals = arrays.segment_sums(
            _unpack(anchor_counts, "counts", np.uint32)[order], group_offsets
        )[anchor_ids]

        repeated = np.flatnonzero(totals > 1)
        first = order[group_offsets[anchor_ids[repeated]]]
        shard_keys = (
            blocks[first] << 16 | _unpack(anchor_counts, "stretches", np.uint16)[first]
        )
        salt_bits = (
            np.ceil(np.log2(totals[repeated] / self.max_occurrences))
            .clip(0)
            .astype(np.uint8)
        )
        shard_keys = np.where(salt_bits, shard_keys, shard_keys // _CHUNKS_PER_SHARD)
        row_offsets = arrays.run_offsets(blocks[repeated])
        key_columns = [
            blocks[repeated[row_offsets[:-1]]],
            np.full(len(row_offsets) - 1, anchor_counts["bucket"][0].as_py()),
        ]
        packed = [
            to_binary_array(values, row_offsets)
            for values in (keys[repeated], shard_keys, salt_bits)
        ]
        return to_record_batch(key_columns + packed, ROUTES_SCHEMA)

    def segments(
        self, data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray, routes: pa.Table
    ) -> pa.RecordBatch:
        """Extract a block's routed windows, merging adjacent ones that go to the same shard."""
        if not routes.num_rows:
            return pa.RecordBatch.from_pylist([], SEGMENTS_SCHEMA)
        routes = routes.sort_by("bucket")
        routed_anchors = _repeat_per_anchor(routes, "bucket") << 32 | _unpack(
            routes, "keys", np.uint32
        )
        starts, ends, anchors = self._runs(data, offsets)
        order = arrays.stable_argsort(anchors)
        route_idx = np.empty(len(anchors), np.int64)
        route_idx[order] = np.searchsorted(routed_anchors, anchors[order])
        has_route = routed_anchors.take(route_idx, mode="clip") == anchors
        starts = starts[has_route]
        ends = ends[has_route]
        route_idx = route_idx[has_route]

        doc_idx = arrays.segment_ids_at(offsets, starts)
        blocks = np.full(len(starts), routes["block"][0].as_py())
        n_parts = 1 << _unpack(routes, "halvings", np.uint8)[route_idx].astype(
            np.uint64
        )
        salt = (
            arrays.hash_columns(blocks, doc_idx, (starts - offsets[doc_idx]) // _STEP)
            % n_parts
        )
        shards = arrays.hash_columns(
            _unpack(routes, "homes", np.int64)[route_idx], n_parts, salt
        )

        gaps_before = np.cumsum(starts != np.roll(ends, 1))
        segment_offsets = arrays.run_offsets(shards, doc_idx, gaps_before)
        first = segment_offsets[:-1]
        last = segment_offsets[1:] - 1
        lengths = ends[last] - starts[first] + self.window - 1
        text = to_binary_array(
            _gather(data, starts[first], lengths), arrays.lengths_to_offsets(lengths)
        )
        positions = pa.ListArray.from_arrays(
            np.arange(len(segment_offsets)), starts[first]
        )
        return build_segment_batch(
            shards[first],
            n_parts[first] > 1,
            ranks[doc_idx[first]],
            blocks[first],
            positions,
            text,
        )

    @property
    def _candidates(self) -> int:
        """Number of n-grams in a window that are candidates for its anchor."""
        return self.window // 2 + 1

    def _runs(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return starts, ends and bucketed anchors of each document's same-anchor window runs."""
        n_windows = max(len(data) - self.window + 1, 0)
        doc_ends = np.maximum(offsets[1:] - self.window + 1, offsets[:-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[doc_ends] = True
        starts = [np.empty(0, np.int64)]
        hashes = [np.empty(0, np.uint64)]
        for pos in range(0, n_windows, _STEP):
            batch = data[pos : pos + _STEP + self.window - 1]
            ngrams = arrays.ngram_hashes(batch, self.window - self._candidates + 1)
            min_hashes = arrays.sliding_min(ngrams, self._candidates)
            run_starts = np.flatnonzero(
                arrays.run_start_mask(min_hashes)
                | is_boundary[pos : pos + len(min_hashes)]
            )
            starts.append(pos + run_starts)
            hashes.append(arrays.hash_columns(min_hashes[run_starts]))
        bounds = np.concatenate([*starts, [n_windows]])
        hashes = np.concatenate(hashes)
        within_doc = (
            bounds[:-1]
            < doc_ends[arrays.segment_ids(np.searchsorted(bounds[:-1], offsets))]
        )
        anchors = (hashes[within_doc] % (self.n_buckets << 32)).view(np.int64)
        return bounds[:-1][within_doc], bounds[1:][within_doc], anchors


def _unpack(table: pa.Table, column: str, dtype: type) -> np.ndarray:
    return flatten_bytes(table[column].combine_chunks())[0].view(dtype)


def _repeat_per_anchor(table: pa.Table, column: str) -> np.ndarray:
    """Repeat each row's ``column`` value once per anchor packed in that row."""
    _, offsets = flatten_bytes(table["keys"].combine_chunks())
    return np.repeat(table[column].to_numpy().astype(np.int64), np.diff(offsets) // 4)


def _gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    parts = arrays.slice_by_weight(lengths, _STEP)
    return np.concatenate(
        [data[arrays.concat_ranges(starts[part], lengths[part])] for part in parts]
    )
