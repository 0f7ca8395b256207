"""Detect exact and approximate matches of benchmark passages in documents.

Benchmark items are split into overlapping probes. By the q-gram lemma, a probe of n characters that
matches with at most k edits shares ``n + 1 - q * (k + 1)`` q-grams with the matched text, all on
k + 1 adjacent diagonals of the alignment. Shared q-grams are therefore counted in overlapping bands
of diagonals, and only bands that reach this threshold are aligned. The filter has no false
negatives (Rasmussen, Stoye and Myers, "Efficient q-Gram Filters for Finding All epsilon-Matches",
2006).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censario.llm import arrays
from censario.llm.tasks import with_arrow_columns, sanitize_text
from censario.llm.text import NormalizedTexts
from censario.storage import materialise

# Per-task batch sizes for counting q-gram hits and aligning candidate bands.
_HIT_BATCH_SIZE = 1 << 20
_BAND_BATCH_SIZE = 1 << 13

_SLOT_BITS = 20
_NO_CHARACTER = -1


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a benchmark passage. Lengths are in characters of normalized text.

    Probes of ``probe_length`` (about thirteen words) start every ``stride`` characters, with the
    last aligned to the end of the item. A shorter item forms a single probe. Items under
    ``min_length`` are skipped because they would match by chance. The edit distance may be up to
    ``max_error_rate`` of the probe length, capped so that at least one q-gram of ``gram_length``
    is guaranteed to match exactly.
    """

    probe_length: int = 80
    stride: int = 20
    min_length: int = 24
    max_error_rate: float = 0.1
    gram_length: int = 8

    def __post_init__(self):
        if (
            not 0 < self.gram_length <= self.min_length <= self.probe_length
            or self.stride < 1
        ):
            raise ValueError(
                "need 0 < gram_length <= min_length <= probe_length, and a stride"
            )

    def max_edits(self, lengths: np.ndarray) -> np.ndarray:
        rate_limit = np.floor(lengths * self.max_error_rate + 1e-9).astype(np.int64)
        return np.minimum(rate_limit, lengths // self.gram_length - 1)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    *,
    text_column: str = "text",
    block_chars: int = 1 << 20,
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``matches`` array with one entry per matched benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each match contains the ``item_id``,
    the ``start`` and ``end`` character offsets spanning all its matched probes, and the minimum
    ``edits`` among them. Matching is case-insensitive and collapses each run of non-alphanumeric
    characters to a single space.

    The benchmark is broadcast in blocks of about ``block_chars`` characters. Each block requires
    one pass over the documents, which are never shuffled.

    Null or empty texts on either side produce no matches, nor does an empty benchmark. Benchmark
    items are deduplicated, and a null ``item_id`` is reported as null. All rows are preserved, and
    each is searched independently over its full text. Existing output columns are overwritten.
    """
    items = benchmark.select("item_id", sanitize_text("text").alias("text")).distinct()
    items = materialise(items, "benchmark-items")
    n_blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    id_type = items.schema["item_id"].dataType.simpleString()
    matches_type = (
        f"array<struct<item_id: {id_type}, start: bigint, end: bigint, edits: int>>"
    )

    df = docs.select(
        F.struct("*").alias("row"), F.array().cast(matches_type).alias("matches")
    )
    for block in range(n_blocks):
        if block:
            df = materialise(df, "searched")
        in_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        index = _ProbeIndex(items.filter(in_block).toArrow(), rule)
        broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
        df = with_arrow_columns(
            df,
            sanitize_text(f"row.{text_column}"),
            lambda texts, broadcast_index=broadcast_index: [
                broadcast_index.value.matches(texts)
            ],
            f"found {matches_type}",
        ).select("row", F.concat("matches", "found").alias("matches"))
    row = F.col("row").withField("contaminated", F.size("matches") > 0)
    row = row.withField("matches", F.sort_array("matches"))
    return df.select(row.alias("row")).select("row.*")


class _ProbeIndex:
    """Inverted index from q-grams to their positions in the probes of a set of benchmark items."""

    def __init__(self, items: pa.Table, rule: MatchRule):
        normalized = NormalizedTexts(items["text"].combine_chunks())
        item_lengths = np.diff(normalized.offsets) - 2
        max_offsets = (item_lengths - rule.probe_length).clip(0)
        n_probes = np.where(
            item_lengths < rule.min_length, 0, 1 - (-max_offsets // rule.stride)
        )
        self._item = np.repeat(np.arange(len(items)), n_probes)
        probe_offsets = (
            arrays.concat_ranges(np.zeros_like(n_probes), n_probes) * rule.stride
        )
        self._starts = (
            normalized.offsets[self._item]
            + 1
            + np.minimum(probe_offsets, max_offsets[self._item])
        )
        self._lengths = item_lengths[self._item].clip(max=rule.probe_length)
        self._budgets = rule.max_edits(self._lengths)
        self._bounds = self._lengths + 1 - rule.gram_length * (self._budgets + 1)
        self._rule = rule
        self._characters = normalized.characters
        self._item_ids = items["item_id"].combine_chunks()
        # Diagonals are counted in bins of this width. A band is two bins, so bands overlap by half.
        self._width = int(self._budgets.max(initial=1))

        n_grams = self._lengths - rule.gram_length + 1
        probe_ids = np.repeat(np.arange(len(n_grams)), n_grams)
        positions = arrays.concat_ranges(self._starts, n_grams)
        slots, tags = self._keys(
            arrays.ngram_hashes(normalized.characters, rule.gram_length)[positions]
        )
        order = arrays.stable_argsort(slots)
        self._slots = arrays.lengths_to_offsets(
            np.bincount(slots, minlength=1 << _SLOT_BITS)
        )
        self._is_filled = np.diff(self._slots) > 0
        self._tag = tags[order]
        self._probe = probe_ids[order].astype(np.int32)
        self._into_probe = (positions - self._starts[probe_ids])[order].astype(np.int32)

    def matches(self, texts: pa.Array) -> pa.Array:
        normalized = NormalizedTexts(texts)
        # Pad between documents by more than the edit budget so no alignment can span two of them.
        padding = self._width + 1
        text = np.insert(
            normalized.characters, np.repeat(normalized.offsets, padding), _NO_CHARACTER
        )
        shifts = padding * np.arange(1, len(texts) + 2)

        match_batches = [np.empty((5, 0), np.int64)]
        for probe_ids, diagonals in self._bands(text):
            edits, ends = self._align(text, probe_ids, diagonals)
            within_budget = edits <= self._budgets[probe_ids]
            probe_ids = probe_ids[within_budget]
            edits = edits[within_budget]
            ends = ends[within_budget]
            midpoints = ends - self._lengths[probe_ids] // 2 - 1
            doc_idx = arrays.segment_ids_at(
                normalized.offsets + shifts - padding, midpoints
            )
            spans = (
                np.stack([ends - self._lengths[probe_ids], ends - 1]) - shifts[doc_idx]
            )
            spans = spans.clip(
                normalized.offsets[doc_idx] + 1, normalized.offsets[doc_idx + 1] - 2
            )
            first, last = normalized.original_positions(spans)
            match_batches.append(
                _merge_matches_per_item(
                    np.stack([doc_idx, self._item[probe_ids], first, last + 1, edits])
                )
            )
        doc_idx, item_idx, *match_values = _merge_matches_per_item(
            np.hstack(match_batches)
        )
        fields = [self._item_ids.take(item_idx), *match_values]
        entries = pa.StructArray.from_arrays(
            fields, ["item_id", "start", "end", "edits"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(doc_idx, np.arange(len(texts) + 1)), entries
        )

    @staticmethod
    def _keys(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each q-gram's hash table slot and a tag of extra hash bits to detect collisions."""
        return (hashes >> (64 - _SLOT_BITS)).view(np.int64), (hashes >> 12).astype(
            np.uint32
        )

    def _bands(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of probe ids and first diagonals for bands that meet the q-gram threshold."""
        slots, tags = self._keys(arrays.ngram_hashes(text, self._rule.gram_length))
        positions = np.flatnonzero(self._is_filled.take(slots))
        slot_starts = self._slots[slots[positions]]
        n_hits = self._slots[slots[positions] + 1] - slot_starts
        max_span = self._rule.probe_length + self._width
        for batch in arrays.slice_by_weight(n_hits, _HIT_BATCH_SIZE):
            # Extend the batch so that it includes all q-grams of any match that starts in it.
            batch = slice(batch.start, batch.stop + max_span)
            entries = arrays.concat_ranges(slot_starts[batch], n_hits[batch])
            hit_positions = np.repeat(positions[batch], n_hits[batch])
            tag_matches = self._tag.take(entries) == tags.take(hit_positions)
            entries = entries.compress(tag_matches)
            hit_positions = hit_positions.compress(tag_matches)
            bins = (
                hit_positions - self._into_probe.take(entries) + max_span
            ) // self._width
            keys = np.sort(self._probe.take(entries).astype(np.int64) << 32 | bins)
            runs = arrays.run_offsets(keys)
            keys, counts = keys.take(runs[:-1]), np.diff(runs)
            counts[:-1] += counts[1:] * (np.diff(keys) == 1)
            keys = keys[counts >= self._bounds.take(keys >> 32)]
            for offset in range(0, len(keys), _BAND_BATCH_SIZE):
                bands = keys[offset : offset + _BAND_BATCH_SIZE]
                yield bands >> 32, (bands & 0xFFFFFFFF) * self._width - max_span

    def _align(
        self, text: np.ndarray, probe_ids: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each probe's minimum edit distance around its band and the match's end position.

        A match with a q-gram in the band's first bin deviates by at most one bin to either side.
        """
        lengths = self._lengths[probe_ids]
        min_diagonals = diagonals - self._width
        n_rows = lengths.max()
        band_offsets = np.arange(3 * self._width, dtype=np.int32)[:, None]
        text_chars = text.take(
            min_diagonals + np.arange(n_rows + len(band_offsets))[:, None], mode="clip"
        )
        probe_positions = self._starts[probe_ids] + np.arange(n_rows)[:, None]
        probe_chars = self._characters.take(probe_positions, mode="clip")
        costs = np.zeros((len(band_offsets), len(probe_ids)), np.int32)
        for row in range(n_rows):
            next_costs = costs + (
                text_chars[row : row + len(band_offsets)] != probe_chars[row]
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.where(
                row < lengths,
                np.minimum.accumulate(next_costs - band_offsets) + band_offsets,
                costs,
            )
        return costs.min(axis=0), min_diagonals + costs.argmin(axis=0) + lengths


def _merge_matches_per_item(matches: np.ndarray) -> np.ndarray:
    """Merge matches by document and item. Each array column is ``(doc, item, start, end, edits)``."""
    doc_idx, item_idx, starts, ends, edits = matches[:, np.lexsort(matches[1::-1])]
    group_starts = arrays.run_offsets(doc_idx, item_idx)[:-1]
    starts = np.minimum.reduceat(starts, group_starts)
    edits = np.minimum.reduceat(edits, group_starts)
    return np.stack(
        [
            doc_idx[group_starts],
            item_idx[group_starts],
            starts,
            np.maximum.reduceat(ends, group_starts),
            edits,
        ]
    )
