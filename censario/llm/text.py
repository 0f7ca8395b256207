"""Flatten Arrow string arrays into bytes, code points or words. Inputs must not contain nulls."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from censario.llm.arrays import merge_spans, lengths_to_offsets, segment_ids_at

SPACE = ord(" ")
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each ``offsets``-delimited sequence of ``values`` into one binary value."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets of each list within ``lists.flatten()``."""
    return lengths_to_offsets(pc.list_value_length(lists).to_numpy())


def to_code_points(data: np.ndarray) -> np.ndarray:
    """Decode valid UTF-8 bytes into Unicode code points."""
    return np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), np.int32)


@cache
def members_of(character_class: str) -> np.ndarray:
    """Return a boolean mask of the code points in a character class such as ``\\p{L}``."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.int32)
    characters = str(code_points.data, "utf-32-le", "surrogatepass")
    is_member = np.zeros(len(code_points), bool)
    for run in regex.finditer(f"[{character_class}]+", characters):
        is_member[run.start() : run.end()] = True
    return is_member


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    return (
        tokens.flatten().filter(is_word),
        lengths_to_offsets(is_word)[list_offsets(tokens)],
    )


class NormalizedTexts:
    """Case-folded texts with each run of characters outside a class collapsed to one space.

    Each text is padded with a space at both ends, so all its words are delimited the same way.
    """

    def __init__(self, texts: pa.Array, character_class: str = r"\p{L}\p{M}\p{N}"):
        padded = pc.binary_join_element_wise(" ", texts.cast(pa.string()), " ", "")
        characters = _build_normalization_table(character_class).take(
            to_code_points(flatten_bytes(padded)[0])
        )
        self._starts = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
        keep_mask = characters != SPACE
        keep_mask[1:] |= keep_mask[:-1]
        keep_mask[self._starts[:-1]] = True
        self._origins = np.flatnonzero(keep_mask)
        self.characters = characters.take(self._origins)
        self.offsets = np.searchsorted(self._origins, self._starts)

    def original_positions(self, positions: np.ndarray) -> np.ndarray:
        """Map normalized positions back to each original text. The leading pad maps to -1."""
        return (
            self._origins[positions]
            - self._starts[segment_ids_at(self.offsets, positions)]
            - 1
        )


@cache
def _build_normalization_table(character_class: str) -> np.ndarray:
    members = np.flatnonzero(members_of(character_class))
    table = np.full(sys.maxunicode + 1, SPACE, np.int32)
    table[members] = [ord(chr(code).casefold()[0]) for code in members.tolist()]
    return table


class Spans:
    """The union of spans over flattened sequences. Spans are never merged across sequences."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray):
        # Shift each sequence by its index, leaving a gap that prevents merging across boundaries.
        seq_idx = segment_ids_at(offsets, starts)
        starts, ends = merge_spans(starts + seq_idx, ends + seq_idx)
        seq_idx = segment_ids_at(offsets + np.arange(len(offsets)), starts)
        self.starts = starts - seq_idx
        self.ends = ends - seq_idx
        self._bases = offsets[seq_idx]
        self.offsets = np.searchsorted(seq_idx, np.arange(len(offsets)))

    def to_arrow(self) -> pa.Array:
        """Return each sequence's spans, relative to its start, as a ``SPANS_TYPE`` column."""
        bounds = [self.starts - self._bases, self.ends - self._bases]
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        return pa.ListArray.from_arrays(self.offsets, spans)
