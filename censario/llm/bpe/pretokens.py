"""Split texts into pre-tokens, the substrings whose boundaries BPE merges never cross.

Pre-tokens are the matches of ``PRETOKEN_PATTERN``. Each boundary depends only on a few neighbouring
characters, so boundary detection is vectorized over the batch instead of matching one at a time.
"""

from functools import cache

import numpy as np
import pyarrow as pa

from censario.llm.arrays import run_start_mask
from censario.llm.text import (
    SPACE,
    to_binary_array,
    to_code_points,
    flatten_bytes,
    members_of,
)

# The pre-tokenization regex of byte-level vocabularies, and the contraction suffixes it keeps intact.
PRETOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def split_pretokens(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the pre-tokens as a dictionary-encoded binary array, and each text's offsets into it."""
    data, byte_offsets = flatten_bytes(texts)
    code_points = to_code_points(data)
    char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    is_text_start = np.zeros(len(char_offsets), bool)
    is_text_start[np.searchsorted(char_offsets, byte_offsets)] = True

    char_classes = _build_char_class_table().take(code_points)
    is_boundary = np.append(run_start_mask(char_classes), True)
    # Split off the last character of a whitespace run that precedes non-whitespace. If it is a
    # plain space, it becomes the prefix of the next pre-token.
    is_space = char_classes == _SPACE
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1]
    is_boundary[:-2] |= is_last_space
    is_boundary[1:-1] &= ~(is_last_space & (code_points[:-1] == SPACE))
    is_boundary |= is_text_start
    _split_contractions(code_points, is_text_start, is_boundary)

    offsets = char_offsets[is_boundary]
    return to_binary_array(data, offsets).dictionary_encode(), np.searchsorted(
        offsets, byte_offsets
    )


def _split_contractions(
    code_points: np.ndarray, is_text_start: np.ndarray, is_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True


@cache
def _build_char_class_table() -> np.ndarray:
    class_masks = [
        members_of(r"\p{L}"),
        members_of(r"\p{N}"),
        members_of(r"\p{White_Space}"),
    ]
    return np.select(class_masks, [_LETTER, _NUMBER, _SPACE], _OTHER).astype(np.uint8)
