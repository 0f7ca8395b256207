"""Count tokens without materializing them: a pre-token's count is its byte length minus its merge count."""

import json
from collections.abc import Sequence
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from censario.llm.arrays import segment_sums
from censario.llm.bpe import merging
from censario.llm.bpe.pretokens import split_pretokens
from censario.llm.tasks import with_arrow_columns, sanitize_text
from censario.llm.text import list_offsets

# Printable bytes, which a byte-level vocabulary maps to the same code point. The rest map to U+0100 onward.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class TokenCounter:
    """Counts BPE tokens, given merge pairs in rank order and special tokens that always count as one."""

    def __init__(self, merges: Sequence[Sequence[str]], special: Sequence[str] = ()):
        unprintable_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
        symbols = {chr(byte): byte for byte in _VISIBLE_BYTES}
        symbols |= {
            chr(0x100 + index): byte for index, byte in enumerate(unprintable_bytes)
        }
        merged_symbols = [
            symbols.setdefault(left + right, len(symbols)) for left, right in merges
        ]
        ranks = {
            (symbols[left], symbols[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        merge_table = merging.MergeTable([*range(256)], ranks, merged_symbols)
        self._counts = merging.PretokenCache(partial(_count_bpe_tokens, merge_table))
        longest_first = sorted(special, key=len, reverse=True)
        self._special = "|".join(rf"\Q{token}\E" for token in longest_first)

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a plain byte-level BPE from the JSON format of the ``tokenizers`` library."""
        config = json.loads(merging.read_vocabulary(path))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = [
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True),
            *map(model.get, ("dropout", "ignore_merges", "end_of_word_suffix")),
            *(
                token.get(flag)
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or "merges" not in model
            or any(unsupported_options)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE")
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        return cls(merges, [token["content"] for token in added_tokens])

    def count(self, texts: pa.Array) -> np.ndarray:
        if not self._special:
            return self._count_ordinary(texts)
        segments = pc.split_pattern_regex(texts, self._special)
        return (
            segment_sums(
                self._count_ordinary(segments.flatten()) + 1, list_offsets(segments)
            )
            - 1
        )

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        pretokens, offsets = split_pretokens(texts)
        counts = self._counts.of_each(pretokens.dictionary)
        return segment_sums(
            np.array(counts, np.int64)[pretokens.indices.to_numpy()], offsets
        )


def count_tokens(
    docs: DataFrame, counter: TokenCounter, *, text_column: str = "text"
) -> DataFrame:
    """Add an ``n_tokens`` column with the token count of the full text, or 0 for null or empty text.

    A special token in the text counts as one token, and none are inserted. Every row is kept and
    counted independently. An existing ``n_tokens`` column is replaced.
    """
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(counter)

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        return [broadcast_counter.value.count(texts)]

    return with_arrow_columns(
        docs,
        sanitize_text(text_column),
        count_batch,
        "n_tokens bigint",
        merging.SLICE_SIZE,
    )


def _count_bpe_tokens(merges: merging.MergeTable, pretoken: bytes) -> int:
    _, n_merges = merges.apply(pretoken)
    return len(pretoken) - n_merges
