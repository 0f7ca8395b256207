"""Encode text to token ids and decode it again, using a vocabulary of ranked byte strings.

Encoding has two tiers. A minimal perfect hash looks up the pre-tokens that are already in the
vocabulary, and only the misses go through BPE merging.
"""

from base64 import b64decode
from collections.abc import Mapping
from functools import partial
from struct import pack
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censario.llm.bpe import merging
from censario.llm.bpe.perfect_hash import NOT_FOUND, PerfectHashMap
from censario.llm.bpe.pretokens import split_pretokens
from censario.llm.tasks import with_arrow_columns, sanitize_text
from censario.llm.text import to_binary_array, flatten_bytes, list_offsets


class BpeCodec:
    """BPE encoder and decoder in which a token's id is also its merge rank. It has no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        byte_symbols = [ranks.get(bytes([byte])) for byte in range(256)]
        if None in byte_symbols:
            raise ValueError("a byte-level vocabulary must hold all 256 bytes")
        pair_ranks = {
            (ranks[token[:split_at]], ranks[token[split_at:]]): rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        ids = [*range(max(ranks.values()) + 1)]
        id_to_token = dict(zip(ranks.values(), ranks))
        self._whole = PerfectHashMap(ranks)
        merges = merging.MergeTable(byte_symbols, pair_ranks, ids)
        self._merged = merging.PretokenCache(partial(_encode_pretoken, merges))
        self._tokens = pa.array(map(id_to_token.get, ids), pa.large_binary())

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
        lines = filter(
            None, map(bytes.split, merging.read_vocabulary(path).splitlines())
        )
        return cls({b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> pa.Array:
        pretokens, offsets = split_pretokens(texts)
        vocab_ids = self._whole.find(pretokens.dictionary)
        miss_indices = np.flatnonzero(vocab_ids == NOT_FOUND)
        merged_ids = self._merged.of_each(pretokens.dictionary.take(miss_indices))
        # Combine both tiers' packed ids, per distinct pre-token, into one lookup table to gather from.
        row_indices = np.arange(len(vocab_ids) + 1)
        lookup = pa.concat_arrays(
            [
                to_binary_array(vocab_ids, row_indices),
                pa.array(merged_ids, pa.large_binary()),
            ]
        )
        row_indices[miss_indices] = len(vocab_ids) + np.arange(len(miss_indices))
        packed, packed_offsets = flatten_bytes(
            lookup.take(row_indices[pretokens.indices.to_numpy()])
        )
        return pa.ListArray.from_arrays(
            packed_offsets[offsets] // 4, packed.view(np.int32)
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().fill_null(NOT_FOUND).to_numpy()
        masked_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens))
        )
        data, offsets = flatten_bytes(
            self._tokens.take(masked_ids).fill_null("�".encode())
        )
        return to_binary_array(data, offsets[list_offsets(ids)])


def encode(docs: DataFrame, codec: BpeCodec, *, text_column: str = "text") -> DataFrame:
    """Add an ``ids`` column with the token ids of the full text. Null or empty text gives an empty array.

    Every row is kept and encoded independently. An existing ``ids`` column is replaced.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [broadcast_codec.value.encode(texts)]

    return with_arrow_columns(
        docs,
        sanitize_text(text_column),
        encode_batch,
        "ids array<int>",
        merging.SLICE_SIZE,
    )


def decode(docs: DataFrame, codec: BpeCodec, *, ids_column: str = "ids") -> DataFrame:
    """Add or replace a ``decoded`` column with the bytes decoded from the token ids.

    The result is binary because a slice of a text's ids may end mid-character. A null array decodes
    to empty bytes, and a null or unknown id decodes to U+FFFD.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)
    ids = F.coalesce(F.col(ids_column), F.array())
    return with_arrow_columns(
        docs, ids, lambda batch: [broadcast_codec.value.decode(batch)], "decoded binary"
    )


def round_trip(
    docs: DataFrame, codec: BpeCodec, *, text_column: str = "text"
) -> DataFrame:
    """Apply ``encode`` and then ``decode``, using one Python worker per task instead of two."""
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        ids = broadcast_codec.value.encode(texts)
        return [ids, broadcast_codec.value.decode(ids)]

    schema = "ids array<int>, decoded binary"
    return with_arrow_columns(
        docs, sanitize_text(text_column), round_trip_batch, schema, merging.SLICE_SIZE
    )


def _encode_pretoken(merges: merging.MergeTable, pretoken: bytes) -> bytes:
    symbols, _ = merges.apply(pretoken)
    ids = [symbol for symbol in symbols if symbol != merging.NO_SYMBOL]
    return pack(f"{len(ids)}i", *ids)
