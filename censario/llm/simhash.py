"""Near-duplicate detection with SimHash fingerprints and block-based bucketing.

Two fingerprints that differ in at most k bits differ in at most k blocks, so they share a bucket
for some combination of blocks (Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web
Crawling", 2007). Hamming distances are verified within each bucket. Oversized buckets are split by
applying the same pigeonhole argument to their varying bits, so there are no false negatives.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from censario.llm.arrays import lengths_to_offsets, concat_ranges
from censario.llm.tasks import with_arrow_columns, ship_library, sanitize_text
from censario.llm.text import list_offsets, split_words
from censario.operators.components import connected_components
from censario.operators.skew import join_summary
from censario.storage import materialise

SEED = 42

_BUCKET_KEYS = ["mask", "masked"]
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def with_fingerprints(
    docs: DataFrame, *, shingle_words: int = 3, text_column: str = "text"
) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``, the bitwise strict majority of the shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. Null, empty and blank texts get fingerprint 0.
    """
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return with_arrow_columns(
        docs, sanitize_text(text_column), compute, "fingerprint bigint"
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` and the group of every input row.

    A group is a connected component of fingerprints linked by a Hamming distance of at most
    ``max_distance``. ``root`` is its smallest fingerprint and ``component_id`` its smallest id, or
    null if all its ids are null. Texts without words form one group. Grouping depends only on the
    text, so rows with the same id may be in different groups. Other columns are ignored, and an
    empty input gives an empty result.
    """
    texts = docs.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")
    )
    fingerprinted = with_fingerprints(texts, shingle_words=shingle_words)
    rows = fingerprinted.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "fingerprint"
    )
    rows = materialise(rows, "fingerprints")

    # Deduplicate by fingerprint first, so exact duplicates add no cost to the search.
    distinct = materialise(
        rows.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct"
    )
    edges = link_fingerprints(distinct.select("fingerprint"), max_distance)
    roots = connected_components(edges, "left", "right").toDF("fingerprint", "root")
    labelled = distinct.join(roots, "fingerprint", "left")
    labelled = materialise(
        labelled.withColumn("root", F.coalesce("root", "fingerprint")), "roots"
    )
    min_ids = labelled.groupBy("root").agg(F.min("id").alias("component_id"))
    return join_summary(
        rows, join_summary(labelled.drop("id"), min_ids, ["root"]), ["fingerprint"]
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, with all its columns.

    The row with the smallest id is kept. Null ids sort last, and the text hash breaks ties.
    """
    groups = near_duplicate_groups(
        docs,
        shingle_words=shingle_words,
        max_distance=max_distance,
        id_column=id_column,
        text_column=text_column,
    )
    keys = ["has_no_id", "id", "text_hash"]
    id_type = groups.schema["doc_id"].dataType

    def build_sort_key(doc_id: Column, text_hash: Column) -> list[Column]:
        parts = doc_id.isNull(), F.coalesce(doc_id, F.lit(0).cast(id_type)), text_hash
        return [part.alias(name) for part, name in zip(parts, keys)]

    min_key = F.min(F.struct(*build_sort_key(F.col("doc_id"), F.col("text_hash"))))
    keys_to_keep = groups.groupBy("root").agg(min_key.alias("first")).select("first.*")
    row_key = build_sort_key(F.col(id_column), F.xxhash64(text_column))
    # The window and the join share a key, so the documents are shuffled only once. Applying the
    # window first lets each task drop its local duplicates before that shuffle.
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    numbered = docs.select(*row_key, F.struct("*").alias("row")).withColumn(
        "copy", row_number
    )
    return numbered.filter(F.col("copy") == 1).join(keys_to_keep, keys).select("row.*")


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 3,
    *,
    shared_blocks: int = 3,
    max_bucket: int = 1024,
) -> DataFrame:
    """Return ``(left, right)`` edges that connect near-duplicates among distinct fingerprints.

    The edges give the same connected components as all pairs within ``max_distance`` bits would.

    Fingerprints are split into ``max_distance + shared_blocks`` blocks. More shared blocks give
    more buckets per fingerprint, but smaller ones: the default is 20 keys of about 32 bits.
    ``max_bucket`` limits the size of a bucket that is compared pairwise. Neither setting affects
    the connected components.
    """
    ship_library(fingerprints.sparkSession)
    # A bucket above this size always has enough varying bits to be split.
    within_limit = F.col("size") <= max(max_bucket, 2**max_distance)
    masks = F.lit(_block_masks(max_distance + shared_blocks, shared_blocks))
    members = _assign_buckets(fingerprints, masks)
    buckets = []
    while True:
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        sizes = members.groupBy(*_BUCKET_KEYS).agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        sizes = materialise(sizes.filter(F.col("size") > 1), "bucket-sizes")
        candidates = members.join(
            sizes.filter(within_limit), _BUCKET_KEYS, "semi"
        ).hint("rebalance")
        buckets.append(
            candidates.groupBy(*_BUCKET_KEYS).agg(F.collect_list("fingerprint"))
        )
        if sizes.filter(~within_limit).isEmpty():
            break
        oversized = sizes.filter(~within_limit).withColumn(
            "masks", _refine_masks(max_distance + 1)
        )
        rebucketed = _assign_buckets(
            members.join(oversized, _BUCKET_KEYS), F.col("masks")
        )
        members = materialise(rebucketed.distinct(), "buckets")
    find_links = partial(_find_links_in_buckets, max_distance=max_distance)
    candidate_lists = reduce(DataFrame.union, buckets).drop(*_BUCKET_KEYS)
    return candidate_lists.mapInArrow(find_links, "left bigint, right bigint")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words, offsets = split_words(pc.ascii_lower(texts))
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words.cast(pa.string())), " "
    )
    data = joined[0].as_buffer().to_pybytes()
    word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)

    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    doc_idx = np.repeat(np.arange(len(texts)), n_shingles)
    first_word = concat_ranges(offsets[:-1], n_shingles)
    end_word = np.minimum(first_word + shingle_words, offsets[doc_idx + 1])
    bounds = zip(word_starts[first_word].tolist(), (word_starts[end_word] - 1).tolist())
    hashes = np.array(
        [xxh64_intdigest(data[start:end], SEED) for start, end in bounds], np.uint64
    )

    majority_bits = []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        counts = np.bincount(doc_idx * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        majority_bits.append(2 * counts @ _BITS_OF_BYTE > n_shingles[:, None])
    return [np.packbits(np.hstack(majority_bits)).view(np.int64)]


def _block_masks(n_blocks: int, n_shared: int) -> np.ndarray:
    """Return a bit mask for every combination of ``n_shared`` blocks."""
    bounds = [1 << 64 * block // n_blocks for block in range(n_blocks + 1)]
    blocks = [high - low for low, high in zip(bounds, bounds[1:])]
    return np.array([*map(sum, combinations(blocks, n_shared))], np.uint64).view(
        np.int64
    )


def _refine_masks(n_blocks: int) -> Column:
    """Split a bucket's ``varying`` bits round-robin into blocks and return one mask per block.

    Each mask also includes the bits that are constant within the bucket.
    """
    varying_bits = "filter(sequence(0, 63), bit -> getbit(varying, bit) = 1)"
    block_bits = f"filter({varying_bits}, (bit, number) -> number % {n_blocks} = block)"
    mask = (
        f"aggregate({block_bits}, ~varying, (finer, bit) -> finer | shiftleft(1L, bit))"
    )
    return F.expr(f"transform(sequence(0, {n_blocks - 1}), block -> {mask})")


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    rows = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    return rows.withColumn("masked", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _find_links_in_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare pairs within each bucket, emitting at most one edge per fingerprint and batch."""
    for batch in batches:
        offsets = list_offsets(batch[0])
        members = batch[0].flatten().to_numpy()
        nodes, node_idx = np.unique(members, return_inverse=True)
        roots = np.arange(len(nodes))
        bits = members.view(np.uint64)
        sizes = np.diff(offsets)
        left = np.arange(len(members))
        bucket_end = np.repeat(offsets[1:], sizes)
        for gap in range(1, sizes.max(initial=0)):
            left = left[left + gap < bucket_end[left]]
            matches = left[
                np.bitwise_count(bits[left] ^ bits[left + gap]) <= max_distance
            ]
            roots = _union_components(roots, node_idx[matches], node_idx[matches + gap])
        is_linked = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"left": nodes[is_linked], "right": nodes[roots[is_linked]]}
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each node pair, using union-find with full path compression."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
