"""Spark job for exact substring deduplication.

One shuffle hash-partitions the documents into blocks of a few megabytes. Its output is read three
times: to count anchors, to extract candidate segments, and to remove the repeats that were found.
A row with enough duplicates to overflow its block (a hot key) is searched only once.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from censario.llm.arrays import lengths_to_offsets, segment_sums
from censario.llm.substrings.routing import (
    ANCHOR_COUNTS_SCHEMA,
    ROUTES_SCHEMA,
    ShardRouter,
)
from censario.llm.substrings.search import MAX_RANK, SEGMENTS_SCHEMA, search
from censario.llm.tasks import Columns, to_record_batch, ship_library
from censario.llm.text import (
    SPANS_TYPE,
    Spans,
    to_binary_array,
    flatten_bytes,
    list_offsets,
)
from censario.operators.skew import broadcast_if_small, join_summary

_RESULT_SCHEMA = f"kept_bytes binary, n_removed bigint, removed_spans {SPANS_TYPE}"

# Per-row overhead added to the text length when sizing blocks.
_ROW_BYTES = 64

# Rows that match on these columns hash to the same block and have the same bytes removed.
_DEDUP_COLUMNS = ["rank", "text"]


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_length: int = 50,
    whole_characters: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 8 << 20,
    max_occurrences: int = 1024,
) -> DataFrame:
    """Remove every ``min_length``-byte substring that also occurs in a document with a smaller id.

    Adds ``kept_bytes``, ``n_removed`` and ``removed_spans``, the maximal removed runs as half-open
    byte ranges of the UTF-8 text; input columns with these names are replaced. Substrings are
    matched against the original input and never cross document boundaries. A span may split a
    multi-byte character unless ``whole_characters`` is set, which extends spans to character
    boundaries so that ``kept_bytes`` is valid text.

    All rows are preserved. Null text is treated as empty, and texts shorter than ``min_length`` are
    unchanged. Ids must be integers, and null ids sort last. Repeats within a document, or between
    rows with the same id, are not removed.

    ``block_bytes`` and ``max_occurrences`` bound per-task memory and do not affect the result.
    """
    if min_length < 1 or max_occurrences < 2:
        raise ValueError(
            "min_length must be at least 1, and max_occurrences at least 2"
        )
    spark = docs.sparkSession
    ship_library(spark)
    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    rank = F.coalesce(F.col(id_column).cast("bigint"), F.lit(MAX_RANK))
    # Avoid shuffling the text twice: the row struct keeps only an empty or null placeholder.
    row = F.struct("*").withField(
        text_column, F.when(F.col(text_column).isNotNull(), "")
    )
    rows = docs.select(row.alias("row"), rank.alias("rank"), text.alias("text"))

    total_bytes, hot_keys = _measure_size_and_hot_keys(rows, block_bytes)
    n_blocks = max(
        total_bytes // block_bytes + 1, spark.sparkContext.defaultParallelism
    )
    router = ShardRouter(min_length, n_blocks, max_occurrences)
    remove_passages = partial(_cut, router=router, whole_characters=whole_characters)
    result = (
        remove_passages(rows)
        if hot_keys is None
        else _apply_with_dedup(rows, hot_keys, remove_passages)
    )

    original_text = F.concat(F.col("row")[text_column], F.col("text").cast("string"))
    row = F.col("row").withField(text_column, original_text)
    for name in result.drop(*rows.columns).columns:
        row = row.withField(name, F.col(name))
    return result.select(row.alias("row")).select("row.*")


def _dedup_key() -> Column:
    return F.xxhash64(*_DEDUP_COLUMNS)


def _measure_size_and_hot_keys(
    rows: DataFrame, block_bytes: int
) -> tuple[int, DataFrame | None]:
    """Return the total bytes to search and any keys whose duplicates would overflow a block."""
    size = F.max(F.length("text").cast("bigint") + _ROW_BYTES).alias("size")
    key_stats = rows.groupBy(_dedup_key().alias("key")).agg(
        size, F.count("*").alias("n_rows")
    )
    is_hot = (F.col("n_rows") - 1) * F.col("size") > block_bytes
    search_bytes = F.when(is_hot, 1).otherwise(F.col("n_rows")) * F.col("size")
    total_bytes, has_hot_keys = key_stats.agg(
        F.sum(search_bytes), F.bool_or(is_hot)
    ).first()
    if not has_hot_keys:
        return total_bytes or 0, None
    return total_bytes, broadcast_if_small(key_stats.where(is_hot).select("key"))


def _apply_with_dedup(
    rows: DataFrame, hot_keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate hot-key rows, apply ``transform``, and join the results to all duplicates."""

    def split_hot_keys(df: DataFrame) -> list[DataFrame]:
        return [
            df.join(hot_keys, _dedup_key() == F.col("key"), how)
            for how in ("semi", "anti")
        ]

    hot_rows, other_rows = split_hot_keys(rows)
    hot_results, other_results = split_hot_keys(
        transform(other_rows.unionByName(hot_rows.dropDuplicates(_DEDUP_COLUMNS)))
    )
    return other_results.unionByName(
        join_summary(hot_rows, hot_results.drop("row"), _DEDUP_COLUMNS)
    )


def _cut(rows: DataFrame, router: ShardRouter, whole_characters: bool) -> DataFrame:
    """Find and remove repeats, adding the result columns to ``row``, ``rank`` and ``text``."""
    schema = StructType([*rows.schema, *StructType.fromDDL(_RESULT_SCHEMA)])

    def remove_from_block(block: pa.Table, repeats: pa.Table) -> pa.Table:
        columns = _remove_repeats(block, repeats, whole_characters)
        return pa.table(to_record_batch(columns, to_arrow_schema(schema)))

    rows = rows.withColumn(
        "block", F.pmod(_dedup_key(), F.lit(router.n_buckets)).cast("int")
    )
    return (
        _group_by_block(rows)
        .cogroup(_group_by_block(_find_repeats(rows, router)))
        .applyInArrow(remove_from_block, schema)
    )


def _find_repeats(rows: DataFrame, router: ShardRouter) -> DataFrame:
    """Return the ``block``, start positions (``places``) and ``length`` of each span to remove."""

    def count_anchors(block: pa.Table) -> pa.Table:
        block, data, offsets = _flatten_block(block)
        return pa.table(router.census(block["block"][0].as_py(), data, offsets))

    def assign_routes(anchor_counts: pa.Table) -> pa.Table:
        return pa.table(router.routes(anchor_counts))

    def extract_segments(block: pa.Table, routes: pa.Table) -> pa.Table:
        block, data, offsets = _flatten_block(block)
        return pa.table(
            router.segments(data, offsets, block["rank"].to_numpy(), routes)
        )

    anchor_counts = _group_by_block(rows).applyInArrow(
        count_anchors, from_arrow_schema(ANCHOR_COUNTS_SCHEMA)
    )
    routes = anchor_counts.groupBy("bucket").applyInArrow(
        assign_routes, from_arrow_schema(ROUTES_SCHEMA)
    )
    cogrouped = _group_by_block(rows).cogroup(_group_by_block(routes))
    segments = cogrouped.applyInArrow(
        extract_segments, from_arrow_schema(SEGMENTS_SCHEMA)
    )
    for n_parts in _fanout_per_round(router.n_buckets, router.max_occurrences):
        by_shard = segments.repartition("shard").sortWithinPartitions("shard")
        search_partition = partial(search, window=router.window, n_parts=n_parts)
        segments = by_shard.mapInArrow(search_partition, segments.schema)
    return segments.select("block", "places", "length")


def _fanout_per_round(n_blocks: int, factor: int) -> list[int]:
    """Return, for each search round, the number of shards an unresolved window is spread over.

    As in a tree reduction, the fan-out shrinks until all remaining occurrences of a window are in
    one shard, and the final round resolves them. Up to ``factor`` blocks need only two rounds.
    """
    n_parts = [math.ceil(n_blocks / factor)]
    while n_parts[-1] > 1:
        n_parts.append(math.ceil(n_parts[-1] / factor))
    return [*n_parts, 1]


def _group_by_block(df: DataFrame) -> GroupedData:
    """Re-alias the columns and group by block, since the sides of a cogroup must not share any."""
    return df.toDF(*df.columns).groupBy("block")


def _flatten_block(block: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return a block's rows, bytes and offsets, sorted to be independent of input row order."""
    block = block.sort_by([("rank", "ascending"), ("text", "ascending")])
    return block, *flatten_bytes(block["text"].combine_chunks())


def _remove_repeats(
    block: pa.Table, repeats: pa.Table, whole_characters: bool
) -> Columns:
    block, data, offsets = _flatten_block(block)
    positions = repeats["places"].combine_chunks()
    starts = positions.flatten().to_numpy()
    ends = starts + np.repeat(
        repeats["length"].to_numpy(), np.diff(list_offsets(positions))
    )
    if whole_characters:
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        is_continuation[offsets] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
    spans = Spans(starts, ends, offsets)

    # The ranges between these boundaries alternate between kept and removed.
    bounds = np.concatenate(
        [[0], np.column_stack([spans.starts, spans.ends]).ravel(), [len(data)]]
    )
    is_kept = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    n_removed = segment_sums(spans.ends - spans.starts, spans.offsets)
    kept_bytes = to_binary_array(data[is_kept], offsets - lengths_to_offsets(n_removed))
    input_columns = [block[name].combine_chunks() for name in ("row", "rank", "text")]
    return [*input_columns, kept_bytes, n_removed, spans.to_arrow()]
