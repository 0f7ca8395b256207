import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from censario.llm.substrings import removal
from censario.llm.substrings.removal import remove_repeated_passages
from censario.llm.substrings.routing import ShardRouter
from censario.llm.text import flatten_bytes
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    add_placeholder_columns,
)


def deduplicate_brute_force(ids, texts, min_length):
    """Yield the expected (doc_id, text, kept_bytes, removed_spans) for each row."""
    ranks = [math.inf if doc_id is None else doc_id for doc_id in ids]
    encoded = [(text or "").encode() for text in texts]
    min_rank_by_window = {}
    for rank, data in sorted(zip(ranks, encoded)):
        for start in range(len(data) - min_length + 1):
            min_rank_by_window.setdefault(data[start : start + min_length], rank)
    for doc_id, text, rank, data in zip(ids, texts, ranks, encoded):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if min_rank_by_window[data[start : start + min_length]] < rank:
                removal_mask[start : start + min_length] = b"x" * min_length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, text, kept_bytes, [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ]


def assert_matches_brute_force(spark, ids, texts, min_length=50, **options):
    docs = make_documents_df(spark, texts, ids)
    rows = remove_repeated_passages(docs, min_length=min_length, **options).collect()
    actual = [
        (r.doc_id, r.text, bytes(r.kept_bytes), [*map(tuple, r.removed_spans)])
        for r in rows
    ]
    assert sorted(actual, key=repr) == sorted(
        deduplicate_brute_force(ids, texts, min_length), key=repr
    )
    assert all(
        r.n_removed + len(r.kept_bytes) == len((r.text or "").encode()) for r in rows
    )


def generate_overlapping_texts(seed: int) -> list[str | None]:
    """Generate texts with overlapping substrings, exact duplicates and single-character runs."""
    rng = random.Random(seed)
    passages = [generate_text(rng, 60, language) for language in ("aa", "bb", "cc")]
    passages += ["é" * 200, "ab" * 90]

    def generate_fragment() -> str:
        start = rng.randrange(150)
        return rng.choice(passages)[
            start : start + rng.randrange(20, 200)
        ] + generate_text(rng, 3)

    texts = [
        "".join(generate_fragment() for _ in range(rng.randrange(5)))
        for _ in range(200)
    ]
    return [*texts, *texts[:20], *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]


@pytest.mark.parametrize(
    "length, options",
    [
        (50, {}),
        (50, {"max_occurrences": 2, "block_bytes": 4000}),
        (7, {"max_occurrences": 16}),
    ],
)
def test_removal_matches_brute_force_regardless_of_partitioning(spark, length, options):
    texts = generate_overlapping_texts(length)
    ids = random.Random(0).sample(range(-(10**12), 10**12), len(texts))
    assert_matches_brute_force(spark, ids, texts, length, **options)


def test_min_length_is_inclusive_and_matches_do_not_span_documents(spark):
    text = generate_text(random.Random(2), 40)
    texts = [
        text[:100],
        text[100:200],
        text[70:130],
        f"#{text[:49]}#",
        f"#{text[10:60]}#",
    ]
    rows = collect_sorted_by_id(
        remove_repeated_passages(make_documents_df(spark, texts))
    )
    assert [row.n_removed for row in rows] == [0, 0, 0, 0, 50]


def test_handles_long_and_periodic_texts_with_duplicate_and_null_ids(spark):
    long_text = generate_text(random.Random(3), 20_000)
    periodic_texts = ["a" * 150_000, "a" * 70_000 + long_text[:80]]
    texts = [
        long_text,
        long_text[5000:90_000],
        *periodic_texts,
        long_text,
        long_text,
        long_text[:99],
    ]
    assert_matches_brute_force(
        spark, [5, 6, 2, 1, 5, None, None], texts, max_occurrences=64
    )


def test_duplicate_rows_exceeding_block_size_are_searched_once(spark, monkeypatch):
    searched_row_counts = []
    original_cut = removal._cut

    def cut_spy(df, **options):
        searched_row_counts.append(df.count())
        return original_cut(df, **options)

    monkeypatch.setattr(removal, "_cut", cut_spy)
    rng = random.Random(6)
    first, second, third = (generate_text(rng, 30) for _ in range(3))
    duplicate_rows = [
        (2, first + second),
        (None, second + third),
        (None, None),
        (None, ""),
    ]
    ids, texts = zip((1, first), (2, third), (3, second), *duplicate_rows * 100)
    assert_matches_brute_force(spark, ids, texts, block_bytes=4000)
    # Three unique rows plus one representative for each of three duplicate groups
    # (null and empty texts fall into the same group).
    assert searched_row_counts == [6]


def test_duplicate_rows_preserve_passthrough_columns(spark):
    text = generate_text(random.Random(7), 30)
    docs = spark.range(200).select(
        F.least("id", F.lit(1)).alias("doc_id"),
        F.lit(text).alias("text"),
        F.col("id").alias("key"),
    )
    rows = remove_repeated_passages(docs, block_bytes=4000).orderBy("key").collect()
    assert [row.key for row in rows] == [*range(200)]
    assert [row.kept_bytes.decode() for row in rows] == [text] + [""] * 199


def test_whole_characters_option_preserves_valid_utf8_and_passthrough_columns(spark):
    # In UTF-8, é and è share their first byte, and é and ĩ share their last.
    shared_text = generate_text(random.Random(4), 20)
    docs = make_documents_df(spark, [f"1é{shared_text}é1", f"2ĩ{shared_text}è2"])
    docs = add_placeholder_columns(docs, "row", "rank", "block", "n_removed")
    _, second = collect_sorted_by_id(
        remove_repeated_passages(docs, whole_characters=True)
    )
    assert (second.kept_bytes.decode(), second.n_removed) == (
        "22",
        len(shared_text) + 4,
    )
    assert second.row == second.rank == second.block == "mine"


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_null_or_empty_texts(spark, texts):
    assert_matches_brute_force(spark, range(len(texts)), texts)


def test_router_spreads_skewed_passage_across_shards_and_skips_unique_text():
    rng = random.Random(5)
    passage = generate_text(rng, 15)
    texts = [
        rng.randbytes(300).hex() + passage + rng.randbytes(300).hex()
        for _ in range(2000)
    ]
    data, offsets = flatten_bytes(pa.array(texts))
    router = ShardRouter(window=50, n_buckets=1, max_occurrences=100)
    routes = pa.table(router.routes(pa.table(router.census(0, data, offsets))))
    segments = pa.table(router.segments(data, offsets, np.arange(len(texts)), routes))
    shard_stats = segments.group_by("shard").aggregate(
        [("rank", "count_distinct"), ("length", "sum")]
    )
    assert max(shard_stats["rank_count_distinct"].to_pylist()) < 150
    assert sum(shard_stats["length_sum"].to_pylist()) < 0.15 * len(data)
