import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from censario.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    add_placeholder_columns,
)

UINT64_MASK = 2**64 - 1


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def is_near_duplicate(left: int, right: int) -> bool:
    return ((left ^ right) & UINT64_MASK).bit_count() <= 3


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components |= dict.fromkeys(components[right], components[left])
    return {node: min(component) for node, component in components.items()}


def test_groups_match_brute_force_pairwise_comparison(spark):
    rng = random.Random(0)
    originals = [generate_text(rng, 250) for _ in range(6)]
    texts = [
        text + " " + generate_text(rng, rng.randrange(8))
        for text in originals
        for _ in range(8)
    ]
    texts += [*EDGE_CASE_TEXTS, originals[0].upper(), generate_text(rng, 25_000)]
    rng.shuffle(texts)
    fingerprints = [*map(fingerprint, texts)]
    ids = range(len(texts))
    expected_edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if is_near_duplicate(fingerprints[a], fingerprints[b])
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in expected_edges)

    docs = add_placeholder_columns(
        make_documents_df(spark, texts), "fingerprint", "root", "component_id"
    )
    rows = collect_sorted_by_id(near_duplicate_groups(docs))
    assert [row.fingerprint & UINT64_MASK for row in rows] == fingerprints
    assert {row.doc_id: row.component_id for row in rows} == find_connected_components(
        ids, expected_edges
    )


@pytest.mark.parametrize("max_bucket", [24, 1024])
def test_splitting_oversized_buckets_preserves_connected_components(spark, max_bucket):
    rng = random.Random(1)
    fingerprints = {rng.getrandbits(20) << 44 for _ in range(400)}
    for base in [rng.getrandbits(64) for _ in range(100)]:
        fingerprints |= {
            base,
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))),
        }
    fingerprints = np.array([*fingerprints], np.uint64).view(np.int64).tolist()
    expected_edges = [
        pair for pair in combinations(fingerprints, 2) if is_near_duplicate(*pair)
    ]

    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    edges = link_fingerprints(fingerprints_df, max_bucket=max_bucket).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, expected_edges
    )


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    a, b, c, d = (generate_text(random.Random(seed), 50) for seed in range(4))
    rows = [(4, a), (2, a), (2, a), (None, a), (2, b), (None, c), (None, c), (9, d)]
    ids, texts = zip(*rows, (8, None), (9, ""))
    docs = add_placeholder_columns(
        make_documents_df(spark, texts, ids), "key", "row", "copy"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(2, a), (2, b), (None, c), (9, d), (8, None)]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_texts_are_shuffled_once(spark, set_conf, capsys):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    drop_near_duplicates(make_documents_df(spark, ["one", "two", "three"])).explain(
        "formatted"
    )
    assert (
        len(re.findall(r"\) Exchange\nInput .*\b(row|text)#", capsys.readouterr().out))
        == 1
    )


def test_duplicate_rows_are_dropped_before_shuffle(spark, capsys):
    drop_near_duplicates(
        make_documents_df(spark, ["one"] * 9, [1] * 9).repartition(3)
    ).explain()
    assert re.search(r"row_number\(\), 1, Partial", capsys.readouterr().out)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
