import random

import numpy as np
import pytest

from censario.llm import decontamination
from censario.llm.decontamination import MatchRule, find_contamination
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    add_placeholder_columns,
)


def make_benchmark_df(spark, items, ids=None):
    return make_documents_df(spark, items, ids).withColumnRenamed("doc_id", "item_id")


def min_substring_edit_distance(probe: str, text: str) -> int:
    """Return the minimum edit distance from the probe to any substring, using the full DP table."""
    code_points = np.array([*map(ord, text)])
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for probe_char in probe:
        next_costs = costs + 1
        next_costs[1:] = np.minimum(
            next_costs[1:], costs[:-1] + (code_points != ord(probe_char))
        )
        costs = np.minimum.accumulate(next_costs - positions) + positions
    return costs.min()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Corrupt the text with only insertions, only deletions, or a mix that includes substitutions."""
    edit_ops = rng.choice([[(0, "x")], [(1, "")], [(0, "x"), (1, ""), (1, "x")]])
    for _ in range(n_edits):
        pos, (n_deleted, inserted) = rng.randrange(len(text)), rng.choice(edit_ops)
        text = text[:pos] + inserted + text[pos + n_deleted :]
    return text


@pytest.mark.parametrize("block_chars", [1 << 20, 200])
def test_finds_all_matches_within_max_edit_distance(spark, block_chars):
    rng = random.Random(0)
    items = [
        generate_text(rng, 40)[:length].strip() for length in (24, 45, 80, 81, 150)
    ]
    texts = []
    for _ in range(150):
        item = rng.choice(items)
        passage = apply_random_edits(
            rng, item[rng.choice([0, 0, 3, 15]) :], rng.randrange(len(item) // 5)
        )
        padding = [generate_text(rng, rng.choice([0, 9])) for _ in range(2)]
        texts.append(" ".join(passage.join(padding).split()))

    def find_expected_matches(text):
        for item_id, item in enumerate(items):
            last_start = max(len(item) - 80, 0)
            probes = [
                item[start : start + 80]
                for start in [*range(0, last_start, 20), last_start]
            ]
            edits = min(
                min_substring_edit_distance(probe, f" {text} ") for probe in probes
            )
            if edits <= min(len(probes[0]) // 10, len(probes[0]) // 8 - 1):
                yield item_id, edits

    docs = make_documents_df(spark, texts)
    benchmark = make_benchmark_df(spark, items)
    rows = collect_sorted_by_id(
        find_contamination(docs, benchmark, block_chars=block_chars)
    )
    actual = [[(match.item_id, match.edits) for match in row.matches] for row in rows]
    assert actual == [[*find_expected_matches(text)] for text in texts]
    assert [row.contaminated for row in rows] == [*map(bool, actual)]
    assert 40 < sum(row.contaminated for row in rows) < 130


def test_locates_reformatted_passage_at_end_of_long_text(spark):
    rng = random.Random(1)
    item = generate_text(rng, 30, "cc")
    prefix = generate_text(rng, 60_000, "cc") + " 🙂 ... "
    reformatted = " | \n".join(item.upper().split())
    docs = make_documents_df(spark, [prefix + reformatted + "!! the end", prefix])
    matched_row, clean_row = collect_sorted_by_id(
        find_contamination(docs, make_benchmark_df(spark, [item], [42]))
    )
    assert [*map(tuple, matched_row.matches)] == [
        (42, len(prefix), len(prefix + reformatted), 0)
    ]
    assert not clean_row.contaminated


def test_ignores_short_quotes_and_passages_split_across_documents(spark):
    item = generate_text(random.Random(2), 30)[:80].strip()
    docs = make_documents_df(spark, [item[:40], item[40:], item[10:60]]).coalesce(1)
    assert (
        find_contamination(docs, make_benchmark_df(spark, [item]))
        .filter("contaminated")
        .isEmpty()
    )


def test_handles_ngram_hits_spanning_multiple_batches(spark):
    n_characters = 3 * decontamination._HIT_BATCH_SIZE // 73
    docs = make_documents_df(spark, ["a" * n_characters])
    (row,) = find_contamination(docs, make_benchmark_df(spark, ["a" * 80])).collect()
    assert [(match.start, match.edits) for match in row.matches] == [(0, 0)]
    assert row.matches[0].end > n_characters - 30


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = generate_text(random.Random(3), 20)
    items = [item, item, item, None, "", "Two words"]
    benchmark = make_benchmark_df(spark, items, [1, 1, None, 2, 3, 4])
    docs = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, item, item], [None] * len(EDGE_CASE_TEXTS) + [1, 1]
    )
    rows = collect_sorted_by_id(
        find_contamination(
            add_placeholder_columns(docs, "matches", "row", "found"), benchmark
        )
    )
    assert [[match.item_id for match in row.matches] for row in rows[:2]] == [
        [None, 1]
    ] * 2
    assert not any(row.contaminated for row in rows[2:])
    assert all(row.row == row.found == "mine" for row in rows)
    assert not any(
        r.contaminated for r in find_contamination(docs, benchmark.limit(0)).collect()
    )
    assert find_contamination(docs.limit(0), benchmark).collect() == []


def test_match_rule_rejects_min_length_too_short_to_filter():
    with pytest.raises(ValueError):
        MatchRule(min_length=4)
