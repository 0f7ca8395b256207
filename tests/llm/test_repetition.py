import random
import re
from collections import Counter

import pytest

from censario.llm.repetition import RepetitionThresholds, add_repetition_metrics
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    add_placeholder_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0d]+")


def find_repeated_ngram_positions(words: list[str], n: int) -> set[int]:
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    repeated_starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return {start + offset for start in repeated_starts for offset in range(n)}


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "bb ", "é* ", "a\n", "\n", "c|<\t"]
    alphabets = [fragments[: rng.randint(2, 6)] for _ in range(200)]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(90))) for alphabet in alphabets
    ]
    texts += EDGE_CASE_TEXTS + texts[:5]
    for text, row in zip(
        texts,
        collect_sorted_by_id(add_repetition_metrics(make_documents_df(spark, texts))),
        strict=True,
    ):
        words = WORD_PATTERN.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
        covered_positions = find_repeated_ngram_positions(words, 5)
        assert (row.n_words, row.word_chars) == (len(words), len("".join(words)))
        assert row.n_symbols == len(re.findall("[#*$%&|<>]", text or ""))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(find_repeated_ngram_positions(words, 3))
        assert [pos for span in row.repeat_spans for pos in range(*span)] == sorted(
            covered_positions
        )
        covered_chars = sum(len(words[pos]) for pos in covered_positions)
        assert row.covered_fraction * row.word_chars == pytest.approx(covered_chars)
        assert not find_repeated_ngram_positions(words, row.longest_repeat + 1)
        assert (
            find_repeated_ngram_positions(words, row.longest_repeat)
            or row.longest_repeat == 0
        )
        assert row.base_failed == (
            len(words) < 50 or 2 * row.n_repeat_words > len(words)
        )


def test_each_threshold_rejects_independently(spark):
    rng = random.Random(1)
    short_passage = generate_text(rng, 20)
    long_passage = generate_text(rng, 250)
    texts = [
        f"{short_passage} {generate_text(rng, 60)} {short_passage}",
        f"{long_passage} {generate_text(rng, 3000)} {long_passage}",
    ]
    docs = make_documents_df(spark, [generate_text(rng, 300), *texts, short_passage])
    rows = collect_sorted_by_id(add_repetition_metrics(docs))
    assert [row.base_failed for row in rows] == [False, False, False, True]
    assert [row.kept for row in rows] == [True, False, False, False]
    lenient_thresholds = RepetitionThresholds(
        min_words=10, max_covered_fraction=0.6, max_repeat=250
    )
    assert all(
        row.kept for row in add_repetition_metrics(docs, lenient_thresholds).collect()
    )


def test_measures_long_text_without_truncation(spark):
    text = " ".join(map(str, range(200_000)))
    docs = make_documents_df(spark, [text + " 0 1 2 3 4 5", "x " * 50_000])
    first, second = collect_sorted_by_id(add_repetition_metrics(docs))
    assert [*map(tuple, first.repeat_spans)] == [(0, 6), (200_000, 200_006)]
    assert (second.longest_repeat, second.covered_fraction) == (49_999, 1)


def test_handles_conflicting_columns_duplicate_rows_and_empty_input(spark):
    docs = add_placeholder_columns(
        make_documents_df(spark, ["a b c"] * 3, [1, 1, None]), "kept", "n_words", "x"
    )
    rows = (
        add_repetition_metrics(docs)
        .select("kept", "n_words", "longest_repeat", "x")
        .collect()
    )
    assert [*map(tuple, rows)] == [(False, 3, 0, "mine")] * 3
    assert add_repetition_metrics(make_documents_df(spark, [])).collect() == []
