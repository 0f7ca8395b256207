"""Quality filter for repetitive text, based on a word-level suffix array.

Suffixes that start with the same word sequence form an interval of the suffix array, delimited by
the longest common prefix (LCP) array. Such a sequence is right-maximal: it cannot be extended to
the right without losing an occurrence. It is a maximal repeat if it is also left-maximal.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censario.llm.arrays import (
    lengths_to_offsets,
    segment_ids_at,
    segment_ids,
    run_start_mask,
    segment_sums,
)
from censario.llm.suffixes import build_suffix_array
from censario.llm.tasks import Columns, with_arrow_columns, sanitize_text
from censario.llm.text import (
    SPANS_TYPE,
    Spans,
    flatten_bytes,
    list_offsets,
    split_words,
)

# Characters that are common in markup and rare in prose.
SYMBOLS = b"#*$%&|<>"

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_METRICS_SCHEMA = f"""
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    covered_fraction double, longest_repeat bigint, repeat_spans {SPANS_TYPE}
"""


@dataclass(frozen=True)
class RepetitionThresholds:
    """Thresholds for the repetition filter. All lengths are in words."""

    min_words: int = 50
    phrase_words: int = 3
    max_phrase_percent: int = 50
    min_repeat: int = 5
    max_covered_fraction: float = 0.3
    max_repeat: int = 200


def add_repetition_metrics(
    docs: DataFrame,
    limits: RepetitionThresholds = RepetitionThresholds(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add full-text repetition metrics and filter flags. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars`` and ``n_symbols`` count words, their characters and ``SYMBOLS``.
    - ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    - ``n_repeat_words`` counts the words in repeats of at least ``phrase_words``.
    - ``repeat_spans`` is the union of all occurrences of maximal repeats of at least
      ``min_repeat``, as half-open ranges of word indices.
    - ``covered_fraction`` is the fraction of ``word_chars`` covered by those spans.
    - ``longest_repeat`` is the length of the longest repeated word sequence, allowing overlaps.
    - ``base_failed`` is true if the text is too short or ``n_repeat_words`` is too high.
    - ``kept`` is true if it passes those checks and the coverage and longest-repeat limits.

    Null, empty and blank texts score 0 on every metric and fail the length check. All rows are
    preserved and evaluated independently, so duplicate documents do not count as repetition.
    Existing output columns are overwritten.
    """
    metrics_df = with_arrow_columns(
        docs,
        sanitize_text(text_column),
        partial(_compute_metrics, limits=limits),
        _METRICS_SCHEMA,
    )
    n_words = F.col("n_words")
    base_failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_phrase_percent * n_words
    )
    within_limits = (F.col("covered_fraction") <= limits.max_covered_fraction) & (
        F.col("longest_repeat") <= limits.max_repeat
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_limits}
    )


def _compute_metrics(texts: pa.Array, limits: RepetitionThresholds) -> Columns:
    words, word_offsets = split_words(texts)
    # Give each text a disjoint token id range and a terminator so repeats cannot span texts.
    encoded = words.dictionary_encode()
    offsets = word_offsets + np.arange(len(word_offsets))
    token_ids = np.insert(encoded.indices.to_numpy() + 1, word_offsets[1:], 0)
    token_ids = token_ids + segment_ids(offsets) * (len(encoded.dictionary) + 1)
    char_offsets = lengths_to_offsets(
        np.insert(pc.utf8_length(words).to_numpy(), word_offsets[1:], 0)
    )

    suffix_array, lcp = build_suffix_array(token_ids)
    min_length = min(limits.phrase_words, limits.min_repeat)
    starts, lengths = _find_maximal_repeats(token_ids, suffix_array, lcp, min_length)
    phrases, repeats = (
        Spans(
            starts[lengths >= threshold],
            (starts + lengths)[lengths >= threshold],
            offsets,
        )
        for threshold in (limits.phrase_words, limits.min_repeat)
    )
    word_chars = np.diff(char_offsets[offsets])
    covered_chars = segment_sums(
        char_offsets[repeats.ends] - char_offsets[repeats.starts], repeats.offsets
    )
    return [
        np.diff(word_offsets),
        word_chars,
        _count_symbols(texts),
        _count_repeated_lines(texts),
        segment_sums(phrases.ends - phrases.starts, phrases.offsets),
        covered_chars / np.maximum(word_chars, 1),
        np.maximum.reduceat(lcp, offsets[:-1]),
        repeats.to_arrow(),
    ]


def _find_maximal_repeats(
    token_ids: np.ndarray, suffix_array: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of a subset of maximal repeat occurrences that covers the rest.

    Two adjacent suffixes belong to the LCP interval of their common prefix. A suffix in a nested
    interval starts a longer repeat, which covers the shorter one.
    """
    ranks = np.flatnonzero(lcp >= min_length)
    first, last = _lcp_interval_bounds(ranks, np.append(lcp, 0))
    left_context_runs = np.cumsum(run_start_mask(token_ids[suffix_array - 1]))
    ranks = ranks[left_context_runs[first] != left_context_runs[last]]
    return suffix_array[np.append(ranks - 1, ranks)], np.tile(lcp[ranks], 2)


def _lcp_interval_bounds(
    ranks: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inclusive bounds of the LCP interval around each of ``ranks``."""
    nearest_smaller = []
    for step in (-1, 1):
        nearest = {}
        for rank in ranks[::-step].tolist():
            candidate = rank + step
            while lcp[candidate] >= lcp[rank]:
                candidate = nearest[candidate]
            nearest[rank] = candidate
        nearest_smaller.append(np.array([*nearest.values()], np.int64)[::-step])
    return nearest_smaller[0], nearest_smaller[1] - 1


def _count_symbols(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    return np.diff(np.searchsorted(np.flatnonzero(_IS_SYMBOL.take(data)), offsets))


def _count_repeated_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    non_blank_idx = np.flatnonzero(
        pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy()
    )
    line_ids = lines.dictionary_encode().indices.to_numpy()[non_blank_idx]
    keys = np.sort(
        segment_ids_at(list_offsets(lines_by_text), non_blank_idx) * len(lines)
        + line_ids
    )
    return np.bincount(keys[~run_start_mask(keys)] // len(lines), minlength=len(texts))
