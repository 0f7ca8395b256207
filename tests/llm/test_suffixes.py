from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from censario.llm.suffixes import (
    bounded_lcp_array,
    burrows_wheeler_transform,
    build_suffix_array,
)

SYMBOL_LISTS = st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=25)
REPETITIVE_SYMBOL_LISTS = st.builds(
    lambda pattern, n_repeats, tail: pattern * n_repeats + tail[1:],
    SYMBOL_LISTS,
    st.integers(1, 4),
    SYMBOL_LISTS,
)

fast_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def compute_lcp_array(strings: list) -> list[int]:
    return [0, *(len(commonprefix(pair)) for pair in zip(strings, strings[1:]))]


@fast_settings
@given(REPETITIVE_SYMBOL_LISTS)
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    symbols = [*symbols, 7]
    suffix_array, lcp_array = build_suffix_array(np.array(symbols))
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    assert [symbols[start:] for start in suffix_array] == suffixes
    assert lcp_array.tolist() == compute_lcp_array(suffixes)


@fast_settings
@given(REPETITIVE_SYMBOL_LISTS, st.integers(1, 45))
def test_bounded_lcp_array_matches_brute_force_up_to_limit(symbols, limit):
    rotation_order, bwt = burrows_wheeler_transform(np.array(symbols, np.uint8), limit)
    rotations = [
        (symbols * (limit + 1))[start : start + limit] for start in rotation_order
    ]
    assert rotations == sorted(rotations)
    assert bounded_lcp_array(bwt, limit).tolist() == compute_lcp_array(rotations)
