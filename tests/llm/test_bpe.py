import pickle
import random

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from censario.llm.bpe.codec import BpeCodec, decode, encode, round_trip
from censario.llm.bpe.counting import TokenCounter, count_tokens
from censario.llm.bpe.perfect_hash import NOT_FOUND, PerfectHashMap
from censario.llm.bpe.pretokens import PRETOKEN_PATTERN, split_pretokens
from censario.llm.queries import COUNTING_VOCABULARY, ENCODING_VOCABULARY
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    add_placeholder_columns,
)

TEXT_FRAGMENTS = [
    *"'' stremvld\n\t\xa0\x1c\x85\u30001²é日🙂.<\u0301",
    "'ll",
    " the",
    "<|endoftext|>",
]
TEXT_BATCHES = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join), min_size=1
)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "ab" * 20_000,
    " " * 3000,
    generate_text(random.Random(1), 30_000),
    "x<|endoftext|> y",
]

fast_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def codec() -> BpeCodec:
    return BpeCodec.from_file(ENCODING_VOCABULARY)


@pytest.fixture(scope="module")
def counter() -> TokenCounter:
    return TokenCounter.from_file(COUNTING_VOCABULARY)


@fast_settings
@given(TEXT_BATCHES)
def test_split_pretokens_matches_regex_findall(texts):
    pretokens, offsets = split_pretokens(pa.array(texts))
    decoded_pretokens = [pretoken.decode() for pretoken in pretokens.to_pylist()]
    actual = [decoded_pretokens[start:end] for start, end in zip(offsets, offsets[1:])]
    assert actual == [regex.findall(PRETOKEN_PATTERN, text) for text in texts]


@fast_settings
@given(texts=TEXT_BATCHES)
def test_token_ids_and_counts_match_reference_tokenizers(
    codec, counter, true_ids, true_count, texts
):
    assert codec.encode(pa.array(texts)).to_pylist() == [*map(true_ids, texts)]
    assert counter.count(pa.array(texts)).tolist() == [*map(true_count, texts)]


@pytest.mark.parametrize("size", [1, 2, 256, 5000])
def test_perfect_hash_assigns_unique_slot_per_key(size):
    entries = {str(i).encode(): 2 * i for i in range(size)}
    hash_map = PerfectHashMap(entries)
    keys = pa.array(list(entries), pa.large_binary())
    assert sorted(hash_map.slots(keys)) == [*range(size)]
    assert hash_map.find(keys).tolist() == [*entries.values()]
    assert set(hash_map.find(pa.array([b"", b"x", b"00"], pa.large_binary()))) == {
        NOT_FOUND
    }


def test_exact_vocabulary_match_takes_precedence_over_merges():
    codec = BpeCodec(
        {bytes([byte]): byte for byte in range(256)} | {b"abc": 256, b"aa": 257}
    )
    encoded = codec.encode(pa.array(["abc", "abcd", "aaa"]))
    assert encoded.to_pylist() == [[256], [*b"abcd"], [257, 97]]
    assert pickle.loads(pickle.dumps(codec)).encode(pa.array(["aaaa"])).to_pylist() == [
        [257, 257]
    ]


def test_round_trip_preserves_full_documents(spark, codec, true_ids):
    docs = add_placeholder_columns(
        make_documents_df(spark, TEXTS), "ids", "decoded", "other"
    )
    rows = collect_sorted_by_id(round_trip(docs, codec))
    assert [row.ids for row in rows] == [*map(true_ids, TEXTS)]
    assert [row.decoded.decode() for row in rows] == [text or "" for text in TEXTS]
    assert {row.other for row in rows} == {"mine"}
    assert collect_sorted_by_id(decode(encode(docs, codec), codec)) == rows


def test_unknown_ids_decode_to_replacement_character(spark, codec, true_ids):
    input_rows = [(0, None), (1, [-1, None, 10**6, *true_ids("ok")])]
    rows = collect_sorted_by_id(
        decode(spark.createDataFrame(input_rows, "doc_id int, ids array<int>"), codec)
    )
    assert [row.decoded.decode() for row in rows] == ["", "\ufffd\ufffd\ufffdok"]


def test_counts_tokens_without_truncation(spark, counter, true_count):
    docs = add_placeholder_columns(make_documents_df(spark, TEXTS), "n_tokens")
    assert [
        row.n_tokens for row in collect_sorted_by_id(count_tokens(docs, counter))
    ] == [*map(true_count, TEXTS)]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, codec, counter):
    duplicates_df = make_documents_df(spark, ["one two"] * 3, [7, 7, None])
    assert [row.n_tokens for row in count_tokens(duplicates_df, counter).collect()] == [
        2,
        2,
        2,
    ]
    assert [row.decoded for row in round_trip(duplicates_df, codec).collect()] == [
        b"one two"
    ] * 3
    assert (
        count_tokens(round_trip(make_documents_df(spark, []), codec), counter).collect()
        == []
    )


def test_unsupported_vocabulary_raises():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        TokenCounter.from_file("word_bpe_49k.json")
    with pytest.raises(ValueError, match="all 256 bytes"):
        BpeCodec({b"a": 0})
