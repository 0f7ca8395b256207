import random

import pyarrow as pa
import pytest

import corpus_pipeline
from censario.storage import materialise
from tests.llm.texts import (
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    add_placeholder_columns,
)

CONFLICTING_COLUMNS = [
    "doc",
    "row",
    "key",
    "score",
    "rejected",
    "fingerprint",
    "n_removed",
    "matches",
    "ids",
]

rng = random.Random(0)
CLEAN_TEXTS = [generate_text(rng, 300, lang) for lang in ("aa", "bb") * 10] + [
    generate_text(rng, 30_000)
]
ITEM = generate_text(rng, 30)
OPENING = generate_text(rng, 100) + "."
EDGE_CASE_TEXTS = {
    100: None,
    101: "",
    102: "日本語のテキストです。" * 30,
    103: CLEAN_TEXTS[0].upper(),
    104: OPENING + CLEAN_TEXTS[2][:400],
    105: CLEAN_TEXTS[4][100:400],
    106: f"{generate_text(rng, 80)} {ITEM} {generate_text(rng, 80)}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    ids, texts = zip(
        *enumerate(CLEAN_TEXTS),
        *EDGE_CASE_TEXTS.items(),
        (1, CLEAN_TEXTS[1]),
        (None, CLEAN_TEXTS[3]),
    )
    lang = ["aa", "bb"] * 10 + [None] * (len(ids) - 20)
    n_chars = [None if text is None else len(text) for text in texts]
    source = pa.nulls(len(ids), pa.string())
    docs = make_documents_df(
        spark, texts, ids, lang=lang, source=source, n_chars=n_chars
    )
    add_placeholder_columns(docs, *CONFLICTING_COLUMNS).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    make_documents_df(spark, [ITEM]).toDF("item_id", "text").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_filters_expected_rows_and_preserves_schema(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    clean_ids = [*range(len(CLEAN_TEXTS))]
    expected_ids = [
        [0, 1, *clean_ids[1:], 103, 104, 105, 106, None],
        [*clean_ids, 104, 105, 106],
        [*clean_ids, 104, 106],
        [*clean_ids, 104],
    ]
    for (name, stage), ids in zip(filter_stages, expected_ids, strict=True):
        input_df = docs
        docs = materialise(stage(spark, docs, folder), name)
        rows = collect_sorted_by_id(docs)
        assert docs.dtypes == input_df.dtypes
        assert [row.doc_id for row in rows] == ids
        assert all(
            row[column] == "mine" for row in rows for column in CONFLICTING_COLUMNS
        )
    assert [row.text for row in rows] == [*CLEAN_TEXTS, OPENING]
    assert all(row.n_chars == len(row.text) for row in rows)

    token_rows = collect_sorted_by_id(tokenize(spark, docs, folder))
    assert [row.doc_id for row in token_rows] == expected_ids[-1]
    assert all(row.lossless and row.n_tokens == len(row.ids) > 0 for row in token_rows)


def test_downstream_stages_handle_null_empty_and_duplicate_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")

    def collect_edge_case_rows(stage, *columns: str) -> list[tuple]:
        result_df = stage(spark, docs, folder).filter(
            "doc_id IS NULL OR doc_id IN (1, 100, 101)"
        )
        return [*map(tuple, collect_sorted_by_id(result_df.select("doc_id", *columns)))]

    duplicate_row = (1, len(CLEAN_TEXTS[1]))
    null_row = (100, None)
    empty_row = (101, 0)
    assert collect_edge_case_rows(
        corpus_pipeline.keep_one_near_duplicate, "n_chars"
    ) == [duplicate_row, null_row]
    unchanged_rows = [duplicate_row, duplicate_row, null_row, empty_row]
    assert (
        collect_edge_case_rows(corpus_pipeline.cut_repeated_passages, "n_chars")
        == unchanged_rows
    )
    assert collect_edge_case_rows(corpus_pipeline.drop_contaminated, "n_chars") == [
        *unchanged_rows,
        (None, len(CLEAN_TEXTS[3])),
    ]
    token_rows = collect_edge_case_rows(corpus_pipeline.tokenize, "ids", "lossless")
    assert token_rows[0] == token_rows[1] and token_rows[2:4] == [
        (100, [], True),
        (101, [], True),
    ]


def test_empty_corpus_produces_no_tokens(spark, folder, tmp_path):
    for table in ("documents.parquet", "benchmark.parquet"):
        spark.read.parquet(f"{folder}/{table}").limit(0).write.parquet(
            f"{tmp_path}/{table}"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
