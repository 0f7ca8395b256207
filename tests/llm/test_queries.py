"""Test the corpus queries on sample data against independent reference implementations."""

import os
import re
import zlib
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from censario.catalogue import get_reference_sql
from censario.llm import queries
from tests.comparing import assert_matches_sql
from tests.llm.texts import collect_sorted_by_id


def table(data_dir: str, table_name: str) -> list[dict]:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def is_held_out(row: dict) -> bool:
    return zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1


def copy_with_modified_holdout(
    source_dir: str, target_dir, table_name: str, **overrides
) -> str:
    """Copy the documents and labels tables, overriding columns in one table's held-out rows."""
    rows = [
        row | overrides if is_held_out(row) else row
        for row in table(source_dir, table_name)
    ]
    pq.write_table(pa.Table.from_pylist(rows), target_dir / f"{table_name}.parquet")
    for other_table in {"documents", "labels"} - {table_name}:
        os.symlink(
            f"{source_dir}/{other_table}.parquet", target_dir / f"{other_table}.parquet"
        )
    return str(target_dir)


@pytest.fixture(scope="module")
def texts(data_dir) -> list[str]:
    return [row["text"] or "" for row in table(data_dir, "documents")]


def test_detects_toxicity_in_holdout_without_label_leakage(spark, data_dir, tmp_path):
    rows = collect_sorted_by_id(queries.toxicity_scores(spark, data_dir))
    flagged_ids = {row.doc_id for row in rows if row.predicted}
    holdout_labels = [*filter(is_held_out, table(data_dir, "labels"))]
    toxic_ids, clean_ids = (
        {row["doc_id"] for row in holdout_labels if row["toxic"] == label}
        for label in (1, 0)
    )
    assert len(toxic_ids & flagged_ids) > 0.75 * len(toxic_ids) and len(
        clean_ids & flagged_ids
    ) < 0.03 * len(clean_ids)
    assert [row.held_out for row in rows] == [
        *map(is_held_out, table(data_dir, "documents"))
    ]

    relabelled_dir = copy_with_modified_holdout(data_dir, tmp_path, "labels", toxic=1)
    assert collect_sorted_by_id(queries.toxicity_scores(spark, relabelled_dir)) == rows


def test_identifies_languages_in_holdout_without_label_leakage(
    spark, data_dir, tmp_path
):
    rows = collect_sorted_by_id(queries.document_languages(spark, data_dir))
    pairs = zip(rows, table(data_dir, "documents"), strict=True)
    is_correct = [row.lang_pred == doc["lang"] for row, doc in pairs if row.held_out]
    assert sum(is_correct) > 0.98 * len(is_correct)
    assert sum(row.rejected for row in rows) < 0.01 * len(rows)

    relabelled_dir = copy_with_modified_holdout(
        data_dir, tmp_path, "documents", lang="xx", source="other"
    )
    assert (
        collect_sorted_by_id(queries.document_languages(spark, relabelled_dir)) == rows
    )


def test_token_queries_match_reference_tokenizers(
    spark, data_dir, texts, true_ids, true_count
):
    def sha256_hex(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    round_trip_rows = collect_sorted_by_id(queries.token_round_trip(spark, data_dir))
    count_rows = collect_sorted_by_id(queries.token_counts(spark, data_dir))
    for text, round_trip_row, count_row in zip(
        texts, round_trip_rows, count_rows, strict=True
    ):
        ids, n_tokens = true_ids(text), true_count(text)
        assert round_trip_row[1:] == (
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(text),
        )
        assert count_row[1:] == (len(text.encode()), n_tokens, n_tokens > 1024)


def test_contamination_flags_exactly_documents_containing_benchmark_items(
    spark, data_dir, texts
):
    items = [row["text"].casefold() for row in table(data_dir, "benchmark")]
    contains_item = [
        any(item in text for item in items) for text in map(str.casefold, texts)
    ]
    rows = collect_sorted_by_id(queries.benchmark_contamination(spark, data_dir))
    assert any(contains_item) and [row.contaminated for row in rows] == contains_item


def test_repeated_passages_match_sql(spark, data_dir):
    small_data_dir = os.path.join(os.path.dirname(data_dir), "sf0.001")
    query = queries.repeated_passages
    assert_matches_sql(
        query(spark, small_data_dir), get_reference_sql(query), small_data_dir
    )


def test_repetition_filter_keeps_high_quality_documents(spark, data_dir):
    high_quality_ids = {
        row["doc_id"] for row in table(data_dir, "labels") if row["quality"]
    }
    rows = queries.repetition_quality(spark, data_dir).collect()
    is_kept = [
        row.kept
        for row in rows
        if row.doc_id in high_quality_ids and not row.base_failed
    ]
    assert sum(is_kept) > 0.98 * len(is_kept)
    assert not any(row.kept and row.base_failed for row in rows)


def test_url_verdicts_use_longest_matching_rule(spark, data_dir):
    rows = sorted(queries.url_verdicts(spark, data_dir).collect())
    for row, page in zip(rows, table(data_dir, "pages"), strict=True):
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_rules = {
            domain + prefix: verdict
            for verdict, domain, prefix in queries.URL_RULES
            if f".{host.lower()}".endswith(f".{domain}") and path.startswith(prefix)
        }
        rule = max(matching_rules, key=len, default=None)
        assert row[:5] == (
            page["page_id"],
            host.lower(),
            path,
            rule,
            matching_rules.get(rule, "allow"),
        )


def test_exact_duplicates_share_fingerprint_and_component(spark, data_dir, texts):
    first_row_by_text = {}
    for row, text in zip(
        collect_sorted_by_id(queries.near_duplicates(spark, data_dir)),
        texts,
        strict=True,
    ):
        assert (
            re.fullmatch("[0-9a-f]{16}", row.fingerprint)
            and row.component_id <= row.doc_id
        )
        assert first_row_by_text.setdefault(text, row)[1:] == row[1:]


def test_mixed_shards_list_each_document_once(spark, data_dir, texts):
    rows = collect_sorted_by_id(queries.mixed_shards(spark, data_dir))
    expected = [
        (len(data) + 1, zlib.crc32(data), "rows") for data in map(str.encode, texts)
    ]
    assert [row[1:4] for row in rows] == expected
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)
    assert {row.shard for row in rows} == set(range(16))
