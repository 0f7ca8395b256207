from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from censario.llm.sharding import assign_shards, write_shards
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, add_placeholder_columns

SOURCES = (
    ["web"] * 700 + ["books"] * 210 + [None] * 53 + [f"tiny {n}" for n in range(40)]
)


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_df(spark, [""] * len(SOURCES), source=SOURCES)


def collect_shard_assignments(sharded_df) -> dict:
    return {row.doc_id: (row.shard, row.slot) for row in sharded_df.collect()}


def assert_shards_balanced_and_contiguous(rows, n_shards):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    assert all(slots == [*range(len(slots))] for slots in slots_by_shard)


def test_each_shard_and_its_first_half_preserve_source_distribution(docs):
    rows = assign_shards(docs, 7).collect()
    assert_shards_balanced_and_contiguous(rows, 7)
    for prefix_length in (len(rows) / 7, 70):
        counts = Counter(
            (row.shard, row.source) for row in rows if row.slot < prefix_length
        )
        for source in ("web", "books", None):
            source_fraction = SOURCES.count(source) / len(SOURCES)
            assert all(
                abs(counts[shard, source] - source_fraction * prefix_length) < 4
                for shard in range(7)
            )
    assert len({row.shard for row in rows if row.source and "tiny" in row.source}) == 7


def test_assignment_depends_on_seed_not_partitioning_or_input_order(docs, set_conf):
    baseline = collect_shard_assignments(assign_shards(docs, 4))
    assert baseline != collect_shard_assignments(assign_shards(docs, 4, seed=1))
    set_conf({"spark.sql.shuffle.partitions": "3"})
    assert baseline == collect_shard_assignments(
        assign_shards(docs.orderBy(F.desc("doc_id")).repartition(5), 4)
    )


def test_rows_with_null_ids_are_shuffled_deterministically(spark):
    docs = make_documents_df(
        spark, [*map(str, range(200))], [None] * 200, source=["web"] * 200
    )

    def collect_texts_in_shard_order(df, seed: int) -> list[str]:
        sharded_df = assign_shards(df, 4, seed=seed).orderBy("shard", "slot")
        return [row.text for row in sharded_df.collect()]

    assert (
        collect_texts_in_shard_order(docs.repartition(5), 0)
        == collect_texts_in_shard_order(docs, 0)
        != collect_texts_in_shard_order(docs, 1)
    )


@pytest.mark.parametrize("n_rows", [0, 3, 26])
def test_preserves_columns_for_small_inputs_with_duplicates_and_nulls(spark, n_rows):
    texts = ([*EDGE_CASE_TEXTS, "long " * 100_000] * 2)[:n_rows]
    docs = make_documents_df(spark, texts, ([1, None] * n_rows)[:n_rows])
    rows = assign_shards(
        add_placeholder_columns(docs, "source", "shard", "row", "total"), 5
    ).collect()
    assert_shards_balanced_and_contiguous(rows, 5)
    assert Counter(row.text for row in rows) == Counter(texts)
    assert all(row.row == row.total == "mine" for row in rows)


def test_written_shards_are_in_slot_order(docs, tmp_path):
    write_shards(assign_shards(docs, 2), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == [*range(len(SOURCES) // 2)]
