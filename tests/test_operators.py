"""Tests comparing the skew-handling operators with naive reference implementations."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from censario.model.feeds import AGE_FEED
from censario.model.tables import POPULATION, Table
from censario.operators.components import connected_components
from censario.operators.neighbours import nearest_neighbours
from censario.operators.ordered import apply_group_window
from censario.operators.skew import (
    ROWS_PER_TASK,
    aggregate_with_distinct_counts,
    apply_by_group_size,
    join_summary,
    repartition_by_key,
)
from censario.plans.demography.distribution import concentration
from censario.plans.history.revisions import build_version_history
from tests.rows import (
    download_timestamp,
    make_df,
    year_start,
    make_feed_line,
    collect_sorted_rows,
)

GROUPED_TABLE = Table(
    "grouped", {"key": "string", "rank_by": "int", "id": "int", "value": "int"}
)


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return skewed data: two hot keys (one null), many small groups, and tied and null values."""
    rng = random.Random(0)
    keys = ["hot"] * 300 + [None] * 200 + [f"cold {n // 3}" for n in range(300)]
    rows = [
        (key, rng.randrange(4), n, rng.choice([None, 1, 2, 3]))
        for n, key in enumerate(keys)
    ]
    return make_df(spark, GROUPED_TABLE, rng.sample(rows, len(rows)))


def every_window_function(rows, window):
    rows = window.rank(window.lag(rows, "before", "value"), "rank")
    # Filter out a long contiguous range so that some blocks are empty.
    rows = rows.where(F.col("rank_by") != 1)
    rows = window.running_sum(window.lead(rows, "after", "value"), "so_far", "value")
    return window.total(rows, "total", "value")


@pytest.mark.parametrize("keys", [["key"], []])
def test_blockwise_windows_match_standard_windows(lopsided, keys):
    standard_df, blockwise_df = (
        apply_group_window(
            lopsided, keys, ["rank_by", "id"], every_window_function, max_group_rows
        )
        for max_group_rows in (10_000, 20)
    )
    assert blockwise_df.dtypes == standard_df.dtypes
    assert collect_sorted_rows(blockwise_df) == collect_sorted_rows(standard_df)


def test_hot_key_is_split_across_partitions(lopsided):
    def add_partition_id(rows, window):
        return window.row_number(rows, "number").withColumn(
            "task", F.spark_partition_id()
        )

    numbered_rows = apply_group_window(
        lopsided, ["key"], ["id"], add_partition_id, max_group_rows=20
    ).collect()
    partition_ids = [row.task for row in numbered_rows if row.key == "hot"]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 3


def test_partition_count_scales_with_row_count(spark):
    n_cores = spark.sparkContext.defaultParallelism
    for n_rows, n_partitions in (
        (0, n_cores),
        (5 * n_cores * ROWS_PER_TASK, 5 * n_cores),
    ):
        assert (
            repartition_by_key(spark.range(9), ["id"], n_rows).rdd.getNumPartitions()
            == n_partitions
        )


def test_all_oversized_groups_are_processed_separately(spark):
    def make_tagger(tag: str):
        return lambda rows: rows.select(F.lit(tag).alias("tag"))

    df = spark.range(24_000).select((F.col("id") % 12_000).alias("key"))
    tags_df = apply_by_group_size(
        df, ["key"], make_tagger("ordinary"), make_tagger("oversized"), max_group_rows=1
    )
    assert collect_sorted_rows(tags_df.distinct()) == [("oversized",)]


def test_distinct_counts_are_exact_for_small_and_large_groups(lopsided):
    distinct_cols = {"n_ids": "id", "n_values": "value"}
    actual_df = aggregate_with_distinct_counts(
        lopsided, ["key"], distinct_cols, max_group_rows=20
    )
    expected_df = lopsided.groupBy("key").agg(
        *map(F.count_distinct, distinct_cols.values())
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_join_summary_uses_skew_join_when_too_large_to_broadcast(
    spark, set_conf, capsys
):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 40_000, 1, 8).withColumn(
        "key", F.greatest("id", F.lit(36_000))
    )
    joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 40_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_version_history_of_frequently_polled_cell(spark):
    values = [5] * 40 + [None] * 20 + [float("nan")] * 20 + [5] * 39 + [6]
    lines = [
        make_feed_line(2020, 1, "Total", v, "0-4", download=n // 10)
        for n, v in enumerate(values)
    ]
    history_df = build_version_history(
        AGE_FEED, make_df(spark, AGE_FEED, lines * 2), max_cell_lines=10
    )
    assert collect_sorted_rows(
        history_df, "version_no", "dato_n", "valid_from", "valid_to"
    ) == [
        (1, 5.0, download_timestamp(0), download_timestamp(4)),
        (2, None, download_timestamp(4), download_timestamp(8)),
        (3, 5.0, download_timestamp(8), download_timestamp(11)),
        (4, 6.0, download_timestamp(11), None),
    ]


def test_gini_matches_pairwise_definition(spark):
    sizes = np.random.default_rng(0).zipf(1.5, 300).clip(0, 2**31 - 1) - 1
    rows = [
        (year_start(2020), code, int(size), None, None)
        for code, size in enumerate(sizes)
    ]
    (result,) = concentration(make_df(spark, POPULATION, rows), max_sizes=5).collect()
    pairwise_diff_sum = np.abs(sizes[:, None] - sizes).sum() / 2
    assert result.gini == pytest.approx(
        pairwise_diff_sum / (len(sizes) * sizes.sum()), rel=1e-12
    )
    assert (
        result.n_for_half
        == np.searchsorted(np.sort(sizes)[::-1].cumsum(), sizes.sum() / 2) + 1
    )


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(100, 300), 200)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 600))]
    edges += [(1, 2), (2, 3), (3, 1), (2, 1), (7, 7)]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    )
    expected = {2: 1, 3: 1, 999: 500} | dict.fromkeys(range(101, 300), 100)
    assert collect_sorted_rows(components_df) == sorted(
        (expected | dict.fromkeys(range(501, 600), 500)).items()
    )


def run_nearest_neighbours(spark, vectors, **options):
    rows = list(enumerate(vectors.tolist()))
    points_df = spark.createDataFrame(rows, "id long, vector array<double>")
    return (
        nearest_neighbours(points_df, 5, **options)
        .toPandas()
        .sort_values(["id", "rank"])
    )


def test_nearest_neighbours_recall_on_random_vectors_with_duplicates(spark):
    vectors = np.random.default_rng(0).normal(size=(1200, 18))
    vectors[:400] = vectors[0]
    result = run_nearest_neighbours(spark, vectors, block_rows=100)

    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    fifth_nearest = np.sort(distances, axis=1)[:, 5]
    assert result.groupby("id").neighbour.nunique().tolist() == [5] * len(vectors)
    assert (result.id != result.neighbour).all()
    np.testing.assert_allclose(result.distance, distances[result.id, result.neighbour])
    assert (result.distance <= fifth_nearest[result.id] + 1e-12).mean() > 0.95


@pytest.mark.parametrize("n_points", [1, 4])
def test_nearest_neighbours_returns_all_other_points_when_fewer_than_k(spark, n_points):
    assert len(run_nearest_neighbours(spark, np.eye(n_points))) == n_points * (
        n_points - 1
    )
