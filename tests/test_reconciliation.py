"""Tests that breakdowns are summed in partitions of bounded size. All data is synthetic."""

from pyspark.sql import functions as F

from censario.model.feeds import AGE_FEED, BIRTHPLACE_FEED, POPULATION_FEED
from censario.operators.skew import MAX_GROUP_ROWS
from censario.plans.quality.reconciliation import compare_breakdown_sums
from tests.rows import make_df, make_feed_line, collect_sorted_rows


def test_large_input_is_split_across_partitions_regardless_of_shuffle_setting(
    spark, set_conf
):
    set_conf({"spark.sql.shuffle.partitions": "1"})
    age_df = spark.range(1_500_000).selectExpr(
        "int(2000 + id DIV 20 % 25) AS tempo",
        "id DIV 500 AS cod_espazo",
        "'Total' AS sexo",
        "string(id % 20) AS grupo_idade",
        "1D AS dato_n",
    )
    population_df = make_df(spark, POPULATION_FEED, [])
    birthplace_df = make_df(spark, BIRTHPLACE_FEED, [])
    by_partition = compare_breakdown_sums(population_df, age_df, birthplace_df).groupBy(
        F.spark_partition_id()
    )
    cells_per_partition = [
        n for _, n in collect_sorted_rows(by_partition.sum("age_sum"))
    ]
    assert (
        sum(cells_per_partition) == 1_500_000 and max(cells_per_partition) < 1_000_000
    )


def test_skewed_slice_has_same_sums_as_small_slice(spark):
    population_lines = []
    age_lines = []
    birthplace_lines = []
    for code, n_polls in ((1, MAX_GROUP_ROWS), (2, 1)):
        population_lines += [make_feed_line(2020, code, "Total", 7)]
        age_lines += [
            make_feed_line(2020, code, "Total", value, "a") for value in (1, 2)
        ] * n_polls
        age_lines += [
            make_feed_line(2020, code, "Total", 5, label)
            for label in ("b", "Total", None)
        ]
        birthplace_lines += [make_feed_line(2020, code, "Total", 7, "a")]
    sums_df = compare_breakdown_sums(
        make_df(spark, POPULATION_FEED, population_lines),
        make_df(spark, AGE_FEED, age_lines),
        make_df(spark, BIRTHPLACE_FEED, birthplace_lines),
    )
    assert collect_sorted_rows(sums_df) == [
        (2020, code, 7, 7, 7, "agrees") for code in (1, 2)
    ]
