"""Tests for the physical plan properties that jobs need in order to scale to large inputs."""

import re
from types import SimpleNamespace

import pytest

from censario.catalogue import JOBS
from censario.model.feeds import AGE_FEED
from censario.model.tables import MUNICIPALITIES, POPULATION
from censario.operators.skew import broadcast_if_small
from censario.plans.dashboard.sheets import overall_population
from censario.plans.loading.screening import KnownKeys, find_rejected_lines
from censario.sources.inputs import read_tables
from censario.storage import shared_folder
from tests.rows import make_df, year_start

REPORT_JOBS = [
    name
    for name, job in JOBS.items()
    if job.__module__.split(".")[-2] in ("dashboard", "demography", "quality")
]


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(job_name: str) -> str:
        JOBS[job_name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_report_has_no_cross_join_or_python_udf(plan_of, set_conf, name):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|Pandas|InArrow", plan_of(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "ageing_indicators",
        "decline_streaks",
        "fit_population_trends",
        "interpolate_gaps",
        "median_age",
        "net_migration",
        "period_difference",
        "population_jumps",
    ],
)
def test_report_shuffles_once(plan_of, name):
    assert len(re.findall(r"^\(\d+\) Exchange", plan_of(name), re.MULTILINE)) == 1


def test_feed_scan_pushes_down_filters_and_prunes_columns(plan_of):
    plan = plan_of("ageing_indicators")
    assert "EqualTo(sexo,Total)" in plan and "GreaterThanOrEqual(dato_n,0.0)" in plan
    assert "dato_t" not in plan and "recibido" not in plan


def test_feed_to_population_share_pivots_only_latest_year(plan_of):
    assert "GreaterThanOrEqual(tempo,2025)" in plan_of("feed_to_population_share")


def test_lines_are_not_shuffled_to_find_unknown_municipalities(
    spark, data_dir, set_conf, capsys
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lines_df, municipalities_df = read_tables(
        spark, data_dir, AGE_FEED.table, MUNICIPALITIES
    )
    find_rejected_lines(AGE_FEED, lines_df, KnownKeys(municipalities_df)).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_keys_are_broadcast_only_up_to_max_keys(spark, set_conf, capsys):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for n_keys, join_strategy in ((10, "BroadcastHashJoin"), (11, "SortMergeJoin")):
        spark.range(99).join(
            broadcast_if_small(spark.range(n_keys), max_keys=10), "id"
        ).explain()
        assert join_strategy in capsys.readouterr().out


def test_ranking_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("growth_ranking"))


def test_latest_year_filter_prunes_fact_partitions(spark, warehouse, capsys):
    warehouse.append(
        POPULATION, make_df(spark, POPULATION, [(year_start(2020), 1, 1, 1, 0)])
    )
    overall_population(warehouse.read(POPULATION)).explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: .*year\(id_fecha#\d+\) = Subquery", plan)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///x/"}, sparkContext=context
    )
    assert shared_folder(configured_spark) == "hdfs:///x"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
