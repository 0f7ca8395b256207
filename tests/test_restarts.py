"""Tests that a retried load resumes from its checkpoint and matches a load without one."""

import math
from contextlib import suppress

import pytest

from censario import storage
from censario.model import tables
from censario.model.feeds import AGE_FEED, BIRTHS_FEED
from censario.plans.loading import queries, screening
from censario.plans.loading.facts import LoadReport, load_feed
from censario.plans.loading.screening import (
    InvalidLinesError,
    KnownKeys,
    get_quarantine_table,
)
from censario.sources import checkpoints
from censario.sources.checkpoints import Checkpoint
from censario.sources.inputs import InputReader
from censario.sources.warehouse import Warehouse
from tests.rows import (
    make_df,
    make_known_keys,
    make_feed_line,
    make_municipalities_df,
    collect_sorted_rows,
)


@pytest.fixture(autouse=True)
def empty_tables(warehouse):
    warehouse.create(*tables.STAR_SCHEMA)


@pytest.fixture
def checkpoint(spark, tmp_path) -> Checkpoint:
    return Checkpoint(spark, str(tmp_path / "checkpoint"))


@pytest.fixture
def n_read(spark, monkeypatch):
    """Return an accumulator that counts the feed lines read by loads."""
    counter = spark.sparkContext.accumulator(0)
    original_offered_lines = screening.offered_lines

    def count_rows(batches):
        for batch in batches:
            counter.add(batch.num_rows)
            yield batch

    def counting_offered_lines(feed, lines_df):
        return original_offered_lines(
            feed, lines_df.mapInArrow(count_rows, lines_df.schema)
        )

    monkeypatch.setattr(screening, "offered_lines", counting_offered_lines)
    return counter


def make_edge_case_lines() -> list[tuple]:
    # The malformed lines are synthetic test data.
    duplicate_lines = [
        make_feed_line(2020, 1, "Total", 4, "5-9", download=2),
        make_feed_line(2020, 9, "Total", 1, "0-4"),
    ]
    return duplicate_lines * 2 + [
        make_feed_line(2020, 1, "Total", 1, "5-9"),
        make_feed_line(2021, 2, "Homes", None, ""),
        make_feed_line(2021, 1, "Mulleres", math.nan, "0-4"),
        make_feed_line(2020, 8, "Total", 1, "elsewhere"),
        make_feed_line(2020, 7, "Total", 1, None),
        make_feed_line(None, 1, "Total", 1, "no year"),
        make_feed_line(2020, None, "Total", 1, "no place"),
        make_feed_line(2020, 1, None, 1, "0-4"),
        make_feed_line(2020, 1, "Total", 1, "x" * 21),
    ]


def stop_after(table):
    def on_commit(committed_table):
        if committed_table is table:
            raise KeyboardInterrupt

    return on_commit


def test_resumed_load_scans_feed_as_often_as_single_load(spark, awkward_dir, n_read):
    queries.resume_stopped_load(spark, awkward_dir)
    assert n_read.value == 2 * InputReader(spark, awkward_dir).lines(AGE_FEED).count()


def test_age_load_rerun_does_not_rescan_feed(spark, awkward_dir, n_read):
    queries.load_population_by_age(spark, awkward_dir)
    assert n_read.value == 2 * InputReader(spark, awkward_dir).lines(AGE_FEED).count()


def test_rerun_appends_only_rows_missing_from_target_warehouse(
    spark, warehouse, checkpoint, tmp_path
):
    load_args = (
        AGE_FEED,
        make_df(spark, AGE_FEED, make_edge_case_lines()),
        make_known_keys(spark, 1, 2),
    )
    fresh_warehouse = Warehouse(spark, str(tmp_path / "blank"))
    fresh_warehouse.create(*tables.STAR_SCHEMA)
    reports = [
        load_feed(target, *load_args, checkpoint=checkpoint)
        for target in (warehouse, warehouse, fresh_warehouse)
    ]
    assert [(report.appended, report.quarantined) for report in reports] == [
        (3, 8),
        (0, 0),
        (3, 8),
    ]
    for table in (tables.AGE_GROUPS, AGE_FEED.fact, get_quarantine_table(AGE_FEED)):
        assert collect_sorted_rows(warehouse.read(table)) == collect_sorted_rows(
            fresh_warehouse.read(table)
        )


@pytest.mark.parametrize("lines", [make_edge_case_lines(), []], ids=["odd", "empty"])
def test_restarted_load_matches_uninterrupted_load(
    spark, warehouse, checkpoint, tmp_path, lines
):
    load_args = (
        AGE_FEED,
        make_df(spark, AGE_FEED, lines),
        make_known_keys(spark, 1, 2),
    )
    baseline_warehouse = Warehouse(spark, str(tmp_path / "unbroken"))
    baseline_warehouse.create(*tables.STAR_SCHEMA)
    load_feed(baseline_warehouse, *load_args)

    for commit_hook in map(stop_after, (tables.AGE_GROUPS, AGE_FEED.fact, None)):
        with suppress(KeyboardInterrupt):
            load_feed(
                warehouse,
                *load_args,
                n_commits=2,
                on_commit=commit_hook,
                checkpoint=checkpoint
            )
    for table in (tables.AGE_GROUPS, AGE_FEED.fact, get_quarantine_table(AGE_FEED)):
        assert collect_sorted_rows(warehouse.read(table)) == collect_sorted_rows(
            baseline_warehouse.read(table)
        )


def test_strict_load_fails_again_when_resumed_from_checkpoint(
    spark, warehouse, checkpoint, n_read
):
    lines_df = make_df(
        spark, BIRTHS_FEED, [make_feed_line(2020, code, "Total", 1) for code in (1, 9)]
    )
    load_args = (BIRTHS_FEED, lines_df, make_known_keys(spark, 1))
    for _ in range(2):
        with pytest.raises(InvalidLinesError):
            load_feed(warehouse, *load_args, strict=True, checkpoint=checkpoint)
        assert n_read.value == 4
    assert warehouse.read(tables.BIRTHS).isEmpty()
    assert collect_sorted_rows(
        warehouse.read(get_quarantine_table(BIRTHS_FEED)), "cod_espazo"
    ) == [(9,)]


def test_restart_picks_up_new_files_municipalities_and_years(
    spark, warehouse, checkpoint
):
    def append_feed_lines(*slices):
        lines = [make_feed_line(year, code, "Total", 1) for year, code in slices]
        warehouse.append(BIRTHS_FEED.table, make_df(spark, BIRTHS_FEED, lines))

    def load_and_count_appended(*years) -> int:
        known_keys = KnownKeys(warehouse.read(tables.MUNICIPALITIES), years)
        lines_df = warehouse.read(BIRTHS_FEED.table)
        return load_feed(
            warehouse, BIRTHS_FEED, lines_df, known_keys, checkpoint=checkpoint
        ).appended

    warehouse.append(tables.MUNICIPALITIES, make_municipalities_df(spark, 1, 2))
    append_feed_lines((2020, 1), (2020, 3), (2021, 1))
    assert load_and_count_appended(2020) == 1
    append_feed_lines((2020, 2))
    assert load_and_count_appended(2020) == 1
    warehouse.append(tables.MUNICIPALITIES, make_municipalities_df(spark, 3))
    assert load_and_count_appended(2020) == 1
    assert load_and_count_appended(2020, 2021) == 1


def test_interrupted_checkpoint_step_is_recomputed(
    spark, warehouse, checkpoint, monkeypatch
):
    def interrupt(*_):
        raise KeyboardInterrupt

    load_args = (
        BIRTHS_FEED,
        make_df(spark, BIRTHS_FEED, [make_feed_line(2020, 1, "Total", 1)]),
        make_known_keys(spark, 1),
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(checkpoints, "write_file", interrupt)
        load_feed(warehouse, *load_args, checkpoint=checkpoint)
    assert load_feed(warehouse, *load_args, checkpoint=checkpoint) == LoadReport(
        BIRTHS_FEED.name, 1, 0
    )


@pytest.mark.parametrize("expired", ["part-*.parquet", "*.json"])
def test_checkpoint_step_is_reusable_across_sessions_until_a_file_expires(
    spark, checkpoint, tmp_path, monkeypatch, expired
):
    monkeypatch.setattr(
        storage, "shared_folder", lambda _: str(tmp_path / "shared 100%")
    )
    checkpoint.save("numbers", spark.range(2, numPartitions=2))
    reopened_checkpoint = Checkpoint(spark.newSession(), checkpoint.folder)
    assert collect_sorted_rows(reopened_checkpoint.find("numbers").rows) == [(0,), (1,)]
    next(tmp_path.rglob(expired)).unlink()
    assert reopened_checkpoint.find("numbers") is None
