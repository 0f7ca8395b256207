"""Tests that streaming results are independent of arrival order, batching, retries and restarts."""

import random
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from censario.catalogue import JOBS, get_reference_sql
from censario.model.feeds import AGE_FEED, BIRTHPLACE_FEED, DOWNLOADS, POPULATION_FEED
from censario.model.tables import GAZETTEER, POPULATION, Table
from censario.plans.loading.screening import KnownKeys, get_quarantine_table
from censario.sources.inputs import InputReader
from censario.sources.warehouse import Warehouse, create_scratch_warehouse
from censario.streaming import figures, landing
from censario.streaming.current_table import MergeOnReadTable, OrderedMergeOnReadTable
from censario.streaming.job import STATE_STORE_CONF, LandingZone
from censario.streaming.loading import ContinuousLoadJob
from tests.awkward_inputs import HEADER, to_arrow_table, write_table
from tests.comparing import assert_matches_sql
from tests.rows import (
    download_timestamp,
    make_df,
    year_start,
    make_known_keys,
    make_feed_line,
    collect_sorted_rows,
)


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingZone(spark, str(tmp_path / "inbox"))


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def write_to_inbox(inbox, table, rows) -> None:
    target_dir = Path(inbox.path(table))
    target_dir.mkdir(parents=True, exist_ok=True)
    rows = to_arrow_table(table, rows) if isinstance(rows, list) else rows
    pq.write_table(rows, target_dir / f"{uuid.uuid4().hex}.parquet")


def continuous_load(spark, folder, inputs):
    warehouse = create_scratch_warehouse(spark, {POPULATION: inputs.read(POPULATION)})
    return ContinuousLoadJob(
        warehouse, folder, POPULATION_FEED, KnownKeys(inputs.read(GAZETTEER))
    )


STREAM_BUILDERS = {
    "stream_load_population": continuous_load,
    "stream_drop_redelivered": lambda spark, folder, _: landing.LineDeduplicationJob(
        spark, folder, BIRTHPLACE_FEED
    ),
    "stream_arrival_monitor": lambda spark, folder, inputs: landing.ArrivalMonitorJob(
        spark, folder, inputs.read(GAZETTEER)
    ),
    "stream_latest_figures": lambda spark, folder, _: figures.LatestFiguresJob(
        spark, folder, AGE_FEED
    ),
    "stream_district_totals": lambda spark, folder, inputs: figures.DistrictTotalsJob(
        spark, folder, inputs.read(GAZETTEER)
    ),
    "stream_join_births_deaths": lambda spark, folder, _: figures.NaturalGrowthJob(
        spark, folder
    ),
    "stream_slice_completion": lambda spark, folder, _: figures.SliceCompletionJob(
        spark, folder
    ),
}


@pytest.mark.parametrize("name", STREAM_BUILDERS)
def test_random_micro_batches_match_batch_result(
    spark, inbox, folder, awkward_dir, name
):
    """Split downloads and duplicate lines across micro-batches, restarting the query between them."""
    job = STREAM_BUILDERS[name](spark, folder, InputReader(spark, awkward_dir))
    rng = random.Random(1)
    input_rows = {
        table: pq.read_table(f"{awkward_dir}/{table.name}.parquet")
        for table in job.inputs
    }
    batch_assignments = {
        table: rng.choices(range(3), k=len(rows)) for table, rows in input_rows.items()
    }
    for batch_id in range(3):
        for table, rows in input_rows.items():
            write_to_inbox(
                inbox,
                table,
                rows.filter(
                    [
                        assigned_id == batch_id
                        for assigned_id in batch_assignments[table]
                    ]
                ),
            )
        job.catch_up(inbox)
    assert_matches_sql(job.result(), get_reference_sql(JOBS[name]), awkward_dir)


def test_totals_are_current_after_each_batch(spark, inbox, folder):
    gazetteer_df = make_df(
        spark, GAZETTEER, [(1, "a", "Alta", None), (2, "b", "Alta", None)]
    )
    batches = [
        [
            make_feed_line(2020, 1, "Total", 100, download=5),
            make_feed_line(2020, 2, "Total", 10, download=5),
        ],
        [make_feed_line(2020, 1, "Total", 90, download=6)],
        [
            make_feed_line(2020, 1, "Total", 500, download=1),
            make_feed_line(2020, 2, "Total", None, download=9),
        ],
    ]
    results = []
    for lines in batches:
        write_to_inbox(inbox, POPULATION_FEED.table, lines)
        job = figures.DistrictTotalsJob(spark, folder, gazetteer_df)
        job.catch_up(inbox)
        results += collect_sorted_rows(job.result(), "n_municipalities", "population")
    assert results == [(2, 110), (2, 100), (2, 100)]
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONF)


def test_latest_figures_are_current_after_each_batch_without_a_state_store(
    spark, inbox, folder
):
    initial, late, retraction, superseded = (
        make_feed_line(2020, 1, "Total", value, "0-4", download=download_id)
        for value, download_id in ((10, 5), (20, 1), (float("nan"), 9), (30, 7))
    )
    results = []
    for lines in ([initial], [late], [retraction, initial], [superseded]):
        write_to_inbox(inbox, AGE_FEED.table, lines)
        job = figures.LatestFiguresJob(spark, folder, AGE_FEED)
        job.catch_up(inbox)
        results += collect_sorted_rows(job.result(), "id_fila", "dato_n")
    assert results == [(initial[0], 10)] * 2 + [(retraction[0], None)] * 2
    assert not Path(folder, "progress", "state").exists()


def test_batch_retry_is_idempotent_after_post_write_failure(
    spark, inbox, folder, warehouse, monkeypatch
):
    warehouse.append(
        POPULATION, make_df(spark, POPULATION, [(year_start(2019), 1, 5, None, None)])
    )
    job = ContinuousLoadJob(
        warehouse, folder, POPULATION_FEED, make_known_keys(spark, 1)
    )
    original_upsert = Warehouse.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise OSError("made up for the test")

    lines = [
        make_feed_line(2019, 1, "Total", 6),
        make_feed_line(2020, 1, "Total", 10),
        make_feed_line(2020, 9, "Total", 1),
    ]
    write_to_inbox(inbox, POPULATION_FEED.table, lines)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "upsert", upsert_then_fail)
        job.catch_up(inbox)

    write_to_inbox(inbox, POPULATION_FEED.table, [make_feed_line(2020, 1, "Total", 40)])
    job.catch_up(inbox)
    stored_rows = collect_sorted_rows(
        warehouse.read(POPULATION), "id_fecha", "poblacion_total"
    )
    assert stored_rows == [(year_start(2019), 5), (year_start(2020), 25)]
    quarantine_df = warehouse.read(get_quarantine_table(POPULATION_FEED))
    assert collect_sorted_rows(quarantine_df, "reason") == [("unknown_municipality",)]


def test_newer_download_does_not_overwrite_correction(spark, inbox, folder, warehouse):
    job = ContinuousLoadJob(
        warehouse, folder, POPULATION_FEED, make_known_keys(spark, 1)
    )
    write_to_inbox(
        inbox,
        POPULATION_FEED.table,
        [make_feed_line(2020, 1, "Total", 100, download=1)],
    )
    job.catch_up(inbox)
    corrected_rows = [(year_start(2020), 1, 120, None, None)]
    warehouse.upsert(
        POPULATION, [year_start(2020)], make_df(spark, POPULATION, corrected_rows)
    )
    write_to_inbox(
        inbox,
        POPULATION_FEED.table,
        [make_feed_line(2020, 1, "Total", 130, download=2)],
    )
    job.catch_up(inbox)
    assert collect_sorted_rows(warehouse.read(POPULATION)) == corrected_rows


@pytest.mark.parametrize("name", ["stream_load_population", "stream_district_totals"])
def test_single_line_batch_reads_only_affected_state_partition(
    spark, inbox, folder, tmp_path, name
):
    codes = range(12)
    write_table(
        tmp_path, GAZETTEER, [(code, f"{code}", f"Area {code}", None) for code in codes]
    )
    write_table(tmp_path, POPULATION, [])
    job = STREAM_BUILDERS[name](spark, folder, InputReader(spark, str(tmp_path)))
    lines = [
        make_feed_line(year, code, "Total", 10, download=5)
        for year in (2020, 2021)
        for code in codes
    ]
    write_to_inbox(inbox, POPULATION_FEED.table, lines[:1])
    job.catch_up(inbox)
    (affected_partition,) = Path(folder).rglob("part=*")
    write_to_inbox(inbox, POPULATION_FEED.table, lines[1:])
    job.catch_up(inbox)

    other_files = (
        file
        for file in Path(folder).rglob("part=*/*.parquet")
        if file.parent != affected_partition
    )
    backups = {file: file.read_bytes() for file in other_files}
    for file in backups:
        file.write_text("unreadable on purpose, made up for the test")
    download_id = 1 if name == "stream_load_population" else 9
    write_to_inbox(
        inbox,
        POPULATION_FEED.table,
        [make_feed_line(2020, 0, "Total", 77, download=download_id)],
    )
    job.catch_up(inbox)
    for file, content in backups.items():
        file.write_bytes(content)
    assert len({file.parent for file in backups}) > 2
    assert [77 in row for row in collect_sorted_rows(job.result())].count(True) == 1


def test_duplicate_lines_are_spread_across_state_partitions(spark, inbox, folder):
    duplicate_line = make_feed_line(2020, 1, "Total", 1, "Total")
    for _ in range(8):
        write_to_inbox(inbox, BIRTHPLACE_FEED.table, [duplicate_line] * 100)
    job = landing.LineDeduplicationJob(spark, folder, BIRTHPLACE_FEED)
    job.catch_up(inbox)
    state_df = (
        spark.read.format("statestore")
        .option("operatorId", 1)
        .load(f"{folder}/progress")
    )
    assert state_df.select("partition_id").distinct().count() > 1
    assert job.result().count() == 1


def test_ingestion_does_not_shuffle_download_bodies(spark, inbox, folder, capsys):
    write_to_inbox(
        inbox, DOWNLOADS, [(1, 589, "", download_timestamp(1), HEADER.encode())]
    )
    query = landing.FileIngestionJob(spark, folder).start(inbox, availableNow=True)
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Exchange" not in plan


def test_ingestion_records_skipped_files_and_lines(spark, inbox, folder):
    # Synthetic malformed files.
    bodies = [b"<html>", f"{HEADER}\nTotal,,2020,1,a,many,\nTotal,,,1,a,3,".encode()]
    job = landing.FileIngestionJob(spark, folder)
    for download_id, body in enumerate(bodies):
        write_to_inbox(
            inbox,
            DOWNLOADS,
            [(download_id, 589, "", download_timestamp(download_id), body)],
        )
        job.catch_up(inbox)
    assert collect_sorted_rows(job.landed(), "id_descarga", "tempo", "dato_n") == [
        (1, 2020, None)
    ]
    assert collect_sorted_rows(job.skipped(), "id_descarga", "line_no", "reason") == [
        (0, 0, "bad_header"),
        (1, 2, "missing_key"),
    ]


def test_merge_on_read_table_keeps_all_keys_across_snapshots_and_retries(spark, folder):
    table = Table("pairs", {"key": "int", "value": "int"}, key=("key",))
    mor_table = MergeOnReadTable(spark, folder, table, batches_per_generation=2)
    expected = {}
    for batch_id in range(7):
        changes = {batch_id: batch_id, 99: batch_id % 2 or None}
        if batch_id == 4:
            # Simulate a snapshot that failed right after creating its directory.
            Path(folder, table.name, "generation-4").mkdir()
        for _ in range(2):
            mor_table.update(make_df(spark, table, changes.items()), batch_id)
        expected |= changes
        assert dict(collect_sorted_rows(mor_table.read())) == expected
    assert not any("generation-2" in file for file in mor_table.read().inputFiles())


def test_ordered_table_keeps_latest_version_across_snapshots_and_retries(spark, folder):
    table = Table("versions", {"key": "int", "version": "int"}, key=("key",))
    mor_table = OrderedMergeOnReadTable(spark, folder, table, ["version"])
    for batch_id in (0, 100, 100, 200):
        mor_table.update(
            make_df(spark, table, [(1, -batch_id), (2, batch_id)]), batch_id
        )
        assert collect_sorted_rows(mor_table.read()) == [(1, 0), (2, batch_id)]
    assert not any("generation-0" in file for file in mor_table.read().inputFiles())


def test_large_merge_on_read_table_has_bounded_partition_sizes(spark, folder, set_conf):
    set_conf({"spark.sql.shuffle.partitions": "1"})
    mor_table = MergeOnReadTable(
        spark, folder, Table("ids", {"id": "bigint"}, key=("id",))
    )
    mor_table.update(spark.range(1_500_000), 0)
    partition_counts_df = mor_table.read().groupBy(F.spark_partition_id()).count()
    sizes = [size for (size,) in collect_sorted_rows(partition_counts_df, "count")]
    assert sum(sizes) == 1_500_000 and max(sizes) < 1_000_000
