"""Tests for the load rules, each using a minimal set of rows."""

import datetime as dt
import math
import os
import shutil
from pathlib import Path

import pytest
from pyspark import TaskContext

from censario.model import tables
from censario.model.feeds import AGE_FEED, BIRTHS_FEED, DEATHS_FEED, POPULATION_FEED
from censario.operators.reporting import star_join
from censario.plans.loading import (
    by_download,
    corrections,
    dimensions,
    screening,
    summary,
)
from censario.plans.loading.calendar import build_daily_calendar, extend_calendar
from censario.plans.loading.facts import LoadReport, load_feed, reprocess_quarantine
from censario.plans.loading.runner import LoadFailedError, run_loads
from censario.plans.loading.screening import (
    InvalidLinesError,
    KnownKeys,
    get_quarantine_table,
)
from censario.plans.loading.setup import initialise_warehouse
from censario.sources.inputs import InputReader, MissingColumnsError
from censario.sources.warehouse import Warehouse, WarehouseUnreachableError
from tests.awkward_inputs import HEADER, write_table
from tests.rows import (
    make_downloads_df,
    make_df,
    year_start,
    make_known_keys,
    make_feed_line,
    make_municipalities_df,
    collect_sorted_rows,
)


@pytest.fixture(autouse=True)
def empty_tables(warehouse):
    warehouse.create(*tables.STAR_SCHEMA)


@pytest.fixture
def load(spark, warehouse):
    def run_load(feed, lines, **options) -> LoadReport:
        return load_feed(
            warehouse,
            feed,
            make_df(spark, feed, lines),
            make_known_keys(spark, 1, 2),
            **options,
        )

    return run_load


def list_data_files(warehouse, table) -> set[Path]:
    return set(Path(warehouse.path(table)).rglob("part-*.parquet"))


def test_duplicates_are_averaged_and_rounded_half_away_from_zero(load, warehouse):
    male_lines = [make_feed_line(2020, 1, "Homes", value) for value in (2, 3)]
    female_lines = [make_feed_line(2020, 1, "Mulleres", value) for value in (-2, -3)]
    load(POPULATION_FEED, male_lines + female_lines)
    assert collect_sorted_rows(warehouse.read(tables.POPULATION)) == [
        (year_start(2020), 1, None, 3, -3)
    ]


def test_population_ignores_missing_values(load, warehouse):
    lines = [
        make_feed_line(2020, 1, "Total", None),
        make_feed_line(2020, 1, "Homes", math.nan),
    ]
    assert load(POPULATION_FEED, lines) == LoadReport("feed_poblacion", 0, 0)


def test_births_distinguish_withheld_values_from_absent_values(load, warehouse):
    lines = [
        make_feed_line(2020, 1, "Total", None),
        make_feed_line(2020, 1, "Homes", 5),
    ]
    load(BIRTHS_FEED, [*lines, make_feed_line(2020, 1, "Homes", math.nan)])
    assert collect_sorted_rows(warehouse.read(tables.BIRTHS)) == [
        (year_start(2020), 1, -1, 2, None)
    ]


def test_first_write_wins_and_rerun_writes_no_files(load, warehouse):
    assert load(DEATHS_FEED, [make_feed_line(2020, 1, "Total", None)]).appended == 1
    files_before = list_data_files(warehouse, tables.DEATHS)
    assert load(DEATHS_FEED, [make_feed_line(2020, 1, "Total", 120)]).appended == 0
    assert list_data_files(warehouse, tables.DEATHS) == files_before
    assert collect_sorted_rows(warehouse.read(tables.DEATHS), "defunciones_total") == [
        (-1,)
    ]


def test_each_invalid_line_is_quarantined_once_with_its_reason(load, warehouse):
    invalid_lines = {
        "label_too_long": make_feed_line(2020, 1, "Total", 1, "x" * 21),
        "missing_key": make_feed_line(2020, None, "Total", 1, "0-4"),
        "missing_label": make_feed_line(2020, 1, "Total", 1, None),
        "unknown_municipality": make_feed_line(2020, 9, "Total", 1, "0-4"),
        "unknown_sex": make_feed_line(2020, 1, "total", 1, "0-4"),
        "value_out_of_range": make_feed_line(2020, 1, "Total", math.inf, "0-4"),
        "year_outside_calendar": make_feed_line(2000, 1, "Total", 1, "0-4"),
    }
    too_early_line = make_feed_line(1999, 1, "Total", 1, "0-4")
    valid_line = make_feed_line(2002, 1, "Total", 1, "0-4")
    lines = [*invalid_lines.values(), too_early_line, valid_line]
    assert load(AGE_FEED, lines) == LoadReport("feed_edad", 1, len(invalid_lines))
    assert load(AGE_FEED, lines) == LoadReport("feed_edad", 0, 0)
    quarantined_rows = collect_sorted_rows(
        warehouse.read(get_quarantine_table(AGE_FEED)), "reason", "id_fila"
    )
    assert quarantined_rows == [
        (reason, row[0]) for reason, row in invalid_lines.items()
    ]


def test_quarantine_lookup_is_limited_to_id_range_of_new_rejections(load, monkeypatch):
    lookup_counts = []
    original_join = screening.join_summary

    def counting_join(lines_df, quarantined_df, *args):
        lookup_counts.append(quarantined_df.count())
        return original_join(lines_df, quarantined_df, *args)

    monkeypatch.setattr(screening, "join_summary", counting_join)
    first_batch = [make_feed_line(2020, code, "Total", 1) for code in (7, 8, 9)]
    assert load(BIRTHS_FEED, first_batch).quarantined == 3
    assert (
        load(
            BIRTHS_FEED, [first_batch[-1], make_feed_line(2020, 1, "?", 1)]
        ).quarantined
        == 1
    )
    assert lookup_counts == [0, 1]


def test_strict_load_writes_no_fact_row_even_when_retried(load, warehouse):
    lines = [make_feed_line(2020, 1, "Total", 1), make_feed_line(2020, 9, "Total", 1)]
    for _ in range(2):
        with pytest.raises(InvalidLinesError):
            load(POPULATION_FEED, lines, strict=True)
    assert warehouse.read(tables.POPULATION).isEmpty()


def test_quarantined_lines_load_once_their_municipality_is_known(
    spark, load, warehouse
):
    duplicate_line = make_feed_line(2020, 9, "Total", 10, "0-4")
    load(
        AGE_FEED,
        [duplicate_line, duplicate_line, make_feed_line(2020, 9, "Total", 40, "0-4")],
    )
    assert (
        reprocess_quarantine(warehouse, AGE_FEED, make_known_keys(spark, 9)).appended
        == 1
    )
    assert collect_sorted_rows(
        warehouse.read(AGE_FEED.fact), "id_municipio", "poblacion_total"
    ) == [(9, 20)]


def test_new_labels_get_ids_after_max_id_in_arrival_order(spark, load, warehouse):
    warehouse.append(tables.AGE_GROUPS, make_df(spark, tables.AGE_GROUPS, [(7, "m")]))
    download_by_label = {"a": 3, "m": 1, "z": 2}
    load(
        AGE_FEED,
        [
            make_feed_line(2020, 1, "Total", 1, label, download=n)
            for label, n in download_by_label.items()
        ],
    )
    assert collect_sorted_rows(warehouse.read(tables.AGE_GROUPS)) == [
        (7, "m"),
        (8, "z"),
        (9, "a"),
    ]


def test_late_arriving_age_group_is_added_to_existing_slice_only_by_backfill(
    spark, load, warehouse
):
    load(AGE_FEED, [make_feed_line(2020, 1, "Total", 5, "0-4")])
    late_lines = [
        make_feed_line(2020, 1, "Total", 6, "0-4"),
        make_feed_line(2020, 1, "Total", 7, "5-9"),
    ]
    assert load(AGE_FEED, late_lines).appended == 0

    lines_df = make_df(
        spark, AGE_FEED, [*late_lines, make_feed_line(2020, 2, "Total", 8, "5-9")]
    )
    assert [
        corrections.backfill_labels(warehouse, AGE_FEED, lines_df) for _ in range(2)
    ] == [1, 0]
    assert collect_sorted_rows(warehouse.read(AGE_FEED.fact), "poblacion_total") == [
        (5,),
        (7,),
    ]


def test_load_order_of_disjoint_years_does_not_affect_fact_table(spark, tmp_path):
    batches = [
        [
            make_feed_line(2020, 1, "Total", 1, "0-4"),
            make_feed_line(2020, 2, "Homes", 2, "5-9"),
        ],
        [
            make_feed_line(2021, 1, "Total", 3, "5-9"),
            make_feed_line(2021, 1, "Total", 4, "10-14"),
        ],
    ]
    results = []
    for step in (1, -1):
        warehouse = Warehouse(spark, str(tmp_path / f"step {step}"))
        warehouse.create(AGE_FEED.fact, tables.AGE_GROUPS)
        for lines in batches[::step]:
            load_feed(
                warehouse,
                AGE_FEED,
                make_df(spark, AGE_FEED, lines),
                make_known_keys(spark, 1, 2),
            )
        joined_df = star_join(
            warehouse.read(AGE_FEED.fact), warehouse.read(tables.AGE_GROUPS)
        )
        results.append(collect_sorted_rows(joined_df.drop("id_grupo_edad")))
    assert results[0] == results[1] and len(results[0]) == 4


def test_interrupted_load_resumes_without_losing_rows_or_reassigning_ids(
    load, warehouse
):
    years, labels = (2019, 2020, 2021), ("5-9", "0-4")
    lines = [
        make_feed_line(year, 1, "Total", 1, label) for year in years for label in labels
    ]

    def interrupt_on_fact_commit(table):
        if table is AGE_FEED.fact:
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        load(AGE_FEED, lines, years_per_commit=1, on_commit=interrupt_on_fact_commit)
    assert (
        collect_sorted_rows(warehouse.read(AGE_FEED.fact), "id_fecha")
        == [(year_start(2019),)] * 2
    )

    assert load(AGE_FEED, lines[::-1]).appended == 4
    assert collect_sorted_rows(warehouse.read(tables.AGE_GROUPS)) == [
        (1, "5-9"),
        (2, "0-4"),
    ]
    fact_rows = collect_sorted_rows(
        warehouse.read(AGE_FEED.fact), "id_fecha", "id_grupo_edad"
    )
    assert fact_rows == [
        (year_start(year), age_group_id) for year in years for age_group_id in (1, 2)
    ]


def test_single_year_load_can_be_interrupted_between_slices(load, warehouse):
    labels = {1: ["0-4"], 2: ["0-4", "5-9", "10-14"]}
    lines = [
        make_feed_line(2020, code, "Total", 1, label)
        for code in labels
        for label in labels[code]
    ]

    def interrupt_on_fact_commit(table):
        if table is AGE_FEED.fact:
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        load(AGE_FEED, lines, n_commits=2, on_commit=interrupt_on_fact_commit)
    assert collect_sorted_rows(warehouse.read(AGE_FEED.fact), "id_municipio") == [(1,)]
    assert load(AGE_FEED, lines).appended == 3


def test_load_scans_feed_at_most_twice(spark, warehouse):
    def count_scans(lines) -> float:
        n_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                n_read.add(batch.num_rows)
                yield batch

        lines_df = make_df(spark, AGE_FEED, lines)
        load_feed(
            warehouse,
            AGE_FEED,
            lines_df.mapInArrow(count_rows, lines_df.schema),
            make_known_keys(spark, 1),
        )
        return n_read.value / len(lines)

    assert (
        count_scans(
            [make_feed_line(2020, code, "Total", 1, "0-4") for code in (1, 9, None)]
        )
        == 2
    )
    assert count_scans([make_feed_line(2021, 1, "Total", 1, "0-4")]) == 1
    assert warehouse.read(AGE_FEED.fact).count() == 2


def test_new_labels_and_unknown_codes_are_found_in_one_summary_scan(
    spark, load, monkeypatch
):
    n_read = spark.sparkContext.accumulator(0)
    original_materialise = summary.materialise

    def count_rows(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    def counting_materialise(df, purpose):
        materialised_df = original_materialise(df, purpose)
        return materialised_df.mapInArrow(count_rows, materialised_df.schema)

    monkeypatch.setattr(summary, "materialise", counting_materialise)
    lines = [make_feed_line(2020, code, "Total", 1, "0-4") for code in (1, 9)]
    n_read_at_commit = {}
    load(
        AGE_FEED,
        lines,
        on_commit=lambda table: n_read_at_commit.update({table: n_read.value}),
    )
    assert n_read_at_commit[tables.AGE_GROUPS] == len(lines)


@pytest.mark.parametrize(
    "stored", [[], [(1, "0-4"), (2, ""), (3, "no place")]], ids=["new", "old"]
)
def test_unknown_municipality_is_reported_only_for_otherwise_valid_lines(
    spark, load, warehouse, stored
):
    # The malformed lines are synthetic test data.
    invalid_lines = [
        ("unknown_municipality", make_feed_line(2020, 5, "Total", None, "0-4"))
    ] * 2 + [
        ("unknown_municipality", make_feed_line(2020, 6, "Total", 1, "")),
        ("missing_label", make_feed_line(2020, 6, "Total", 1, None)),
        ("missing_label", make_feed_line(2020, 7, "Total", 1, None)),
        ("label_too_long", make_feed_line(2020, 8, "Total", 1, "x" * 21)),
        ("missing_key", make_feed_line(None, 9, "Total", 1, "no year")),
        ("missing_key", make_feed_line(2020, None, "Total", 1, "no place")),
    ]
    warehouse.append(tables.AGE_GROUPS, make_df(spark, tables.AGE_GROUPS, stored))
    lines = [
        *(row for _, row in invalid_lines),
        make_feed_line(2020, 1, "Total", 1, "0-4"),
    ]
    assert load(AGE_FEED, lines) == LoadReport("feed_edad", 1, len(invalid_lines))
    quarantined_rows = collect_sorted_rows(
        warehouse.read(get_quarantine_table(AGE_FEED)), "id_fila", "reason"
    )
    assert quarantined_rows == [(row[0], reason) for reason, row in invalid_lines]
    assert collect_sorted_rows(warehouse.read(tables.AGE_GROUPS)) == [
        (1, "0-4"),
        (2, ""),
        (3, "no place"),
    ]


def test_corrections_accept_existing_label_of_any_length(spark, warehouse):
    long_label = "85 anos e máis, sen especificar"
    warehouse.append(
        tables.AGE_GROUPS,
        make_df(spark, tables.AGE_GROUPS, [(1, "0-4"), (2, long_label)]),
    )
    warehouse.append(
        AGE_FEED.fact,
        make_df(spark, AGE_FEED.fact, [(year_start(2020), 1, 1, 5, 2, 3)]),
    )
    lines_df = make_df(
        spark, AGE_FEED, [make_feed_line(2020, 1, "Total", 7, long_label)]
    )
    assert corrections.backfill_labels(warehouse, AGE_FEED, lines_df) == 1
    corrections.reload_year(
        warehouse, AGE_FEED, lines_df, make_known_keys(spark, 1), 2020
    )
    assert collect_sorted_rows(warehouse.read(AGE_FEED.fact)) == [
        (year_start(2020), 1, 2, 7, None, None)
    ]


def test_files_staged_by_killed_write_are_not_committed_later(
    spark, load, warehouse, tmp_path
):
    killed_warehouse = Warehouse(spark, str(tmp_path / "killed"))
    killed_warehouse.append(
        tables.BIRTHS,
        make_df(spark, tables.BIRTHS, [(year_start(2020), 1, 4, None, None)]),
    )
    staging_dir = Path(
        warehouse.path(tables.BIRTHS), "_temporary", "0", "task_1_0001_m_000000"
    )
    shutil.copytree(killed_warehouse.path(tables.BIRTHS), staging_dir)

    load(BIRTHS_FEED, [make_feed_line(2020, 1, "Total", 4)])
    assert collect_sorted_rows(warehouse.read(tables.BIRTHS)) == [
        (year_start(2020), 1, 4, None, None)
    ]


def test_task_retry_after_write_creates_no_duplicates(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made up for the test")

    df = make_municipalities_df(spark, *range(100))
    warehouse.append(
        tables.MUNICIPALITIES, df.mapInArrow(fail_first_attempt, df.schema)
    )
    assert collect_sorted_rows(
        warehouse.read(tables.MUNICIPALITIES)
    ) == collect_sorted_rows(df)


def test_slices_are_not_split_across_files(spark, warehouse, set_conf):
    set_conf(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxRecordsPerFile": "7",
        }
    )
    rows = [
        (year_start(2020), code, age_group_id, 1, 1, 0)
        for age_group_id in range(19)
        for code in range(30)
    ]
    warehouse.append(AGE_FEED.fact, make_df(spark, AGE_FEED.fact, rows))
    file_dfs = [
        spark.read.parquet(str(file))
        for file in list_data_files(warehouse, AGE_FEED.fact)
    ]
    assert len(file_dfs) > 1
    assert sum(df.select("id_municipio").distinct().count() for df in file_dfs) == 30


def test_reload_does_not_rewrite_partitions_of_other_years(spark, warehouse):
    existing_rows = [
        (date, 1, 1, 1, 0)
        for date in (year_start(2020), year_start(2021), dt.date(2021, 7, 1))
    ]
    warehouse.append(tables.BIRTHS, make_df(spark, tables.BIRTHS, existing_rows))
    (untouched_file,) = (
        f for f in list_data_files(warehouse, tables.BIRTHS) if "2020" in f.parent.name
    )

    def reload(lines):
        lines_df = make_df(spark, BIRTHS_FEED, lines)
        corrections.reload_year(
            warehouse, BIRTHS_FEED, lines_df, make_known_keys(spark, 1, 2), 2021
        )
        return collect_sorted_rows(
            warehouse.read(tables.BIRTHS), "id_fecha", "id_municipio"
        )

    lines = [make_feed_line(2020, 2, "Total", 9), make_feed_line(2021, 2, "Total", 9)]
    assert (
        reload(lines) == reload(lines) == [(year_start(2020), 1), (year_start(2021), 2)]
    )
    assert reload([]) == [(year_start(2020), 1)]
    assert untouched_file.exists()


def test_merge_rewrites_only_years_with_changed_rows(spark, warehouse):
    existing_rows = [(year_start(2020), 1, 8, 4, 4), (year_start(2021), 1, -1, 3, 2)]
    warehouse.append(tables.BIRTHS, make_df(spark, tables.BIRTHS, existing_rows))
    (untouched_file,) = (
        f for f in list_data_files(warehouse, tables.BIRTHS) if "2020" in f.parent.name
    )
    lines = [
        make_feed_line(2020, 2, "Total", 1),
        make_feed_line(2021, 1, "Total", 5, download=2),
        make_feed_line(2021, 1, "Total", 6, download=1),
        make_feed_line(2021, 1, "Homes", None, download=3),
    ]
    merge_args = (
        warehouse,
        BIRTHS_FEED,
        make_df(spark, BIRTHS_FEED, lines),
        make_known_keys(spark, 1, 2),
    )
    assert [corrections.merge_revisions(*merge_args) for _ in range(2)] == [2, 0]
    assert collect_sorted_rows(warehouse.read(tables.BIRTHS)) == [
        (year_start(2020), 1, 8, 4, 4),
        (year_start(2020), 2, 1, None, None),
        (year_start(2021), 1, 5, 3, 2),
    ]
    assert untouched_file.exists()


def test_rejected_download_writes_nothing_and_later_download_loads_its_slices(
    spark, warehouse
):
    lines = [
        make_feed_line(2020, 1, "Total", 1, download=1),
        make_feed_line(2020, 9, "Total", 1, download=1),
        make_feed_line(2020, 1, "Total", None, download=2),
        make_feed_line(2020, 1, "Total", 3, download=3),
    ]
    status_df = by_download.load_downloads_atomically(
        warehouse,
        BIRTHS_FEED,
        make_df(spark, BIRTHS_FEED, lines),
        make_known_keys(spark, 1),
    )
    assert collect_sorted_rows(
        status_df, "id_descarga", "n_bad_place", "accepted", "n_written"
    ) == [
        (1, 1, False, 0),
        (2, 0, True, 1),
        (3, 0, True, 0),
    ]
    assert collect_sorted_rows(warehouse.read(tables.BIRTHS)) == [
        (year_start(2020), 1, -1, None, None)
    ]


def test_file_load_quarantines_files_and_lines(spark, warehouse):
    # The malformed records are synthetic test data.
    records = [
        "Total,,2020,1,a,5,",
        "Total,,2020,9,a,5,",
        "Total,,2020,1,a,five,",
        'Total,"cut',
    ]
    downloads_df = make_downloads_df(spark, "<html>", "\n".join([HEADER, *records]))
    for _ in range(2):
        by_download.load_files(
            warehouse, POPULATION_FEED, downloads_df, make_known_keys(spark, 1)
        )
    assert collect_sorted_rows(warehouse.read(tables.POPULATION)) == [
        (year_start(2020), 1, 5, None, None)
    ]
    quarantined_df = warehouse.read(by_download.FILE_QUARANTINE)
    assert collect_sorted_rows(quarantined_df, "id_descarga", "line_no", "reason") == [
        (1, 0, "bad_header"),
        (2, 2, "unknown_municipality"),
        (2, 3, "unreadable_dato_n"),
        (2, 4, "unclosed_quote"),
    ]


def test_rejected_dimension_members_are_recorded_once(spark, warehouse):
    warehouse.append(tables.MUNICIPALITIES, make_municipalities_df(spark, 1))
    names = {1: "Renamed", 2: "Place 1", 3: "Twin", 4: "Twin"}
    lines = [
        make_feed_line(2020, code, "Total", 1, None, name=name)
        for code, name in names.items()
    ]
    lines_df = make_df(spark, AGE_FEED, lines)
    for _ in range(2):
        dimensions.record_rejected_members(
            warehouse, dimensions.register_municipalities(warehouse, lines_df)
        )
        dimensions.record_rejected_members(
            warehouse, dimensions.sync_dimension(warehouse, AGE_FEED, lines_df)
        )
    assert collect_sorted_rows(warehouse.read(tables.MUNICIPALITIES)) == [
        (1, "Place 1"),
        (3, "Twin"),
    ]
    assert collect_sorted_rows(warehouse.read(dimensions.REJECTED_MEMBERS)) == [
        ("dim_grupo_edad", None, None, "missing_label"),
        ("dim_municipio", 2, "Place 1", "name_taken"),
        ("dim_municipio", 4, "Twin", "name_taken"),
    ]


def test_calendar_is_extended_by_whole_years(spark, warehouse):
    warehouse.append(tables.CALENDAR, build_daily_calendar(spark, range(2023, 2024)))
    lines_df = make_df(
        spark,
        POPULATION_FEED,
        [make_feed_line(y, 1, "Total", 1) for y in (24, 2023, 2028)],
    )
    assert [extend_calendar(warehouse, lines_df) for _ in range(2)] == [366, 0]
    assert KnownKeys.stored_in(warehouse).years == [2023, 2028]
    leap_day_df = warehouse.read(tables.CALENDAR).filter("mes = 2 AND dia = 29")
    assert collect_sorted_rows(leap_day_df) == [
        (dt.date(2028, 2, 29), 2028, 2, "Febrero", "Febreiro", 29, 1)
    ]


def test_setup_is_idempotent_and_later_loads_are_visible_in_sql(spark, tmp_path):
    warehouse = Warehouse(
        spark, os.path.relpath(tmp_path / "it's here"), schema="population_test"
    )
    assert [
        initialise_warehouse(warehouse, make_municipalities_df(spark, 1))
        for _ in range(2)
    ] == [12 + 8766 + 1, 0]
    lines_df = make_df(spark, POPULATION_FEED, [make_feed_line(2020, 1, "Total", 7)])
    load_feed(warehouse, POPULATION_FEED, lines_df, KnownKeys.stored_in(warehouse))
    result_df = spark.sql("""SELECT anio, nombre, poblacion_total
        FROM population_test.fact_poblacion
        JOIN population_test.dim_fecha USING (id_fecha)
        JOIN population_test.dim_municipio USING (id_municipio)""")
    assert collect_sorted_rows(result_df) == [(2020, "Place 1", 7)]


def test_failed_feed_keeps_earlier_loads_and_skips_later_ones(
    spark, warehouse, tmp_path
):
    write_table(tmp_path, POPULATION_FEED.table, [make_feed_line(2020, 1, "Total", 7)])
    write_table(tmp_path, BIRTHS_FEED.table.only("id_fila", "tempo"), [(1, 2020)])
    write_table(tmp_path, DEATHS_FEED.table, [make_feed_line(2020, 1, "Total", 7)])

    with pytest.raises(LoadFailedError) as exc_info:
        run_loads(
            warehouse,
            make_municipalities_df(spark, 1),
            InputReader(spark, str(tmp_path)).lines,
        )
    assert exc_info.value.loaded == [LoadReport("feed_poblacion", 1, 0)]
    assert exc_info.value.failed == "feed_nacimientos"
    assert exc_info.value.skipped == ["feed_defunciones", "feed_edad", "feed_lugar"]
    assert isinstance(exc_info.value.__cause__, MissingColumnsError)
    assert "dato_n" in str(exc_info.value.__cause__)
    assert warehouse.read(tables.DEATHS).isEmpty()


def test_unreachable_warehouse_fails_before_any_feed_is_read(spark, tmp_path):
    (tmp_path / "file").write_text("in the way")
    warehouse = Warehouse(spark, str(tmp_path / "file" / "warehouse"))
    with pytest.raises(WarehouseUnreachableError):
        run_loads(
            warehouse,
            make_municipalities_df(spark, 1),
            lambda feed: pytest.fail("a feed was read"),
        )
