"""End-to-end CLI tests, from CSV or service ingestion through to the dashboard."""

import re
import shutil

import pytest

from censario.catalogue import JOBS
from censario.cli import main
from censario.model import tables
from censario.model.feeds import AGE_FEED, BIRTHS_FEED, DEATHS_FEED, POPULATION_FEED
from tests.awkward_inputs import HEADER, write_table
from tests.rows import make_df, year_start, make_feed_line, collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path, warehouse):
    """Return a CLI runner that uses the test warehouse and an input folder with two municipalities."""
    write_table(tmp_path, tables.MUNICIPALITIES, [(1, "Fulxén"), (2, "Drovaña, A")])

    def run_command(name: str, *options) -> int:
        input_args = ["--inputs", tmp_path] if name in ("load", "correct") else []
        arguments = [name, "--warehouse", warehouse.location, *input_args, *options]
        return main(list(map(str, arguments)), spark)

    return run_command


def write_csv(path, *lines) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines), encoding="latin-1")


def test_named_jobs_read_from_loaded_warehouse(spark, run, tmp_path):
    write_table(tmp_path, tables.GAZETTEER, [(1, "Fulxén", "Alta", "Norte")])
    values_by_feed = {POPULATION_FEED: 2000, BIRTHS_FEED: 10, DEATHS_FEED: 30}
    for feed, value in values_by_feed.items():
        write_table(tmp_path, feed.table, [make_feed_line(2026, 1, "Total", value)])
    assert (
        run(
            "load",
            "--last-year",
            2026,
            "--feeds",
            *(feed.name for feed in values_by_feed),
        )
        == 0
    )

    def run_job(job: str, *options):
        assert run("run", job, "--output", tmp_path / "out", *options) == 0
        return spark.read.parquet(str(tmp_path / "out" / job))

    assert collect_sorted_rows(
        run_job("drill_across"), "anio", "population", "births"
    ) == [(2026, 2000, 10)]
    rates = collect_sorted_rows(
        run_job("vital_rates"), "comarca", "birth_rate", "death_rate"
    )
    assert rates == [("Alta", 5, 15)]
    write_table(
        tmp_path, POPULATION_FEED.table, [make_feed_line(2026, 1, "Total", 2100)]
    )
    assert run_job("ignored_revisions", "--inputs", tmp_path).count() == 1


def test_correct_merge_labels_and_compare_on_loaded_warehouse(
    run, tmp_path, warehouse, caplog
):
    def write_age_feed(**totals: int) -> None:
        lines = [
            make_feed_line(2020, 1, "Total", total, label)
            for label, total in totals.items()
        ]
        write_table(
            tmp_path,
            AGE_FEED.table,
            [*lines, make_feed_line(2020, 9, "Total", 1, "TOTAL")],
        )

    def run_and_collect_facts(*command) -> list[tuple]:
        assert run(*command) == 0
        return collect_sorted_rows(
            warehouse.read(AGE_FEED.fact), "id_grupo_edad", "poblacion_total"
        )

    write_age_feed(Total=10)
    assert run_and_collect_facts("load", "--feeds", AGE_FEED.name) == [(1, 10)]
    backup = shutil.copytree(warehouse.location, tmp_path / "backup")
    write_age_feed(Total=20, TOTAL=30)
    assert run_and_collect_facts("correct", AGE_FEED.name, "--backfill") == [
        (1, 10),
        (2, 30),
    ]
    assert run_and_collect_facts("correct", AGE_FEED.name, "--reload", 2020) == [
        (1, 20),
        (2, 30),
    ]
    assert run_and_collect_facts("merge-labels") == [(1, 25)]
    assert run("compare", "--other", backup, "--output", tmp_path / "out") == 1
    assert "fact_poblacion_edad: 1 keys are changed" in caplog.text


def test_load_from_service(run, tmp_path, warehouse):
    response_path = tmp_path / "service" / "143" / "2:1:2:3:4:5,9915:1:2"
    records = ["Total,,2026,1,,NA,..,Resto do país", "Total,,2026,1,,4,4,Estranxeiro"]
    write_csv(response_path, f"{HEADER},Lugar de nacemento", *records)
    service_url = (tmp_path / "service").as_uri()
    assert (
        run(
            "load",
            "--service",
            service_url,
            "--feeds",
            "feed_lugar",
            "--last-year",
            2026,
        )
        == 0
    )
    labels = collect_sorted_rows(warehouse.read(tables.BIRTHPLACE_GROUPS))
    assert labels == [(1, "Resto do país"), (2, "Estranxeiro")]
    assert collect_sorted_rows(warehouse.read(tables.POPULATION_BY_BIRTHPLACE)) == [
        (year_start(2026), 1, 1, -1, None, None),
        (year_start(2026), 1, 2, 4, None, None),
    ]


def test_follow_resumes_from_previous_run(spark, run, tmp_path):
    assert run("load", "--feeds") == 0
    for year in (2024, 2025):
        landing_dir = tmp_path / "inbox" / BIRTHS_FEED.name / str(year)
        landing_dir.mkdir(parents=True)
        write_table(
            landing_dir, BIRTHS_FEED.table, [make_feed_line(year, 1, "Total", None)]
        )
        assert (
            run(
                "follow",
                BIRTHS_FEED.name,
                "--inbox",
                tmp_path / "inbox",
                "--schema",
                "f",
            )
            == 0
        )
    stored_rows = collect_sorted_rows(
        spark.table("f.fact_nacimientos"), "id_fecha", "nacimientos_total"
    )
    assert stored_rows == [(year_start(2024), -1), (year_start(2025), -1)]


def test_release_loads_quarantined_rows_after_calendar_is_extended(
    run, tmp_path, warehouse
):
    write_table(tmp_path, BIRTHS_FEED.table, [make_feed_line(2026, 1, "Total", 3)])
    assert run("load", "--feeds", BIRTHS_FEED.name) == 0
    assert warehouse.read(tables.BIRTHS).isEmpty()
    assert run("load", "--feeds", "--last-year", 2026) == 0
    assert run("release", "--feeds", BIRTHS_FEED.name) == 0
    assert collect_sorted_rows(warehouse.read(tables.BIRTHS)) == [
        (year_start(2026), 1, 3, None, None)
    ]


def test_rejects_inputs_that_violate_constraints_or_schema(run, tmp_path, caplog):
    write_table(tmp_path, tables.MUNICIPALITIES, [(1, "Twin"), (2, "Twin")])
    assert run("load") == 1
    assert "unique (nombre) is broken" in caplog.text

    landing_dir = tmp_path / "in box" / BIRTHS_FEED.name
    landing_dir.mkdir(parents=True)
    write_table(landing_dir, BIRTHS_FEED.table.only("id_fila"), [(1,)])
    assert run("follow", BIRTHS_FEED.name, "--inbox", landing_dir.parent) == 1
    assert "dato_n" in caplog.text


def test_load_fails_when_only_download_is_an_error_page(run, tmp_path, caplog):
    write_csv(tmp_path / "csv" / "589" / "july.csv", "<html>")
    assert run("load", "--csv", tmp_path / "csv") == 1
    assert "feed_poblacion has 1 unreadable downloads" in caplog.text


def test_audit_reports_each_constraint_violation(spark, run, warehouse, caplog):
    warehouse.create(*tables.STAR_SCHEMA)
    invalid_rows_by_table = {
        tables.MUNICIPALITIES: [(1, "Twin"), (2, "Twin"), (3, None), (4, "x" * 101)],
        tables.BIRTHS: [(year_start(2020), code, 1, 1, 0) for code in (1, 1, 9)],
    }
    for table, rows in invalid_rows_by_table.items():
        warehouse.append(table, make_df(spark, table, rows))
    assert run("audit") == 1
    assert sorted(caplog.messages) == [
        "dim_municipio: max_length (nombre) is broken by 1 rows",
        "dim_municipio: not_null (nombre) is broken by 1 rows",
        "dim_municipio: unique (nombre) is broken by 2 rows",
        "fact_nacimientos: foreign_key (id_fecha) is broken by 3 rows",
        "fact_nacimientos: foreign_key (id_municipio) is broken by 1 rows",
        "fact_nacimientos: primary_key (id_fecha,id_municipio) is broken by 2 rows",
    ]


def test_jobs_are_listed_and_run_by_name(spark, data_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    command = ["run", "kpi_data_year", "--inputs", data_dir, "--output", str(tmp_path)]
    assert main(command, spark) == 0
    assert (
        spark.read.parquet(str(tmp_path / "kpi_data_year")).first().calendar_year
        == 2025
    )
