"""Tests for the dashboard sheets, using small hand-written datasets."""

import pytest

from censario.model.tables import BIRTHS, GAZETTEER, POPULATION
from censario.plans.dashboard import breakdowns, districts, sheets
from censario.plans.loading.calendar import build_daily_calendar
from tests.rows import make_df, year_start, make_municipalities_df, collect_sorted_rows


def make_totals_df(spark, totals, fact=POPULATION):
    return make_df(
        spark,
        fact,
        [(year_start(year), code, n, None, None) for year, code, n in totals],
    )


def test_kpis_and_shares_use_latest_year(spark):
    population = make_totals_df(
        spark, [(2024, 1, 1), (2025, 1, 13956), (2025, 2, 947), (2025, 3, 9781)]
    )
    municipalities = make_municipalities_df(spark, 1, 2, 3)
    assert collect_sorted_rows(sheets.overall_population(population)) == [(2025, 24684)]
    assert collect_sorted_rows(
        sheets.focus_population(population, municipalities, "Place 1")
    ) == [(2025, 13956)]
    shares = dict(
        collect_sorted_rows(
            sheets.population_shares(population, municipalities), "nombre", "share"
        )
    )
    assert shares["Place 1"] == pytest.approx(0.5654, abs=5e-5)
    assert shares["Place 2"] == 0.038364932749959488


def test_focus_does_not_fall_back_to_an_older_year(spark):
    population = make_totals_df(spark, [(2024, 1, 10), (2025, 2, 20)])
    focus = sheets.focus_population(
        population, make_municipalities_df(spark, 1, 2), "Place 1"
    )
    assert collect_sorted_rows(focus) == [(2025, None)]


def test_shares_are_null_when_total_population_is_zero(spark):
    shares = sheets.population_shares(
        make_totals_df(spark, [(2025, 1, 0)]), make_municipalities_df(spark, 1)
    )
    assert collect_sorted_rows(shares, "population", "share") == [(0, None)]


def test_growth_uses_previous_available_year_even_if_hidden(spark):
    population = make_totals_df(spark, [(2020, 1, 100), (2021, 1, 90), (2023, 1, 95)])
    assert collect_sorted_rows(sheets.population_growth(population, [2020, 2021])) == [
        (2023, 5)
    ]
    assert collect_sorted_rows(sheets.population_growth(population, [2020, 2023])) == [
        (2021, -10)
    ]
    assert sheets.population_growth(population).count() == 3


def test_latest_year_is_computed_independently_per_table(spark):
    population = make_totals_df(spark, [(2024, 1, None)])
    births = make_totals_df(spark, [(2023, 1, -1)], BIRTHS)
    years = sheets.latest_years(build_daily_calendar(spark), population, births)
    assert collect_sorted_rows(years) == [(2025, 2024, 2023)]


def test_trend_is_sorted_by_year_without_gap_filling(spark):
    population = make_totals_df(
        spark, [(2024, 1, 3), (2004, 1, 1), (2010, 2, 9), (2011, 1, 2)]
    )
    trend = sheets.population_trend(
        population,
        build_daily_calendar(spark),
        make_municipalities_df(spark, 1, 2),
        ["Place 1"],
    )
    assert [(row.anio, row.population) for row in trend.collect()] == [
        (2004, 1),
        (2011, 2),
        (2024, 3),
    ]


def test_joining_facts_does_not_drop_or_duplicate_rows(spark):
    population = make_totals_df(spark, [(2003, 1, 10), (2003, 2, 20), (2004, 1, 30)])
    births = make_totals_df(spark, [(2002, 1, 1), (2003, 1, 2), (2003, 2, -1)], BIRTHS)
    gazetteer = make_df(
        spark, GAZETTEER, [(1, "a", "Alta", None), (2, "b", "Alta", None)]
    )
    joined_df = breakdowns.district_births_and_population(
        population, births, build_daily_calendar(spark), gazetteer
    )
    assert collect_sorted_rows(joined_df.drop("comarca")) == [
        (2002, None, 1, 1),
        (2003, 30, 1, 2),
        (2004, 30, None, None),
    ]


def test_district_refresh_overwrites_all_three_outputs(spark, tmp_path):
    gazetteer_rows = [
        (1, "a", "Alta", None),
        (2, "b", "Alta", None),
        (3, "c", "Baixa", None),
    ]
    totals = [(2024, 1, 50), (2025, 1, 10), (2025, 2, 30), (2023, 3, 7)]
    for population_rows in (totals[:1], totals):
        inputs = make_totals_df(spark, population_rows), make_df(
            spark, GAZETTEER, gazetteer_rows
        )
        kpis_df = districts.publish_district_dashboards(*inputs, str(tmp_path))

    def read_output(name, *columns):
        return collect_sorted_rows(spark.read.parquet(str(tmp_path / name)), *columns)

    assert collect_sorted_rows(
        kpis_df, "comarca", "anio", "population_change", "focus_name"
    ) == [
        ("Alta", 2025, -10, "b"),
        ("Baixa", 2023, None, "c"),
    ]
    assert read_output("district_trends", "nombre", "anio", "is_focus") == [
        ("a", 2024, False),
        ("a", 2025, False),
        ("b", 2025, True),
        ("c", 2023, True),
    ]
    assert read_output("district_shares", "nombre", "share") == [
        ("a", 0.25),
        ("b", 0.75),
        ("c", 1.0),
    ]
