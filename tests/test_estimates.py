"""Tests for jobs with no reference SQL, validated by brute force or against held-out data."""

import math
import random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from censario.catalogue import JOBS, get_reference_sql
from censario.model import tables
from censario.model.feeds import AGE_FEED, FEEDS, POPULATION_FEED
from censario.model.vocabulary import AGE_BANDS
from censario.plans.demography.distribution import size_quantiles
from censario.plans.exchange.disclosure import merge_small_bands
from censario.plans.history.boundaries import harmonise_population
from censario.plans.models import births, depopulation, profiles, queries, scenarios
from censario.plans.models.raking import rake_age_tables
from censario.plans.quality.queries import approx_feed_profile
from censario.sources.inputs import read_tables
from tests.comparing import assert_same_rows, run_sql
from tests.rows import make_df, year_start, make_feed_line, collect_sorted_rows

JOBS_WITHOUT_SQL = [name for name, job in JOBS.items() if not get_reference_sql(job)]


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_edge_case_and_empty_inputs_give_finite_results(
    spark, awkward_dir, empty_dir, name
):
    edge_case_df, empty_input_df = (
        JOBS[name](spark, input_dir) for input_dir in (awkward_dir, empty_dir)
    )
    rows = edge_case_df.collect()
    assert rows and empty_input_df.dtypes == edge_case_df.dtypes
    values = (value for row in rows + empty_input_df.collect() for value in row)
    assert all(math.isfinite(value) for value in values if isinstance(value, float))


def test_feed_profile_is_within_five_percent(spark, data_dir):
    actual = {
        (row.feed, row.tempo): row
        for row in approx_feed_profile(spark, data_dir).collect()
    }
    for feed in FEEDS:
        cell_key_expr = " || '|' || ".join(feed.cell)
        exact_sql = f"""
            SELECT tempo, count(*) AS n_lines,
                count(*) - count(*) FILTER (NOT isnan(dato_n)) AS gaps,
                count(DISTINCT cod_espazo) AS places, count(DISTINCT {cell_key_expr}) AS cells
            FROM {feed.name} WHERE tempo IS NOT NULL GROUP BY tempo"""
        for expected in run_sql(exact_sql, data_dir).to_pylist():
            row = actual.pop((feed.name, expected["tempo"]))
            assert (row.n_lines, row.n_missing) == (
                expected["n_lines"],
                expected["gaps"],
            )
            assert row.approx_municipalities == pytest.approx(
                expected["places"], rel=0.05, abs=2
            )
            assert row.approx_cells == pytest.approx(expected["cells"], rel=0.05, abs=2)
    assert not actual


def test_size_quantiles_are_within_half_a_percent_of_rank(spark):
    sizes = np.sort(np.random.default_rng(0).lognormal(7, 2, 60_000).astype(int))
    rows = [
        (year_start(2020), code, int(size), 0, 0)
        for code, size in enumerate([*sizes, -1])
    ]
    random.Random(0).shuffle(rows)
    quantiles = size_quantiles(make_df(spark, tables.POPULATION, rows)).collect()
    assert [row.pct for row in quantiles] == [10, 25, 50, 75, 90, 99]
    for row in quantiles:
        low, high = np.percentile(sizes, [row.pct - 0.5, row.pct + 0.5])
        assert (
            row.n_municipalities == len(sizes) and low <= row.approx_population <= high
        )


def test_raking_matches_iterative_proportional_fitting(spark):
    rng = np.random.default_rng(0)
    cases = [
        (rng.integers(0, 50, (18, 3)), sex_totals)
        for sex_totals in ((400, 500), (1, 2**31 - 1))
    ]
    cases.append((rng.integers(0, 2, (18, 3)) * 1000, (9000, 3)))
    cases.append((np.array([[5, 2**31 - 1, 0]] * 18), (1, 2**31 - 1)))
    age_rows = [
        (year_start(2020), code, band, *map(int, counts))
        for code, (table, _) in enumerate(cases)
        for band, counts in enumerate(table)
    ]
    population_rows = [
        (year_start(2020), code, None, *sex_totals)
        for code, (_, sex_totals) in enumerate(cases)
    ]
    inputs = (
        make_df(spark, tables.POPULATION_BY_AGE, age_rows),
        make_df(spark, tables.AGE_GROUPS, enumerate(AGE_BANDS)),
        make_df(spark, tables.POPULATION, population_rows),
    )
    actual = np.array(
        [row[-2:] for row in collect_sorted_rows(rake_age_tables(*inputs))]
    ).reshape(len(cases), 18, 2)
    with pytest.raises(PySparkException, match="has not settled after 2 steps"):
        rake_age_tables(*inputs, max_steps=2).collect()

    for (table, sex_totals), result in zip(cases, actual):
        cells = table[:, 1:] + 0.5
        row_targets = table[:, 0] * (sum(sex_totals) / table[:, 0].sum())
        for _ in range(5000):
            cells *= (row_targets / np.maximum(cells.sum(axis=1), 1e-300))[:, None]
            cells *= sex_totals / cells.sum(axis=0)
        np.testing.assert_allclose(result, cells, rtol=1e-9)


def test_merged_bands_match_sequential_reference_implementation(spark):
    rng = np.random.default_rng(0)
    counts = [rng.poisson(mean, (18, 2)) for mean in (0, 0.2, 0.6, 1, 2, 5, 50)]
    counts.append(np.full((18, 2), 2**31 - 1))
    age_rows = [
        (year_start(2020), code, band, None, *map(int, sex_counts))
        for code, table in enumerate([*counts, counts[-2][:17], -counts[-2]])
        for band, sex_counts in enumerate(table)
    ]
    expected = []
    for code, table in enumerate(counts):
        group_starts = [0]
        for band in range(1, 19):
            if table[group_starts[-1] : band].sum(axis=0).min() >= 5:
                group_starts.append(band)
        # Drop the last start index because the trailing group is empty or below the threshold.
        group_starts.pop()
        if not group_starts:
            expected.append((year_start(2020), code, 0, None, None, None, "too_small"))
        for start, stop in zip(group_starts, [*group_starts[1:], None]):
            age_range, sex_counts = (5 * start, stop and 5 * stop - 1), table[
                start:stop
            ].sum(axis=0)
            expected.append(
                (year_start(2020), code, *age_range, *sex_counts, "published")
            )
    age_rows.append((year_start(2020), 10, 99, 50, 25, 25))
    expected += [
        (year_start(2020), code, 0, None, None, None, "incomplete")
        for code in (8, 9, 10)
    ]
    bands_df = make_df(spark, tables.AGE_GROUPS, enumerate(AGE_BANDS))
    merged_df = merge_small_bands(
        make_df(spark, tables.POPULATION_BY_AGE, age_rows), bands_df
    )
    assert collect_sorted_rows(merged_df) == expected


def collect_sample_profiles(spark, data_dir, min_population=1):
    (feed_df,) = read_tables(spark, data_dir, AGE_FEED.table)
    rows = profiles.build_latest_profiles(feed_df, min_population).collect()
    return {row.cod_espazo: np.array(row.profile) for row in rows}


def test_profiles_use_latest_complete_year(spark, awkward_dir):
    expected_sql = f"""
        WITH figures AS (
            SELECT cod_espazo, tempo, grupo_idade, round(avg(dato_n)) AS n
            FROM feed_edad
            WHERE sexo = 'Total' AND grupo_idade IN {AGE_BANDS} AND dato_n BETWEEN 0 AND 2147483647
            GROUP BY ALL
        )
        SELECT cod_espazo, tempo,
            sum(n) FILTER (grupo_idade IN {AGE_BANDS[-5:]}) / sum(n) AS elderly_share
        FROM figures GROUP BY cod_espazo, tempo HAVING count(*) = 18 AND sum(n) >= 350
        QUALIFY tempo = max(tempo) OVER (PARTITION BY cod_espazo)"""
    (feed_df,) = read_tables(spark, awkward_dir, AGE_FEED.table)
    actual_df = profiles.build_latest_profiles(feed_df, min_population=350).drop(
        "profile"
    )
    assert_same_rows(actual_df.toArrow(), run_sql(expected_sql, awkward_dir))


def test_approximate_nearest_neighbours_have_high_recall(spark, data_dir):
    vectors = collect_sample_profiles(spark, data_dir)
    neighbours = queries.approx_similar_municipalities(spark, data_dir).collect()
    all_vectors = np.stack(list(vectors.values()))
    kth_distance = {
        c: np.sort(np.linalg.norm(all_vectors - v, axis=1))[5]
        for c, v in vectors.items()
    }
    assert len(neighbours) == 5 * len(vectors)
    assert (
        np.mean(
            [row.distance <= kth_distance[row.cod_espazo] + 1e-12 for row in neighbours]
        )
        > 0.95
    )


def test_clusters_have_lower_inertia_than_elderly_share_quartiles(
    spark, data_dir, tmp_path
):
    vectors = collect_sample_profiles(spark, data_dir, min_population=100)
    clustered_df = queries.cluster_age_profiles(spark, data_dir, str(tmp_path))
    rows = clustered_df.orderBy("elderly_share").collect()
    points = np.stack([vectors[row.cod_espazo] for row in rows])
    cluster_ids = np.array([row.cluster_id for row in rows])

    def compute_inertia(groups):
        return sum(
            points[groups == g].var(axis=0).sum() * (groups == g).sum()
            for g in range(4)
        )

    assert compute_inertia(cluster_ids) < 0.5 * compute_inertia(
        np.arange(len(rows)) * 4 // len(rows)
    )
    for cluster in spark.read.parquet(str(tmp_path / "age_profile_clusters")).collect():
        members = points[cluster_ids == cluster.cluster_id]
        assert cluster.n_municipalities == len(members)
        np.testing.assert_allclose(cluster.mean_profile, members.mean(axis=0))


def test_birth_estimates_beat_global_rate_baseline_without_leakage(spark, data_dir):
    input_tables = (tables.POPULATION_BY_AGE, tables.AGE_GROUPS, tables.BIRTHS)
    features_df = births.build_birth_features(
        *read_tables(spark, data_dir, *input_tables)
    )
    estimates_df = births.predict_births(features_df, 2020)
    report = births.evaluate_estimates(estimates_df).first()
    assert report.n_known > 100 and report.model_error < 0.6 * report.simple_error

    masked_df = features_df.withColumn(
        "births", F.when(F.year("id_fecha") < 2020, F.col("births"))
    )
    masked_estimates_df = births.predict_births(masked_df, 2020)
    assert_same_rows(
        masked_estimates_df.drop("births").toArrow(),
        estimates_df.drop("births").toArrow(),
    )


def test_birth_model_changes_smoothly_with_training_set_size(spark):
    def make_sample(year: int, code: int, births: int | None = None) -> tuple:
        feature = 0.5 if code % 2 else -0.5
        return (
            year_start(year),
            code,
            200,
            100.0,
            [feature, 0.0],
            births or round(4 * math.exp(feature)),
        )

    schema = """id_fecha date, id_municipio bigint, women bigint, exposure double,
        traits array<double>, births int"""
    estimate_ratios = []
    for n_samples in (0, 19, 21):
        rows = [make_sample(2015, code) for code in range(n_samples)]
        rows += [
            make_sample(2015, 99, births=5000),
            make_sample(2020, 0),
            make_sample(2020, 1),
        ]
        features_df = spark.createDataFrame(rows, schema).coalesce(1).cache()
        (low,), (high,) = collect_sorted_rows(
            births.predict_births(features_df, 2020), "estimate"
        )
        estimate_ratios.append(high / low)
        assert tuple(births.build_training_report(features_df, 2020).first()) == (
            n_samples,
            1,
        )
    assert estimate_ratios[0] == pytest.approx(1)
    assert 2 < estimate_ratios[1] < estimate_ratios[2] < 1.05 * estimate_ratios[1]


def test_decline_risk_ranks_future_outcomes_without_leakage(spark, data_dir):
    facts = read_tables(
        spark, data_dir, tables.POPULATION, tables.BIRTHS, tables.DEATHS
    )
    risks_df = depopulation.predict_decline_risk(*facts, 2020)
    rows = risks_df.collect()
    positive_scores, negative_scores = (
        [r.risk for r in rows if r.declined is outcome] for outcome in (True, False)
    )
    auc = np.mean(np.sign(np.subtract.outer(positive_scores, negative_scores)) + 1) / 2
    assert auc > 0.8
    assert depopulation.compute_auc(risks_df).first().auc == pytest.approx(auc)

    truncated_facts = [
        fact.where(F.col("id_fecha") <= year_start(2020)) for fact in facts
    ]
    truncated_risks_df = depopulation.predict_decline_risk(*truncated_facts, 2020)
    assert_same_rows(
        truncated_risks_df.drop("declined").toArrow(),
        risks_df.drop("declined").toArrow(),
    )


@pytest.fixture(scope="module")
def forecast_from_2020(spark, data_dir):
    forecast_pdf = queries.forecast_population_scenarios(
        spark, data_dir, base_year=2020
    ).toPandas()
    return forecast_pdf.assign(people=forecast_pdf.hombres + forecast_pdf.mujeres)


def test_forecast_beats_naive_baseline_and_interval_covers_most_actuals(
    forecast_from_2020, data_dir
):
    forecast_pdf = forecast_from_2020.query(
        "area_level == 'municipio' and anio == 2025"
    )
    totals = forecast_pdf.pivot_table(
        "people", "id_municipio", "scenario", aggfunc="sum"
    )
    actuals_sql = """
        SELECT id_municipio, base.poblacion_total AS base, later.poblacion_total AS actual
        FROM fact_poblacion AS base JOIN fact_poblacion AS later USING (id_municipio)
        WHERE year(base.id_fecha) = 2020 AND year(later.id_fecha) = 2025 AND actual > 0"""
    backtest_pdf = (
        run_sql(actuals_sql, data_dir)
        .to_pandas()
        .join(totals, on="id_municipio")
        .dropna()
    )
    errors = (
        backtest_pdf[["medium", "base"]]
        .div(backtest_pdf.actual, axis=0)
        .sub(1)
        .abs()
        .median()
    )
    assert len(backtest_pdf) > 100 and errors["medium"] < 0.7 * errors["base"]
    assert (
        0.7
        < backtest_pdf.actual.between(backtest_pdf.low, backtest_pdf.high).mean()
        < 0.95
    )


def test_scenarios_are_ordered_and_sum_to_district_totals(forecast_from_2020):
    by_level = dict(list(forecast_from_2020.groupby("area_level")))
    cells = by_level["municipio"].pivot(
        index=["id_municipio", "anio", "age_from"], columns="scenario", values="people"
    )
    assert (
        (0 <= cells.low) & (cells.low <= cells.medium) & (cells.medium <= cells.high)
    ).all()
    group_cols = ["comarca", "scenario", "anio", "age_from"]
    sex_cols = ["hombres", "mujeres"]
    expected, actual = (
        by_level[level].groupby(group_cols)[sex_cols].sum()
        for level in ("municipio", "comarca")
    )
    np.testing.assert_allclose(actual, expected)


def test_every_municipality_has_a_forecast_despite_an_outlier_year(spark):
    population_rows = [
        (year_start(year), code, 1000, 0, 0)
        for year in range(2020, 2026)
        for code in (1, 2)
    ]
    population_rows += [
        (year_start(2003), 3, 500, 0, 0),
        (year_start(2052), 1, 1000, 0, 0),
    ]
    population = make_df(spark, tables.POPULATION, population_rows)
    assert scenarios.get_latest_well_covered_year(population) == 2025

    cells = [(sex, 10, band) for sex in ("Homes", "Mulleres") for band in AGE_BANDS]
    lines = [
        make_feed_line(year, code, *cell)
        for year, code in ((2025, 1), (2004, 4))
        for cell in cells
    ]
    vital_events = [
        make_df(spark, f, [(year_start(2005), 1, 9, 0, 0)])
        for f in (tables.BIRTHS, tables.DEATHS)
    ]
    gazetteer = make_gazetteer_df(spark, 1, 2, 3, 4, 5)
    forecast_df = scenarios.forecast_population(
        make_df(spark, AGE_FEED, lines), population, *vital_events, gazetteer, 2025
    )
    first_step_df = forecast_df.where("scenario = 'medium' AND anio = 2030")
    total_population = F.sum(F.col("hombres") + F.col("mujeres"))
    assert collect_sorted_rows(
        first_step_df.groupBy("id_municipio", "own_ages", "own_rates").agg(
            total_population
        )
    ) == [
        (None, None, None, pytest.approx(2860, rel=0.03)),
        (1, True, True, pytest.approx(1000, rel=0.03)),
        (2, False, False, pytest.approx(1000, rel=0.03)),
        (3, False, False, pytest.approx(500, rel=0.03)),
        (4, True, False, pytest.approx(360, rel=0.03)),
        (5, False, False, None),
    ]


def make_gazetteer_df(spark, *codes: int):
    return make_df(
        spark,
        tables.GAZETTEER,
        [(code, f"Place {code}", "Alta", None) for code in codes],
    )


def run_harmonisation(spark, lines, *codes: int):
    facts = [
        make_df(spark, fact, [])
        for fact in (tables.POPULATION, tables.BIRTHS, tables.DEATHS)
    ]
    feed_df = make_df(spark, POPULATION_FEED, lines)
    return harmonise_population(feed_df, *facts, make_gazetteer_df(spark, *codes))


def test_harmonised_totals_reconcile_with_published_totals(spark):
    lines, years = [], range(2005, 2021)
    for year in years:
        growing = 8000 * 1.03 ** (year - 2005)
        shrinking = 9000 * 0.98 ** (year - 2005)
        transferred = 0.3 * shrinking * (year < 2012)
        sizes = {
            1: growing - transferred,
            2: shrinking + transferred,
            3: 1000 if year < 2015 else 1400,
        }
        lines += [
            make_feed_line(year, code, "Total", round(size))
            for code, size in sizes.items()
        ]
        merger_sizes = {41: 6000, 42: 1000} if year < 2010 else {4: 7000}
        lines += [
            make_feed_line(year, code, "Total", size, name="Place 4")
            for code, size in merger_sizes.items()
        ]
    result_df = run_harmonisation(spark, lines, 1, 2, 3, 4)
    assert collect_sorted_rows(
        result_df.where("event IS NOT NULL"), "id_municipio", "event", "partner"
    ) == [
        (1, "transfer", 2),
        (2, "transfer", 1),
        (3, "unmatched_step", None),
        (4, "recoding", None),
    ]
    result_pdf = result_df.toPandas()
    assert set(result_pdf.query("id_municipio == 4").population) == {7000}
    totals = result_pdf.groupby("anio")[
        ["published", "population", "people_added"]
    ].sum()
    np.testing.assert_allclose(
        totals.people_added, [400 * (year < 2015) for year in years]
    )
    np.testing.assert_allclose(
        totals.population, totals.published + totals.people_added
    )


def test_harmonisation_corrects_recoding_transfer_and_entry_errors(spark):
    years = range(2005, 2021)
    transfer_year = 2012
    transfer_share = 0.25
    expected = {
        (code, year): size * (1 + rate) ** (year - 2005)
        for code, size, rate in (
            (1, 8000, 0.01),
            (2, 5000, 0.01),
            (3, 900, -0.02),
            (4, 3000, 0.06),
        )
        for year in years
    }
    published = dict(expected)
    for year in range(2005, transfer_year):
        published[1, year] -= transfer_share * expected[1, year]
        published[2, year] += transfer_share * expected[1, year]
    published[3, 2015] *= 10
    published[4, 2020] *= 10

    def get_published_code(code, year):
        return 33 if code == 3 and year < 2009 else code

    lines = [
        make_feed_line(
            year,
            get_published_code(code, year),
            "Total",
            int(size),
            name=f"Place {code}",
        )
        for (code, year), size in published.items()
    ]
    result_df = run_harmonisation(spark, lines, 1, 2, 3, 4)
    actual = {
        (row.id_municipio, row.anio): row.population for row in result_df.collect()
    }
    last_year_ratio = actual.pop((4, 2020)) / expected.pop((4, 2020))
    assert actual == pytest.approx(expected, rel=0.005) and 0.9 < last_year_ratio < 1.1
    assert collect_sorted_rows(
        result_df.where("event IS NOT NULL"), "id_municipio", "anio", "event"
    ) == [
        (1, transfer_year, "transfer"),
        (2, transfer_year, "transfer"),
        (3, 2009, "recoding"),
        (3, 2015, "entry_error"),
        (4, 2020, "entry_error"),
    ]
