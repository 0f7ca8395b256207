"""A cohort-component forecast by age and sex, with low, medium and high scenarios.

Each municipality starts from its latest published age structure, scaled to its population in the
base year. Every five-year step applies ageing, mortality, migration and fertility using its
estimated rates. Districts are aggregated from municipalities, so the two levels always agree.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censario.functions.ages import (
    advance_age_bands,
    band_start_age,
    population_in_age_range,
    with_first_band,
)
from censario.model.vocabulary import BAND_YEARS, FERTILE_AGES
from censario.operators.reshape import union_tagged
from censario.plans.models.rates import (
    SEX_COLUMNS,
    build_municipality_features,
    compute_relative_hazards,
    estimate_local_rates,
    estimate_pooled_rates,
)
from censario.plans.series import build_vital_series, get_yearly_population
from censario.storage import materialise

# Standard errors by which each rate is shifted towards growth; +/-1.28 is an 80% interval per rate.
SCENARIO_Z_SCORES = {"low": -1.28, "medium": 0.0, "high": 1.28}

MALE_BIRTH_SHARE = 0.515

_TRAJECTORY_KEY = ("comarca", "id_municipio", "own_ages", "own_rates", "scenario")


def forecast_population(
    age_lines: DataFrame,
    population: DataFrame,
    births: DataFrame,
    deaths: DataFrame,
    gazetteer: DataFrame,
    base_year: int,
    n_steps: int = 3,
) -> DataFrame:
    """Forecast municipal and district population by sex, scenario, five-year step and age band.

    Every municipality in the gazetteer is included. ``own_ages`` and ``own_rates`` are false where
    the pooled structure or rates are used as a fallback. Counts are null only if the population is
    unknown in every year. Data after ``base_year`` is ignored, so an earlier year gives a backtest.
    """
    vital_series = build_vital_series(population, births, deaths)
    features = build_municipality_features(
        gazetteer, age_lines, vital_series, base_year
    )
    pooled_rates = estimate_pooled_rates(features)
    trajectories = _project_trajectories(
        estimate_local_rates(features, pooled_rates, SCENARIO_Z_SCORES),
        pooled_rates.gompertz_slope,
        n_steps,
    )
    municipalities = _explode_age_bands(
        materialise(trajectories, "forecast-paths"), base_year
    )

    group_keys = ["scenario", "anio", "age_from"]
    districts = municipalities.filter(F.isnotnull("comarca")).groupBy(
        "comarca", *group_keys
    )
    districts = districts.agg(*(F.sum(sex).alias(sex) for sex in SEX_COLUMNS))
    return union_tagged(
        "area_level", {"municipio": municipalities, "comarca": districts}
    )


def get_latest_well_covered_year(population: DataFrame) -> int | None:
    """Return the latest year with more than half as many totals as the best-covered year.

    The threshold prevents an isolated row in a later year from changing the result.
    """
    counts_by_year = dict(
        get_yearly_population(population).groupBy("anio").count().collect()
    )
    return max(
        (
            year
            for year, n in counts_by_year.items()
            if 2 * n > max(counts_by_year.values())
        ),
        default=None,
    )


def _project_trajectories(rates: DataFrame, slope: float, n_steps: int) -> DataFrame:
    """Project all five-year steps within each row. ``path`` holds the age tables after each step."""

    def advance_cohorts(sex: str) -> Column:
        def apply_net_change(count: Column, hazard: Column) -> Column:
            return count * F.exp(
                BAND_YEARS * (F.col("migration") - F.col("mortality") * hazard)
            )

        return advance_age_bands(
            F.zip_with(
                sex,
                compute_relative_hazards(sex, slope, BAND_YEARS / 2),
                apply_net_change,
            )
        )

    women_at_start, women_at_end = (
        population_in_age_range(column, FERTILE_AGES, "double")
        for column in ("mujeres", "older_mujeres")
    )
    births = BAND_YEARS * F.col("fertility") * (women_at_start + women_at_end) / 2
    aged_cohorts = {f"older_{sex}": advance_cohorts(sex) for sex in SEX_COLUMNS}
    cohorts_with_births = {
        "hombres": with_first_band("older_hombres", births * MALE_BIRTH_SHARE),
        "mujeres": with_first_band("older_mujeres", births * (1 - MALE_BIRTH_SHARE)),
    }
    step_columns = [f"step_{step}" for step in range(n_steps)]
    for step_column in step_columns:
        rates = rates.withColumns(aged_cohorts).withColumns(cohorts_with_births)
        rates = rates.withColumn(step_column, F.arrays_zip(*SEX_COLUMNS))
    return rates.select(*_TRAJECTORY_KEY, F.array(*step_columns).alias("path"))


def _explode_age_bands(trajectories: DataFrame, base_year: int) -> DataFrame:
    age_tables = trajectories.select(
        *_TRAJECTORY_KEY, F.posexplode("path").alias("step", "table")
    )
    return age_tables.select("*", F.posexplode("table").alias("band", "counts")).select(
        *_TRAJECTORY_KEY,
        (base_year + (F.col("step") + 1) * BAND_YEARS).alias("anio"),
        band_start_age("band").alias("age_from"),
        "counts.*",
    )
