"""Vital statistics: birth, death and fertility rates, and residual net migration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censario.functions.ages import population_in_age_range
from censario.functions.measures import safe_ratio
from censario.model.tables import BIRTHS, DEATHS, POPULATION, SLICE_KEYS
from censario.model.vocabulary import FERTILE_AGES
from censario.operators.reporting import star_join
from censario.plans.series import (
    get_area_lookup,
    select_known_totals,
    build_age_tables_from_fact,
    build_vital_series,
    value_at_year_offset,
)


def compute_crude_rates(
    population: DataFrame, births: DataFrame, deaths: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Compute natural growth, and births and deaths per 1000 people, per district and date.

    A municipality is included only where all three of its totals are non-null, so that the
    numerator and denominator cover the same population.
    """
    complete_totals = (
        select_known_totals(POPULATION, population, "population")
        .join(select_known_totals(BIRTHS, births, "births"), list(SLICE_KEYS))
        .join(select_known_totals(DEATHS, deaths, "deaths"), list(SLICE_KEYS))
    )
    by_district = star_join(
        complete_totals, get_area_lookup(gazetteer, "comarca")
    ).groupBy("comarca", "id_fecha")
    sum_exprs = [F.sum(name).alias(name) for name in ("population", "births", "deaths")]
    return by_district.agg(
        F.count("*").alias("n_municipalities"), *sum_exprs
    ).withColumns(
        {
            "natural_growth": F.col("births") - F.col("deaths"),
            "birth_rate": safe_ratio("births", "population", per=1000),
            "death_rate": safe_ratio("deaths", "population", per=1000),
        }
    )


def compute_migration_balance(
    population: DataFrame, births: DataFrame, deaths: DataFrame
) -> DataFrame:
    """Split each municipality's yearly population change into natural growth and net migration.

    ``migration_rate`` is per 1000 people, based on the mean of the start- and end-of-year
    populations.
    """
    series = build_vital_series(population, births, deaths)
    complete_years = series.withColumn(
        "at_end", value_at_year_offset("population", 1)
    ).dropna()
    change = F.col("at_end") - F.col("population")
    natural_growth = F.col("births") - F.col("deaths")
    mean_population = (F.col("at_end") + F.col("population")) / 2
    return complete_years.select(
        "id_municipio",
        "anio",
        change.alias("population_change"),
        natural_growth.alias("natural_growth"),
        (change - natural_growth).alias("net_migration"),
        safe_ratio(change - natural_growth, mean_population, per=1000).alias(
            "migration_rate"
        ),
    )


def compute_general_fertility_rate(
    population_by_age: DataFrame, age_groups: DataFrame, births: DataFrame
) -> DataFrame:
    """Compute births per 1000 women aged 15 to 49, for slices with all required counts."""
    age_tables = build_age_tables_from_fact(
        population_by_age, age_groups, {"women": "mujeres"}
    )
    women = age_tables.withColumn(
        "women", population_in_age_range("women", FERTILE_AGES)
    ).filter(F.isnotnull("women"))
    joined = women.join(select_known_totals(BIRTHS, births, "births"), list(SLICE_KEYS))
    return joined.withColumn("fertility_rate", safe_ratio("births", "women", per=1000))
