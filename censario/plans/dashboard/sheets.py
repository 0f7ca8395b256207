"""Datasets for the dashboard's seven sheets.

Population is a semi-additive measure: it can be summed across areas but not across years, so every
sheet either groups by year or filters to one. The latest year always comes from the full fact
table, before any name filter is applied, so a municipality with no data for that year shows no
value rather than a stale one.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censario.functions.dates import in_years
from censario.model.tables import BIRTHS, CALENDAR, MUNICIPALITIES, POPULATION
from censario.operators.reporting import period_difference, star_join, with_share
from censario.plans.series import latest_year_subquery
from censario.sources.extracts import publish_parquet
from censario.sources.warehouse import Warehouse


def filter_latest_year(fact: DataFrame) -> DataFrame:
    """Filter a fact table to its latest year."""
    return fact.filter(F.year("id_fecha") == latest_year_subquery(fact))


def latest_years(
    calendar: DataFrame, population: DataFrame, births: DataFrame
) -> DataFrame:
    """Return the latest year of the calendar (shown on the dashboard) and of both fact tables."""
    return calendar.agg(F.max("anio").alias("calendar_year")).withColumns(
        {
            "population_year": latest_year_subquery(population),
            "births_year": latest_year_subquery(births),
        }
    )


def population_growth(
    population: DataFrame, hidden_years: Collection[int] = ()
) -> DataFrame:
    """Compute the year-over-year change in total population.

    Hidden years are filtered out after the change is computed, so they still serve as baselines.
    """
    totals_df = population.groupBy(F.year("id_fecha").alias("anio")).agg(
        total_population()
    )
    changes_df = totals_df.select(
        "anio", period_difference("population", "anio").alias("population_change")
    )
    return changes_df.filter(~in_years("anio", hidden_years))


def population_trend(
    population: DataFrame,
    calendar: DataFrame,
    municipalities: DataFrame,
    names: Collection[str],
) -> DataFrame:
    """Return the named municipalities' yearly population, oldest first and without gap filling."""
    joined_df = star_join(
        population,
        _filter_municipalities_by_name(municipalities, names),
        calendar.select("id_fecha", "anio"),
    )
    return (
        joined_df.groupBy("anio", "nombre")
        .agg(total_population())
        .orderBy("anio", "nombre")
    )


def overall_population(population: DataFrame) -> DataFrame:
    """Return a single row with the latest year and its total population."""
    return _population_kpi(filter_latest_year(population), population)


def focus_population(
    population: DataFrame, municipalities: DataFrame, name: str
) -> DataFrame:
    """Return a single row with the latest year and the named municipality's population."""
    focus_df = star_join(
        filter_latest_year(population),
        _filter_municipalities_by_name(municipalities, [name]),
    )
    return _population_kpi(focus_df, population)


def population_shares(population: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Compute each municipality's population and share of the total for the latest year."""
    grouped = filter_latest_year(population).groupBy("id_municipio")
    aggs = F.max("id_fecha").alias("id_fecha"), F.sum(POPULATION.total).alias(
        POPULATION.total
    )
    return population_shares_for_date(grouped.agg(*aggs), municipalities)


def population_shares_for_date(
    population: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Compute population shares from input that has one row per municipality."""
    total = F.col(POPULATION.total).cast("bigint").alias("population")
    year = F.year("id_fecha").alias("anio")
    joined_df = star_join(population, municipalities).select("nombre", year, total)
    return with_share(joined_df, "population", "share")


def publish_sheets(
    warehouse: Warehouse,
    folder: str,
    focus: str,
    peers: Collection[str],
    hidden_years: Collection[int] = (),
) -> dict[str, DataFrame]:
    """Write each sheet as a table under ``folder``, and return the published tables by name."""
    population, births, calendar, municipalities = map(
        warehouse.read, (POPULATION, BIRTHS, CALENDAR, MUNICIPALITIES)
    )
    sheets = {
        "data_years": latest_years(calendar, population, births),
        "population_growth": population_growth(population, hidden_years),
        "focus_trend": population_trend(population, calendar, municipalities, [focus]),
        "peer_trends": population_trend(population, calendar, municipalities, peers),
        "focus_population": focus_population(population, municipalities, focus),
        "overall_population": overall_population(population),
        "population_shares": population_shares(population, municipalities),
    }
    return {name: publish_parquet(df, folder, name) for name, df in sheets.items()}


def total_population() -> Column:
    """Return the total population aggregate, the dashboard's only measure."""
    return F.sum("poblacion_total").alias("population")


def _filter_municipalities_by_name(
    municipalities: DataFrame, names: Collection[str]
) -> DataFrame:
    return municipalities.filter(F.col("nombre").isin(list(names))).select(
        "id_municipio", "nombre"
    )


def _population_kpi(filtered_df: DataFrame, population: DataFrame) -> DataFrame:
    return filtered_df.agg(total_population()).select(
        latest_year_subquery(population).alias("anio"), "population"
    )
