"""Entry points that compute the dashboard sheets and breakdowns from an input directory."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from censario.model.feeds import POPULATION_FEED
from censario.model.tables import BIRTHS, GAZETTEER, MUNICIPALITIES, POPULATION
from censario.plans.dashboard import breakdowns, districts, sheets
from censario.plans.loading.calendar import read_calendar_or_default
from censario.plans.loading.screening import (
    KnownKeys,
    fact_rows,
    get_latest_valid_year,
    offered_lines,
)
from censario.sources.inputs import read_tables
from censario.storage import scratch_path

# Dashboard defaults: the focus municipality, the peers it is compared with, and the years
# hidden from the growth sheet.
FOCUS = "Zurbalén"
PEERS = (
    "Albrexo",
    "Brúmeda",
    "Cendrafe do Lume",
    "Drovaña, A",
    "Fulxén",
    "Nabrozo",
    "Tesmiril",
)
HIDDEN_YEARS = range(2004, 2025)


def kpi_data_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest year in each of the calendar, population and births tables."""
    population, births = read_tables(spark, data_dir, POPULATION, BIRTHS)
    return sheets.latest_years(
        read_calendar_or_default(spark, data_dir), population, births
    )


def kpi_population_growth(
    spark: SparkSession, data_dir: str, hidden_years: Collection[int] = HIDDEN_YEARS
) -> DataFrame:
    """Return the year-over-year change in total population, excluding ``hidden_years``."""
    return sheets.population_growth(
        *read_tables(spark, data_dir, POPULATION), hidden_years
    )


def trend_focus(spark: SparkSession, data_dir: str, focus: str = FOCUS) -> DataFrame:
    """Return the yearly population of the focus municipality."""
    return trend_peers(spark, data_dir, [focus])


def trend_peers(
    spark: SparkSession, data_dir: str, peers: Collection[str] = PEERS
) -> DataFrame:
    """Return the yearly population of each peer municipality."""
    population, municipalities = read_tables(
        spark, data_dir, POPULATION, MUNICIPALITIES
    )
    return sheets.population_trend(
        population, read_calendar_or_default(spark, data_dir), municipalities, peers
    )


def kpi_focus_population(
    spark: SparkSession, data_dir: str, focus: str = FOCUS
) -> DataFrame:
    """Return the focus municipality's population for the latest year in the fact table."""
    return sheets.focus_population(
        *read_tables(spark, data_dir, POPULATION, MUNICIPALITIES), focus
    )


def kpi_total_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total population for the latest year in the fact table."""
    return sheets.overall_population(*read_tables(spark, data_dir, POPULATION))


def population_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's population and share of the total for the latest year."""
    population, municipalities = read_tables(
        spark, data_dir, POPULATION, MUNICIPALITIES
    )
    return sheets.population_shares(population, municipalities).drop("anio")


def feed_to_population_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest year's shares directly from the raw feed, bypassing the warehouse."""
    feed = POPULATION_FEED
    raw_df, municipalities = read_tables(spark, data_dir, feed.table, MUNICIPALITIES)
    candidates_df = offered_lines(feed, raw_df)
    latest_year = get_latest_valid_year(feed, candidates_df, KnownKeys(municipalities))
    fact_df = fact_rows(
        feed,
        candidates_df,
        KnownKeys(municipalities, [] if latest_year is None else [latest_year]),
    )
    return sheets.population_shares_for_date(fact_df, municipalities)


def refresh_district_dashboards(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the district dashboards twice to the same folder, and return the published KPIs."""
    population, gazetteer = read_tables(spark, data_dir, POPULATION, GAZETTEER)
    folder = folder or scratch_path(spark, "dashboards")
    districts.publish_district_dashboards(population, gazetteer, folder)
    return districts.publish_district_dashboards(population, gazetteer, folder).drop(
        "focus_code"
    )


def drill_across(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return births and population by district and year."""
    population, births, gazetteer = read_tables(
        spark, data_dir, POPULATION, BIRTHS, GAZETTEER
    )
    calendar = read_calendar_or_default(spark, data_dir)
    return breakdowns.district_births_and_population(
        population, births, calendar, gazetteer
    )


def period_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's yearly population, its previous value and the change."""
    return breakdowns.yearly_changes(*read_tables(spark, data_dir, POPULATION))


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's overall share, district share and district rank per year."""
    return breakdowns.shares_and_ranks(
        *read_tables(spark, data_dir, POPULATION, GAZETTEER)
    )


def population_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly population rolled up to district, province and grand totals."""
    return breakdowns.area_totals(*read_tables(spark, data_dir, POPULATION, GAZETTEER))


def top_n_members(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the full births time series for the top ``n`` municipalities by total births."""
    return breakdowns.top_municipalities_by_births(
        *read_tables(spark, data_dir, BIRTHS), n
    )
