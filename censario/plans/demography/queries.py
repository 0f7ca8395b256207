"""Query entry points that compute demographic indicators from an input directory."""

from pyspark.sql import DataFrame, SparkSession

from censario.model.feeds import AGE_FEED, BIRTHPLACE_FEED
from censario.model.tables import (
    AGE_GROUPS,
    BIRTHS,
    DEATHS,
    GAZETTEER,
    MUNICIPALITIES,
    POPULATION,
    POPULATION_BY_AGE,
)
from censario.plans.demography import distribution, growth, structure, vital
from censario.sources.inputs import read_tables


def vital_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return natural growth and crude birth and death rates per district and year."""
    return vital.compute_crude_rates(
        *read_tables(spark, data_dir, POPULATION, BIRTHS, DEATHS, GAZETTEER)
    )


def net_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each municipality's yearly population change into natural growth and net migration."""
    return vital.compute_migration_balance(
        *read_tables(spark, data_dir, POPULATION, BIRTHS, DEATHS)
    )


def fertility_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return births per 1000 women aged 15 to 49 for each municipality and year."""
    inputs = read_tables(spark, data_dir, POPULATION_BY_AGE, AGE_GROUPS, BIRTHS)
    return vital.compute_general_fertility_rate(*inputs)


def population_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population pyramid for each province and year."""
    return structure.build_population_pyramids(
        *read_tables(spark, data_dir, AGE_FEED.table, GAZETTEER)
    )


def ageing_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ageing index and dependency ratio per municipality and year."""
    return structure.compute_ageing_ratios(
        *read_tables(spark, data_dir, AGE_FEED.table)
    )


def median_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median age, by sex and overall, per municipality and year."""
    return structure.compute_median_ages(
        *read_tables(spark, data_dir, POPULATION_BY_AGE, AGE_GROUPS)
    )


def cohort_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-year cohort change ratios per municipality and age band."""
    return structure.compute_cohort_changes(
        *read_tables(spark, data_dir, AGE_FEED.table)
    )


def birthplace_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locally born and foreign-born shares per municipality and year."""
    return structure.compute_birthplace_shares(
        *read_tables(spark, data_dir, BIRTHPLACE_FEED.table)
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of consecutive years in which a municipality has no stored population."""
    return growth.find_coverage_gaps(
        *read_tables(spark, data_dir, POPULATION, MUNICIPALITIES)
    )


def interpolate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's population series with interior gaps interpolated."""
    return growth.interpolate_missing_years(*read_tables(spark, data_dir, POPULATION))


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly growth net of municipalities entering or leaving the stored data."""
    return growth.compute_like_for_like_growth(
        *read_tables(spark, data_dir, POPULATION)
    )


def growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each province's ten fastest growing and shrinking municipalities of the last decade."""
    return growth.rank_fastest_changing(
        *read_tables(spark, data_dir, POPULATION, GAZETTEER)
    )


def decline_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's longest streak of consecutive years of population decline."""
    return growth.find_longest_declines(*read_tables(spark, data_dir, POPULATION))


def population_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outliers in yearly change that suggest a data entry error or a boundary change."""
    return growth.detect_change_outliers(*read_tables(spark, data_dir, POPULATION))


def population_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly measures of population concentration across municipalities."""
    return distribution.concentration(*read_tables(spark, data_dir, POPULATION))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of municipality population per year."""
    return distribution.size_quantiles(*read_tables(spark, data_dir, POPULATION))


def size_class_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return municipality transitions between size classes over the last ten years."""
    return distribution.compute_size_class_transitions(
        *read_tables(spark, data_dir, POPULATION)
    )
