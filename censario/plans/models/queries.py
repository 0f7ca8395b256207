"""Entry points that run the projections and models on an input folder.

Model diagnostics are written under ``report_folder``, or to a scratch folder if none is given.
"""

from pyspark.sql import DataFrame, SparkSession

from censario.model.feeds import AGE_FEED
from censario.model.tables import (
    AGE_GROUPS,
    BIRTHS,
    DEATHS,
    GAZETTEER,
    POPULATION,
    POPULATION_BY_AGE,
)
from censario.model.vocabulary import CALENDAR_YEARS
from censario.plans.models import (
    births,
    depopulation,
    profiles,
    projection,
    raking,
    scenarios,
)
from censario.sources.extracts import publish_parquet
from censario.sources.inputs import read_tables
from censario.storage import materialise, scratch_path


def fit_population_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each municipality's population and extrapolate it five years."""
    return projection.fit_linear_trends(*read_tables(spark, data_dir, POPULATION))


def project_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each municipality's age structure thirty years, at constant cohort change ratios."""
    inputs = read_tables(spark, data_dir, POPULATION_BY_AGE, AGE_GROUPS)
    return projection.project_cohorts(*inputs)


def rake_age_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rake each stored age-by-sex table to its band totals and the official sex totals."""
    return raking.rake_age_tables(
        *read_tables(spark, data_dir, POPULATION_BY_AGE, AGE_GROUPS, POPULATION)
    )


def approx_similar_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each municipality's five approximate nearest neighbours by age structure."""
    return profiles.find_nearest_neighbours(
        profiles.build_latest_profiles(*read_tables(spark, data_dir, AGE_FEED.table))
    )


def cluster_age_profiles(
    spark: SparkSession, data_dir: str, report_folder: str | None = None
) -> DataFrame:
    """Group municipalities with at least 100 people into four clusters by age structure."""
    (age_lines_df,) = read_tables(spark, data_dir, AGE_FEED.table)
    clustered_df = profiles.assign_clusters(
        profiles.build_latest_profiles(age_lines_df, min_population=100)
    )
    _publish_report(
        profiles.describe_clusters(clustered_df), report_folder, "age_profile_clusters"
    )
    return clustered_df.drop("profile")


def estimate_births(
    spark: SparkSession,
    data_dir: str,
    first_year: int = 2020,
    report_folder: str | None = None,
) -> DataFrame:
    """Estimate births from the age structure, training on the years before ``first_year``."""
    features_df = births.build_birth_features(
        *read_tables(spark, data_dir, POPULATION_BY_AGE, AGE_GROUPS, BIRTHS)
    )
    estimates_df = births.predict_births(features_df, first_year)
    _publish_report(
        births.build_training_report(features_df, first_year),
        report_folder,
        "birth_training_cases",
    )
    _publish_report(
        births.evaluate_estimates(estimates_df), report_folder, "birth_estimate_errors"
    )
    return estimates_df.drop("simple_estimate")


def predict_depopulation(
    spark: SparkSession,
    data_dir: str,
    base_year: int = 2020,
    report_folder: str | None = None,
) -> DataFrame:
    """Return each municipality's five-year decline risk from ``base_year`` and actual outcome."""
    fact_dfs = read_tables(spark, data_dir, POPULATION, BIRTHS, DEATHS)
    risks_df = materialise(
        depopulation.predict_decline_risk(*fact_dfs, base_year), "decline-risks"
    )
    _publish_report(
        depopulation.compute_auc(risks_df), report_folder, "decline_risk_ranking"
    )
    return risks_df


def forecast_population_scenarios(
    spark: SparkSession, data_dir: str, base_year: int | None = None
) -> DataFrame:
    """Forecast low, medium and high scenarios by age and sex, for municipalities and districts.

    The horizon is fifteen years from ``base_year``, which defaults to the latest well-covered year
    in the population fact.
    """
    age_lines_df, population_df, *other_dfs = read_tables(
        spark, data_dir, AGE_FEED.table, POPULATION, BIRTHS, DEATHS, GAZETTEER
    )
    if base_year is None:
        base_year = (
            scenarios.get_latest_well_covered_year(population_df) or CALENDAR_YEARS[-1]
        )
    return scenarios.forecast_population(
        age_lines_df, population_df, *other_dfs, base_year
    )


def _publish_report(df: DataFrame, folder: str | None, name: str) -> None:
    publish_parquet(df, folder or scratch_path(df.sparkSession, "reports"), name)
