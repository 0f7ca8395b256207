"""Query entry points that build revision and boundary reports from an input directory."""

from pyspark.sql import DataFrame, SparkSession

from censario.model.feeds import AGE_FEED, POPULATION_FEED
from censario.model.tables import BIRTHS, DEATHS, GAZETTEER, MUNICIPALITIES, POPULATION
from censario.plans.history import boundaries, recoding, revisions
from censario.sources.extracts import publish_parquet
from censario.sources.inputs import read_tables
from censario.storage import scratch_path


def ignored_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored population figures that the source has revised since they were loaded."""
    stored, lines = read_tables(spark, data_dir, POPULATION, POPULATION_FEED.table)
    return revisions.find_outdated_figures(POPULATION, stored, lines)


def revision_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number and size of revisions to each year's population figures."""
    feed = POPULATION_FEED
    return revisions.compute_revision_sizes(
        feed, *read_tables(spark, data_dir, feed.table)
    )


def revision_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the version history of the age figures to Parquet and read it back."""
    history = revisions.build_version_history(
        AGE_FEED, *read_tables(spark, data_dir, AGE_FEED.table)
    )
    return publish_parquet(
        history, folder or scratch_path(spark, "history"), "age_figure_versions"
    )


def figures_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's total population as of the end of each month with downloads."""
    return revisions.compute_monthly_as_of_totals(
        *read_tables(spark, data_dir, POPULATION_FEED.table)
    )


def link_recoded_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the codes that identify the same municipality across code and name changes."""
    lines, municipalities = read_tables(
        spark, data_dir, POPULATION_FEED.table, MUNICIPALITIES
    )
    return recoding.group_linked_codes(lines, municipalities)


def harmonise_boundary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's historical population under its current code and boundaries."""
    input_tables = (POPULATION_FEED.table, POPULATION, BIRTHS, DEATHS, GAZETTEER)
    return boundaries.harmonise_population(*read_tables(spark, data_dir, *input_tables))
