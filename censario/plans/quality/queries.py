"""Read-only data quality checks that run on an input directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from censario.model import feeds, tables
from censario.model.feeds import Feed
from censario.operators.reshape import union_tagged
from censario.plans.loading.calendar import read_calendar_or_default
from censario.plans.loading.screening import KnownKeys
from censario.plans.quality import (
    audit,
    comparison,
    feed_checks,
    profiles,
    reconciliation,
)
from censario.sources.inputs import InputReader
from censario.sources.restored import RestoredWarehouse

STORED_FACTS = (
    tables.POPULATION,
    tables.BIRTHS,
    tables.DEATHS,
    tables.POPULATION_BY_AGE,
)


def count_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and non-null values in every column of the stored tables."""
    inputs = InputReader(spark, data_dir)
    stored_tables = (tables.GAZETTEER, tables.AGE_GROUPS, *STORED_FACTS)
    counts = {
        table.name: profiles.count_non_nulls(inputs.read(table))
        for table in stored_tables
    }
    return union_tagged("table_name", counts)


def audit_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each declared constraint of the stored tables."""
    inputs = InputReader(spark, data_dir)
    stored_tables = (tables.MUNICIPALITIES, tables.AGE_GROUPS, *STORED_FACTS)
    table_dfs = {table: inputs.read(table) for table in stored_tables}
    return audit.audit_tables(
        {tables.CALENDAR: read_calendar_or_default(spark, data_dir), **table_dfs}
    )


def compare_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the fact rows of the stored and restored warehouses, matching age bands by label."""
    inputs = InputReader(spark, data_dir)
    differences = comparison.diff_warehouses(
        inputs.read, RestoredWarehouse(inputs).read, STORED_FACTS
    )
    return differences.withColumnRenamed("label", tables.AGE_GROUPS.label)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate cells in the age feed and report whether their values agree."""
    return feed_checks.find_duplicate_cells(
        feeds.AGE_FEED, InputReader(spark, data_dir).lines(feeds.AGE_FEED)
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find municipality names that map to multiple codes across stored and incoming data."""
    inputs = InputReader(spark, data_dir)
    lines = inputs.lines(feeds.POPULATION_FEED)
    return feed_checks.find_ambiguous_names(lines, inputs.read(tables.MUNICIPALITIES))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed values that match no calendar year, municipality, sex or stored age band."""
    inputs = InputReader(spark, data_dir)
    known_keys = KnownKeys(inputs.read(tables.MUNICIPALITIES))
    band_labels = inputs.read(tables.AGE_GROUPS).select(tables.AGE_GROUPS.label)
    return feed_checks.find_unknown_values(
        inputs.lines_by_feed(), known_keys, {feeds.AGE.column: band_labels}
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines in any feed that are missing a required value."""
    return _run_check_per_feed(
        InputReader(spark, data_dir), feed_checks.lines_with_nulls
    )


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in any feed that exceed the warehouse's string length or integer limits."""
    return _run_check_per_feed(
        InputReader(spark, data_dir), feed_checks.values_out_of_bounds
    )


def check_value_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find population lines whose numeric value does not match its formatted text."""
    lines = InputReader(spark, data_dir).lines(feeds.POPULATION_FEED)
    return feed_checks.find_value_text_mismatches(lines)


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find age and birthplace labels that are spelling variants of the same dimension member."""
    lines_by_feed = InputReader(spark, data_dir).lines_by_feed(
        [feeds.AGE_FEED, feeds.BIRTHPLACE_FEED]
    )
    variants = {
        feed.breakdown.name: feed_checks.find_label_variants(feed, lines_by_feed[feed])
        for feed in lines_by_feed
    }
    return union_tagged("dimension", variants)


def reconcile_sex_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored totals that differ from men plus women, and missing but derivable measures."""
    inputs = InputReader(spark, data_dir)
    mismatches = {
        fact.name: reconciliation.find_sex_total_mismatches(fact, inputs.read(fact))
        for fact in (tables.POPULATION, tables.BIRTHS, tables.DEATHS)
    }
    return union_tagged("fact_table", mismatches)


def reconcile_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the age and birthplace breakdowns each sum to the published population."""
    source_feeds = (feeds.POPULATION_FEED, feeds.AGE_FEED, feeds.BIRTHPLACE_FEED)
    return reconciliation.compare_breakdown_sums(
        *map(InputReader(spark, data_dir).lines, source_feeds)
    )


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed by year: lines, missing values and estimated municipalities and cells."""
    return _run_check_per_feed(InputReader(spark, data_dir), profiles.yearly_profile)


def _run_check_per_feed(
    inputs: InputReader, check: Callable[[Feed, DataFrame], DataFrame]
) -> DataFrame:
    results = {
        feed.name: check(feed, lines) for feed, lines in inputs.lines_by_feed().items()
    }
    return union_tagged("feed", results)
