"""Queries that load an input directory into a scratch warehouse and read back the result.

The input directory is never written to. Most queries run their job twice, simulating a scheduler
retry, so that the result also shows the job is idempotent.
"""

from collections.abc import Callable
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from censario.model import feeds, tables
from censario.model.feeds import Feed
from censario.model.tables import SLICE_KEYS, Fact, Table
from censario.operators.matching import (
    flag_new_rows,
    filter_new_rows,
    with_upsert_outcome,
)
from censario.operators.reporting import star_join
from censario.operators.reshape import union_all, union_tagged
from censario.plans.loading import (
    by_download,
    corrections,
    dimensions,
    preview,
    runner,
    setup,
)
from censario.plans.loading.calendar import build_daily_calendar, extend_calendar
from censario.plans.loading.facts import load_feed, reprocess_quarantine
from censario.plans.loading.holdings import (
    build_district_report,
    compute_yearly_control_totals,
)
from censario.plans.loading.screening import KnownKeys, get_quarantine_table
from censario.plans.loading.variants import merge_variants
from censario.sources.checkpoints import Checkpoint
from censario.sources.inputs import InputReader
from censario.sources.restored import RestoredWarehouse
from censario.sources.warehouse import Warehouse, create_scratch_warehouse
from censario.storage import materialise, scratch_path


def setup_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise the ten tables twice, then list their columns and row counts."""
    municipalities = InputReader(spark, data_dir).read(tables.MUNICIPALITIES)
    warehouse = Warehouse.scratch(spark, in_catalog=True)
    for _ in range(2):
        setup.initialise_warehouse(warehouse, municipalities)
    return setup.describe_schema(warehouse)


def build_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the default calendar and extend it to cover the years in the population feed."""
    default_calendar = build_daily_calendar(spark)
    warehouse = create_scratch_warehouse(spark, {tables.CALENDAR: default_calendar})
    extend_calendar(
        warehouse, InputReader(spark, data_dir).lines(feeds.POPULATION_FEED)
    )
    return flag_new_rows(
        warehouse.read(tables.CALENDAR), default_calendar, tables.CALENDAR.key
    )


def load_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the population feed, ignoring missing values, and return the fact table."""
    return _load_plain_fact(InputReader(spark, data_dir), feeds.POPULATION_FEED)


def load_births(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the births feed from 2000 on, with -1 for missing values, and return the fact table."""
    return _load_plain_fact(InputReader(spark, data_dir), feeds.BIRTHS_FEED)


def load_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deaths feed from 2000 on, with -1 for missing values, and return the fact table."""
    return _load_plain_fact(InputReader(spark, data_dir), feeds.DEATHS_FEED)


def load_population_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the age feed's new bands and slices, and return the fact table with band labels."""
    inputs = InputReader(spark, data_dir)
    feed = feeds.AGE_FEED
    initial_df = inputs.read(feed.fact)
    lines = inputs.lines(feed)
    known_keys = _read_known_keys(inputs)
    age_bands = inputs.read(tables.AGE_GROUPS)
    warehouse = create_scratch_warehouse(
        spark, {feed.fact: initial_df, tables.AGE_GROUPS: age_bands}
    )
    checkpoint = Checkpoint(spark, scratch_path(spark, "checkpoint"))
    for _ in range(2):
        load_feed(warehouse, feed, lines, known_keys, checkpoint=checkpoint)
    return flag_new_rows(
        _read_fact_with_labels(warehouse, feed),
        initial_df.select(*SLICE_KEYS).distinct(),
        SLICE_KEYS,
    )


def load_population_by_birthplace(
    spark: SparkSession, data_dir: str, first_run_before: str = "2026-04-01"
) -> DataFrame:
    """Build the birthplace fact table from scratch in two runs, tagging each row with its run."""
    inputs = InputReader(spark, data_dir)
    feed = feeds.BIRTHPLACE_FEED
    lines = inputs.lines(feed)
    known_keys = _read_known_keys(inputs)
    warehouse = Warehouse.scratch(spark)
    warehouse.create(feed.fact, tables.BIRTHPLACE_GROUPS)

    first_run_lines = lines.filter(
        F.col("recibido") < F.lit(first_run_before).cast("timestamp_ntz")
    )
    load_feed(warehouse, feed, first_run_lines, known_keys)
    first_run_keys = materialise(
        warehouse.read(feed.fact).select(*SLICE_KEYS).distinct(), "first-run"
    )
    load_feed(warehouse, feed, lines, known_keys)

    rows = flag_new_rows(
        _read_fact_with_labels(warehouse, feed), first_run_keys, SLICE_KEYS
    )
    rows = rows.withColumn("load_run", F.when(F.col("is_new"), 2).otherwise(1))
    return rows.drop("is_new").withColumnRenamed("nombre", "lugar")


def run_all_loads(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Initialise a warehouse, load all five feeds and return each fact's yearly control totals."""
    inputs = InputReader(spark, data_dir)
    warehouse = Warehouse(spark, location) if location else Warehouse.scratch(spark)
    runner.run_loads(warehouse, inputs.read(tables.GAZETTEER), inputs.lines)
    return compute_yearly_control_totals(warehouse)


def report_loaded_warehouse(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load population, births and deaths, then build the district report from the warehouse."""
    inputs = InputReader(spark, data_dir)
    warehouse = Warehouse(spark, location) if location else Warehouse.scratch(spark)
    selected_feeds = (feeds.POPULATION_FEED, feeds.BIRTHS_FEED, feeds.DEATHS_FEED)
    setup.migrate_legacy_facts(
        warehouse, {feed.fact: inputs.read(feed.fact) for feed in selected_feeds}
    )
    runner.run_loads(
        warehouse, inputs.read(tables.GAZETTEER), inputs.lines, feeds=selected_feeds
    )
    return build_district_report(warehouse)


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the age feed with two simulated failures, resuming after each, and return the fact table.

    The first run fails after writing the dimension, and the second after writing half the slices.
    Each retry relies only on persisted state: the warehouse and the load's checkpoint directory.
    """
    inputs = InputReader(spark, data_dir)
    feed = feeds.AGE_FEED
    lines = inputs.lines(feed)
    known_keys = _read_known_keys(inputs)
    warehouse = Warehouse.scratch(spark)
    warehouse.create(feed.fact, tables.AGE_GROUPS)
    checkpoint = Checkpoint(spark, scratch_path(spark, "checkpoint"))
    run_load = partial(
        load_feed, warehouse, feed, lines, known_keys, checkpoint=checkpoint
    )
    for table in (tables.AGE_GROUPS, feed.fact):
        with suppress(_SimulatedFailure):
            run_load(n_commits=2, on_commit=_make_failure_hook(table))
    final_report = run_load()
    if (
        not final_report.appended
        and warehouse.read(feed.fact).select(*SLICE_KEYS).distinct().count() > 1
    ):
        raise RuntimeError("the drill stopped only after the whole fact was written")
    return _read_fact_with_labels(warehouse, feed)


def load_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each births download atomically and return its validation result."""
    inputs = InputReader(spark, data_dir)
    feed = feeds.BIRTHS_FEED
    warehouse = create_scratch_warehouse(spark, {feed.fact: inputs.read(feed.fact)})
    lines = inputs.lines(feed)
    known_keys = _read_known_keys(inputs)
    return by_download.load_downloads_atomically(warehouse, feed, lines, known_keys)


def load_population_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw population CSV downloads and return the appended rows with their download id."""
    inputs = InputReader(spark, data_dir)
    feed = feeds.POPULATION_FEED
    downloads = inputs.read(feeds.DOWNLOADS)
    known_keys = _read_known_keys(inputs)
    warehouse = create_scratch_warehouse(spark, {feed.fact: inputs.read(feed.fact)})
    return union_all(
        [
            by_download.load_files(warehouse, feed, downloads, known_keys)
            for _ in range(2)
        ]
    )


def sink_insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the population feed's unknown codes and return the municipality dimension."""
    inputs = InputReader(spark, data_dir)
    table = tables.MUNICIPALITIES
    initial_df = inputs.read(table)
    lines = inputs.lines(feeds.POPULATION_FEED)
    warehouse = create_scratch_warehouse(spark, {table: initial_df})
    for _ in range(2):
        dimensions.record_rejected_members(
            warehouse, dimensions.register_municipalities(warehouse, lines)
        )
    return flag_new_rows(warehouse.read(table), initial_df, table.key)


def sync_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new feed labels into the age and birthplace dimensions and return their members."""
    inputs = InputReader(spark, data_dir)
    lines_by_feed = inputs.lines_by_feed([feeds.AGE_FEED, feeds.BIRTHPLACE_FEED])
    age_bands = inputs.read(tables.AGE_GROUPS)
    warehouse = create_scratch_warehouse(spark, {tables.AGE_GROUPS: age_bands})
    warehouse.create(tables.BIRTHPLACE_GROUPS)
    for _ in range(2):
        rejected_dfs = [
            dimensions.sync_dimension(warehouse, feed, lines_by_feed[feed])
            for feed in lines_by_feed
        ]
        dimensions.record_rejected_members(warehouse, union_all(rejected_dfs))

    def union_members(dimensions_by_name: dict[str, DataFrame]) -> DataFrame:
        member_dfs = {
            name: rows.toDF("member_id", "label")
            for name, rows in dimensions_by_name.items()
        }
        return union_tagged("dimension", member_dfs).select(
            "dimension", "label", "member_id"
        )

    synced_dimensions = {
        feed.breakdown.name: warehouse.read(feed.breakdown.dimension)
        for feed in lines_by_feed
    }
    return flag_new_rows(
        union_members(synced_dimensions),
        union_members({feeds.AGE.name: age_bands}),
        ["dimension", "member_id"],
    )


def join_match_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview four loads: tag each incoming year and municipality as existing or new."""
    inputs = InputReader(spark, data_dir)
    selected_feeds = (
        feeds.POPULATION_FEED,
        feeds.BIRTHS_FEED,
        feeds.DEATHS_FEED,
        feeds.AGE_FEED,
    )
    previews = {
        feed.name: preview.match_slices(
            feed, inputs.lines(feed), inputs.read(feed.fact)
        )
        for feed in selected_feeds
    }
    return union_tagged("feed", previews)


def preview_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview all five loads: count the lines each would quarantine, by reason."""
    inputs = InputReader(spark, data_dir)
    known_keys = _read_known_keys(inputs)
    lines_by_feed = inputs.lines_by_feed()
    previews = {
        feed.name: preview.count_rejections_by_reason(
            feed, lines_by_feed[feed], known_keys
        )
        for feed in lines_by_feed
    }
    return union_tagged("feed", previews)


def load_released_births(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the births rows recovered from quarantine after adding their years and municipalities."""
    inputs = InputReader(spark, data_dir)
    feed = feeds.BIRTHS_FEED
    lines = inputs.lines(feed)
    initial_tables = {
        table: inputs.read(table) for table in (feed.fact, tables.MUNICIPALITIES)
    }
    warehouse = create_scratch_warehouse(
        spark, {**initial_tables, tables.CALENDAR: build_daily_calendar(spark)}
    )
    load_feed(warehouse, feed, lines, KnownKeys.stored_in(warehouse))
    first_run_keys = materialise(
        warehouse.read(feed.fact).select(*SLICE_KEYS), "first-run"
    )

    quarantined_df = warehouse.read(get_quarantine_table(feed))
    extend_calendar(warehouse, quarantined_df)
    dimensions.record_rejected_members(
        warehouse, dimensions.register_municipalities(warehouse, quarantined_df)
    )
    reprocess_quarantine(warehouse, feed, KnownKeys.stored_in(warehouse))
    return filter_new_rows(warehouse.read(feed.fact), first_run_keys, SLICE_KEYS)


def backfill_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late-arriving age bands into existing slices and return the inserted rows."""
    inputs = InputReader(spark, data_dir)
    feed = feeds.AGE_FEED
    initial_df = inputs.read(feed.fact)
    age_bands = inputs.read(tables.AGE_GROUPS)
    lines = inputs.lines(feed)
    warehouse = create_scratch_warehouse(
        spark, {feed.fact: initial_df, tables.AGE_GROUPS: age_bands}
    )
    for _ in range(2):
        corrections.backfill_labels(warehouse, feed, lines)
    return filter_new_rows(warehouse.read(feed.fact), initial_df, feed.fact.key)


def reload_year(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Overwrite one year of the age fact table from the feed and return the table."""
    inputs = InputReader(spark, data_dir)
    feed = feeds.AGE_FEED
    initial_tables = {
        table: inputs.read(table) for table in (feed.fact, tables.AGE_GROUPS)
    }
    warehouse = create_scratch_warehouse(spark, initial_tables)
    corrections.reload_year(
        warehouse, feed, inputs.lines(feed), _read_known_keys(inputs), year
    )
    return warehouse.read(feed.fact)


def upsert_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest births values and return the fact table with each row's upsert outcome."""
    inputs = InputReader(spark, data_dir)
    feed = feeds.BIRTHS_FEED
    initial_df = inputs.read(feed.fact)
    lines = inputs.lines(feed)
    known_keys = _read_known_keys(inputs)
    warehouse = create_scratch_warehouse(spark, {feed.fact: initial_df})
    for _ in range(2):
        corrections.merge_revisions(warehouse, feed, lines, known_keys)
    return with_upsert_outcome(warehouse.read(feed.fact), initial_df, feed.fact.key)


def merge_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge members that differ only in spelling and return the restored age and birthplace facts."""
    restored_warehouse = RestoredWarehouse(InputReader(spark, data_dir))
    facts = {feed.breakdown.name: feed.fact for feed in feeds.FEEDS if feed.breakdown}
    tables_to_repair = [
        table for fact in facts.values() for table in (fact, fact.breakdown)
    ]
    warehouse = create_scratch_warehouse(
        spark, {table: restored_warehouse.read(table) for table in tables_to_repair}
    )
    for _ in range(2):
        for fact in facts.values():
            merge_variants(warehouse, fact)

    def read_with_members(fact: Fact) -> DataFrame:
        members = warehouse.read(fact.breakdown).toDF("member_id", "label")
        rows = warehouse.read(fact).withColumnRenamed(fact.breakdown.id, "member_id")
        return star_join(rows, members).select(
            *SLICE_KEYS, *members.columns, *fact.measures.values()
        )

    return union_tagged(
        "dimension", {name: read_with_members(fact) for name, fact in facts.items()}
    )


class _SimulatedFailure(Exception):
    """Raised to interrupt a load deliberately."""


def _make_failure_hook(table: Table) -> Callable[[Table], None]:
    def on_commit(committed_table: Table) -> None:
        if committed_table is table:
            raise _SimulatedFailure(table.name)

    return on_commit


def _read_known_keys(inputs: InputReader) -> KnownKeys:
    return KnownKeys(inputs.read(tables.MUNICIPALITIES))


def _load_plain_fact(inputs: InputReader, feed: Feed) -> DataFrame:
    initial_df = inputs.read(feed.fact)
    lines = inputs.lines(feed)
    known_keys = _read_known_keys(inputs)
    warehouse = create_scratch_warehouse(inputs.spark, {feed.fact: initial_df})
    for _ in range(2):
        load_feed(warehouse, feed, lines, known_keys)
    return flag_new_rows(warehouse.read(feed.fact), initial_df, SLICE_KEYS)


def _read_fact_with_labels(warehouse: Warehouse, feed: Feed) -> DataFrame:
    dimension = feed.breakdown.dimension
    rows = star_join(warehouse.read(feed.fact), warehouse.read(dimension))
    return rows.select(*SLICE_KEYS, dimension.label, *feed.fact.measures.values())
