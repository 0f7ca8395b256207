"""Queries that replay an input folder through a streaming job in several batches, with a restart."""

from pyspark.sql import DataFrame, SparkSession

from censario.model.feeds import AGE_FEED, BIRTHPLACE_FEED, POPULATION_FEED
from censario.model.tables import GAZETTEER, MUNICIPALITIES, POPULATION
from censario.plans.loading.screening import KnownKeys
from censario.sources.inputs import InputReader
from censario.sources.warehouse import create_scratch_warehouse
from censario.storage import scratch_path
from censario.streaming.figures import (
    DistrictTotalsJob,
    LatestFiguresJob,
    NaturalGrowthJob,
    SliceCompletionJob,
)
from censario.streaming.landing import (
    ArrivalMonitorJob,
    FileIngestionJob,
    LineDeduplicationJob,
)
from censario.streaming.loading import ContinuousLoadJob
from censario.streaming.replay import replay_inputs


def stream_load_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population fact rows inserted by a continuous load, with their source downloads."""
    reader = InputReader(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, {POPULATION: reader.read(POPULATION)})
    known_keys = KnownKeys(reader.read(MUNICIPALITIES))
    return replay_inputs(
        ContinuousLoadJob(warehouse, _folder(spark), POPULATION_FEED, known_keys),
        reader,
    )


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the downloaded files and aggregate their lines by dataset and year."""
    return replay_inputs(
        FileIngestionJob(spark, _folder(spark)), InputReader(spark, data_dir)
    )


def stream_drop_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the birthplace feed, regardless of how often or how late a line is redelivered."""
    return replay_inputs(
        LineDeduplicationJob(spark, _folder(spark), BIRTHPLACE_FEED),
        InputReader(spark, data_dir),
    )


def stream_latest_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published value for each age cell."""
    return replay_inputs(
        LatestFiguresJob(spark, _folder(spark), AGE_FEED), InputReader(spark, data_dir)
    )


def stream_district_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's yearly population, with all corrections applied."""
    reader = InputReader(spark, data_dir)
    return replay_inputs(
        DistrictTotalsJob(spark, _folder(spark), reader.read(GAZETTEER)), reader
    )


def stream_join_births_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return natural growth for each year and municipality that has both births and deaths data."""
    return replay_inputs(
        NaturalGrowthJob(spark, _folder(spark)), InputReader(spark, data_dir)
    )


def stream_arrival_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's daily counts of lines, missing values and lines with an unknown municipality."""
    reader = InputReader(spark, data_dir)
    return replay_inputs(
        ArrivalMonitorJob(spark, _folder(spark), reader.read(MUNICIPALITIES)), reader
    )


def stream_slice_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first arrival and completion times of each municipality's yearly age slice."""
    return replay_inputs(
        SliceCompletionJob(spark, _folder(spark)), InputReader(spark, data_dir)
    )


def _folder(spark: SparkSession) -> str:
    return scratch_path(spark, "stream")
