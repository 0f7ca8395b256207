"""Query entry points that parse, audit and export data from an input directory."""

import datetime as dt
import secrets
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from censario.model.feeds import DOWNLOADS
from censario.model.tables import (
    AGE_GROUPS,
    DEATHS,
    GAZETTEER,
    POPULATION,
    POPULATION_BY_AGE,
)
from censario.plans.exchange import downloads
from censario.plans.exchange.disclosure import merge_small_bands
from censario.plans.exchange.export import POPULATION_EXTRACT, export_population
from censario.plans.loading.by_download import quarantine_files
from censario.plans.loading.calendar import read_calendar_or_default
from censario.session import is_local
from censario.sources.csv_feed import parse_downloads, filter_valid_lines
from censario.sources.extracts import read_csv
from censario.sources.inputs import read_tables
from censario.sources.warehouse import Warehouse
from censario.storage import materialise, scratch_path


def scan_csv_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all downloaded files into typed rows, quarantining skipped files and invalid lines."""
    parsed = parse_downloads(*read_tables(spark, data_dir, DOWNLOADS))
    parsed = materialise(parsed.drop("cod_tempo", "dato_t"), "parsed-lines")
    quarantine_files(Warehouse.scratch(spark), parsed)
    return filter_valid_lines(parsed).select(
        "id_descarga",
        "dataset",
        "sexo",
        "tempo",
        "cod_espazo",
        "espazo",
        "label",
        "dato_n",
    )


def audit_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each downloaded file can be loaded and how many lines are malformed."""
    return downloads.audit_downloads(*read_tables(spark, data_dir, DOWNLOADS))


def check_extract_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the municipalities that appear in only one of a download's request and response."""
    return downloads.find_coverage_mismatches(*read_tables(spark, data_dir, DOWNLOADS))


def export_population_extract(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the population fact as CSV twice to the same location, then read the files back."""
    population, gazetteer = read_tables(spark, data_dir, POPULATION, GAZETTEER)
    folder = folder or scratch_path(spark, "export")
    calendar = read_calendar_or_default(spark, data_dir)
    for _ in range(2):
        export_population(population, calendar, gazetteer, folder)
    return read_csv(spark, folder, POPULATION_EXTRACT)


def publishable_age_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored age tables with small bands merged so no count identifies individuals."""
    return merge_small_bands(
        *read_tables(spark, data_dir, POPULATION_BY_AGE, AGE_GROUPS)
    )


def _make_embedded_jdbc_url(spark: SparkSession) -> str:
    if not is_local(spark):
        raise ValueError(
            "executors cannot see an embedded database; give the url of a real one"
        )
    return f"jdbc:derby:memory:censario{secrets.token_hex(8)};create=true"
