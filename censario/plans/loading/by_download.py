"""Loads that read raw downloads or process each download as a unit.

The result matches loading the downloads sequentially, oldest first. Since the first write of a key
wins, that is equivalent to keeping each key's earliest download: one aggregation instead of a loop.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censario.functions.dates import in_years
from censario.functions.measures import is_valid_measure, null_to_zero
from censario.model.feeds import DOWNLOAD_ORDER, FEED_SLICE_KEYS, Feed
from censario.model.tables import SLICE_KEYS, Table
from censario.model.vocabulary import SEXES
from censario.operators.constraints import all_not_null
from censario.operators.matching import flag_new_rows, filter_new_rows
from censario.operators.reshape import first_per_key, pivoted_means
from censario.plans.loading import screening
from censario.plans.loading.screening import InvalidLinesError, KnownKeys
from censario.sources import csv_feed
from censario.sources.warehouse import Warehouse
from censario.storage import materialise

log = logging.getLogger(__name__)

# A line_no of 0 means the whole file was skipped.
FILE_QUARANTINE = Table(
    "quarantine_files",
    {
        "id_descarga": "bigint",
        "line_no": "bigint",
        "dataset": "int",
        "line": "string",
        "reason": "string",
    },
    key=("id_descarga", "line_no"),
)

_ERROR_COUNT_COLUMNS = ("n_bad_year", "n_bad_place", "n_bad_value", "n_bad_sex")


def quarantine_files(warehouse: Warehouse, parsed_df: DataFrame) -> int:
    """Quarantine skipped files and invalid lines, ignoring those already quarantined."""
    warehouse.create(FILE_QUARANTINE)
    return warehouse.insert_ignore(
        FILE_QUARANTINE, parsed_df.filter(F.isnotnull("reason"))
    )


def parse_and_quarantine_downloads(
    warehouse: Warehouse, feed: Feed, raw_lines: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Parse raw download or file lines for ``load_feed`` and quarantine the malformed ones.

    Raises ``InvalidLinesError`` if no line parses or, with ``strict``, if any file or line fails to.
    """
    parsed_df = _parse_and_materialise(raw_lines)
    quarantine_files(warehouse, parsed_df)
    n_valid, n_malformed, n_skipped_files = parsed_df.agg(
        F.count_if(F.isnull("reason")),
        F.count("reason"),
        F.count_if(F.col("line_no") == 0),
    ).first()
    message = (
        f"{feed.name} has {n_skipped_files} unreadable downloads, {n_malformed - n_skipped_files} unreadable "
        f"lines and {n_valid} sound lines; see {FILE_QUARANTINE.name}"
    )
    if not n_valid or (strict and n_malformed):
        raise InvalidLinesError(message)
    if n_malformed:
        log.warning(message)
    return csv_feed.to_feed_lines(feed, parsed_df)


def load_files(
    warehouse: Warehouse, feed: Feed, downloads: DataFrame, known_keys: KnownKeys
) -> DataFrame:
    """Load the feed's raw CSV downloads and return the appended rows with their download id."""
    _require_no_breakdown(feed)
    parsed_df = _parse_and_materialise(
        csv_feed.split_downloads(downloads.filter(F.col("dataset") == feed.dataset))
    )
    candidate_lines = screening.offered_lines(
        feed, parsed_df.filter(F.isnull("reason"))
    )
    validated_df = csv_feed.apply_validation_rules(
        candidate_lines, screening.build_line_rules(feed, known_keys.years)
    )
    malformed_df = parsed_df.filter(F.isnotnull("reason"))
    quarantine_files(
        warehouse,
        malformed_df.unionByName(known_keys.reject_unknown_places(validated_df)),
    )

    rows_per_download = screening.fact_rows(
        feed, candidate_lines, known_keys, per=DOWNLOAD_ORDER
    )
    new_rows = filter_new_rows(
        _select_earliest_download(feed, rows_per_download),
        warehouse.read(feed.fact),
        SLICE_KEYS,
    )
    new_rows = materialise(new_rows, "new-rows")
    warehouse.append(feed.fact, new_rows)
    return new_rows


def load_downloads_atomically(
    warehouse: Warehouse, feed: Feed, lines: DataFrame, known_keys: KnownKeys
) -> DataFrame:
    """Load each download atomically and return one validation result per download.

    A download is rejected if one of its new slices has an unknown year or municipality or a value
    out of range, or if any of its lines has an unknown sex. The result counts each error type, the
    new slices in the download and the slices actually written from it.
    """
    _require_no_breakdown(feed)
    download_slices = materialise(
        _offers(feed, lines, warehouse.read(feed.fact), known_keys), "offers"
    )
    validation_results = materialise(
        _validate_downloads(lines, download_slices, known_keys), "verdicts"
    )

    accepted_downloads = validation_results.filter("accepted").select(*DOWNLOAD_ORDER)
    candidates = screening.with_fact_keys(
        download_slices.filter("is_new").join(accepted_downloads, "id_descarga")
    )
    new_rows = materialise(_select_earliest_download(feed, candidates), "new-rows")
    warehouse.append(feed.fact, new_rows)

    written_counts = new_rows.groupBy("id_descarga").count()
    return validation_results.join(written_counts, "id_descarga", "left").select(
        "id_descarga",
        "n_new",
        *_ERROR_COUNT_COLUMNS,
        "accepted",
        null_to_zero("count").alias("n_written"),
    )


def _parse_and_materialise(raw_lines: DataFrame) -> DataFrame:
    return materialise(csv_feed.parse_lines(raw_lines), "parsed-lines")


def _offers(
    feed: Feed, lines: DataFrame, existing_df: DataFrame, known_keys: KnownKeys
) -> DataFrame:
    """Aggregate lines to one row per download and slice, with measures and validation flags."""
    is_valid_value = is_valid_measure("dato_n")
    candidate_lines = screening.offered_lines(feed, lines).filter(
        all_not_null(feed.cell)
    )
    download_slices = candidate_lines.groupBy("id_descarga", *FEED_SLICE_KEYS).agg(
        *pivoted_means(
            "sexo", feed.fact.measures, F.when(is_valid_value, F.col("dato_n"))
        ),
        F.bool_or(~is_valid_value).alias("bad_value"),
        F.count_if(~F.col("sexo").isin(*SEXES)).alias("n_bad_sex"),
    )
    download_slices = flag_new_rows(
        download_slices, screening.with_feed_keys(existing_df), FEED_SLICE_KEYS
    )
    return flag_new_rows(download_slices, known_keys.codes, ["cod_espazo"], "bad_place")


def _validate_downloads(
    lines: DataFrame, download_slices: DataFrame, known_keys: KnownKeys
) -> DataFrame:
    is_new = F.col("is_new")
    error_counts = download_slices.groupBy("id_descarga").agg(
        F.count_if(is_new).alias("n_new"),
        F.count_if(is_new & ~in_years("tempo", known_keys.years)).alias("n_bad_year"),
        F.count_if(is_new & F.col("bad_place")).alias("n_bad_place"),
        F.count_if(is_new & F.col("bad_value")).alias("n_bad_value"),
        F.sum("n_bad_sex").alias("n_bad_sex"),
    )
    downloads = lines.groupBy("id_descarga").agg(F.min("recibido").alias("recibido"))
    validation_results = downloads.join(error_counts, "id_descarga", "left").fillna(
        0, ["n_new", *_ERROR_COUNT_COLUMNS]
    )
    return validation_results.withColumn(
        "accepted", F.greatest(*_ERROR_COUNT_COLUMNS) == 0
    )


def _select_earliest_download(feed: Feed, rows: DataFrame) -> DataFrame:
    columns = [*feed.fact.measures.values(), "id_descarga"]
    return first_per_key(rows, SLICE_KEYS, DOWNLOAD_ORDER, columns)


def _require_no_breakdown(feed: Feed) -> None:
    if feed.breakdown:
        raise ValueError(f"{feed.name} has a breakdown; load its lines with load_feed")
