"""Corrections the insert-only load cannot make: label backfills, upserts and year reloads."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censario.functions.measures import is_valid_count
from censario.model.feeds import LINE_ORDER, Feed
from censario.model.tables import SLICE_KEYS
from censario.operators.matching import fill_nulls_from_stored
from censario.operators.reshape import last_per_key
from censario.plans.loading import screening
from censario.plans.loading.screening import KnownKeys
from censario.sources.warehouse import Warehouse


def backfill_labels(warehouse: Warehouse, feed: Feed, lines: DataFrame) -> int:
    """Insert missing rows for known labels into existing slices and return the row count.

    The regular load skips existing slices entirely, so it never adds late-arriving labels to them.
    This matches on the full key instead, and never creates a new slice.
    """
    existing_df = warehouse.read(feed.fact)
    years = [
        row[0] for row in existing_df.select(F.year("id_fecha")).distinct().collect()
    ]
    valid_lines = _filter_valid_ignoring_label_rules(
        feed, screening.handle_missing_values(feed, lines), years
    )
    rows = screening.with_fact_keys(screening.pivot_sexes(feed, valid_lines))
    rows = rows.join(
        existing_df.select(*SLICE_KEYS).distinct(), list(SLICE_KEYS), "left_semi"
    )
    return warehouse.insert_ignore(
        feed.fact, screening.with_member_ids(warehouse, feed, rows)
    )


def reload_year(
    warehouse: Warehouse, feed: Feed, lines: DataFrame, known_keys: KnownKeys, year: int
) -> None:
    """Overwrite one year of a fact table from the feed, leaving other years' files untouched."""
    if year not in known_keys.years:
        raise ValueError(f"{year} is not in the calendar")
    valid_lines = _filter_valid_ignoring_label_rules(
        feed, screening.offered_lines(feed, lines), [year]
    )
    warehouse.replace_year(
        feed.fact, year, _build_fact_rows(warehouse, feed, valid_lines, known_keys)
    )


def merge_revisions(
    warehouse: Warehouse, feed: Feed, lines: DataFrame, known_keys: KnownKeys
) -> int:
    """Upsert the latest value of each cell and return the number of rows inserted or updated.

    Only valid counts are merged, so a value suppressed later never overwrites a stored one.
    """
    valid_counts = _filter_valid_ignoring_label_rules(
        feed, lines, known_keys.years
    ).filter(is_valid_count("dato_n"))
    latest_counts = last_per_key(valid_counts, feed.cell, LINE_ORDER, ["dato_n"])
    rows = _build_fact_rows(warehouse, feed, latest_counts, known_keys)
    dates = screening.collect_candidate_dates(lines, known_keys)
    merged_df = fill_nulls_from_stored(
        rows, warehouse.read_dates(feed.fact, dates), feed.fact.key
    )
    return warehouse.upsert(feed.fact, dates, merged_df)


def _filter_valid_ignoring_label_rules(
    feed: Feed, lines: DataFrame, years: Collection[int]
) -> DataFrame:
    """Return valid lines, skipping the new-label rules as corrections only use existing labels."""
    return screening.filter_valid_lines(replace(feed, breakdown=None), lines, years)


def _build_fact_rows(
    warehouse: Warehouse, feed: Feed, valid_lines: DataFrame, known_keys: KnownKeys
) -> DataFrame:
    rows = screening.with_fact_keys(
        known_keys.of_known_places(screening.pivot_sexes(feed, valid_lines))
    )
    return screening.with_member_ids(warehouse, feed, rows)
