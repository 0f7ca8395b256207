"""Dry-run reports that preview a load without writing anything."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censario.functions.measures import null_to_zero
from censario.model.feeds import FEED_SLICE_KEYS, Feed
from censario.operators.constraints import all_not_null
from censario.plans.loading import screening
from censario.plans.loading.screening import (
    KnownKeys,
    filter_from_first_year,
    with_feed_keys,
)


def match_slices(feed: Feed, lines: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Tag each year and municipality in the feed as ``both`` if stored, otherwise ``left_only``.

    Both sides are aggregated before the join, so breakdown rows cause no fan-out.
    """
    keyed_lines = filter_from_first_year(feed, lines).filter(
        all_not_null(FEED_SLICE_KEYS)
    )
    incoming_counts = keyed_lines.groupBy(*FEED_SLICE_KEYS).agg(
        F.count("*").alias("n_lines")
    )
    existing_counts = (
        with_feed_keys(existing_df)
        .groupBy(*FEED_SLICE_KEYS)
        .agg(F.count("*").alias("n_stored"))
    )
    return incoming_counts.join(
        existing_counts, list(FEED_SLICE_KEYS), "left"
    ).withColumns(
        {
            "n_stored": null_to_zero("n_stored"),
            "match_tag": F.when(F.isnull("n_stored"), "left_only").otherwise("both"),
        }
    )


def count_rejections_by_reason(
    feed: Feed, lines: DataFrame, known_keys: KnownKeys
) -> DataFrame:
    """Count the lines a load would quarantine, and their source downloads, per rejection reason."""
    rejected_df = screening.find_rejected_lines(
        feed, screening.offered_lines(feed, lines), known_keys
    )
    return rejected_df.groupBy("reason").agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("id_descarga").alias("n_downloads"),
        F.max("recibido").alias("last_received"),
    )
