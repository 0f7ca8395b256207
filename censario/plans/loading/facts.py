"""Incremental fact load: append the slices (year and municipality) missing from a fact table."""

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censario.model.feeds import LINE_ORDER, Feed
from censario.model.tables import SLICE_KEYS, Table
from censario.operators.constraints import all_rules_pass
from censario.operators.matching import flag_new_rows, filter_new_rows
from censario.operators.reshape import first_per_key, pivoted_means
from censario.operators.skew import broadcast_if_small
from censario.plans.loading import screening
from censario.plans.loading.dimensions import add_labels
from censario.plans.loading.screening import (
    InvalidLinesError,
    KnownKeys,
    build_label_rules,
)
from censario.plans.loading.summary import FeedSummary, summarise_feed
from censario.session import run_concurrently
from censario.sources.checkpoints import Checkpoint
from censario.sources.warehouse import Warehouse
from censario.storage import materialise

log = logging.getLogger(__name__)

# Checkpoint step that holds all of a feed's rejected lines, and possibly some valid ones.
_CHECKPOINTED_LINES_STEP = "noted-lines"


@dataclass(frozen=True)
class LoadReport:
    """Counts of the fact rows appended and the lines quarantined by a load."""

    feed: str
    appended: int
    quarantined: int


def load_feed(
    warehouse: Warehouse,
    feed: Feed,
    lines: DataFrame,
    known_keys: KnownKeys,
    *,
    strict: bool = False,
    years_per_commit: int | None = None,
    n_commits: int = 1,
    on_commit: Callable[[Table], None] = lambda table: None,
    checkpoint: Checkpoint | None = None,
) -> LoadReport:
    """Insert the feed's new labels, quarantine its invalid lines and append its new slices.

    The first write of a slice wins: later values and later labels for it are ignored. Each step
    is idempotent, comparing against the stored data, so an interrupted load can simply be rerun.

    With ``strict``, any invalid line fails the load before a fact row is written. A long backfill
    can commit ``years_per_commit`` years at a time, each split into ``n_commits`` batches of whole
    slices, so that a failure loses only the current batch. ``on_commit`` is called after each
    write to the dimension or fact table, and may raise to abort the load at that point.

    The feed is scanned at most twice, and only once if it has no invalid lines or new labels.
    A ``checkpoint`` persists the results of these scans so that a retry can resume from them. It
    is valid for one load of the same lines. Changing the input files or years invalidates it, but
    a different filter on the lines, or a file overwritten in place, requires a new checkpoint.
    """
    warehouse.create(screening.get_quarantine_table(feed))
    if checkpoint:
        input_files = [
            sorted(source.inputFiles()) for source in (lines, known_keys.municipalities)
        ]
        checkpoint = checkpoint.of_inputs(
            feed.name, sorted(known_keys.years), *input_files
        )
    measure_aggs = pivoted_means("sexo", feed.fact.measures, "value")
    candidate_lines = screening.offered_lines(feed, lines)
    summary = summarise_feed(
        feed, candidate_lines, known_keys, measure_aggs, checkpoint=checkpoint
    )
    materialised_lines = None
    if feed.breakdown:
        new_labels, unknown_codes = _find_unseen_keys(
            warehouse, feed, summary, checkpoint
        )
        summary = replace(summary, unknown_codes=unknown_codes)
        materialised_lines = _store_new_labels(
            warehouse, feed, summary, new_labels, checkpoint
        )
        on_commit(feed.breakdown.dimension)

    def quarantine_invalid_lines() -> int:
        if not summary.n_rejected:
            return 0
        validated_df = materialised_lines or _get_validated_lines(summary, checkpoint)
        return screening.quarantine_rejected_lines(
            warehouse, feed, validated_df, summary.rejected_ids
        )

    def append_new_slices() -> int:
        if strict and summary.n_rejected:
            raise InvalidLinesError(
                f"some lines are invalid; see {screening.get_quarantine_table(feed).name}"
            )
        existing_keys = warehouse.read_dates(feed.fact, summary.dates).select(
            *SLICE_KEYS
        )
        rows = filter_new_rows(
            summary.fact_rows(),
            existing_keys.distinct() if feed.breakdown else existing_keys,
            SLICE_KEYS,
        )
        rows = screening.with_member_ids(warehouse, feed, rows)
        n_rows = 0
        for year_batch in _split_by_years(rows, summary.dates, years_per_commit):
            for slice_batch in _split_by_slices(year_batch, n_commits):
                n_rows += warehouse.append(feed.fact, slice_batch)
                on_commit(feed.fact)
        return n_rows

    n_appended, n_quarantined = run_concurrently(
        warehouse.spark, append_new_slices, quarantine_invalid_lines
    )
    report = LoadReport(feed.name, n_appended, n_quarantined)
    log.info("%s", report)
    return report


def reprocess_quarantine(
    warehouse: Warehouse, feed: Feed, known_keys: KnownKeys
) -> LoadReport:
    """Load the quarantined lines that have become valid since the dimensions were extended.

    The quarantine table is an audit log, so reprocessed lines are not removed from it.
    """
    table = screening.get_quarantine_table(feed)
    warehouse.create(table)
    return load_feed(warehouse, feed, warehouse.read(table).drop("reason"), known_keys)


def _find_unseen_keys(
    warehouse: Warehouse,
    feed: Feed,
    summary: FeedSummary,
    checkpoint: Checkpoint | None,
) -> tuple[DataFrame, DataFrame]:
    """Return new labels with their earliest ``recibido``, and unknown codes, from a single scan."""
    label_col = feed.breakdown.column
    code_col = "cod_espazo"
    dimension = feed.breakdown.dimension
    existing_labels = warehouse.read(dimension).withColumnRenamed(
        dimension.label, label_col
    )
    # A line without a year or a valid label is already rejected, so its code is not needed.
    valid_df = screening.filter_from_first_year(feed, summary.rows).filter(
        all_rules_pass(build_label_rules(feed.breakdown))
    )
    keys = (
        valid_df.withColumn(code_col, F.when(F.col("is_unknown"), F.col(code_col)))
        .groupingSets([[label_col], [code_col]], label_col, code_col)
        .agg(F.min("recibido").alias("recibido"))
    )
    if checkpoint:
        keys, _ = checkpoint.find("feed-keys") or checkpoint.save("feed-keys", keys)
    keys = broadcast_if_small(filter_new_rows(keys, existing_labels, [label_col]))
    new_labels = keys.filter(F.isnotnull(label_col)).drop(code_col)
    # The labels may be small enough to broadcast even when the codes are not.
    return broadcast_if_small(new_labels), keys.filter(F.isnotnull(code_col)).select(
        code_col
    )


def _store_new_labels(
    warehouse: Warehouse,
    feed: Feed,
    summary: FeedSummary,
    new_labels: DataFrame,
    checkpoint: Checkpoint | None,
) -> DataFrame | None:
    """Insert new labels into their dimension and return the materialised lines, or None if none.

    Ids are assigned in first-seen order. The scan that fetches each label's first line also keeps
    the rejected lines, so that quarantining them needs no extra scan.
    """
    label_col = feed.breakdown.column
    dimension = feed.breakdown.dimension
    if new_labels.isEmpty():
        return None
    lines = flag_new_rows(
        summary.judged_lines(), new_labels, [label_col, "recibido"], "is_later"
    )
    lines = lines.filter(F.isnotnull("reason") | ~F.col("is_later"))
    materialised_lines = (
        checkpoint.save(_CHECKPOINTED_LINES_STEP, lines).rows
        if checkpoint
        else materialise(lines, _CHECKPOINTED_LINES_STEP)
    )
    earliest_lines = screening.filter_from_first_year(
        feed, materialised_lines.filter(~F.col("is_later"))
    )
    first_line_per_label = first_per_key(
        earliest_lines, [label_col], LINE_ORDER, LINE_ORDER
    )
    add_labels(
        warehouse,
        dimension,
        first_line_per_label.withColumnRenamed(label_col, dimension.label),
    )
    return materialised_lines


def _get_validated_lines(
    summary: FeedSummary, checkpoint: Checkpoint | None
) -> DataFrame:
    """Return a superset of the rejected lines, from the checkpoint when available."""
    if not checkpoint:
        return summary.judged_lines()
    if saved_step := checkpoint.find(_CHECKPOINTED_LINES_STEP):
        return saved_step.rows
    return checkpoint.save(
        _CHECKPOINTED_LINES_STEP, summary.judged_lines().filter(F.isnotnull("reason"))
    ).rows


def _split_by_years(
    rows: DataFrame, dates: Sequence[dt.date], batch_size: int | None
) -> list[DataFrame]:
    if batch_size is None:
        return [rows]
    return [
        rows.filter(F.col("id_fecha").isin(*batch))
        for batch in batched(dates, batch_size)
    ]


def _split_by_slices(rows: DataFrame, n_parts: int) -> list[DataFrame]:
    """Split rows into batches with similar slice counts, regardless of the number of years."""
    if n_parts == 1:
        return [rows]
    slices = (
        rows.select(*SLICE_KEYS).distinct().repartitionByRange(n_parts, *SLICE_KEYS)
    )
    slices = materialise(
        slices.withColumn("part", F.spark_partition_id()), "instalments"
    )
    partitions = (
        slices.filter(F.col("part") == partition_id) for partition_id in range(n_parts)
    )
    return [
        rows.join(partition, list(SLICE_KEYS), "left_semi") for partition in partitions
    ]
