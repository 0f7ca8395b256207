"""Aggregate everything a load needs from a feed in a single pass.

Fact rows, candidate years, unknown codes and new labels are all derived from the materialised
summary. The feed is scanned a second time only if individual lines must be inspected.
"""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from censario.functions.measures import null_to_zero
from censario.model.feeds import FEED_SLICE_KEYS, Feed
from censario.operators.constraints import all_rules_pass, first_failed_rule
from censario.operators.matching import flag_new_rows
from censario.plans.loading import screening
from censario.plans.loading.screening import IdRange, KnownKeys
from censario.sources.checkpoints import Checkpoint
from censario.storage import materialise


@dataclass(frozen=True)
class FeedSummary:
    """A feed aggregated by year, code and label, with the earliest arrival time as ``recibido``.

    ``dates`` are the fact dates that the valid lines can populate. ``n_rejected`` counts the
    invalid lines, whose ids all fall within the ``rejected_ids`` range. A line that passes the
    row-level rules is still rejected if its code is in ``unknown_codes``.
    """

    rows: DataFrame
    dates: Sequence[dt.date]
    n_rejected: int
    rejected_ids: IdRange
    unknown_codes: DataFrame
    _judged: DataFrame

    def fact_rows(self) -> DataFrame:
        """Return the measures of the valid lines, with labels not yet resolved to member ids."""
        return screening.with_fact_keys(self.rows.filter(_accepted_line_count() > 0))

    def judged_lines(self) -> DataFrame:
        """Return the unaggregated lines with a rejection ``reason``, which is null if valid."""
        return screening.flag_unknown_codes(self._judged, self.unknown_codes)


def summarise_feed(
    feed: Feed,
    candidates_df: DataFrame,
    known_keys: KnownKeys,
    measures: Sequence[Column],
    per: Sequence[str] = (),
    checkpoint: Checkpoint | None = None,
) -> FeedSummary:
    """Aggregate the candidate lines by year, code, label and ``per``, and materialise the result.

    ``measures`` are aggregates of ``value``, which is null for a line that fails a rule. If the
    ``checkpoint`` already contains the result, the lines are not scanned.
    """
    rules = screening.build_line_rules(feed, known_keys.years)
    first_seen = [] if "recibido" in per else [F.min("recibido").alias("recibido")]
    counts = F.count("*").alias("n_lines"), F.count("value").alias("n_valid")
    id_bounds = F.min("id_fila").alias("lowest_id"), F.max("id_fila").alias(
        "highest_id"
    )
    aggregated_df = (
        candidates_df.withColumn(
            "value", F.when(all_rules_pass(rules), F.col("dato_n"))
        )
        .groupBy(*FEED_SLICE_KEYS, *feed.labels, *per)
        .agg(*measures, *first_seen, *counts, *id_bounds)
    )
    observation = Observation()
    rejected_count = F.col("n_lines") - _accepted_line_count()
    summary_df = flag_new_rows(
        aggregated_df, known_keys.codes, ["cod_espazo"], "is_unknown"
    ).observe(
        observation,
        F.collect_set(F.when(_accepted_line_count() > 0, F.col("tempo"))).alias(
            "years"
        ),
        null_to_zero(F.sum(rejected_count)).alias("n_rejected"),
        F.min(F.when(rejected_count > 0, F.col("lowest_id"))).alias("lowest_id"),
        F.max(F.when(rejected_count > 0, F.col("highest_id"))).alias("highest_id"),
    )
    summary_df = summary_df.drop("lowest_id", "highest_id")
    step_name = "feed-summary"
    if checkpoint:
        materialised_df, metrics = checkpoint.find(step_name) or checkpoint.save(
            step_name, summary_df, observation
        )
    else:
        materialised_df = materialise(summary_df, step_name)
        metrics = observation.get
    years, n_rejected, min_id, max_id = metrics.values()
    dates = [dt.date(year, 1, 1) for year in sorted(years)]
    unknown_codes_df = (
        materialised_df.filter("is_unknown").select("cod_espazo").distinct()
    )
    flagged_df = candidates_df.withColumn("reason", first_failed_rule(rules))
    return FeedSummary(
        materialised_df,
        dates,
        n_rejected,
        (min_id, max_id),
        unknown_codes_df,
        flagged_df,
    )


def _accepted_line_count() -> Column:
    return F.when(F.col("is_unknown"), 0).otherwise(F.col("n_valid"))
