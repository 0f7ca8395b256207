"""Skew-tolerant joins and aggregations that keep hot keys distributed across tasks."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censario.storage import materialise

MAX_BROADCAST_KEYS = 100_000
MAX_GROUP_ROWS = 50_000
ROWS_PER_TASK = 1_000_000

# Group sizes are estimated by sampling. A group at the size limit yields about this many rows.
_SAMPLED_ROWS = 50


def broadcast_if_small(
    keys: DataFrame, max_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Evaluate ``keys`` eagerly so that a join with it can avoid shuffling the other side.

    Up to ``max_keys`` rows are broadcast. A larger result is materialised, so that Spark chooses
    the join strategy from its actual size.
    """
    collected_keys = keys.limit(max_keys + 1).toArrow()
    if collected_keys.num_rows > max_keys:
        return materialise(keys, "keys")
    return F.broadcast(keys.sparkSession.createDataFrame(collected_keys, keys.schema))


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate that has one row per value of ``keys``.

    By default, Spark runs the final aggregation in the same stage as the join, so adaptive query
    execution (AQE) can neither measure its size nor split a hot key. The rebalance hint puts the
    aggregate in its own stage, letting AQE broadcast a small summary or else split skewed
    partitions across tasks.
    """
    return rows.join(summary.hint("rebalance"), list(keys), how)


def repartition_by_key(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition up to ``n_rows`` rows by ``keys`` into partitions of bounded size.

    Assumes there are no hot keys. The session's shuffle partition count is fixed, so relying on it
    would let partition size grow with the table.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, math.ceil(n_rows / ROWS_PER_TASK)), *keys)


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    regular_fn: Callable[[DataFrame], DataFrame],
    skewed_fn: Callable[[DataFrame], DataFrame],
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Apply ``skewed_fn`` to groups above about ``max_group_rows`` and ``regular_fn`` to the rest.

    Both must return the same result for any group, so an inaccurate size estimate affects only
    performance. With no keys, the whole DataFrame is one group.
    """
    fraction = min(1.0, _SAMPLED_ROWS / max_group_rows)
    sample_counts_df = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    hot_keys_df = broadcast_if_small(
        sample_counts_df.filter(F.col("count") > fraction * max_group_rows)
    )
    if hot_keys_df.isEmpty():
        return regular_fn(df)
    if not keys:
        return skewed_fn(df)

    join_condition = [df[key].eqNullSafe(hot_keys_df[key]) for key in keys]
    regular_df, skewed_df = (
        df.join(hot_keys_df, join_condition, how) for how in ("left_anti", "left_semi")
    )
    return regular_fn(regular_df).unionByName(skewed_fn(skewed_df))


def aggregate_with_distinct_counts(
    df: DataFrame,
    keys: Sequence[str],
    distinct_counts: Mapping[str, str],
    *aggregates: Column,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Aggregate by ``keys``, including exact distinct counts for several columns.

    Spark's ``count_distinct`` shuffles a copy of every row for each counted column. That is only
    needed for oversized groups; the others are small enough to use ``collect_set``.
    """

    def aggregate(rows: DataFrame, count_fn: Callable[[str], Column]) -> DataFrame:
        counts = [
            count_fn(column).alias(name) for name, column in distinct_counts.items()
        ]
        return rows.groupBy(*keys).agg(*counts, *aggregates)

    def aggregate_with_sets(rows: DataFrame) -> DataFrame:
        return aggregate(
            rows.repartition(*keys), lambda c: F.size(F.collect_set(c)).cast("bigint")
        )

    return apply_by_group_size(
        df,
        keys,
        aggregate_with_sets,
        lambda rows: aggregate(rows, F.count_distinct),
        max_group_rows,
    )
