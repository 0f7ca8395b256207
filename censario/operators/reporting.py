"""Reusable operators for reporting on a star schema."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from censario.functions.measures import safe_ratio
from censario.operators.skew import join_summary


def star_join(fact: DataFrame, *dimensions: DataFrame) -> DataFrame:
    """Inner join a fact table to each dimension, using the dimension's first column as the join key.

    No join hints are set because a dimension may grow with the fact table. Spark broadcasts it
    while it is small enough and falls back to a shuffle join otherwise.
    """
    return reduce(lambda acc, dim: acc.join(dim, dim.columns[0]), dimensions, fact)


def drill_across(
    grain: Sequence[str], *facts: tuple[DataFrame, Sequence[Column]]
) -> DataFrame:
    """Aggregate each ``(fact, measures)`` pair to ``grain`` and full outer join the results.

    Each fact is aggregated before the join, so there is no fan-out and no rows are dropped.
    """
    aggregated_dfs = [fact.groupBy(*grain).agg(*measures) for fact, measures in facts]
    return reduce(
        lambda left, right: left.join(right, list(grain), "full"), aggregated_dfs
    )


def previous_period_value(
    value_col: str, period_col: str, series_keys: Sequence[str] = ()
) -> Column:
    """Return the value from the most recent earlier period that has a row, regardless of gaps.

    Expects one row per series and period, which bounds the window size by the number of periods.
    """
    return F.lag(value_col).over(Window.partitionBy(*series_keys).orderBy(period_col))


def period_difference(
    value_col: str, period_col: str, series_keys: Sequence[str] = ()
) -> Column:
    """Return the difference between the current value and ``previous_period_value``."""
    return F.col(value_col) - previous_period_value(value_col, period_col, series_keys)


def with_share(
    df: DataFrame, value_col: str, share_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add each row's share of its group total, or of the grand total if there are no keys.

    Totals are aggregated and joined back because a window would move a whole group to one task.
    """
    totals_df = df.groupBy(*keys).agg(F.sum(value_col).alias("_total"))
    if not keys:
        return df.withColumn(share_col, safe_ratio(value_col, totals_df.scalar()))
    joined_df = join_summary(df, totals_df, keys, "left")
    return joined_df.select(
        *df.columns, safe_ratio(value_col, "_total").alias(share_col)
    )


def top_n_by_score(
    df: DataFrame, key: str, score: Column, n: int, rank_col: str
) -> DataFrame:
    """Return all rows for the top ``n`` keys by aggregate ``score``, with score and rank added.

    Ties are broken by ascending key, and keys with a null score are excluded.
    """
    scores_df = df.groupBy(key).agg(score)
    score_value = F.col(scores_df.columns[1])
    order = [score_value.desc(), F.col(key)]
    # The limit bounds both the window and the broadcast at n rows.
    top_df = scores_df.filter(score_value.isNotNull()).orderBy(*order).limit(n)
    ranked_df = top_df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return df.join(F.broadcast(ranked_df), key)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit before and after the shuffle, so each task shuffles at most ``n`` rows
    per group, however large the group is.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
