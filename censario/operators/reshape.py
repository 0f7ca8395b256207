"""Helpers for pivoting, deduplicating by key and unioning DataFrames.

Pivots and deduplication use aggregates, so Spark partially aggregates hot keys before the shuffle.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censario.functions import ColumnOrName, as_column
from censario.functions.measures import to_measure


def pivoted_means(
    pivot_col: str, columns: Mapping[str, str], value: ColumnOrName
) -> list[Column]:
    """Build one aggregate per label of ``pivot_col``, giving the rounded mean of ``value``.

    ``columns`` maps labels to output column names. ``GroupedData.pivot`` would shuffle twice and
    cannot be combined with other aggregates.
    """
    return [
        to_measure(F.avg(F.when(F.col(pivot_col) == label, as_column(value)))).alias(
            name
        )
        for label, name in columns.items()
    ]


def pivot_to_array(agg_sql: str, pivot_col: str, n: int) -> Column:
    """Pivot into an array by evaluating ``agg_sql`` for each ``pivot_col`` value from 0 to n - 1.

    The FILTER clause, available only in SQL, lets each row skip the aggregation buffers of the
    other values.
    """
    filtered_aggs = (
        f"{agg_sql} FILTER (WHERE {pivot_col} = {index})" for index in range(n)
    )
    return F.expr(f"array({', '.join(filtered_aggs)})")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the keys and ``columns`` of the last row per key, sorted by ascending ``order``."""
    return _select_row_per_key(F.max, df, keys, order, columns)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the keys and ``columns`` of the first row per key, sorted by ascending ``order``."""
    return _select_row_per_key(F.min, df, keys, order, columns)


def _select_row_per_key(agg_fn, df, keys, order, columns) -> DataFrame:
    row_struct = F.struct(*dict.fromkeys([*order, *columns]))
    selected_df = df.groupBy(*keys).agg(agg_fn(row_struct).alias("_row"))
    return selected_df.select(
        *keys, *(F.col("_row")[name].alias(name) for name in columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tagged(tag_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, prepending ``tag_col`` to identify each row's source."""
    return union_all(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )
