"""Queries that detect constraint violations, since Parquet does not enforce constraints."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that all ``columns`` are non-null. Unlike ``dropna``, it is pushed down."""
    return reduce(and_, (F.col(column).isNotNull() for column in columns))


def null_column_names(columns: Sequence[str]) -> Column:
    """Return the comma-separated names of the ``columns`` that are null."""
    return F.concat_ws(",", *(F.when(F.isnull(column), column) for column in columns))


def all_rules_pass(rules: Mapping[str, Column]) -> Column:
    """Return a predicate that a row passes every rule."""
    return reduce(and_, rules.values())


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule that is false or null, or null if all rules pass."""
    return F.coalesce(
        *(F.when(~rule.eqNullSafe(True), name) for name, rule in rules.items())
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column, count: str = "n_rows"
) -> DataFrame:
    """Return the duplicated non-null keys, with their row count and any extra aggregates."""
    grouped = df.filter(all_not_null(keys)).groupBy(*keys)
    return grouped.agg(F.count("*").alias(count), *extra_aggs).filter(F.col(count) > 1)


def find_orphan_keys(df: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Return the non-null values of ``column`` missing from ``parent``, each with its ``n_rows``.

    Aggregates before the anti join, so a shuffle join processes only one row per distinct value.
    """
    key_counts = (
        df.filter(all_not_null([column]))
        .groupBy(column)
        .agg(F.count("*").alias("n_rows"))
    )
    return key_counts.join(parent.select(column), column, "left_anti")
