"""Validate stored tables against their declared constraints."""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censario.functions.measures import null_to_zero
from censario.model.tables import Table
from censario.operators.constraints import find_orphan_keys, find_duplicate_keys
from censario.operators.reshape import union_all, union_tagged


def audit_tables(table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the number of violating rows for each table and constraint.

    A foreign key is only checked if its parent table is in ``table_dfs``.
    """
    audits = {
        table.name: union_all(_build_constraint_checks(table, table_dfs))
        for table in table_dfs
    }
    return union_tagged("table_name", audits)


def describe_constraint_violations(table_dfs: Mapping[Table, DataFrame]) -> list[str]:
    """Return a message for each violated constraint."""
    violations = audit_tables(table_dfs).filter(F.col("n_broken") > 0).collect()
    return [
        "{}: {} ({}) is broken by {} rows".format(*violation)
        for violation in violations
    ]


def _build_constraint_checks(
    table: Table, table_dfs: Mapping[Table, DataFrame]
) -> Iterator[DataFrame]:
    df = table_dfs[table]
    yield _check_row_constraints(table, df)
    yield _count_violations(
        "primary_key", ",".join(table.key), find_duplicate_keys(df, table.key)
    )
    for column in table.unique:
        yield _count_violations("unique", column, find_duplicate_keys(df, [column]))
    for parent in table.parents:
        if parent in table_dfs:
            (column,) = parent.key
            yield _count_violations(
                "foreign_key", column, find_orphan_keys(df, column, table_dfs[parent])
            )


def _check_row_constraints(table: Table, df: DataFrame) -> DataFrame:
    """Count violations of the row-level constraints (not null, max length) in a single scan."""
    predicates = {
        ("not_null", column): F.isnull(column)
        for column in (*table.key, *table.required)
    }
    for column, limit in table.max_length.items():
        predicates["max_length", column] = F.length(column) > limit
    results = [
        F.struct(*_build_violation_columns(*constraint, F.count_if(is_violated)))
        for constraint, is_violated in predicates.items()
    ]
    return df.agg(F.array(*results).alias("findings")).select(F.inline("findings"))


def _count_violations(kind: str, columns: str, violations: DataFrame) -> DataFrame:
    return violations.agg(
        *_build_violation_columns(kind, columns, null_to_zero(F.sum("n_rows")))
    )


def _build_violation_columns(kind: str, columns: str, n_rows: Column) -> list[Column]:
    return [
        F.lit(kind).alias("kind"),
        F.lit(columns).alias("columns"),
        n_rows.alias("n_broken"),
    ]
