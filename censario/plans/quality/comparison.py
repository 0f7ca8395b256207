"""Diff the stored warehouse against a restored, mirrored or migrated copy."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censario.functions.measures import INT_MIN
from censario.model.tables import FACTS, SLICE_KEYS, Fact, Table
from censario.operators.reshape import union_tagged
from censario.operators.skew import join_summary
from censario.plans.series import get_member_labels

TableReader = Callable[[Table], DataFrame]


def diff_warehouses(
    read_stored: TableReader, read_restored: TableReader, facts: Sequence[Fact] = FACTS
) -> DataFrame:
    """Return one row per fact, date, municipality and ``label`` where two warehouses differ.

    Dimension members are matched by label, so their surrogate keys may differ, and the comparison
    is null-safe. ``status`` is ``only_stored``, ``only_restored``, ``changed`` if any two rows
    differ in a measure, or ``repeated`` if only the row counts differ. The sides are unioned and
    aggregated instead of joined, so duplicate rows are partially aggregated before the shuffle and
    cause no fan-out.
    """
    readers = {"stored": read_stored, "restored": read_restored}
    combined = union_tagged(
        "side",
        {
            side: union_tagged(
                "fact_table",
                {fact.name: _read_fact_with_labels(fact, read_table) for fact in facts},
            )
            for side, read_table in readers.items()
        },
    )
    side_filters = {side: F.col("side") == side for side in readers}
    n_stored, n_restored = (
        F.count_if(side_filter) for side_filter in side_filters.values()
    )
    status = (
        F.when(n_restored == 0, "only_stored")
        .when(n_stored == 0, "only_restored")
        .when(
            reduce(or_, map(_has_multiple_values, ("total", "hombres", "mujeres"))),
            "changed",
        )
        .when(n_stored != n_restored, "repeated")
    )
    compared = combined.groupBy("fact_table", *SLICE_KEYS, "label").agg(
        status.alias("status"),
        n_stored.alias("n_stored"),
        n_restored.alias("n_restored"),
        *(
            F.max(F.when(side_filters[side], F.col("total"))).alias(f"{side}_total")
            for side in readers
        ),
    )
    return compared.filter(F.isnotnull("status"))


def _read_fact_with_labels(fact: Fact, read_table: TableReader) -> DataFrame:
    df = read_table(fact).withColumnRenamed(fact.total, "total")
    if not fact.breakdown:
        return df.withColumn("label", F.lit(None).cast("string"))
    labels = get_member_labels(fact.breakdown, read_table(fact.breakdown))
    return join_summary(df, labels, fact.breakdown.key, "left").drop(fact.breakdown.id)


def _has_multiple_values(measure: str) -> Column:
    """Check whether a group has several distinct values, mapping null to an out-of-range sentinel."""
    value = F.coalesce(measure, F.lit(INT_MIN - 1))
    return F.min(value) != F.max(value)
