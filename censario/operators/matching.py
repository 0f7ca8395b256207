"""Compare incoming rows with stored rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_new_rows(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows with no match in ``stored`` on ``keys``, a full or partial key."""
    return incoming.join(stored.select(*keys), list(keys), "left_anti").select(
        *incoming.columns
    )


def flag_new_rows(
    incoming: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    flag_column: str = "is_new",
) -> DataFrame:
    """Flag the rows whose key is not in ``stored``, which must be unique on ``keys``."""
    stored_keys = stored.select(*keys, F.lit(True).alias("_seen"))
    joined = incoming.join(stored_keys, list(keys), "left")
    return joined.select(*incoming.columns, F.isnull("_seen").alias(flag_column))


def with_upsert_outcome(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add an ``outcome`` column: inserted, updated or unchanged relative to ``stored``."""
    values = F.struct(*(column for column in stored.columns if column not in keys))
    joined = incoming.join(
        stored.select(*keys, values.alias("_stored")), list(keys), "left"
    )
    outcome = (
        F.when(F.isnull("_stored"), "inserted")
        .when(values.eqNullSafe(F.col("_stored")), "unchanged")
        .otherwise("updated")
    )
    return joined.select(*incoming.columns, outcome.alias("outcome"))


def fill_nulls_from_stored(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Fill nulls in each incoming row from the stored row with the same key."""
    value_columns = [column for column in incoming.columns if column not in keys]
    stored_values = stored.select(*keys, F.struct(*value_columns).alias("_stored"))
    return incoming.join(stored_values, list(keys), "left").select(
        *keys,
        *(
            F.coalesce(name, F.col("_stored")[name]).alias(name)
            for name in value_columns
        )
    )
