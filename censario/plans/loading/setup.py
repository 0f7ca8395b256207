"""Create the star schema and seed the dimensions that are not loaded from a feed."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censario.model.tables import (
    CALENDAR,
    GAZETTEER,
    MONTHS,
    MUNICIPALITIES,
    SLICE_KEYS,
    STAR_SCHEMA,
    Fact,
    Table,
)
from censario.model.vocabulary import CALENDAR_YEARS
from censario.operators.matching import filter_new_rows
from censario.operators.reshape import union_all, union_tagged
from censario.plans.loading.calendar import build_daily_calendar, build_months
from censario.plans.quality.audit import describe_constraint_violations
from censario.session import run_concurrently
from censario.sources.warehouse import Warehouse

# Tracks the slices migrated from a legacy warehouse, as opposed to those loaded from feeds.
MIGRATED_SLICES = Table(
    "opening_slices",
    {"fact_table": "string", "id_fecha": "date", "id_municipio": "bigint"},
    key=("fact_table", *SLICE_KEYS),
)


class InvalidMunicipalitiesError(ValueError):
    """Raised when the supplied municipalities violate the dimension's constraints."""


def initialise_warehouse(
    warehouse: Warehouse, municipalities_df: DataFrame, years: range = CALENDAR_YEARS
) -> int:
    """Create missing tables and insert any missing months, days and municipalities.

    Existing rows are never updated, so this is safe to run before every load. Districts and
    provinces are stored where available, for reporting. Returns the number of rows inserted.
    """
    warehouse.create(*STAR_SCHEMA)
    seed_data = {
        MONTHS: build_months(warehouse.spark),
        CALENDAR: build_daily_calendar(warehouse.spark, years),
        GAZETTEER: union_all([municipalities_df, warehouse.read(GAZETTEER).limit(0)]),
    }
    return sum(warehouse.insert_ignore(table, df) for table, df in seed_data.items())


def migrate_legacy_facts(
    warehouse: Warehouse, legacy_facts: Mapping[Fact, DataFrame]
) -> None:
    """Insert the legacy fact rows that are missing from this warehouse and record their slices."""
    warehouse.create(MIGRATED_SLICES, *legacy_facts)
    slices = {
        fact.name: df.select(*SLICE_KEYS).distinct()
        for fact, df in legacy_facts.items()
    }
    inserts = {MIGRATED_SLICES: union_tagged("fact_table", slices), **legacy_facts}
    run_concurrently(
        warehouse.spark,
        *(partial(warehouse.insert_ignore, *args) for args in inserts.items()),
    )


def validate_municipalities(warehouse: Warehouse, municipalities_df: DataFrame) -> None:
    """Raise if inserting the new rows of ``municipalities_df`` would violate a constraint."""
    warehouse.create(MUNICIPALITIES)
    existing_df = warehouse.read(MUNICIPALITIES)
    new_df = filter_new_rows(
        municipalities_df.select(*existing_df.columns), existing_df, MUNICIPALITIES.key
    )
    if violations := describe_constraint_violations(
        {MUNICIPALITIES: existing_df.unionByName(new_df)}
    ):
        raise InvalidMunicipalitiesError("; ".join(violations))


def describe_schema(warehouse: Warehouse) -> DataFrame:
    """List every star schema column declared in the catalog, with its table's row count.

    Column positions follow the model. A SQL client shows a fact's date last, because it is the
    partition column.
    """
    return union_tagged(
        "table_name",
        {
            table.name: _describe_columns(warehouse.read_declared(table))
            for table in STAR_SCHEMA
        },
    )


def _describe_columns(df: DataFrame) -> DataFrame:
    row_count_df = df.agg(F.count("*").alias("n_rows"))
    columns_df = row_count_df.select(
        "n_rows", F.posexplode(F.lit(df.columns)).alias("at", "column_name")
    )
    return columns_df.select(
        "column_name", (F.col("at") + 1).alias("column_position"), "n_rows"
    )
