"""Post-load reports on the contents of a warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censario.functions.dates import in_years, is_year_start
from censario.functions.measures import known, safe_ratio
from censario.model.tables import (
    BIRTHS,
    DEATHS,
    FACTS,
    GAZETTEER,
    POPULATION,
    SLICE_KEYS,
    Fact,
)
from censario.operators.constraints import all_not_null
from censario.operators.reporting import star_join
from censario.operators.reshape import union_all, union_tagged
from censario.plans.loading.screening import KnownKeys
from censario.plans.loading.setup import MIGRATED_SLICES
from censario.plans.series import get_area_lookup
from censario.sources.warehouse import Warehouse
from censario.storage import exists


def compute_yearly_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and the sums of the stored measures per fact table and year."""
    return union_tagged(
        "fact_table",
        {
            fact.name: _aggregate_control_totals(fact, warehouse.read(fact))
            for fact in FACTS
        },
    )


def build_district_report(warehouse: Warehouse) -> DataFrame:
    """Report population, births, deaths and crude rates per district and year from the warehouse.

    ``n_new`` counts the fact rows added by loads, excluding migrated ones. The rates use only
    municipalities with all three totals, so numerator and denominator cover the same population.
    """
    facts = {"population": POPULATION, "births": BIRTHS, "deaths": DEATHS}
    dfs = [
        warehouse.read(fact).select(
            *SLICE_KEYS, known(fact.total).alias(name), F.lit(1).alias("n_new")
        )
        for name, fact in facts.items()
    ]
    if exists(warehouse.spark, warehouse.path(MIGRATED_SLICES)):
        table_names = [fact.name for fact in facts.values()]
        migrated_slices = warehouse.read(MIGRATED_SLICES).filter(
            F.col("fact_table").isin(table_names)
        )
        dfs.append(migrated_slices.select(*SLICE_KEYS, F.lit(-1).alias("n_new")))
    year = F.year("id_fecha")
    calendar_years = KnownKeys.stored_in(warehouse).years
    in_calendar = is_year_start("id_fecha") & in_years(year, calendar_years)
    sums = [F.sum(name).alias(name) for name in ("n_new", *facts)]
    slices = union_all(dfs).filter(in_calendar).groupBy(*SLICE_KEYS).agg(*sums)

    def crude_rate(event_col: str) -> Column:
        numerator, denominator = (
            F.when(all_not_null(facts), F.col(name))
            for name in (event_col, "population")
        )
        return safe_ratio(F.sum(numerator), F.sum(denominator), per=1000)

    slices_with_district = star_join(
        slices, get_area_lookup(warehouse.read(GAZETTEER), "comarca")
    )
    return slices_with_district.groupBy("comarca", year.alias("anio")).agg(
        *sums,
        crude_rate("births").alias("birth_rate"),
        crude_rate("deaths").alias("death_rate")
    )


def _aggregate_control_totals(fact: Fact, rows: DataFrame) -> DataFrame:
    return rows.groupBy(F.year("id_fecha").alias("anio")).agg(
        F.count("*").alias("n_rows"),
        F.sum(fact.total).alias("sum_total"),
        F.sum("hombres").alias("sum_hombres"),
        F.sum("mujeres").alias("sum_mujeres"),
    )
