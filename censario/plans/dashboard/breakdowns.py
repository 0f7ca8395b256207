"""Dashboard metrics broken down by municipality, district and province."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censario.functions.measures import known, safe_ratio
from censario.model.tables import SLICE_KEYS
from censario.operators import reporting
from censario.operators.ordered import apply_group_window
from censario.plans.dashboard.sheets import total_population
from censario.plans.series import get_area_lookup


def district_births_and_population(
    population: DataFrame, births: DataFrame, calendar: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Sum population and births by district and year. ``births_known`` excludes -1 sentinels."""
    dimensions = (
        calendar.select("id_fecha", "anio"),
        get_area_lookup(gazetteer, "comarca"),
    )
    birth_sums = [
        F.sum("nacimientos_total").alias("births"),
        F.sum(known("nacimientos_total")).alias("births_known"),
    ]
    return reporting.drill_across(
        ["comarca", "anio"],
        (reporting.star_join(population, *dimensions), [total_population()]),
        (reporting.star_join(births, *dimensions), birth_sums),
    )


def yearly_changes(population: DataFrame) -> DataFrame:
    """Compare each municipality's yearly population with its previous available year."""
    series_keys = ["id_municipio"]
    # One shuffle by municipality serves both the aggregate and the window.
    grouped = population.repartition(*series_keys).groupBy(
        *series_keys, F.year("id_fecha").alias("anio")
    )
    return grouped.agg(total_population()).withColumns(
        {
            "previous_year": reporting.previous_period_value(
                "anio", "anio", series_keys
            ),
            "previous_population": reporting.previous_period_value(
                "population", "anio", series_keys
            ),
            "population_change": reporting.period_difference(
                "population", "anio", series_keys
            ),
        }
    )


def shares_and_ranks(population: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Compute each municipality's overall share, district share and district rank per date."""
    non_null_df = population.filter(F.isnotnull("poblacion_total"))
    enriched_df = reporting.star_join(non_null_df, gazetteer).select(
        *SLICE_KEYS,
        "comarca",
        "poblacion_total",
        (-F.col("poblacion_total").cast("bigint")).alias("largest_first"),
    )

    def add_district_total_and_rank(df, window):
        return window.rank(
            window.total(df, "district_total", "poblacion_total"), "rank"
        )

    order = ["largest_first", "id_municipio"]
    ranked_df = apply_group_window(
        enriched_df, ["id_fecha", "comarca"], order, add_district_total_and_rank
    )
    # Safe to broadcast: one row per date, regardless of the number of municipalities.
    totals_df = F.broadcast(enriched_df.groupBy("id_fecha").agg(total_population()))
    has_district = F.col("comarca").isNotNull()
    return ranked_df.join(totals_df, "id_fecha").select(
        *SLICE_KEYS,
        "comarca",
        "poblacion_total",
        safe_ratio("poblacion_total", "population").alias("overall_share"),
        F.when(has_district, safe_ratio("poblacion_total", "district_total")).alias(
            "district_share"
        ),
        F.when(has_district, F.col("rank").cast("int")).alias("district_rank"),
    )


def area_totals(population: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Roll up population to district, province and grand totals per date.

    ``area_level`` distinguishes subtotal rows from groups of municipalities with a null district.
    """
    date = "id_fecha"
    province = "provincia"
    district = "comarca"
    area_level = (
        F.when(F.grouping(province) == 1, "all")
        .when(F.grouping(district) == 1, province)
        .otherwise(district)
    )
    grouped = reporting.star_join(population, gazetteer).groupingSets(
        [(date, province, district), (date, province), (date,)],
        date,
        province,
        district,
    )
    aggs = {
        "n_municipalities": F.count("*"),
        "population": F.sum("poblacion_total"),
        "hombres": F.sum("hombres"),
        "mujeres": F.sum("mujeres"),
    }
    totals_df = grouped.agg(
        area_level.alias("area_level"), *(aggs[name].alias(name) for name in aggs)
    )
    return totals_df.select(date, "area_level", province, district, *aggs)


def top_municipalities_by_births(births: DataFrame, n: int) -> DataFrame:
    """Return the full births time series for the top ``n`` municipalities by total births."""
    series_df = births.select("id_municipio", "id_fecha", "nacimientos_total")
    total_births = F.sum(known("nacimientos_total")).alias("all_births")
    return reporting.top_n_by_score(
        series_df, "id_municipio", total_births, n, "member_rank"
    )
