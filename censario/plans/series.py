"""Cleaned views of the fact tables and feeds, used as inputs to the reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from censario.functions.ages import N_BANDS, band_index, is_complete
from censario.functions.dates import is_year_start
from censario.functions.measures import is_valid_count, known, to_measure
from censario.model.feeds import AGE, FEED_SLICE_KEYS, LINE_ORDER
from censario.model.tables import (
    AGE_GROUPS,
    BIRTHS,
    DEATHS,
    POPULATION,
    SLICE_KEYS,
    Dimension,
    Fact,
)
from censario.model.vocabulary import AGE_BANDS, TOTAL
from censario.operators.constraints import all_not_null
from censario.operators.reshape import last_per_key, pivot_to_array, union_all


def get_area_lookup(gazetteer: DataFrame, level: str) -> DataFrame:
    """Return the district or province of each municipality that has one."""
    return gazetteer.filter(F.isnotnull(level)).select("id_municipio", level)


def get_code_name_pairs(lines: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return the distinct ``cod_espazo`` and ``nombre`` pairs, with an ``is_stored`` flag."""
    columns = ("cod_espazo", "nombre", "is_stored")
    incoming = lines.select("cod_espazo", "espazo", F.lit(False)).toDF(*columns)
    stored = municipalities.select("id_municipio", "nombre", F.lit(True)).toDF(*columns)
    pairs = incoming.filter(F.isnotnull("cod_espazo")).unionByName(stored)
    return pairs.groupBy("cod_espazo", "nombre").agg(
        F.bool_or("is_stored").alias("is_stored")
    )


def get_member_labels(dimension: Dimension, df: DataFrame) -> DataFrame:
    """Deduplicate a dimension to the minimum non-null ``label`` of each id that has one."""
    labelled = df.filter(all_not_null(dimension.columns))
    return labelled.groupBy(dimension.id).agg(F.min(dimension.label).alias("label"))


def latest_year_subquery(fact_df: DataFrame) -> Column:
    """Return a fact table's latest year as a scalar subquery, which allows partition pruning."""
    return fact_df.agg(F.year(F.max("id_fecha"))).scalar()


def municipality_year_window() -> WindowSpec:
    """Return a window per municipality, ordered by year. One row per year keeps partitions small."""
    return Window.partitionBy("id_municipio").orderBy("anio")


def select_known_totals(fact: Fact, df: DataFrame, alias: str) -> DataFrame:
    """Select the slices with a valid total (not null or -1), naming that column ``alias``."""
    total = F.col(fact.total)
    return df.filter(total >= 0).select(*SLICE_KEYS, total.cast("bigint").alias(alias))


def get_yearly_totals(fact: Fact, df: DataFrame, alias: str) -> DataFrame:
    """Return known totals as a time series, with at most one row per ``id_municipio`` and ``anio``."""
    totals = select_known_totals(fact, df.filter(is_year_start("id_fecha")), alias)
    return totals.select("id_municipio", F.year("id_fecha").alias("anio"), alias)


def get_yearly_population(population: DataFrame) -> DataFrame:
    return get_yearly_totals(POPULATION, population, "population")


def get_span_endpoints(population: DataFrame, span_years: int) -> DataFrame:
    """Return municipalities with a known total in both the latest year and ``span_years`` before."""
    end_year = latest_year_subquery(population)

    def get_totals_for_year(year: Column, alias: str) -> DataFrame:
        return (
            get_yearly_totals(POPULATION, population, alias)
            .filter(F.col("anio") == year)
            .drop("anio")
        )

    start_totals = get_totals_for_year(end_year - span_years, "start_population")
    return start_totals.join(
        get_totals_for_year(end_year, "end_population"), "id_municipio"
    )


def align_yearly_series(*series: DataFrame) -> DataFrame:
    """Merge ``get_yearly_totals`` results into one row per municipality and year, null if missing.

    A single shuffle by municipality replaces the outer joins and is reused by any downstream
    ``municipality_year_window``.
    """
    keys = ["id_municipio", "anio"]
    combined = union_all(series).repartition("id_municipio")
    value_columns = [name for name in combined.columns if name not in keys]
    return combined.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in value_columns)
    )


def build_vital_series(
    population: DataFrame, births: DataFrame, deaths: DataFrame
) -> DataFrame:
    """Return each municipality's known ``population``, ``births`` and ``deaths`` per year."""
    return align_yearly_series(
        get_yearly_population(population),
        get_yearly_totals(BIRTHS, births, "births"),
        get_yearly_totals(DEATHS, deaths, "deaths"),
    )


def value_at_year_offset(column: str, offset: int) -> Column:
    """Return the value exactly ``offset`` years later (earlier if negative), or null if missing."""
    return F.max(column).over(municipality_year_window().rangeBetween(offset, offset))


def filter_valid_counts(lines: DataFrame, sexes: Sequence[str] = (TOTAL,)) -> DataFrame:
    """Keep the feed lines for ``sexes`` with a valid count and a non-null year and municipality."""
    return lines.filter(
        all_not_null(FEED_SLICE_KEYS)
        & F.col("sexo").isin(*sexes)
        & is_valid_count("dato_n")
    )


def rounded_mean_value() -> Column:
    """Return the rounded mean of a cell's lines, matching the value that a load would store."""
    return to_measure(F.avg("dato_n")).cast("bigint")


def get_latest_figures(
    lines: DataFrame, keys: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Return the rounded value of each key's latest line as ``figure``, plus ``extra_columns``."""
    latest = last_per_key(lines, keys, LINE_ORDER, ["dato_n", *extra_columns])
    return latest.select(*keys, to_measure("dato_n").alias("figure"), *extra_columns)


def build_age_tables_from_feed(
    lines: DataFrame, sexes: Sequence[str] = (TOTAL,)
) -> DataFrame:
    """Pivot the age feed into one age table, ``counts``, per year, municipality and sex.

    Bands with no value are null. All bands are averaged in one aggregation, so each task shuffles
    only one row per age table.
    """
    banded = filter_valid_counts(lines, sexes).withColumn(
        "band", band_index(AGE.column)
    )
    means = pivot_to_array("avg(dato_n)", "band", N_BANDS)
    counts = F.transform(means, lambda mean: to_measure(mean).cast("bigint"))
    return banded.groupBy(*FEED_SLICE_KEYS, "sexo").agg(counts.alias("counts"))


def build_age_tables_from_fact(
    by_age: DataFrame, age_groups: DataFrame, measures: Mapping[str, str]
) -> DataFrame:
    """Pivot the age fact table into one row per slice, with an age table for each of ``measures``.

    ``measures`` maps output columns to fact columns. Bands with no known count are null.
    """
    bands = age_groups.filter(F.col(AGE_GROUPS.label).isin(*AGE_BANDS))
    bands = bands.select(AGE_GROUPS.id, band_index(AGE_GROUPS.label).alias("band"))
    age_table_columns = [
        F.transform(pivot_to_array(f"max({column})", "band", N_BANDS), known).alias(
            name
        )
        for name, column in measures.items()
    ]
    # Labels are unique, so the broadcast lookup has at most 18 rows, one per band.
    return (
        by_age.join(F.broadcast(bands), AGE_GROUPS.id)
        .groupBy(*SLICE_KEYS)
        .agg(*age_table_columns)
    )


def filter_complete_age_tables(age_tables: DataFrame, *columns: str) -> DataFrame:
    """Keep the rows where none of the age tables in ``columns`` is missing a band."""
    return age_tables.filter(is_complete(F.concat(*columns)))
