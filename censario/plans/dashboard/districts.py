"""Per-district dashboards, each with its own latest year and focus municipality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from censario.functions.dates import is_year_start
from censario.functions.measures import safe_ratio
from censario.operators.reporting import period_difference, star_join
from censario.plans.dashboard.sheets import total_population
from censario.sources.extracts import publish_parquet


def district_population(population: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return the yearly population of every municipality that belongs to a district."""
    joined_df = star_join(
        population.filter(is_year_start("id_fecha")),
        gazetteer.filter(F.isnotnull("comarca")),
    )
    return joined_df.select(
        "comarca",
        F.year("id_fecha").alias("anio"),
        "id_municipio",
        "nombre",
        "poblacion_total",
    )


def district_kpis(df: DataFrame) -> DataFrame:
    """Compute each district's KPIs for its latest year, with its largest municipality as the focus."""
    total = F.col("poblacion_total")
    focus_sort_key = F.struct(
        total.isNull(), -total.cast("bigint"), "id_municipio", "nombre", total
    )
    yearly_df = df.groupBy("comarca", "anio").agg(
        total_population(),
        F.min(focus_sort_key).alias("focus"),
        F.count("*").alias("n_rows"),
    )
    changes_df = yearly_df.withColumns(
        {
            "population_change": period_difference("population", "anio", ["comarca"]),
            "next_year": F.lead("anio").over(
                Window.partitionBy("comarca").orderBy("anio")
            ),
        }
    )
    return changes_df.filter(F.isnull("next_year")).select(
        "comarca",
        "anio",
        "population",
        "population_change",
        F.col("focus.id_municipio").alias("focus_code"),
        F.col("focus.nombre").alias("focus_name"),
        F.col("focus.poblacion_total").alias("focus_population"),
        safe_ratio("focus.poblacion_total", "population").alias("focus_share"),
        (F.col("n_rows") - 1).alias("n_peers"),
    )


def publish_district_dashboards(
    population: DataFrame, gazetteer: DataFrame, folder: str
) -> DataFrame:
    """Publish the KPI, trend and share tables for all districts, and return the published KPIs."""
    yearly_df = district_population(population, gazetteer)
    kpis_df = publish_parquet(district_kpis(yearly_df), folder, "district_headlines")

    is_focus = (F.col("id_municipio") == F.col("focus_code")).alias("is_focus")
    trends_df = star_join(yearly_df, kpis_df.select("comarca", "focus_code"))
    trends_df = publish_parquet(
        trends_df.select(*yearly_df.columns, is_focus), folder, "district_trends"
    )

    latest_df = trends_df.join(
        kpis_df.select("comarca", "anio", "population"), ["comarca", "anio"]
    )
    share = safe_ratio("poblacion_total", "population").alias("share")
    publish_parquet(
        latest_df.select(*trends_df.columns, share), folder, "district_shares"
    )
    return kpis_df
