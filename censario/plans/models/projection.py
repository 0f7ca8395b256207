"""Population projections that extrapolate recent trends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censario.functions.ages import (
    advance_age_bands,
    band_start_age,
    population_in_age_range,
    with_first_band,
)
from censario.functions.dates import is_year_start
from censario.functions.measures import null_to_zero, safe_ratio
from censario.model.vocabulary import BAND_YEARS, FERTILE_AGES
from censario.operators.reshape import last_per_key
from censario.plans import series


def fit_linear_trends(
    population_df: DataFrame, horizon_years: int = 5, min_years: int = 3
) -> DataFrame:
    """Fit a least-squares line per municipality and forecast ``horizon_years`` past its last year."""
    by_municipality = series.get_yearly_population(population_df).groupBy(
        "id_municipio"
    )
    slope = F.regr_slope("population", "anio")
    years_from_mean = F.max("anio") + horizon_years - F.avg("anio")
    return by_municipality.agg(
        F.count("*").cast("int").alias("n_years"),
        F.max("anio").alias("last_year"),
        slope.alias("slope"),
        (F.avg("population") + slope * years_from_mean).alias("forecast"),
    ).filter(F.col("n_years") >= min_years)


def project_cohorts(
    by_age_df: DataFrame, age_groups_df: DataFrame, n_steps: int = 6
) -> DataFrame:
    """Project each municipality's age table in five-year steps with the Hamilton-Perry method.

    Each band keeps its latest cohort change ratio, and the youngest keeps its ratio to the
    population of fertile age. All steps are computed within one row, without a shuffle.
    """
    df = _select_base_age_tables(by_age_df, age_groups_df)
    children = F.col("step_0")[0]
    parents = population_in_age_range("step_0", FERTILE_AGES)
    df = df.withColumns(
        {
            "child_ratio": null_to_zero(safe_ratio(children, parents)),
            "ratios": F.zip_with(
                "step_0",
                advance_age_bands("earlier"),
                lambda count, previous: F.coalesce(
                    safe_ratio(count, previous), F.lit(1.0)
                ),
            ),
        }
    )
    for step in range(1, n_steps + 1):
        aged_counts = F.zip_with(
            "ratios",
            advance_age_bands(f"step_{step - 1}"),
            lambda ratio, count: ratio * count,
        )
        children = F.col("child_ratio") * population_in_age_range(
            "aged", FERTILE_AGES, "double"
        )
        df = df.withColumn("aged", aged_counts)
        df = df.withColumn(f"step_{step}", with_first_band("aged", children))

    projections = F.array(*(f"step_{step}" for step in range(1, n_steps + 1)))
    steps_df = df.select(
        "id_municipio", "base_year", F.posexplode(projections).alias("step", "table")
    )
    return steps_df.select(
        "*", F.posexplode("table").alias("band", "population")
    ).select(
        "id_municipio",
        (F.col("base_year") + (F.col("step") + 1) * BAND_YEARS).alias("anio"),
        band_start_age("band").alias("age_from"),
        "base_year",
        "population",
    )


def _select_base_age_tables(
    by_age_df: DataFrame, age_groups_df: DataFrame
) -> DataFrame:
    """Select each municipality's latest pair of complete age tables five years apart."""
    yearly_df = by_age_df.filter(is_year_start("id_fecha"))
    age_tables_df = series.build_age_tables_from_fact(
        yearly_df, age_groups_df, {"counts": "poblacion_total"}
    )
    age_tables_df = series.filter_complete_age_tables(
        age_tables_df, "counts"
    ).withColumn("anio", F.year("id_fecha"))
    paired_df = age_tables_df.withColumn(
        "earlier", series.value_at_year_offset("counts", -BAND_YEARS)
    ).dropna()
    latest_df = last_per_key(
        paired_df, ["id_municipio"], ["anio"], ["anio", "counts", "earlier"]
    )
    return latest_df.toDF("id_municipio", "base_year", "step_0", "earlier")
