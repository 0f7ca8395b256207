"""Population time series by municipality: coverage gaps, growth, declines and outliers.

Each series has at most one row per year, so per-municipality windows and arrays stay small.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from censario.functions.dates import in_years, is_year_start
from censario.functions.measures import null_to_zero, safe_ratio
from censario.model.vocabulary import CALENDAR_YEARS
from censario.operators.reporting import (
    previous_period_value,
    star_join,
    top_n_per_group,
)
from censario.operators.reshape import last_per_key
from censario.plans.series import (
    municipality_year_window,
    get_span_endpoints,
    get_yearly_population,
    value_at_year_offset,
)


def find_coverage_gaps(
    population: DataFrame, municipalities: DataFrame, years: range = CALENDAR_YEARS
) -> DataFrame:
    """Find ranges of ``years`` in which a municipality has no total, classified by position."""
    year = F.year("id_fecha")
    non_null_df = population.filter(
        F.isnotnull("poblacion_total") & in_years(year, years)
    )
    # Add a sentinel year just outside each end of the range, so every gap lies between two rows.
    sentinel_years = F.explode(F.lit([years.start - 1, years.stop]))
    coverage_df = non_null_df.select("id_municipio", year.alias("anio")).unionByName(
        municipalities.select("id_municipio", sentinel_years.alias("anio"))
    )
    coverage_df = coverage_df.join(municipalities, "id_municipio", "left_semi")
    gap_start = F.col("first_year")
    gap_end = F.col("last_year")
    gaps_df = coverage_df.select(
        "id_municipio",
        (F.col("anio") + 1).alias("first_year"),
        (F.lead("anio").over(municipality_year_window()) - 1).alias("last_year"),
    ).filter(gap_start <= gap_end)
    gap_type = (
        F.when((gap_start == years[0]) & (gap_end == years[-1]), "all")
        .when(gap_start == years[0], "leading")
        .when(gap_end == years[-1], "trailing")
        .otherwise("inner")
    )
    return gaps_df.withColumn("kind", gap_type)


def interpolate_missing_years(population: DataFrame) -> DataFrame:
    """Linearly interpolate the missing years between each series' first and last known year."""
    intervals_df = get_yearly_population(population).withColumns(
        {
            "n_years": F.coalesce(
                F.lead("anio").over(municipality_year_window()) - F.col("anio"),
                F.lit(1),
            ),
            "change": null_to_zero(
                F.lead("population").over(municipality_year_window())
                - F.col("population")
            ),
        }
    )
    step = F.col("step")
    return intervals_df.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("n_years") - 1))
    ).select(
        "id_municipio",
        (F.col("anio") + step).alias("anio"),
        (F.col("population") + F.col("change") * step / F.col("n_years")).alias(
            "population"
        ),
        (step > 0).alias("is_estimate"),
    )


def compute_like_for_like_growth(population: DataFrame) -> DataFrame:
    """Break down the total yearly change by retained, added and removed municipalities."""
    total = F.col("poblacion_total")
    series_df = population.filter(is_year_start("id_fecha") & total.isNotNull())
    series_df = series_df.withColumn("anio", F.year("id_fecha")).withColumns(
        {
            "seen_in": F.lag("anio").over(municipality_year_window()),
            "then": F.lag(total).over(municipality_year_window()),
        }
    )
    # This reduces the data to one row per pair of years, regardless of the number of municipalities.
    year_pairs_df = series_df.groupBy("anio", "seen_in").agg(
        F.count("*").alias("n"), F.sum(total).alias("now"), F.sum("then").alias("then")
    )
    yearly_df = year_pairs_df.groupBy("anio").agg(
        F.sum("now").alias("total"),
        F.max(F.struct("seen_in", "n", "now", "then")).alias("recent"),
    )
    yearly_df = yearly_df.withColumns(
        {
            "previous_year": previous_period_value("anio", "anio"),
            "previous_total": previous_period_value("total", "anio"),
        }
    )
    common_totals = F.when(
        F.col("recent.seen_in") == F.col("previous_year"), F.col("recent")
    )
    n_common, common_current, common_previous = (
        null_to_zero(common_totals[name]) for name in ("n", "now", "then")
    )
    return yearly_df.filter(F.isnotnull("previous_year")).select(
        "anio",
        "previous_year",
        n_common.alias("n_common"),
        (common_current - common_previous).alias("common_change"),
        (F.col("total") - common_current).alias("entered"),
        (F.col("previous_total") - common_previous).alias("departed"),
        (F.col("total") - F.col("previous_total")).alias("population_change"),
    )


def rank_fastest_changing(
    population: DataFrame, gazetteer: DataFrame, n: int = 10, span_years: int = 10
) -> DataFrame:
    """Rank each province's ``n`` fastest growing and shrinking municipalities to the latest year."""
    start = F.col("start_population")
    end = F.col("end_population")
    growth = F.col("growth")
    changes_df = (
        get_span_endpoints(population, span_years)
        .filter((start > 0) & (end != start))
        .withColumn("growth", safe_ratio(end - start, start))
        .withColumn("direction", F.when(growth > 0, "growing").otherwise("shrinking"))
    )
    enriched_df = star_join(changes_df, gazetteer.filter(F.isnotnull("provincia")))
    order = [F.abs(growth).desc(), "id_municipio"]
    population_cols = start.cast("int"), end.cast("int")
    return top_n_per_group(
        enriched_df, ["provincia", "direction"], order, n, "growth_rank"
    ).select(
        "provincia",
        "direction",
        "growth_rank",
        "id_municipio",
        "nombre",
        *population_cols,
        growth
    )


def find_longest_declines(population: DataFrame) -> DataFrame:
    """Find each municipality's longest streak of yearly declines, taking the latest on ties."""
    latest_year = F.max("anio").over(Window.partitionBy("id_municipio"))
    declines_df = _with_yearly_change(population).withColumn("latest", latest_year)
    declines_df = declines_df.filter(F.col("population_change") < 0)
    # Gaps and islands: year minus row number is constant across consecutive years.
    runs_df = declines_df.withColumn(
        "run", F.col("anio") - F.row_number().over(municipality_year_window())
    )
    streak_aggs = {
        "first_year": F.min("anio"),
        "last_year": F.max("anio"),
        "n_years": F.count("*").cast("int"),
        "people_lost": -F.sum("population_change"),
        "is_ongoing": F.max("anio") == F.max("latest"),
    }
    streaks_df = runs_df.groupBy("id_municipio", "run").agg(
        *(agg.alias(name) for name, agg in streak_aggs.items())
    )
    return last_per_key(
        streaks_df, ["id_municipio"], ["n_years", "last_year"], list(streak_aggs)
    )


def detect_change_outliers(
    population: DataFrame, mad_threshold: float = 10, min_changes: int = 5
) -> DataFrame:
    """Find yearly changes more than ``mad_threshold`` MADs from the municipality's median change.

    The median and median absolute deviation (MAD) are used because an outlier would inflate the
    mean and standard deviation enough to mask itself.
    """
    window = Window.partitionBy("id_municipio")
    change = F.col("population_change")
    abs_deviation = F.abs(change - F.col("usual_change"))
    changes_df = _with_yearly_change(population).filter(change.isNotNull())
    return (
        changes_df.withColumns(
            {
                "n_changes": F.count("*").over(window),
                "usual_change": F.median(change).over(window),
            }
        )
        .filter(F.col("n_changes") >= min_changes)
        .withColumn("usual_deviation", F.median(abs_deviation).over(window))
        .filter(
            abs_deviation > mad_threshold * F.greatest("usual_deviation", F.lit(1.0))
        )
        .select("id_municipio", "anio", change, "usual_change", "usual_deviation")
    )


def _with_yearly_change(population: DataFrame) -> DataFrame:
    change = F.col("population") - value_at_year_offset("population", -1)
    return get_yearly_population(population).withColumn("population_change", change)
