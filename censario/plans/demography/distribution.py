"""Population distribution by municipality size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censario.operators.ordered import GroupWindow, apply_group_window
from censario.operators.skew import MAX_GROUP_ROWS
from censario.plans.series import get_span_endpoints

PERCENTILES = (10, 25, 50, 75, 90, 99)

# Inclusive lower population bound of each municipality size class.
SIZE_CLASSES = (0, 100, 500, 1_000, 2_000, 5_000, 10_000, 20_000, 50_000, 100_000)

# The rank error of an approximate quantile is at most the row count divided by this value.
QUANTILE_ACCURACY = 10_000


def concentration(population: DataFrame, max_sizes: int = MAX_GROUP_ROWS) -> DataFrame:
    """Compute the Gini coefficient and the fewest municipalities holding half the population.

    Returns one row per date and avoids a self-join. In the sum of pairwise differences, each
    municipality's size is added once per smaller municipality and subtracted once per larger one,
    so cumulative counts over the distinct sizes are sufficient.
    """
    size, frequency = F.col("size"), F.col("count")
    sizes_df = (
        _filter_known_totals(population)
        .groupBy("id_fecha", F.col("poblacion_total").alias("size"))
        .count()
    )
    sizes_df = sizes_df.withColumns(
        {"largest_first": -size, "people": size * frequency}
    )

    def add_cumulative_totals(df: DataFrame, window: GroupWindow) -> DataFrame:
        df = window.running_sum(df, "n_so_far", frequency)
        df = window.running_sum(df, "people_so_far", "people")
        return window.total(df, "everyone", "people")

    cumulative_df = apply_group_window(
        sizes_df, ["id_fecha"], ["largest_first"], add_cumulative_totals, max_sizes
    )
    n_larger = F.col("n_so_far") - frequency
    remaining_to_half = F.col("everyone") / 2 - (
        F.col("people_so_far") - F.col("people")
    )
    reaches_half = (remaining_to_half > 0) & (remaining_to_half <= F.col("people"))
    decimal_type = "decimal(38, 0)"
    totals_df = cumulative_df.groupBy("id_fecha").agg(
        F.sum(frequency).alias("n_municipalities"),
        F.sum("people").alias("population"),
        F.sum(F.col("people").cast(decimal_type) * (2 * n_larger + frequency)).alias(
            "taken_away"
        ),
        F.max(F.when(reaches_half, n_larger + F.ceil(remaining_to_half / size))).alias(
            "n_for_half"
        ),
    )
    denominator = F.col("n_municipalities").cast(decimal_type) * F.col("population")
    gini = F.try_divide(
        (denominator - F.col("taken_away")).cast("double"), denominator.cast("double")
    )
    return totals_df.select(
        "id_fecha", "n_municipalities", "population", gini.alias("gini"), "n_for_half"
    )


def size_quantiles(
    population: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate municipality size percentiles per date, using a quantile sketch to avoid a sort."""
    fractions = [pct / 100 for pct in percentiles]
    grouped = _filter_known_totals(population).groupBy("id_fecha")
    quantiles_df = grouped.agg(
        F.count("*").alias("n_municipalities"),
        F.percentile_approx("poblacion_total", fractions, QUANTILE_ACCURACY).alias(
            "sizes"
        ),
    )
    size_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "sizes")
    exploded_df = quantiles_df.select(
        "*", F.explode(size_by_percentile).alias("pct", "approx_population")
    )
    return exploded_df.select(
        "id_fecha", "pct", "n_municipalities", "approx_population"
    )


def compute_size_class_transitions(
    population: DataFrame, span_years: int = 10
) -> DataFrame:
    """Count municipalities and sum their population change by start and end size class."""

    def get_size_class(size_col: str) -> Column:
        return F.array_max(
            F.filter(F.lit(list(SIZE_CLASSES)), lambda bound: bound <= F.col(size_col))
        )

    transitions = get_span_endpoints(population, span_years).groupBy(
        get_size_class("start_population").alias("start_class"),
        get_size_class("end_population").alias("end_class"),
    )
    return transitions.agg(
        F.count("*").alias("n_municipalities"),
        F.sum(F.col("end_population") - F.col("start_population")).alias(
            "population_change"
        ),
    )


def _filter_known_totals(population: DataFrame) -> DataFrame:
    return population.filter(F.col("poblacion_total") >= 0)
