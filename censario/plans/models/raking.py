"""Rake each age-by-sex table to match both its band totals and the official sex totals.

Raking multiplies every cell by a row factor and a column factor. With two columns, only the ratio
of the column factors is unknown. Given this odds multiplier (the ``tilt`` column), each band's
target is split between the sexes as ``tilt * men : women``. The number of men is increasing and
concave in the multiplier, so Newton's method converges monotonically after its first step. This
takes a few iterations within one row, whereas iterative proportional fitting would need a pass over
the data per iteration.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censario.functions.ages import band_start_age, population_in_age_range
from censario.model.tables import SLICE_KEYS
from censario.plans.series import filter_complete_age_tables, build_age_tables_from_fact

# Pseudocount added to every cell, so a band with no men or no women can still be allocated some.
SEED_COUNT = 0.5

# Convergence threshold on the relative step size. The remaining error is roughly its square.
TOLERANCE = 1e-7
MAX_ITERATIONS = 100


def rake_age_tables(
    by_age_df: DataFrame,
    age_groups_df: DataFrame,
    population_df: DataFrame,
    max_steps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return adjusted male and female counts per band for each complete table with official totals.

    The job fails if any table has not converged after ``max_steps`` iterations.
    """
    measures = {"men": "hombres", "women": "mujeres", "totals": "poblacion_total"}
    age_tables_df = filter_complete_age_tables(
        build_age_tables_from_fact(by_age_df, age_groups_df, measures), *measures
    )
    official_df = population_df.filter(
        (F.col("hombres") > 0) & (F.col("mujeres") > 0)
    ).select(
        *SLICE_KEYS, *(F.col(sex).cast("double") for sex in ("hombres", "mujeres"))
    )
    official_total = F.col("hombres") + F.col("mujeres")
    age_tables_df = age_tables_df.filter(population_in_age_range("totals") > 0).join(
        official_df, list(SLICE_KEYS)
    )
    age_tables_df = age_tables_df.withColumn(
        "scale", official_total / population_in_age_range("totals")
    )
    bands = F.transform(
        F.arrays_zip(*measures),
        lambda band: F.struct(
            (band["totals"] * F.col("scale")).alias("target"),
            ((band["men"] + SEED_COUNT) / (band["women"] + SEED_COUNT)).alias("odds"),
        ),
    )
    age_tables_df = age_tables_df.withColumns(
        {"bands": bands, "wanted": F.col("hombres") / F.col("mujeres")}
    )
    solved_df = age_tables_df.withColumn(
        "tilt", _solve_odds_multiplier(F.col("bands"), F.col("wanted"), max_steps)
    )

    bands_df = solved_df.select(
        *SLICE_KEYS, "tilt", F.posexplode("bands").alias("index", "band")
    )
    odds = F.col("tilt") * F.col("band.odds")
    women = F.col("band.target") / (1 + odds)
    return bands_df.select(
        *SLICE_KEYS,
        band_start_age("index").alias("age_from"),
        (women * odds).alias("hombres"),
        women.alias("mujeres"),
    )


def _solve_odds_multiplier(
    bands: Column, target_ratio: Column, max_steps: int
) -> Column:
    """Solve for the odds multiplier that gives ``target_ratio`` men per woman across all bands."""

    def sum_over_bands(term: Callable[[Column, Column], Column]) -> Column:
        return F.aggregate(
            bands,
            F.lit(0.0),
            lambda acc, band: acc + term(band["target"], band["odds"]),
        )

    def newton_step(state: Column, _: Column) -> Column:
        multiplier = state["tilt"]
        residual = sum_over_bands(
            lambda n, odds: n
            * (target_ratio - multiplier * odds)
            / (1 + multiplier * odds)
        )
        slope = (1 + target_ratio) * sum_over_bands(
            lambda n, odds: n * odds / (1 + multiplier * odds) ** 2
        )
        next_multiplier = F.greatest(multiplier + residual / slope, F.lit(0.0))
        return F.when(_has_converged(state), state).otherwise(
            _make_solver_state(next_multiplier, before=multiplier)
        )

    def extract_solution(state: Column) -> Column:
        convergence_error = F.raise_error(
            f"an age table has not settled after {max_steps} steps"
        )
        return F.when(_has_converged(state), state["tilt"]).otherwise(convergence_error)

    steps = F.sequence(F.lit(1), F.lit(max_steps))
    return F.aggregate(
        steps,
        _make_solver_state(F.lit(1.0), before=F.lit(0.0)),
        newton_step,
        extract_solution,
    )


def _has_converged(state: Column) -> Column:
    return F.abs(state["tilt"] - state["before"]) <= TOLERANCE * state["tilt"]


def _make_solver_state(multiplier: Column, before: Column) -> Column:
    return F.struct(multiplier.alias("tilt"), before.alias("before"))
