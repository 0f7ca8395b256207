"""Statistical disclosure control for published age tables.

In a small municipality, a count of one or two for an age and sex can identify individuals.
Suppressing the cell is not enough, because it can be derived from the published totals. Merging it
with adjacent age bands protects it and preserves all totals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censario.functions.ages import N_BANDS, band_start_age, population_in_age_range
from censario.model.tables import SLICE_KEYS
from censario.plans.series import filter_complete_age_tables, build_age_tables_from_fact

_SEX_COLUMNS = ("hombres", "mujeres")


def merge_small_bands(
    population_by_age: DataFrame, age_groups: DataFrame, min_count: int = 5
) -> DataFrame:
    """Merge the bands of each stored age table into groups of at least ``min_count`` of each sex.

    Bands are merged greedily in ascending age order: a group ends as soon as both it and the
    remaining bands combined meet the threshold. The last group is open-ended, with a null
    ``age_to``. These rows have ``status`` set to ``published``. A table that is ``too_small`` even
    as a single group, or ``incomplete`` because a band's count is missing, yields one row with that
    status and null counts.
    """
    age_tables = build_age_tables_from_fact(
        population_by_age, age_groups, {sex: sex for sex in _SEX_COLUMNS}
    )
    slices = population_by_age.select(*SLICE_KEYS).distinct()
    age_tables = slices.join(
        filter_complete_age_tables(age_tables, *_SEX_COLUMNS), list(SLICE_KEYS), "left"
    )

    def meets_min_count(start: Column, stop: Column) -> Column:
        return (
            F.least(*(_sum_band_range(sex, start, stop) for sex in _SEX_COLUMNS))
            >= min_count
        )

    def split_if_safe(group_starts: Column, band: Column) -> Column:
        is_safe = meets_min_count(F.array_max(group_starts), band) & meets_min_count(
            band, F.lit(N_BANDS)
        )
        return F.when(is_safe, F.array_append(group_starts, band)).otherwise(
            group_starts
        )

    group_starts = F.aggregate(
        F.sequence(F.lit(1), F.lit(N_BANDS - 1)), F.lit([0]), split_if_safe
    )
    with_group_starts = age_tables.withColumn("starts", group_starts)
    groups = with_group_starts.select(
        "*", F.posexplode_outer("starts").alias("group", "start")
    )
    start = F.col("start")
    next_start = F.get("starts", F.col("group") + 1)
    stop = F.coalesce(next_start, F.lit(N_BANDS))
    is_publishable = meets_min_count(start, stop)
    status = (
        F.when(is_publishable, "published")
        .when(~is_publishable, "too_small")
        .otherwise("incomplete")
    )
    return groups.select(
        *SLICE_KEYS,
        band_start_age(start).alias("age_from"),
        (band_start_age(next_start) - 1).alias("age_to"),
        *(
            F.when(is_publishable, _sum_band_range(sex, start, stop)).alias(sex)
            for sex in _SEX_COLUMNS
        ),
        status.alias("status"),
    )


def _sum_band_range(counts_column: str, start: Column, stop: Column) -> Column:
    """Sum the counts from band ``start`` (inclusive) to band ``stop`` (exclusive)."""
    return population_in_age_range(F.slice(counts_column, start + 1, stop - start))
