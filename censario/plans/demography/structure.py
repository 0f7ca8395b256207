"""Population structure indicators by age and birthplace."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from censario.functions.ages import N_BANDS, band_start_age, population_in_age_range
from censario.functions.measures import null_to_zero, safe_ratio
from censario.model import vocabulary as labels
from censario.model.feeds import BIRTHPLACE, FEED_SLICE_KEYS
from censario.model.tables import POPULATION_BY_AGE, SLICE_KEYS
from censario.operators.reshape import pivoted_means
from censario.operators.skew import join_summary
from censario.plans import series


def build_population_pyramids(age_lines: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Count men and women per province, year and age band, with shares of the pyramid total."""
    sex_columns = {labels.MEN: "hombres", labels.WOMEN: "mujeres"}
    provinces = series.get_area_lookup(gazetteer, "provincia").toDF(
        "cod_espazo", "provincia"
    )
    age_tables = series.build_age_tables_from_feed(age_lines, list(sex_columns)).join(
        provinces, "cod_espazo"
    )
    band_counts = age_tables.select(
        "provincia", "tempo", "sexo", F.posexplode("counts").alias("band", "n")
    )
    sum_exprs = [
        null_to_zero(F.sum(F.when(F.col("sexo") == sex, F.col("n")))).alias(name)
        for sex, name in sex_columns.items()
    ]
    by_band = band_counts.dropna().groupBy(
        "provincia", "tempo", band_start_age("band").alias("age_from")
    )
    pyramid_window = Window.partitionBy("provincia", "tempo")
    total_population = F.sum(F.col("hombres") + F.col("mujeres")).over(pyramid_window)
    return by_band.agg(*sum_exprs).withColumns(
        {
            f"{name}_share": safe_ratio(name, total_population)
            for name in sex_columns.values()
        }
    )


def compute_ageing_ratios(age_lines: DataFrame) -> DataFrame:
    """Compute elderly per 100 young and dependants per 100 of working age, per complete table."""
    age_tables = series.build_age_tables_from_feed(age_lines)
    age_group_totals = series.filter_complete_age_tables(age_tables, "counts").select(
        *FEED_SLICE_KEYS,
        population_in_age_range("counts", labels.YOUNG_AGES).alias("young"),
        population_in_age_range("counts", labels.WORKING_AGES).alias("working"),
        population_in_age_range("counts", labels.ELDERLY_AGES).alias("elderly"),
    )
    return age_group_totals.withColumns(
        {
            "ageing_index": safe_ratio("elderly", "young", per=100),
            "dependency_ratio": safe_ratio(
                F.col("young") + F.col("elderly"), "working", per=100
            ),
        }
    )


def compute_median_ages(
    population_by_age: DataFrame, age_groups: DataFrame
) -> DataFrame:
    """Compute the median age by sex and overall, assuming ages are uniform within each band."""
    measures = POPULATION_BY_AGE.measures
    age_tables = series.build_age_tables_from_fact(
        population_by_age, age_groups, measures
    )
    age_tables = age_tables.unpivot(list(SLICE_KEYS), list(measures), "sexo", "counts")
    populated = age_tables.withColumn(
        "population", population_in_age_range("counts")
    ).filter(F.col("population") > 0)
    median = _interpolate_age_at_rank(F.col("counts"), F.col("population") / 2)
    return populated.select(
        *SLICE_KEYS, "sexo", "population", median.alias("median_age")
    )


def compute_cohort_changes(age_lines: DataFrame) -> DataFrame:
    """Compare each age band's count with that of the next band five years later.

    The two oldest bands are excluded because both age into the same open-ended band.
    """
    age_tables = series.build_age_tables_from_feed(age_lines)
    year_window = Window.partitionBy("cod_espazo").orderBy(
        F.col("tempo").cast("bigint")
    )
    later_counts = F.max("counts").over(
        year_window.rangeBetween(labels.BAND_YEARS, labels.BAND_YEARS)
    )
    paired = age_tables.withColumn("later", later_counts).filter(F.isnotnull("later"))
    cohorts = paired.select(
        "*",
        F.posexplode(F.slice("counts", 1, N_BANDS - 2)).alias("band", "start_count"),
    )
    cohort_counts = cohorts.select(
        "cod_espazo",
        "tempo",
        band_start_age("band").alias("age_from"),
        "start_count",
        F.get("later", F.col("band") + 1).alias("end_count"),
    )
    return cohort_counts.dropna().withColumn(
        "cohort_ratio", safe_ratio("end_count", "start_count")
    )


def compute_birthplace_shares(birthplace_lines: DataFrame) -> DataFrame:
    """Compute the locally born and foreign-born shares of each slice with all four birthplaces.

    ``foreign_quotient`` is above 1 where the foreign-born share exceeds that year's overall share.
    """
    birthplace_columns = dict(
        zip(labels.BIRTHPLACES, ("local", "provincial", "national", "foreign"))
    )
    by_slice = series.filter_valid_counts(birthplace_lines).groupBy(*FEED_SLICE_KEYS)
    pivoted = by_slice.agg(
        *pivoted_means(BIRTHPLACE.column, birthplace_columns, "dato_n")
    ).dropna()
    total_population = sum(
        F.col(name).cast("bigint") for name in birthplace_columns.values()
    )
    pivoted = pivoted.withColumn("population", total_population)
    overall_shares = pivoted.groupBy("tempo").agg(
        safe_ratio(F.sum("foreign"), F.sum("population")).alias("overall_share")
    )
    foreign_share = safe_ratio("foreign", "population")
    return join_summary(pivoted, overall_shares, ["tempo"]).select(
        *FEED_SLICE_KEYS,
        "population",
        safe_ratio("local", "population").alias("local_share"),
        foreign_share.alias("foreign_share"),
        safe_ratio(foreign_share, "overall_share").alias("foreign_quotient"),
    )


def _interpolate_age_at_rank(band_counts: Column, rank: Column) -> Column:
    """Linearly interpolate the age at which the cumulative population reaches ``rank``."""

    def accumulate_band(acc: Column, count: Column) -> Column:
        remaining = acc["left"]
        band_fraction = (
            F.when(remaining <= 0, 0.0)
            .when(remaining >= count, 1.0)
            .otherwise(remaining / count)
        )
        return F.struct(
            (remaining - count).alias("left"),
            (acc["bands"] + band_fraction).alias("bands"),
        )

    initial = F.struct(rank.alias("left"), F.lit(0.0).alias("bands"))
    return band_start_age(F.aggregate(band_counts, initial, accumulate_band)["bands"])
