"""Estimate each municipality's fertility, mortality and migration rates from its full history.

The fact tables only hold total births and deaths, so rates are estimated by indirect
standardisation:

* Mortality rises exponentially with age (Gompertz). A shared slope is fitted to the deaths of all
  municipalities, and each municipality gets its own level.
* Fertility is births per woman of fertile age.
* Net migration is the median yearly change not explained by births and deaths, and is assumed to be
  the same at all ages. Its drift is estimated from the difference between recent and earlier
  growth.

Observations are weighted by recency. Small municipalities have too few events for reliable
estimates, so local rates are shrunk towards the pooled rates. A municipality with no data falls
back to the pooled rates.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censario.functions.ages import N_BANDS, population_in_age_range
from censario.functions.measures import clamp, null_to_zero, safe_ratio
from censario.model.feeds import FEED_SLICE_KEYS
from censario.model.vocabulary import BAND_AGES, BAND_YEARS, FERTILE_AGES, MEN, WOMEN
from censario.operators.reshape import last_per_key
from censario.plans import series
from censario.plans.loading.calendar import PLAUSIBLE_YEARS
from censario.storage import materialise

# Half-life of the exponential decay used to weight observations by recency.
HALF_LIFE_YEARS = 5

# Candidate slopes (increase in log mortality per year of age), the mean age in each band, and the
# mortality of men relative to women of the same age.
GOMPERTZ_SLOPES = (0.07, 0.08, 0.09, 0.10, 0.11, 0.12)
MEAN_AGES = (*(age + BAND_YEARS / 2 for age in BAND_AGES[:-1]), 90.0)
MALE_EXCESS_MORTALITY = 1.5

# Prior weight of the pooled rates when shrinking local rates, in events and in person-years.
PRIOR_EVENTS = 20
PRIOR_PERSON_YEARS = 1000

# Relative drift of fertility and mortality. More data does not reduce this uncertainty.
RATE_DRIFT = 0.05

# Fraction of the population that moves in or out each year. Sets the sampling variance of net
# migration and caps a municipality's long-term rate of growth or decline.
TURNOVER = 0.05

SEX_COLUMNS = {"hombres": MEN, "mujeres": WOMEN}


@dataclass(frozen=True)
class PooledRates:
    """Mortality, fertility and migration parameters estimated across all municipalities."""

    gompertz_slope: float
    mortality: float
    fertility: float
    migration: float
    migration_drift: float


def build_municipality_features(
    gazetteer: DataFrame, age_lines: DataFrame, vital_series: DataFrame, base_year: int
) -> DataFrame:
    """Build and materialise the rate estimation features, one row per gazetteer municipality.

    ``vital_series`` is the output of ``series.build_vital_series``. Years without a stored total
    fall back to the sum of the published age table. ``size`` is null for a municipality that has
    neither in any year. Data after ``base_year`` is ignored.
    """
    age_tables = _build_complete_age_tables(
        age_lines.filter(F.col("tempo").between(PLAUSIBLE_YEARS[0], base_year))
    )
    history = series.align_yearly_series(
        vital_series, age_tables.select("id_municipio", "anio", "everyone")
    )
    history = history.withColumn("population", F.coalesce("population", "everyone"))
    features = gazetteer.join(
        _aggregate_weighted_history(history, base_year), "id_municipio", "left"
    )
    return materialise(
        _with_age_structure(features, _compute_latest_age_structures(age_tables)),
        "places",
    )


def estimate_pooled_rates(features: DataFrame) -> PooledRates:
    """Estimate the pooled rates, selecting the Gompertz slope by maximum likelihood."""
    features = features.filter(F.isnotnull("size"))
    total_deaths = F.sum("deaths")
    fits = []
    for slope in GOMPERTZ_SLOPES:
        exposure = _death_exposure(slope)
        log_likelihood = F.sum(
            F.col("deaths") * F.log(exposure)
        ) - total_deaths * F.log(F.sum(exposure))
        fits.append(
            F.array(
                log_likelihood,
                F.lit(slope),
                null_to_zero(safe_ratio(total_deaths, F.sum(exposure))),
            )
        )
    (_, slope, mortality), *other_rates = features.agg(
        F.greatest(*fits),
        null_to_zero(safe_ratio(F.sum("births"), F.sum(_birth_exposure()))),
        null_to_zero(F.avg("migration")),
        # 68% of normally distributed errors lie within one standard deviation.
        null_to_zero(F.percentile_approx("drift", 0.68)),
    ).first()
    return PooledRates(slope, mortality, *other_rates)


def estimate_local_rates(
    features: DataFrame, pooled_rates: PooledRates, scenarios: Mapping[str, float]
) -> DataFrame:
    """Return the base-year age tables and the three rates for each municipality and scenario.

    Each scenario shifts every rate by its number of standard errors in the direction of growth.
    """
    z_score = F.col("shift")

    def estimate_event_rate(
        event_column: str, exposure: Column, pooled_rate: float, direction: int
    ) -> Column:
        smoothed_events = F.col(event_column) + PRIOR_EVENTS
        std_error = F.sqrt(1 / smoothed_events + RATE_DRIFT**2)
        relative_rate = smoothed_events / (exposure * pooled_rate + PRIOR_EVENTS)
        return pooled_rate * relative_rate * F.exp(direction * z_score * std_error)

    person_years = F.when(
        F.isnotnull("migration"), F.col("usual_size") * F.col("growth_years")
    ).otherwise(0)
    total_weight = person_years + PRIOR_PERSON_YEARS
    migration = (
        person_years * null_to_zero("migration")
        + PRIOR_PERSON_YEARS * pooled_rates.migration
    ) / total_weight
    migration_std_error = F.sqrt(
        TURNOVER / total_weight + pooled_rates.migration_drift**2
    )
    death_exposure = _death_exposure(pooled_rates.gompertz_slope)

    z_scores = F.map_from_arrays(
        F.lit(list(scenarios)), F.lit(list(scenarios.values()))
    )
    return features.select("*", F.explode(z_scores).alias("scenario", "shift")).select(
        "comarca",
        "id_municipio",
        "scenario",
        "own_ages",
        (null_to_zero(F.greatest("births_years", "deaths_years")) > 0).alias(
            "own_rates"
        ),
        *(_scale_age_table(sex, F.col("size")).alias(sex) for sex in SEX_COLUMNS),
        estimate_event_rate(
            "births", _birth_exposure(), pooled_rates.fertility, 1
        ).alias("fertility"),
        estimate_event_rate("deaths", death_exposure, pooled_rates.mortality, -1).alias(
            "mortality"
        ),
        (migration + z_score * migration_std_error).alias("migration"),
    )


def compute_relative_hazards(
    sex: str, slope: float, years_ahead: float = 0.0
) -> Column:
    """Return each band's mortality ``years_ahead`` years later, relative to a woman aged 80."""
    sex_factor = MALE_EXCESS_MORTALITY if SEX_COLUMNS[sex] == MEN else 1.0
    return F.lit(
        [sex_factor * math.exp(slope * (age + years_ahead - 80)) for age in MEAN_AGES]
    )


def _aggregate_weighted_history(vital_series: DataFrame, base_year: int) -> DataFrame:
    """Compute each municipality's base-year size and its recency-weighted events and migration."""
    history = vital_series.filter(F.col("anio") <= base_year).withColumns(
        {
            name: F.when(F.col("anio") < base_year, F.col(name))
            for name in ("births", "deaths")
        }
    )
    weight = F.pow(0.5, (base_year - F.col("anio")) / HALF_LIFE_YEARS)

    def weighted_median(value: Column) -> Column:
        return F.percentile(value, 0.5, F.ceil(1000 * weight))

    growth = F.log(
        safe_ratio(series.value_at_year_offset("population", 1), "population")
    )
    observation = F.when(F.isnotnull("population"), F.struct("anio", "population"))
    is_recent = F.col("anio") >= base_year - HALF_LIFE_YEARS
    recent_growth, earlier_growth = (
        weighted_median(F.when(in_period, F.col("growth")))
        for in_period in (is_recent, ~is_recent)
    )
    features = history.withColumn("growth", growth).groupBy("id_municipio")
    features = features.agg(
        F.slice(F.sort_array(F.collect_list(observation), asc=False), 1, 3).alias(
            "latest"
        ),
        weighted_median(F.col("population")).alias("usual_size"),
        weighted_median(F.col("growth")).alias("growth"),
        F.abs(recent_growth - earlier_growth).alias("drift"),
        *(
            null_to_zero(F.sum(weight * F.col(name))).alias(name)
            for name in ("births", "deaths")
        ),
        *(
            null_to_zero(F.sum(F.when(F.isnotnull(name), weight))).alias(
                f"{name}_years"
            )
            for name in ("births", "deaths", "growth")
        ),
    )
    # Extrapolate the last three values to the base year. Their median is robust to a single typo.
    trend = clamp(null_to_zero("growth"), -TURNOVER, TURNOVER)
    extrapolated = F.transform(
        "latest",
        lambda obs: obs["population"] * F.exp(trend * (base_year - obs["anio"])),
    )
    size = F.get(
        F.sort_array(extrapolated), F.floor((F.size("latest") - 1) / 2).cast("int")
    )
    natural_change = safe_ratio("births", "births_years") - safe_ratio(
        "deaths", "deaths_years"
    )
    migration = F.col("growth") - safe_ratio(natural_change, "usual_size")
    return features.withColumns(
        {"size": size, "migration": clamp(migration, -TURNOVER, TURNOVER)}
    )


def _build_complete_age_tables(age_lines: DataFrame) -> DataFrame:
    """Build complete age tables by sex per municipality and year, with their sum as ``everyone``."""
    counts_by_sex = [
        F.max(F.when(F.col("sexo") == label, F.col("counts"))).alias(sex)
        for sex, label in SEX_COLUMNS.items()
    ]
    age_tables = (
        series.build_age_tables_from_feed(age_lines, (MEN, WOMEN))
        .groupBy(*FEED_SLICE_KEYS)
        .agg(*counts_by_sex)
    )
    age_tables = age_tables.toDF("anio", "id_municipio", *SEX_COLUMNS)
    age_tables = age_tables.withColumn(
        "everyone",
        population_in_age_range("hombres") + population_in_age_range("mujeres"),
    )
    return materialise(age_tables.filter(F.isnotnull("everyone")), "age-tables")


def _compute_latest_age_structures(age_tables: DataFrame) -> DataFrame:
    """Return each municipality's latest non-zero age tables as fractions of its population."""
    populated = age_tables.filter(F.col("everyone") > 0)
    latest = last_per_key(
        populated, ["id_municipio"], ["anio"], ["everyone", *SEX_COLUMNS]
    )
    fractions = [
        _scale_age_table(sex, 1 / F.col("everyone")).alias(sex) for sex in SEX_COLUMNS
    ]
    return materialise(latest.select("id_municipio", *fractions), "age-structures")


def _with_age_structure(features: DataFrame, age_structures: DataFrame) -> DataFrame:
    """Join each municipality's age structure, imputing the mean if none was published."""

    def impute_with_mean(sex: str) -> Column:
        mean = F.array(*(F.avg(F.col(sex)[band]) for band in range(N_BANDS)))
        return F.coalesce(sex, age_structures.agg(mean).scalar())

    imputed_columns = {
        "own_ages": F.isnotnull("hombres"),
        **{sex: impute_with_mean(sex) for sex in SEX_COLUMNS},
    }
    return features.join(age_structures, "id_municipio", "left").withColumns(
        imputed_columns
    )


def _death_exposure(slope: float) -> Column:
    """Return the person-years of exposure for recorded deaths, weighted by relative hazard."""
    weighted_shares = (
        population_in_age_range(
            F.zip_with(
                sex,
                compute_relative_hazards(sex, slope),
                lambda share, hazard: share * hazard,
            ),
            sql_type="double",
        )
        for sex in SEX_COLUMNS
    )
    return sum(weighted_shares) * F.col("usual_size") * F.col("deaths_years")


def _birth_exposure() -> Column:
    """Return the exposure for recorded births, in person-years of women of fertile age."""
    return (
        population_in_age_range("mujeres", FERTILE_AGES, "double")
        * F.col("usual_size")
        * F.col("births_years")
    )


def _scale_age_table(column: str, factor: Column) -> Column:
    return F.transform(column, lambda count: count * factor)
