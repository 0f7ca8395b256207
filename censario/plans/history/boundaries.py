"""Harmonise historical population series to current municipality codes and boundaries.

No register of boundary changes is published, so they are inferred from the series:

1. Figures under a municipality's former codes are mapped to its current code.
2. A figure far from both of its neighbours is treated as a data entry error and replaced.
3. A level shift not explained by births, deaths and typical migration is a boundary change.
4. A gain and a loss of similar size in the same district and year are paired as a transfer. The
   territory is assumed to have grown at the same rate as the donor municipality. In each earlier
   year its population is reallocated from donor to recipient, preserving their combined total.
5. An unmatched shift is backcast using the municipality's own growth, as in a chain-linked index.
   This changes the totals of earlier years, and the adjustment is reported in the output.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from censario.functions.dates import in_years
from censario.functions.measures import null_to_zero, safe_ratio
from censario.model.feeds import FEED_SLICE_KEYS
from censario.model.tables import BIRTHS, DEATHS
from censario.operators.reporting import with_share
from censario.operators.reshape import last_per_key, union_all
from censario.plans.history.recoding import group_linked_codes
from censario.plans.loading.calendar import PLAUSIBLE_YEARS
from censario.plans.series import (
    municipality_year_window,
    filter_valid_counts,
    get_latest_figures,
    align_yearly_series,
    get_yearly_population,
    get_yearly_totals,
)
from censario.storage import materialise

# A figure above or below both neighbours by this factor is an entry error. The first and last
# figures have only one neighbour and could also reflect a merger, so their threshold is higher.
OUTLIER_FACTOR = 1.5
ENDPOINT_OUTLIER_FACTOR = 5.0

# An unexplained level shift must exceed all three thresholds: a fraction of the population, a
# multiple of the series' median absolute deviation, and a multiple of the count's Poisson noise.
MIN_TRANSFER = 0.05
MIN_DEVIATIONS = 8.0
MIN_NOISE_UNITS = 2.5

# The two sides of a transfer are estimated independently and may differ by up to this factor.
MAX_MISMATCH = 1.25

# Yearly natural growth beyond this fraction of the population is treated as a data entry error.
MAX_NATURAL_GROWTH = 0.1

_MUNICIPALITY_YEAR_KEY = ["id_municipio", "anio"]
_PUBLISHED_COLUMNS = ["source_code", "n_codes", "published"]
_ADJUSTMENT_COLUMNS = ["people_moved", "people_added"]


def harmonise_population(
    lines: DataFrame,
    population: DataFrame,
    births: DataFrame,
    deaths: DataFrame,
    gazetteer: DataFrame,
) -> DataFrame:
    """Return the harmonised population for each current municipality and year with a figure.

    ``published`` is the original figure summed over ``n_codes`` codes, of which ``source_code`` is
    the highest. ``population`` is comparable over time: it is corrected for entry errors and
    adjusted by ``people_moved`` for later transfers and ``people_added`` for later unmatched level
    shifts. ``event`` flags years with an ``entry_error``, ``transfer``, ``unmatched_step`` or
    ``recoding``. ``partner`` is the other municipality in a transfer, and ``share`` is the fraction
    of that year's total population.
    """
    series = align_yearly_series(
        _map_to_current_codes(lines, population, gazetteer),
        get_yearly_totals(BIRTHS, births, "births"),
        get_yearly_totals(DEATHS, deaths, "deaths"),
    ).filter(F.isnotnull("published"))
    later_years_window = municipality_year_window().rowsBetween(
        1, Window.unboundedFollowing
    )
    series = _detect_level_shifts(_correct_entry_errors(series)).select(
        *_MUNICIPALITY_YEAR_KEY,
        *_PUBLISHED_COLUMNS,
        "cleaned",
        "is_error",
        "step",
        (
            F.col("source_code")
            != F.lag("source_code").over(municipality_year_window())
        ).alias("is_recoded"),
        (
            F.col("cleaned")
            * F.exp(null_to_zero(F.sum("step").over(later_years_window)))
        ).alias("chained"),
    )
    series = materialise(series, "series")
    shifts = materialise(_pair_level_shifts(series, gazetteer), "steps")

    joined = series.join(
        _backcast_transfers(shifts, series), _MUNICIPALITY_YEAR_KEY, "left"
    )
    joined = joined.join(
        shifts.select(*_MUNICIPALITY_YEAR_KEY, "partner"),
        _MUNICIPALITY_YEAR_KEY,
        "left",
    ).fillna(0, _ADJUSTMENT_COLUMNS)
    event = (
        F.when(F.col("is_error"), "entry_error")
        .when(F.isnotnull("partner"), "transfer")
        .when(F.isnotnull("step"), "unmatched_step")
        .when(F.col("is_recoded"), "recoding")
    )
    adjusted_population = F.greatest(
        sum(map(F.col, ["cleaned", *_ADJUSTMENT_COLUMNS])), F.lit(0)
    )
    harmonised = joined.select(
        *_MUNICIPALITY_YEAR_KEY,
        *_PUBLISHED_COLUMNS,
        event.alias("event"),
        "partner",
        *_ADJUSTMENT_COLUMNS,
        adjusted_population.alias("population"),
    )
    return with_share(
        materialise(harmonised, "harmonised"), "population", "share", ["anio"]
    )


def _map_to_current_codes(
    lines: DataFrame, population: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Map figures to current codes, keeping one per municipality and year.

    A code's latest feed figure takes precedence over a stored, provisional one, and the current
    code takes precedence over former codes. Multiple former codes in the same year represent
    municipalities that later merged, so their figures are summed.
    """
    columns = ("source_code", "anio", "published", "is_revised")
    latest_figures = get_latest_figures(
        filter_valid_counts(lines).filter(in_years("tempo", PLAUSIBLE_YEARS)),
        FEED_SLICE_KEYS,
    )
    figures = union_all(
        [
            latest_figures.select("cod_espazo", "tempo", "figure", F.lit(True)).toDF(
                *columns
            ),
            get_yearly_population(population)
            .withColumn("is_revised", F.lit(False))
            .toDF(*columns),
        ]
    )
    current_codes = municipalities.select(
        F.col("id_municipio").alias("cod_espazo"), "id_municipio"
    )
    code_mapping = group_linked_codes(lines, municipalities).join(
        current_codes, "cod_espazo", "left"
    )
    code_mapping = code_mapping.filter(F.isnotnull("current_code")).select(
        F.col("cod_espazo").alias("source_code"),
        F.isnotnull("id_municipio").alias("is_own"),
        F.coalesce("id_municipio", "current_code").alias("id_municipio"),
    )
    deduplicated = last_per_key(
        figures, ["source_code", "anio"], ["is_revised"], ["published"]
    )
    totals = deduplicated.join(code_mapping, "source_code").groupBy(
        *_MUNICIPALITY_YEAR_KEY, "is_own"
    )
    totals = totals.agg(
        F.max("source_code").alias("source_code"),
        F.count("*").alias("n_codes"),
        F.sum("published").alias("published"),
    )
    return last_per_key(totals, _MUNICIPALITY_YEAR_KEY, ["is_own"], _PUBLISHED_COLUMNS)


def _correct_entry_errors(series: DataFrame) -> DataFrame:
    """Flag outliers in ``is_error`` and add ``cleaned``, imputing them from their neighbours."""
    year_window = municipality_year_window()
    with_neighbours = series.withColumns(
        {
            "before": F.lag("published").over(year_window),
            "after": F.lead("published").over(year_window),
            "elapsed": F.col("anio") - F.lag("anio").over(year_window),
            "span": F.lead("anio").over(year_window) - F.lag("anio").over(year_window),
            "two_before": F.lag("published", 2).over(year_window),
            "two_after": F.lead("published", 2).over(year_window),
        }
    )
    prev_value = F.col("before")
    next_value = F.col("after")
    # At either end of the series, use the figure two rows away in place of the missing neighbour.
    neighbours = (
        F.coalesce(prev_value, "two_after"),
        F.coalesce(next_value, "two_before"),
    )
    prev_log_diff, next_log_diff = (
        F.log1p("published") - F.log1p(neighbour) for neighbour in neighbours
    )
    threshold = F.when(F.isnull("span"), math.log(ENDPOINT_OUTLIER_FACTOR)).otherwise(
        math.log(OUTLIER_FACTOR)
    )
    threshold = F.greatest(
        threshold, _noise_threshold(F.greatest("published", *neighbours))
    )
    is_error = (prev_log_diff * next_log_diff > 0) & (
        F.least(F.abs(prev_log_diff), F.abs(next_log_diff)) > threshold
    )
    interpolated = F.coalesce(
        prev_value + (next_value - prev_value) * safe_ratio("elapsed", "span"),
        prev_value,
        next_value,
    )
    return with_neighbours.withColumns(
        {
            "is_error": is_error,
            "cleaned": F.when(is_error, interpolated).otherwise(F.col("published")),
        }
    )


def _detect_level_shifts(series: DataFrame) -> DataFrame:
    """Add ``step``: the log-scale level shift since the previous figure, or null if none."""
    year_window = municipality_year_window()
    municipality_window = Window.partitionBy("id_municipio")
    prev_value = F.lag("cleaned").over(year_window)
    raw_natural_rate = safe_ratio(F.col("births") - F.col("deaths"), "cleaned")
    rates = series.withColumns(
        {
            "growth": F.log(safe_ratio("cleaned", prev_value)) / F.col("elapsed"),
            "natural": F.lag(
                F.when(F.abs(raw_natural_rate) <= MAX_NATURAL_GROWTH, raw_natural_rate)
            ).over(year_window),
            "chance": _noise_threshold(F.least("cleaned", prev_value)),
        }
    )
    natural_rate = F.coalesce(
        "natural", F.median("natural").over(municipality_window), F.lit(0.0)
    )
    rates = rates.withColumn("migration", F.col("growth") - natural_rate)
    rates = rates.withColumn(
        "excess", F.col("migration") - F.median("migration").over(municipality_window)
    )

    log_shift = F.col("excess") * F.col("elapsed")
    mad_threshold = MIN_DEVIATIONS * F.median(F.abs("excess")).over(municipality_window)
    threshold = F.greatest(F.lit(MIN_TRANSFER), mad_threshold, "chance") * F.sqrt(
        "elapsed"
    )
    # Require a shift in the population itself, or a mistyped death count would be a false positive.
    has_population_shift = F.abs(F.col("growth") * F.col("elapsed")) > MIN_TRANSFER
    return rates.withColumn(
        "step", F.when(has_population_shift & (F.abs(log_shift) > threshold), log_shift)
    )


def _pair_level_shifts(series: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return each level shift with the population ``gained`` and its ``partner``, if matched.

    Shifts are sorted by magnitude within each district and year. Adjacent shifts of opposite sign
    are paired if each is the other's closest match, and both are assigned their mean magnitude.
    """
    shifts = series.filter(F.isnotnull("step")).join(gazetteer, "id_municipio")
    shifts = shifts.withColumn("gained", -F.col("cleaned") * F.expm1(-F.col("step")))
    gained = F.col("gained")
    magnitude_window = Window.partitionBy("comarca", "anio").orderBy(
        F.abs(gained), "id_municipio"
    )

    def score_candidate(offset: int) -> Column:
        candidate = F.lead(F.struct("id_municipio", "gained", "chained"), offset).over(
            magnitude_window
        )
        # The logarithm is null for a shift of the same sign, which excludes it as a candidate.
        mismatch = F.abs(F.log(safe_ratio(-candidate["gained"], gained)))
        scored_candidate = F.struct(
            mismatch.alias("mismatch"), candidate.alias("other")
        )
        return F.when(mismatch <= math.log(MAX_MISMATCH), scored_candidate)

    shifts = shifts.withColumn(
        "other", F.least(score_candidate(-1), score_candidate(1))["other"]
    )
    municipality_id = F.col("id_municipio")
    candidate_id = F.col("other.id_municipio")
    reverse_pairs = [
        F.lead(F.array(candidate_id, municipality_id), offset).over(magnitude_window)
        for offset in (-1, 1)
    ]
    mutual_match = F.when(
        F.array(municipality_id, candidate_id).isin(*reverse_pairs), F.col("other")
    )
    return shifts.select(
        *_MUNICIPALITY_YEAR_KEY,
        F.coalesce((gained - mutual_match["gained"]) / 2, gained).alias("gained"),
        F.col("chained").alias("own_then"),
        mutual_match["id_municipio"].alias("partner"),
        mutual_match["chained"].alias("partner_then"),
    )


def _backcast_transfers(shifts: DataFrame, series: DataFrame) -> DataFrame:
    """Estimate the population of the transferred territory in each year before a level shift.

    Falls back to the recipient's own growth for years in which the donor has no figure.
    """
    gained = F.col("gained")
    earlier_years = (
        shifts.withColumnRenamed("anio", "step_year")
        .join(series.select(*_MUNICIPALITY_YEAR_KEY, "chained"), "id_municipio")
        .filter(F.col("anio") < F.col("step_year"))
    )
    partner_series = series.select(*_MUNICIPALITY_YEAR_KEY, "chained").toDF(
        "partner", "anio", "partner_chained"
    )
    donor_growth = F.when(gained > 0, safe_ratio("partner_chained", "partner_then"))
    adjustment = gained * F.coalesce(donor_growth, safe_ratio("chained", "own_then"))
    by_municipality_year = earlier_years.join(
        partner_series, ["partner", "anio"], "left"
    ).groupBy(*_MUNICIPALITY_YEAR_KEY)
    return by_municipality_year.agg(
        F.sum(F.when(F.isnotnull("partner"), adjustment)).alias("people_moved"),
        F.sum(F.when(F.isnull("partner"), adjustment)).alias("people_added"),
    )


def _noise_threshold(count: Column) -> Column:
    """Return the relative change that Poisson noise is unlikely to exceed for this count."""
    return MIN_NOISE_UNITS / F.sqrt(count + 1)
