"""Expressions for age distributions: arrays of one count per age band (18 bands, youngest first)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from censario.functions import ColumnOrName, as_column
from censario.model.vocabulary import AGE_BANDS, BAND_YEARS

N_BANDS = len(AGE_BANDS)
ALL_AGES = range(0, N_BANDS * BAND_YEARS)


def band_index(label: ColumnOrName) -> Column:
    """Return the zero-based index of an age band label, or -1 if it is not recognized."""
    return (F.array_position(F.lit(list(AGE_BANDS)), as_column(label)) - 1).cast("int")


def band_start_age(band: ColumnOrName) -> Column:
    """Return the lowest age of the band at the given index."""
    return as_column(band) * BAND_YEARS


def is_complete(age_counts: ColumnOrName) -> Column:
    """Check whether every band has a non-null count."""
    return F.forall(age_counts, F.isnotnull)


def population_in_age_range(
    age_counts: ColumnOrName, ages: range = ALL_AGES, sql_type: str = "bigint"
) -> Column:
    """Sum the counts of the bands that make up ``ages``."""
    bands = F.slice(age_counts, ages.start // BAND_YEARS + 1, len(ages) // BAND_YEARS)
    return F.aggregate(bands, F.lit(0).cast(sql_type), lambda acc, count: acc + count)


def advance_age_bands(age_counts: ColumnOrName) -> Column:
    """Shift counts up one five-year band, zeroing the first band and combining the oldest two."""
    age_counts = as_column(age_counts)
    last_band_count = age_counts[N_BANDS - 2] + age_counts[N_BANDS - 1]
    return F.concat(
        F.array(F.lit(0)), F.slice(age_counts, 1, N_BANDS - 2), F.array(last_band_count)
    )


def with_first_band(age_counts: ColumnOrName, count: Column) -> Column:
    """Replace the first band's value with ``count``."""
    return F.concat(F.array(count), F.slice(age_counts, 2, N_BANDS - 1))
