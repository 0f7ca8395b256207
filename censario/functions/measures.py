"""Expressions for feed values (doubles, possibly missing) and stored measures (integers, possibly unknown)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from censario.functions import ColumnOrName, as_column

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def is_missing(value: ColumnOrName) -> Column:
    """Check for null or NaN; feeds use both for missing values."""
    return F.isnull(value) | F.isnan(value)


def nan_to_null(value: ColumnOrName) -> Column:
    return F.when(~F.isnan(value), as_column(value))


def is_valid_measure(value: ColumnOrName) -> Column:
    """Check that the value is within +/-INT_MAX, so any mean of valid values fits an integer measure.

    Missing values do not pass.
    """
    return as_column(value).between(-INT_MAX, INT_MAX)


def is_valid_count(value: ColumnOrName) -> Column:
    """Check that the value is a valid population count, from 0 to INT_MAX."""
    return as_column(value).between(0, INT_MAX)


def overflows_measure(value: ColumnOrName) -> Column:
    """Check whether a non-missing value overflows a 32-bit integer after rounding."""
    value = as_column(value)
    return ~F.isnan(value) & ((value >= INT_MAX + 0.5) | (value <= INT_MIN - 0.5))


def to_measure(value: ColumnOrName) -> Column:
    """Round half away from zero, as a SQL database does on insert. A plain cast truncates."""
    return F.round(value).cast("int")


def known(measure: ColumnOrName) -> Column:
    """Cast a measure to bigint for safe summing, mapping negative sentinels (suppressed values) to null."""
    measure = as_column(measure)
    return F.when(measure >= 0, measure.cast("bigint"))


def safe_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, per: int = 1
) -> Column:
    """Return ``numerator * per / denominator``, or null if the denominator is 0."""
    return F.try_divide(as_column(numerator) * float(per), denominator)


def null_to_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def clamp(value: ColumnOrName, lower: float, upper: float) -> Column:
    """Clamp a value to ``[lower, upper]``, preserving nulls."""
    value = as_column(value)
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)
