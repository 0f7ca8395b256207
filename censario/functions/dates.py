"""Date expressions. Annual values are keyed by 1 January of their year."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from censario.functions import ColumnOrName, as_column


def year_start_date(year: ColumnOrName) -> Column:
    """Return 1 January of ``year``, or null if the year is outside 1-9999 (e.g. a typo)."""
    year = as_column(year)
    return F.when(year.between(1, 9999), F.make_date(year, F.lit(1), F.lit(1)))


def is_year_start(date: ColumnOrName) -> Column:
    return F.dayofyear(date) == 1


def dates_in_year(year: ColumnOrName) -> Column:
    """Return an array of all dates in ``year``."""
    return F.sequence(year_start_date(year), F.make_date(year, F.lit(12), F.lit(31)))


def in_years(year: ColumnOrName, years: Collection[int]) -> Column:
    """Check whether ``year`` is in ``years``. Consecutive years become a range predicate for pushdown."""
    year = as_column(year)
    distinct_years = sorted(set(years))
    if distinct_years and distinct_years[-1] - distinct_years[0] + 1 == len(
        distinct_years
    ):
        return year.between(distinct_years[0], distinct_years[-1])
    return year.isin(distinct_years)
