"""Builders for small test rows and DataFrames. All places and values are synthetic."""

import datetime as dt
import itertools

from pyspark.sql import DataFrame, SparkSession

from censario.model.feeds import DOWNLOADS, Feed
from censario.model.tables import MUNICIPALITIES, Table
from censario.plans.loading.screening import KnownKeys
from tests.awkward_inputs import to_arrow_table

_line_ids = itertools.count(1)


def year_start(year: int) -> dt.date:
    return dt.date(year, 1, 1)


def download_timestamp(day_offset: int) -> dt.datetime:
    """Return the received timestamp for downloads `day_offset` days after 2026-01-01."""
    return dt.datetime(2026, 1, 1) + dt.timedelta(days=day_offset)


def make_feed_line(
    year, code, sex, value, *label, download: int = 1, name: str | None = None
) -> tuple:
    """Build a feed line with a unique ID and a timestamp derived from the download number."""
    name = name or f"Place {code}"
    return (
        next(_line_ids),
        download,
        download_timestamp(download),
        sex,
        "",
        year,
        code,
        name,
        value,
        "",
        *label,
    )


def make_df(spark: SparkSession, table: Table | Feed, rows) -> DataFrame:
    table = table.table if isinstance(table, Feed) else table
    return spark.createDataFrame(to_arrow_table(table, list(rows)), table.ddl)


def make_downloads_df(
    spark: SparkSession, *bodies: str | None, dataset: int = 589
) -> DataFrame:
    """Build a downloads DataFrame with one row per CSV body and IDs starting at 1."""
    rows = [
        (
            download_id,
            dataset,
            "",
            download_timestamp(download_id),
            body if body is None else body.encode("latin-1"),
        )
        for download_id, body in enumerate(bodies, start=1)
    ]
    return make_df(spark, DOWNLOADS, rows)


def make_municipalities_df(spark: SparkSession, *codes: int) -> DataFrame:
    return make_df(spark, MUNICIPALITIES, [(code, f"Place {code}") for code in codes])


def make_known_keys(spark: SparkSession, *codes: int) -> KnownKeys:
    return KnownKeys(make_municipalities_df(spark, *codes))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
