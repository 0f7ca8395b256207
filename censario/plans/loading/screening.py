"""Validate feed lines and transform the valid ones into fact rows.

The warehouse's constraints are enforced here, before anything is written. A line that violates one
is quarantined with the name of the first rule it failed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censario.functions.dates import year_start_date, in_years, is_year_start
from censario.functions.measures import is_missing, is_valid_measure
from censario.model.feeds import FEED_SLICE_KEYS, Breakdown, Feed
from censario.model.tables import CALENDAR, MUNICIPALITIES, Table
from censario.model.vocabulary import CALENDAR_YEARS, SEXES
from censario.operators.constraints import (
    all_rules_pass,
    all_not_null,
    first_failed_rule,
)
from censario.operators.matching import flag_new_rows, filter_new_rows
from censario.operators.reshape import pivoted_means
from censario.operators.skew import broadcast_if_small, join_summary
from censario.sources.warehouse import Warehouse

# The minimum and maximum id of a set of lines; both are None if the set is empty.
type IdRange = tuple[int | None, int | None]


class InvalidLinesError(ValueError):
    """Raised when a load finds invalid lines and is not allowed to quarantine them."""


@dataclass(frozen=True)
class KnownKeys:
    """The municipalities and years that a fact row may reference."""

    municipalities: DataFrame
    years: Collection[int] = CALENDAR_YEARS

    @classmethod
    def stored_in(cls, warehouse: Warehouse) -> KnownKeys:
        """Read the keys from the warehouse's calendar and municipality dimensions."""
        year_starts_df = warehouse.read(CALENDAR).filter(is_year_start("id_fecha"))
        years = sorted(row.anio for row in year_starts_df.select("anio").collect())
        return cls(warehouse.read(MUNICIPALITIES), years)

    @property
    def codes(self) -> DataFrame:
        return self.municipalities.select(F.col("id_municipio").alias("cod_espazo"))

    def of_known_places(self, df: DataFrame) -> DataFrame:
        return df.join(self.codes, "cod_espazo", "left_semi")

    def reject_unknown_places(self, lines: DataFrame) -> DataFrame:
        """Set ``reason`` on lines with an unknown municipality, unless it is already set.

        Unknown codes are computed first, from the code column alone. There are far fewer of them
        than municipalities, so they can be broadcast to flag the lines without a shuffle.
        """
        codes_df = lines.select("cod_espazo").distinct()
        return flag_unknown_codes(
            lines, filter_new_rows(codes_df, self.codes, ["cod_espazo"])
        )


def flag_unknown_codes(lines: DataFrame, unknown_codes_df: DataFrame) -> DataFrame:
    """Set ``reason`` on lines whose code is in ``unknown_codes_df``, unless it is already set."""
    flagged_df = flag_new_rows(
        lines, broadcast_if_small(unknown_codes_df), ["cod_espazo"], "_is_known"
    )
    reason = F.coalesce("reason", F.when(~F.col("_is_known"), "unknown_municipality"))
    return flagged_df.withColumn("reason", reason).drop("_is_known")


def filter_from_first_year(feed: Feed, lines: DataFrame) -> DataFrame:
    """Keep the lines from the feed's first year onward."""
    return (
        lines
        if feed.first_year is None
        else lines.filter(F.col("tempo") >= feed.first_year)
    )


def handle_missing_values(feed: Feed, lines: DataFrame) -> DataFrame:
    """Fill missing values with the feed's sentinel, or drop those lines if it has none."""
    if feed.missing_as is None:
        return lines.filter(~is_missing("dato_n"))
    return lines.fillna(feed.missing_as, subset=["dato_n"])


def offered_lines(feed: Feed, lines: DataFrame) -> DataFrame:
    """Return the candidate lines to load or quarantine, including those with a null year."""
    if feed.first_year is not None:
        lines = lines.filter(F.isnull("tempo") | (F.col("tempo") >= feed.first_year))
    return handle_missing_values(feed, lines)


def collect_candidate_dates(lines: DataFrame, known_keys: KnownKeys) -> list[dt.date]:
    """Collect the fact dates that the lines can populate, at most one per calendar year."""
    years = lines.filter(in_years("tempo", known_keys.years)).select("tempo").distinct()
    return sorted(dt.date(row.tempo, 1, 1) for row in years.collect())


def build_label_rules(breakdown: Breakdown) -> dict[str, Column]:
    """Build the rules that a label must pass to be inserted into its dimension."""
    label = F.col(breakdown.column)
    return {
        "missing_label": label.isNotNull(),
        "label_too_long": F.length(label) <= breakdown.dimension.label_length,
    }


def build_line_rules(feed: Feed, years: Collection[int]) -> dict[str, Column]:
    """Build the row-level validation rules, keyed by rejection reason."""
    return {
        "missing_key": all_not_null([*FEED_SLICE_KEYS, "sexo"]),
        **(build_label_rules(feed.breakdown) if feed.breakdown else {}),
        "year_outside_calendar": in_years("tempo", years),
        "unknown_sex": F.col("sexo").isin(*SEXES),
        "value_out_of_range": is_valid_measure("dato_n"),
    }


def find_rejected_lines(
    feed: Feed, candidates_df: DataFrame, known_keys: KnownKeys
) -> DataFrame:
    """Return the candidate lines that fail validation, each with its ``reason``."""
    flagged_df = candidates_df.withColumn(
        "reason", first_failed_rule(build_line_rules(feed, known_keys.years))
    )
    return known_keys.reject_unknown_places(flagged_df).filter(F.isnotnull("reason"))


def get_quarantine_table(feed: Feed) -> Table:
    """Return the feed's quarantine table. Each feed has its own, so feeds can load concurrently."""
    return Table(f"quarantine_{feed.name}", {**feed.table.types, "reason": "string"})


def quarantine_rejected_lines(
    warehouse: Warehouse, feed: Feed, flagged_df: DataFrame, ids: IdRange | None = None
) -> int:
    """Append the lines with a ``reason`` that are not yet quarantined and return their count.

    Duplicate lines are preserved, since they affect the result if the line is loaded later.
    If the range of the lines' ``ids`` is given, quarantined rows outside it are pruned, so a
    small batch does not scan the whole quarantine table.
    """
    table = get_quarantine_table(feed)
    existing_ids_df = warehouse.read(table).select("id_fila").distinct()
    if ids:
        existing_ids_df = existing_ids_df.filter(F.col("id_fila").between(*ids))
    new_df = join_summary(
        flagged_df.filter(F.isnotnull("reason")),
        existing_ids_df,
        ["id_fila"],
        "left_anti",
    )
    # Each scan task yields only a few rejected lines, so rebalance to avoid small files.
    return warehouse.append(table, new_df.hint("rebalance"))


def filter_valid_lines(
    feed: Feed, candidates_df: DataFrame, years: Collection[int]
) -> DataFrame:
    """Keep the lines that pass ``build_line_rules``. Municipality codes are not looked up here."""
    return candidates_df.filter(all_rules_pass(build_line_rules(feed, years)))


def get_latest_valid_year(
    feed: Feed, candidates_df: DataFrame, known_keys: KnownKeys
) -> int | None:
    """Return the latest year with valid lines, as a scalar that can be pushed down into scans."""
    by_code = filter_valid_lines(feed, candidates_df, known_keys.years).groupBy(
        "cod_espazo"
    )
    latest_df = known_keys.of_known_places(by_code.agg(F.max("tempo").alias("tempo")))
    return latest_df.agg(F.max("tempo")).first()[0]


def pivot_sexes(feed: Feed, valid_df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Pivot to one row per year, code, label and ``per`` columns, with a measure for each sex.

    Duplicate values are averaged. Join lookups after this step, which removes the skew caused by
    frequently polled municipalities.
    """
    grouped = valid_df.groupBy(*FEED_SLICE_KEYS, *feed.labels, *per)
    return grouped.agg(*pivoted_means("sexo", feed.fact.measures, "dato_n"))


def fact_rows(
    feed: Feed, candidates_df: DataFrame, known_keys: KnownKeys, per: Sequence[str] = ()
) -> DataFrame:
    """Build fact rows from the candidate lines, with labels not yet resolved to member ids."""
    pivoted_df = pivot_sexes(
        feed, filter_valid_lines(feed, candidates_df, known_keys.years), per
    )
    return with_fact_keys(known_keys.of_known_places(pivoted_df))


def with_member_ids(warehouse: Warehouse, feed: Feed, df: DataFrame) -> DataFrame:
    """Replace breakdown labels with their member ids, dropping rows with an unmatched label."""
    if not feed.breakdown:
        return df
    label_col = feed.breakdown.column
    dimension = feed.breakdown.dimension
    ids = warehouse.read(dimension).withColumnRenamed(dimension.label, label_col)
    return df.join(ids, label_col).drop(label_col)


def with_fact_keys(df: DataFrame) -> DataFrame:
    """Replace the feed's year and code with the warehouse's date and municipality keys."""
    keys = {"id_fecha": year_start_date("tempo"), "id_municipio": F.col("cod_espazo")}
    return df.withColumns(keys).drop(*FEED_SLICE_KEYS)


def with_feed_keys(fact_df: DataFrame) -> DataFrame:
    """Keep the fact rows a feed can match (dated 1 January) and add the feed's year and code."""
    keys = {"tempo": F.year("id_fecha"), "cod_espazo": F.col("id_municipio")}
    return fact_df.filter(is_year_start("id_fecha")).withColumns(keys)
