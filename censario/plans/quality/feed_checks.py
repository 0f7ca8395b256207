"""Check feeds for warehouse constraint violations and inconsistently spelled labels."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censario.functions.dates import in_years
from censario.functions.measures import nan_to_null, overflows_measure
from censario.functions.text import parse_localized_number, normalize_label
from censario.model.feeds import Feed
from censario.model.vocabulary import SEXES
from censario.operators.constraints import (
    all_not_null,
    null_column_names,
    find_duplicate_keys,
)
from censario.operators.matching import filter_new_rows
from censario.operators.reshape import union_tagged
from censario.operators.skew import aggregate_with_distinct_counts, join_summary
from censario.plans.loading.screening import KnownKeys, filter_from_first_year
from censario.plans.series import get_code_name_pairs

# Allowed difference between a value and its formatted text, which is rounded for display.
TEXT_TOLERANCE = 0.01


def find_duplicate_cells(feed: Feed, lines: DataFrame) -> DataFrame:
    """Return cells with multiple lines, and the range of the values that a load would average."""
    cell_keys = feed.cell_by_label
    cell_stats = aggregate_with_distinct_counts(
        lines.filter(all_not_null(cell_keys)).withColumn(
            "value", nan_to_null("dato_n")
        ),
        cell_keys,
        {"n_downloads": "id_descarga", "n_values": "value"},
        F.count("*").alias("n_lines"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return cell_stats.filter(F.col("n_lines") > 1).select(
        *cell_keys, "n_lines", "n_downloads", "n_values", "min_value", "max_value"
    )


def find_ambiguous_names(lines: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return names that map to multiple codes across the feed and the stored municipalities."""
    code = F.col("cod_espazo")
    return find_duplicate_keys(
        get_code_name_pairs(lines, municipalities),
        ["nombre"],
        F.min(code).alias("min_code"),
        F.max(code).alias("max_code"),
        F.min(F.when(F.col("is_stored"), code)).alias("stored_code"),
        count="n_codes",
    )


def find_unknown_values(
    lines: Mapping[Feed, DataFrame],
    known_keys: KnownKeys,
    labels: Mapping[str, DataFrame],
) -> DataFrame:
    """Return each feed's years, codes, sexes and labels with no dimension match, with line counts.

    ``labels`` maps each label column to check to a single-column DataFrame of its stored labels.
    Each feed is scanned once, and its values are aggregated before the lookup.
    """
    lookups = {"cod_espazo": known_keys.codes, **labels}
    candidate_exprs = {
        "tempo": F.when(~in_years("tempo", known_keys.years), F.col("tempo")),
        "sexo": F.when(~F.col("sexo").isin(*SEXES), F.col("sexo")),
        **{column: F.col(column) for column in lookups},
    }

    def count_candidate_values(feed: Feed) -> DataFrame:
        columns = [column for column in feed.cell if column in candidate_exprs]
        grouped = filter_from_first_year(feed, lines[feed]).groupBy(
            *(candidate_exprs[column].alias(column) for column in columns)
        )
        string_casts = {column: F.col(column).cast("string") for column in columns}
        wide = grouped.count().withColumns(string_casts)
        return wide.unpivot("count", columns, "column_name", "bad_value")

    candidates = union_tagged(
        "feed", {feed.name: count_candidate_values(feed) for feed in lines}
    ).dropna()
    join_keys = ["column_name", "bad_value"]
    value_counts = candidates.groupBy("feed", *join_keys).agg(
        F.sum("count").alias("n_lines")
    )
    known_values = {
        column: lookup_df.select(lookup_df[0].cast("string").alias("bad_value"))
        for column, lookup_df in lookups.items()
    }
    return filter_new_rows(
        value_counts, union_tagged("column_name", known_values), join_keys
    )


def lines_with_nulls(feed: Feed, lines: DataFrame) -> DataFrame:
    """Return lines missing a required value, with their null columns and number of copies."""
    required = feed.table.required
    return (
        lines.filter(~all_not_null(required))
        .groupBy(
            "id_fila", "id_descarga", null_column_names(required).alias("null_columns")
        )
        .agg(F.count("*").alias("n_copies"))
    )


def values_out_of_bounds(feed: Feed, lines: DataFrame) -> DataFrame:
    """Return strings too long and numbers too large to store. ``found`` is the length or number."""
    violations = {
        column: F.when(F.length(column) > limit, F.length(column).cast("double"))
        for column, limit in feed.table.max_length.items()
    }
    violations["dato_n"] = F.when(overflows_measure("dato_n"), F.col("dato_n"))
    wide = lines.withColumns(violations).dropna(how="all", subset=list(violations))
    return (
        wide.unpivot("id_fila", list(violations), "column_name", "found")
        .dropna()
        .distinct()
    )


def find_value_text_mismatches(lines: DataFrame) -> DataFrame:
    """Return lines whose number and formatted text differ, or where only one can be parsed."""
    number = F.col("dato_n")
    text_value = F.col("text_value")
    problem = (
        F.when(number.isNull() & text_value.isNotNull(), "number_missing")
        .when(number.isNotNull() & text_value.isNull(), "text_unreadable")
        .when(F.abs(number - text_value) > TEXT_TOLERANCE, "differs")
    )
    parsed = lines.withColumns(
        {
            "dato_n": nan_to_null("dato_n"),
            "text_value": parse_localized_number("dato_t"),
        }
    )
    classified = parsed.select(
        "id_fila", problem.alias("problem"), number, "dato_t", text_value
    )
    return classified.filter(F.isnotnull("problem")).distinct()


def find_label_variants(feed: Feed, lines: DataFrame) -> DataFrame:
    """Return labels that share a normalised form, along with the most frequent spelling."""
    label = F.col(feed.breakdown.column)
    label_counts = lines.filter(label.isNotNull()).groupBy(label.alias("label")).count()
    # Keep this non-nullable, or Spark would push down a null check and normalise every input line.
    normalized = F.coalesce(normalize_label("label"), F.lit("")).alias("folded")
    label_counts = label_counts.select(
        "label", normalized, F.col("count").alias("n_lines")
    )
    most_frequent = F.min(F.struct(-F.col("n_lines"), "label"))["label"].alias(
        "preferred"
    )
    duplicates = find_duplicate_keys(label_counts, ["folded"], most_frequent)
    return join_summary(label_counts, duplicates, ["folded"]).select(
        *label_counts.columns, "preferred"
    )
