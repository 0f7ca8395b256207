"""Reconcile published totals against their separately published components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censario.functions.measures import known
from censario.model.feeds import (
    AGE_FEED,
    BIRTHPLACE_FEED,
    FEED_SLICE_KEYS,
    POPULATION_FEED,
    Feed,
)
from censario.model.tables import Fact
from censario.model.vocabulary import TOTAL
from censario.operators.constraints import all_not_null
from censario.operators.reshape import union_tagged
from censario.operators.skew import apply_by_group_size, repartition_by_key
from censario.plans.series import filter_valid_counts, rounded_mean_value


def find_sex_total_mismatches(fact: Fact, df: DataFrame) -> DataFrame:
    """Return rows whose total differs from men plus women, or with exactly one unknown measure.

    ``amount`` is the total minus men and women, or the derived value of the unknown measure.
    """
    total, men, women = (known(column) for column in fact.measures.values())

    def build_issue(problem: str, amount: Column) -> Column:
        return F.struct(F.lit(problem).alias("problem"), amount.alias("amount"))

    issue = (
        F.when(total.isNull(), build_issue("total_unknown", men + women))
        .when(men.isNull(), build_issue("hombres_unknown", total - women))
        .when(women.isNull(), build_issue("mujeres_unknown", total - men))
        .when(total != men + women, build_issue("mismatch", total - men - women))
    )
    issues = df.select(*fact.key, issue.alias("found")).select(*fact.key, "found.*")
    # The amount is null when two measures are unknown, so those rows are not reported.
    return issues.filter(F.isnotnull("amount"))


def compare_breakdown_sums(
    population: DataFrame, by_age: DataFrame, by_birthplace: DataFrame
) -> DataFrame:
    """Compare each slice's published population with the sums of its age and birthplace breakdowns.

    Most cells have too few lines to benefit from map-side aggregation, so lines are repartitioned
    by slice into tasks of bounded size. Only skewed (frequently polled) slices are pre-aggregated.
    """
    sources = {
        "population": (POPULATION_FEED, population),
        "age_sum": (AGE_FEED, by_age),
        "birthplace_sum": (BIRTHPLACE_FEED, by_birthplace),
    }
    countable_lines = union_tagged(
        "source",
        {name: _filter_countable_lines(*source) for name, source in sources.items()},
    )
    # The unfiltered count is an upper bound, and Parquet provides it from metadata without a scan.
    n_lines = sum(lines.count() for _, lines in sources.values())

    def sum_by_source(lines: DataFrame) -> DataFrame:
        cells = lines.groupBy(*FEED_SLICE_KEYS, "source", "label").agg(
            rounded_mean_value().alias("figure")
        )
        source_values = {
            name: F.when(F.col("source") == name, F.col("figure")) for name in sources
        }
        return cells.groupBy(*FEED_SLICE_KEYS).agg(
            *(F.sum(source_values[name]).alias(name) for name in sources)
        )

    def repartition_and_sum(lines: DataFrame) -> DataFrame:
        return sum_by_source(repartition_by_key(lines, FEED_SLICE_KEYS, n_lines))

    sums = apply_by_group_size(
        countable_lines, FEED_SLICE_KEYS, repartition_and_sum, sum_by_source
    )
    status = (
        F.when(F.least(*sources) != F.greatest(*sources), "differs")
        .when(all_not_null(list(sources)), "agrees")
        .otherwise("incomplete")
    )
    return sums.withColumn("status", status)


def _filter_countable_lines(feed: Feed, lines: DataFrame) -> DataFrame:
    """Return the lines that count towards a slice's sum, with a ``label`` if the feed has one."""
    valid_lines = filter_valid_counts(lines)
    for column in feed.labels:
        valid_lines = valid_lines.filter(F.col(column) != TOTAL)
    label_columns = (F.col(column).alias("label") for column in feed.labels)
    return valid_lines.select(*FEED_SLICE_KEYS, *label_columns, "dato_n")
