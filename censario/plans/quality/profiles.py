"""Row count, completeness and cardinality profiles of tables and feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censario.functions.measures import is_missing
from censario.model.feeds import Feed
from censario.operators.constraints import all_not_null

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
SKETCH_BITS = 14


def count_non_nulls(df: DataFrame) -> DataFrame:
    """Return the total and non-null row counts for each column, using a single scan."""
    counts = [F.count(column).alias(column) for column in df.columns]
    wide = df.agg(F.count("*").alias("n_rows"), *counts)
    long = wide.unpivot("n_rows", df.columns, "column_name", "n_filled")
    return long.select("column_name", "n_rows", "n_filled")


def yearly_profile(feed: Feed, lines: DataFrame) -> DataFrame:
    """Count lines and missing values per year, and estimate distinct municipalities and cells."""
    return (
        lines.filter(F.isnotnull("tempo"))
        .groupBy("tempo")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(is_missing("dato_n")).alias("n_missing"),
            _approx_count_distinct("cod_espazo").alias("approx_municipalities"),
            _approx_count_distinct("cod_espazo", "sexo", *feed.labels).alias(
                "approx_cells"
            ),
        )
    )


def _approx_count_distinct(*columns: str) -> Column:
    """Estimate the number of distinct combinations without nulls, using constant memory."""
    key_hash = F.when(all_not_null(columns), F.xxhash64(*columns))
    return F.hll_sketch_estimate(F.hll_sketch_agg(key_hash, SKETCH_BITS))
