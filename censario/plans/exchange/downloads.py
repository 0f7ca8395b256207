"""Data quality checks on raw downloads before loading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censario.functions.text import parse_integer
from censario.operators.reshape import union_tagged
from censario.sources.csv_feed import split_downloads
from censario.sources.service import PLACE_VARIABLE


def audit_downloads(downloads: DataFrame) -> DataFrame:
    """Report each file's status, missing required columns and, if it is usable, line counts."""
    is_line = F.isnotnull("line")
    is_malformed = F.isnotnull("flaw")
    count_conditions = {
        "n_lines": is_line,
        "n_malformed": is_malformed,
        "n_missing": is_line & ~is_malformed & F.isnull("dato_n"),
    }
    is_usable = F.col("status") == "ok"
    return (
        split_downloads(downloads)
        .groupBy("id_descarga", "dataset", "status", "missing_columns")
        .agg(
            *(
                F.when(is_usable, F.count_if(condition)).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )


def find_coverage_mismatches(downloads: DataFrame) -> DataFrame:
    """Find municipalities requested but not delivered, or delivered but not requested, per file."""
    requested_codes = F.regexp_extract("url", f"(?s){PLACE_VARIABLE}:(.*)", 1)
    requested = downloads.select(
        "id_descarga", F.explode(F.split(requested_codes, ":")).alias("cod_espazo")
    )
    delivered = split_downloads(downloads).select("id_descarga", "cod_espazo")
    combined = union_tagged("side", {"asked": requested, "delivered": delivered})
    by_code = combined.groupBy(
        "id_descarga", parse_integer("cod_espazo", "bigint").alias("cod_espazo")
    )
    is_requested = F.col("side") == "asked"
    mismatch_type = F.when(F.bool_and(is_requested), "not_delivered").when(
        ~F.bool_or(is_requested), "not_asked"
    )
    return by_code.agg(mismatch_type.alias("problem")).dropna()
