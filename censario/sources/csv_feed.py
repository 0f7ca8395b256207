"""Parse downloaded CSV files into feed lines.

A download is a row with a Latin-1 body in ``contenido``: a header, then one record per line. Column
order varies between files, so fields are mapped by header name. Parsing uses only built-in
expressions and supports both batch and streaming DataFrames.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from censario.functions.text import parse_csv_fields, parse_decimal, parse_integer
from censario.model.feeds import FEEDS, CSV_HEADERS, Feed
from censario.operators.constraints import first_failed_rule
from censario.operators.reshape import union_all
from censario.operators.skew import broadcast_if_small
from censario.storage import materialise

ENCODING = "ISO-8859-1"

# Tokens that represent a missing value in the source files.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null")

# Fields extracted from every line. ``label`` holds the breakdown value, if the dataset has one.
FIELDS = (*CSV_HEADERS, "label")

_DOWNLOAD_COLUMNS = ("id_descarga", "dataset", "recibido")


def split_files(spark: SparkSession, path: str, dataset: int) -> DataFrame:
    """Read one dataset's CSV files under ``path`` into the output schema of ``split_downloads``.

    Each file is treated as a download, identified by its path and modification time. Files are read
    in blocks, so large ones are parsed in parallel. An aggregation finds the headers and counts the
    lines per block, so that ``line_no`` is the offset from the header, including empty lines.
    """
    text_df = spark.read.text(path, lineSep="\n")
    decoded = F.decode(F.col("value").cast("binary"), ENCODING)
    lines = text_df.select(
        _normalise_file_uri(F.col("_metadata.file_path")).alias("url"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"),
        F.regexp_replace(decoded, r"\r\z", "").alias("line"),
    )
    # IDs are consecutive within a block. Materialise them, as a rescan may split files differently.
    lines = materialise(lines, "csv-lines")
    blocks = lines.groupBy("url", "modified", "block").agg(
        F.min("id").alias("first_id"),
        F.count("*").alias("n_lines"),
        F.min_by("line", "id").alias("header"),
    )
    line_offset = F.sum("n_lines").over(
        Window.partitionBy("url").orderBy("block")
    ) - F.col("n_lines")
    blocks = materialise(
        blocks.withColumn("shift", line_offset - F.col("first_id")), "csv-blocks"
    )

    # Zero-byte files have no blocks, so take the set of files from the input listing.
    listing_df = spark.createDataFrame(
        pa.table({"url": pa.array(text_df.inputFiles(), pa.string())})
    )
    files = listing_df.select(_normalise_file_uri(F.col("url")).alias("url"))
    files = files.join(blocks.filter(F.col("block") == 0), "url", "left").select(
        "url",
        F.xxhash64("url", "modified").alias("id_descarga"),
        F.lit(dataset).alias("dataset"),
        F.col("modified").cast("timestamp_ntz").alias("recibido"),
        "header",
    )
    files = _with_header_layout(files, F.col("header"), F.isnotnull("header"))
    is_valid_file = F.col("status") == "ok"
    layouts = blocks.select("url", "block", "shift").join(
        files.filter(is_valid_file), "url"
    )
    records = lines.join(broadcast_if_small(layouts), ["url", "block"])
    records = records.withColumn("line_no", F.col("id") + F.col("shift"))
    records = records.filter((F.col("line_no") > 0) & (F.col("line") != ""))
    return _split_fields(union_all([records, files.filter(~is_valid_file)]))


def split_downloads(downloads: DataFrame) -> DataFrame:
    """Explode each download into one row per non-empty line after the header.

    A download without data lines produces one row with a null ``line``. ``status`` (ok, empty or
    bad_header) and ``missing_columns`` describe the file. For malformed lines, ``flaw`` is
    unclosed_quote or field_count. Other lines have ``FIELDS`` as strings, which are null when the
    value is missing or the column is not in the header.
    """
    newline, body = F.lit("\n"), F.col("body")
    text = F.replace(
        F.concat(F.decode("contenido", ENCODING), newline), F.lit("\r\n"), newline
    )
    files = _with_column_evaluated_once(
        _repartition_across_cores(downloads), "body", F.split(text, newline)
    )
    files = _with_header_layout(files, F.get(body, 0), F.length("contenido") > 0)
    records = F.array_remove(F.slice(body, 2, F.array_size(body)), "")
    lines = files.select("*", F.posexplode_outer(records).alias("index", "line"))
    return _split_fields(lines.withColumn("line_no", F.col("index").cast("bigint") + 1))


def parse_downloads(downloads: DataFrame, *, lenient_values: bool = False) -> DataFrame:
    """Split downloads with ``split_downloads`` and parse the result with ``parse_lines``."""
    return parse_lines(split_downloads(downloads), lenient_values=lenient_values)


def parse_lines(split_df: DataFrame, *, lenient_values: bool = False) -> DataFrame:
    """Parse numeric fields and add a rejection ``reason``, which is null for valid lines.

    A file that is empty or lacks a required column produces a single error row. With
    ``lenient_values``, an unparseable ``dato_n`` becomes null instead of invalidating the line.
    """
    is_invalid_file = F.col("status") != "ok"
    is_first_line = F.coalesce("line_no", F.lit(1)) == 1
    df = split_df.filter(
        F.when(is_invalid_file, is_first_line).otherwise(F.col("line").isNotNull())
    )
    numeric_cols = {
        "tempo": parse_integer("tempo", "int"),
        "cod_espazo": parse_integer("cod_espazo", "bigint"),
        "dato_n": parse_decimal("dato_n"),
    }
    parse_rules = {
        f"unreadable_{name}": F.isnull(name) | number.isNotNull()
        for name, number in numeric_cols.items()
        if not (lenient_values and name == "dato_n")
    }
    reason = F.coalesce(
        F.when(is_invalid_file, F.col("status")), "flaw", first_failed_rule(parse_rules)
    )
    line_cols = {
        name: numeric_cols.get(name, F.col(name)) for name in ("line", *FIELDS)
    }
    return df.select(
        *_DOWNLOAD_COLUMNS,
        F.when(is_invalid_file, 0).otherwise(F.col("line_no")).alias("line_no"),
        *(
            F.when(~is_invalid_file, value).alias(name)
            for name, value in line_cols.items()
        ),
        reason.alias("reason"),
    )


def apply_validation_rules(
    parsed_df: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    """Set ``reason`` to the name of the first failed rule on lines that are not already rejected."""
    return parsed_df.withColumn(
        "reason", F.coalesce("reason", first_failed_rule(rules))
    )


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that have no rejection reason."""
    return parsed_df.filter(F.isnull("reason")).drop("line", "reason")


def to_feed_lines(feed: Feed, parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines of the feed's dataset in the schema of its landing table."""
    lines = filter_valid_lines(parsed_df).filter(F.col("dataset") == feed.dataset)
    # Line IDs increase within a download from a deterministic base, so reparsing gives the same IDs.
    derived_cols = {
        "id_fila": F.shiftright(F.xxhash64("id_descarga"), 1) + F.col("line_no")
    }
    derived_cols |= {column: F.col("label") for column in feed.labels}
    return lines.withColumns(derived_cols).select(*feed.table.columns)


def _with_header_layout(
    files: DataFrame, header: Column, has_content: Column
) -> DataFrame:
    """Add each file's status and the position of each field in its header."""
    label_header = F.coalesce(
        *(
            F.when(F.col("dataset") == f.dataset, f.breakdown.header)
            for f in FEEDS
            if f.breakdown
        )
    )
    headers = {name: F.lit(text) for name, text in CSV_HEADERS.items()} | {
        "label": label_header
    }

    # If the header is truncated inside a quoted name, close the quote to recover the earlier names.
    parse_attempts = [
        parse_csv_fields(F.concat(header, F.lit(suffix))) for suffix in ("", '"')
    ]
    files = files.withColumn("names", F.coalesce(*parse_attempts, F.array()))
    missing_headers = F.array_except(
        F.array_compact(F.array(*headers.values())), "names"
    )
    status = first_failed_rule(
        {"empty": has_content, "bad_header": F.size(missing_headers) == 0}
    )
    positions = [
        F.array_position("names", headers[name]).cast("int") - 1 for name in FIELDS
    ]
    layout_cols = {
        "status": F.coalesce(status, F.lit("ok")),
        "missing_columns": F.when(
            status == "bad_header", F.array_join(missing_headers, ",")
        ),
        "n_columns": F.size("names"),
        "positions": F.array(*positions),
    }
    return files.withColumns(layout_cols).drop("header", "names")


def _split_fields(lines: DataFrame) -> DataFrame:
    """Split each ``line`` and map its fields to columns using the file's header positions."""
    fields = F.col("fields")
    field_count_matches = F.size(fields) == F.col("n_columns")
    parse_error = first_failed_rule(
        {"unclosed_quote": fields.isNotNull(), "field_count": field_count_matches}
    )

    def extract_field(field_index: int) -> Column:
        text = F.get(fields, F.get("positions", field_index))
        return F.when(field_count_matches & ~text.isin(*MISSING_TOKENS), text)

    return _with_column_evaluated_once(
        lines, "fields", parse_csv_fields("line")
    ).select(
        *_DOWNLOAD_COLUMNS,
        "status",
        "missing_columns",
        "line_no",
        "line",
        F.when(F.isnotnull("line"), parse_error).alias("flaw"),
        *(
            extract_field(field_index).alias(name)
            for field_index, name in enumerate(FIELDS)
        ),
    )


def _normalise_file_uri(url: Column) -> Column:
    """Normalise ``file:///a`` to ``file:/a``, since Spark uses both forms for the same local file."""
    return F.replace(url, F.lit(":///"), F.lit(":/"))


def _repartition_across_cores(downloads: DataFrame) -> DataFrame:
    """Repartition a batch input that has fewer partitions than there are cores.

    Bodies compress well but are slow to parse, so a small input would underuse the cluster.
    """
    num_cores = downloads.sparkSession.sparkContext.defaultParallelism
    if not downloads.isStreaming and downloads.rdd.getNumPartitions() < num_cores:
        return downloads.repartition(num_cores, "id_descarga")
    return downloads


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a single-row generator so that it is evaluated only once.

    Spark inlines a regular column's expression into every filter that references it, which would
    split each record repeatedly. A generator prevents this inlining.
    """
    return df.withColumn(name, F.explode(F.array(value)))
