"""Streaming jobs for exactly-once ingestion and arrival monitoring.

Spark's file sink logs the files of each committed batch, so retrying a batch after a failure does
not create duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from censario.functions.measures import is_missing, nan_to_null
from censario.model.feeds import (
    DOWNLOADS,
    FEED_SLICE_KEYS,
    FEEDS,
    LINE_COLUMN_TYPES,
    Feed,
)
from censario.model.tables import Table
from censario.operators.constraints import all_not_null
from censario.operators.matching import flag_new_rows
from censario.operators.reshape import union_tagged
from censario.sources.csv_feed import apply_validation_rules, parse_downloads
from censario.streaming.current_table import MergeOnReadTable
from censario.streaming.job import StreamJob

PARSED_LINES = Table(
    "parsed_lines",
    {
        **{
            column: sql_type
            for column, sql_type in LINE_COLUMN_TYPES.items()
            if column != "id_fila"
        },
        "label": "string",
        "line_no": "bigint",
        "line": "string",
        "reason": "string",
        "outcome": "string",
        "dataset": "int",
    },
    partition_by=("outcome",),
)

ARRIVALS = Table(
    "arrivals",
    {
        "feed": "string",
        "received_on": "date",
        "batch": "bigint",
        "n_lines": "bigint",
        "n_missing": "bigint",
        "n_unknown_place": "bigint",
    },
    key=("feed", "received_on", "batch"),
)


class FileIngestionJob(StreamJob):
    """Parse downloads as they arrive, writing both valid and skipped lines in a single pass."""

    inputs = (DOWNLOADS,)
    keeps_state = False

    def writer(self, downloads_df: DataFrame) -> DataStreamWriter:
        parsed_df = parse_downloads(downloads_df, lenient_values=True)
        parsed_df = apply_validation_rules(
            parsed_df, {"missing_key": all_not_null(FEED_SLICE_KEYS)}
        )
        is_skipped = F.isnotnull("reason")
        output_df = parsed_df.withColumns(
            {
                "outcome": F.when(is_skipped, "skipped").otherwise("landed"),
                "line": F.when(is_skipped, F.col("line")),
            }
        )
        return _build_file_sink(output_df, self.folder, PARSED_LINES)

    def landed(self) -> DataFrame:
        """Return the landing table: typed lines with their dataset and download."""
        return self._with_outcome("landed").drop("line", "reason")

    def skipped(self) -> DataFrame:
        """Return the skipped lines and files with the reason. A whole file is reported as line 0."""
        columns = ("id_descarga", "dataset", "line_no", "line", "reason")
        return self._with_outcome("skipped").select(*columns)

    def result(self) -> DataFrame:
        return (
            self.landed()
            .groupBy("dataset", "tempo")
            .agg(
                F.count_distinct("id_descarga").alias("n_files"),
                F.count("*").alias("n_lines"),
                F.count_if(F.isnull("dato_n")).alias("n_missing"),
                F.sum("dato_n").alias("value_sum"),
            )
        )

    def _with_outcome(self, outcome: str) -> DataFrame:
        parsed_df = _read_file_sink(self.spark, self.folder, PARSED_LINES)
        return parsed_df.filter(F.col("outcome") == outcome).drop("outcome")


class LineDeduplicationJob(StreamJob):
    """Deduplicate a feed by line id. Ids are kept in state and never expire.

    Streaming ``dropDuplicates`` has no map-side step, so rows are first deduplicated within each of
    ``n_salts`` groups of input partitions. At most that many copies of a line then reach one task.
    """

    def __init__(
        self, spark: SparkSession, folder: str, feed: Feed, n_salts: int = 256
    ):
        super().__init__(spark, folder)
        self._n_salts = n_salts
        self.inputs = (feed.table.only("id_fila", "id_descarga", *feed.cell, "dato_n"),)
        self._table = Table("first_deliveries", self.inputs[0].types)

    def writer(self, lines_df: DataFrame) -> DataStreamWriter:
        lines_df = lines_df.withColumn("dato_n", nan_to_null("dato_n"))
        salted_df = lines_df.withColumn("salt", F.spark_partition_id() % self._n_salts)
        deduplicated_df = salted_df.dropDuplicates(["id_fila", "salt"]).dropDuplicates(
            ["id_fila"]
        )
        return _build_file_sink(deduplicated_df, self.folder, self._table)

    def result(self) -> DataFrame:
        return _read_file_sink(self.spark, self.folder, self._table)


class ArrivalMonitorJob(StreamJob):
    """Count lines, missing values and lines with an unknown municipality per feed and arrival date.

    Counts are additive, so each batch writes its own and no state is needed. Lines are aggregated
    per municipality before the lookup, which a stream-static join would perform for every line.
    """

    inputs = tuple(
        feed.table.only("recibido", "cod_espazo", "dato_n") for feed in FEEDS
    )
    keeps_state = False

    def __init__(self, spark: SparkSession, folder: str, municipalities_df: DataFrame):
        super().__init__(spark, folder)
        self._codes = municipalities_df.select(
            F.col("id_municipio").alias("cod_espazo")
        )
        self._counts = MergeOnReadTable(spark, folder, ARRIVALS)

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        lines_df = union_tagged(
            "feed", {feed.name: df for feed, df in zip(FEEDS, streams)}
        )
        lines_df = lines_df.select(
            "feed", F.to_date("recibido").alias("received_on"), "cod_espazo", "dato_n"
        )
        return lines_df.writeStream.foreachBatch(self._count_batch)

    def result(self) -> DataFrame:
        count_columns = [
            column for column in ARRIVALS.columns if column not in ARRIVALS.key
        ]
        by_day = self._counts.read().groupBy("feed", "received_on")
        return by_day.agg(*(F.sum(column).alias(column) for column in count_columns))

    def _count_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        municipal_counts_df = batch_df.groupBy("feed", "received_on", "cod_espazo").agg(
            F.count("*").alias("n_lines"),
            F.count_if(is_missing("dato_n")).alias("n_missing"),
        )
        municipal_counts_df = flag_new_rows(
            municipal_counts_df, self._codes, ["cod_espazo"], "is_unknown"
        )
        daily_counts_df = municipal_counts_df.groupBy("feed", "received_on").agg(
            F.lit(batch_id).cast("bigint").alias("batch"),
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_missing").alias("n_missing"),
            F.sum(F.col("n_lines") * F.col("is_unknown").cast("int")).alias(
                "n_unknown_place"
            ),
        )
        self._counts.update(daily_counts_df, batch_id)


def _build_file_sink(df: DataFrame, folder: str, table: Table) -> DataStreamWriter:
    writer = df.select(*table.columns).writeStream.format("parquet")
    return writer.partitionBy(*table.partition_by).option(
        "path", f"{folder}/{table.name}"
    )


def _read_file_sink(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return spark.read.schema(table.ddl).parquet(f"{folder}/{table.name}")
