"""Merge-on-read sinks that maintain the latest row per key for a stream of updates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from censario.model.tables import Table
from censario.operators.reshape import last_per_key
from censario.operators.skew import repartition_by_key
from censario.storage import list_folder, make_folder

# Default number of buckets per year. Each bucket should be small enough for a few tasks.
STATE_BUCKETS = 4

_BATCH_COLUMN = "updated_in_batch"
_PARTITION_COLUMN = "part"
_GENERATION_PREFIX = "generation-"
_BUCKETS_PREFIX = "buckets-"


class MergeOnReadTable:
    """An append-only table where batches write changed rows and reads take the latest row per key.

    Write cost scales with the number of changes rather than the table size. Nothing is overwritten,
    so a crash loses no data, and a replayed batch only writes duplicates that are dropped on read.

    To keep reads fast, every ``batches_per_generation`` batches the table is compacted into a full
    snapshot in a new generation folder. Only the last two generations are read; older ones can be
    left to expire.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: Table,
        batches_per_generation: int = 100,
    ):
        self._spark, self._table = spark, table
        self._path = f"{folder}/{table.name}"
        self._batches_per_generation = batches_per_generation
        make_folder(spark, self._folder(0))

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert ``batch_df``, which has one row per key. Intended as a ``foreachBatch`` callback."""
        output_df = batch_df.select(
            *self._table.columns, F.lit(batch_id).cast("bigint").alias(_BATCH_COLUMN)
        )
        first_batch_id = self._generations()[-1]
        is_retried_snapshot = batch_id == first_batch_id > 0
        if (
            is_retried_snapshot
            or batch_id >= first_batch_id + self._batches_per_generation
        ):
            first_batch_id = batch_id
            output_df = output_df.unionByName(self._latest(self._live_folders()))
        self._write(output_df, self._folder(first_batch_id))

    def read(self) -> DataFrame:
        return self._latest(self._live_folders()).drop(_BATCH_COLUMN)

    def _write(self, df: DataFrame, folder: str) -> None:
        df.write.mode("append").parquet(folder)

    def _latest(self, folders: Sequence[str]) -> DataFrame:
        value_cols = [
            column for column in self._table.columns if column not in self._table.key
        ]
        reader = self._spark.read.schema(f"{self._table.ddl}, {_BATCH_COLUMN} bigint")
        df = reader.parquet(*folders, recursiveFileLookup=True)
        # Keys are unique within a batch, so partial aggregation before the shuffle would not help.
        return self._current(
            repartition_by_key(df, self._table.key, df.count()),
            (*value_cols, _BATCH_COLUMN),
        )

    def _current(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        latest_values = (
            F.max_by(column, _BATCH_COLUMN).alias(column) for column in columns
        )
        return df.groupBy(*self._table.key).agg(*latest_values)

    def _live_folders(self) -> list[str]:
        # The latest snapshot may be partially written, but the previous generation is complete.
        return [*map(self._folder, self._generations()[-2:])]

    def _generations(self) -> list[int]:
        """Return the first batch ID of each generation, oldest first."""
        names = list_folder(self._spark, self._path)
        return sorted(
            int(name.removeprefix(_GENERATION_PREFIX))
            for name in names
            if name.startswith(_GENERATION_PREFIX)
        )

    def _folder(self, first_batch_id: int) -> str:
        return f"{self._path}/{_GENERATION_PREFIX}{first_batch_id}"


class OrderedMergeOnReadTable(MergeOnReadTable):
    """A ``MergeOnReadTable`` that keeps the last row per key in ascending ``order_by`` order.

    A late-arriving row cannot replace a newer one, so jobs do not need to track what they wrote.
    """

    def __init__(
        self, spark: SparkSession, folder: str, table: Table, order_by: Sequence[str]
    ):
        super().__init__(spark, folder, table)
        self._order = order_by

    def _current(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return last_per_key(df, self._table.key, self._order, columns)


class PartitionedMergeOnReadTable(MergeOnReadTable):
    """A partitioned ``MergeOnReadTable`` for jobs that read it back in every batch.

    Rows are partitioned by ``year`` and by one of ``n_buckets`` hash buckets of ``bucket_column``.
    Both must be determined by the table's key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: Table,
        year: Column,
        bucket_column: str,
        n_buckets: int,
    ):
        super().__init__(spark, folder, table)
        self._part = F.concat_ws(
            "_", year, F.pmod(F.xxhash64(bucket_column), F.lit(n_buckets))
        )
        # Reads would miss rows that were written with a different bucket layout.
        layout_marker = f"{_BUCKETS_PREFIX}{n_buckets}"
        existing_markers = [
            name
            for name in list_folder(spark, self._path)
            if name.startswith(_BUCKETS_PREFIX)
        ]
        if existing_markers != [layout_marker] and (
            existing_markers or list_folder(spark, self._live_folders()[-1])
        ):
            raise ValueError(f"{self._path} was not written with {n_buckets} buckets")
        make_folder(spark, f"{self._path}/{layout_marker}")

    def parts_of(self, df: DataFrame) -> set[str]:
        """Collect the partitions that the rows of ``df`` belong to, at most ``n_buckets`` per year."""
        return {
            f"{_PARTITION_COLUMN}={partition}"
            for (partition,) in df.select(self._part).distinct().collect()
        }

    def read_parts(self, partitions: set[str]) -> DataFrame:
        """Read the latest rows of the given partitions without listing files in the others."""
        partition_paths = [
            f"{folder}/{partition}"
            for folder in self._live_folders()
            for partition in sorted(
                partitions.intersection(list_folder(self._spark, folder))
            )
        ]
        return self._latest(partition_paths).drop(_BATCH_COLUMN)

    def _write(self, df: DataFrame, folder: str) -> None:
        partitioned_df = df.withColumn(_PARTITION_COLUMN, self._part).hint(
            "rebalance", _PARTITION_COLUMN
        )
        partitioned_df.write.mode("append").partitionBy(_PARTITION_COLUMN).parquet(
            folder
        )
