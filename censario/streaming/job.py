"""Shared infrastructure for streaming jobs: the landing zone source and start/restart logic."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from censario.model.tables import Table
from censario.session import is_local
from censario.sources.inputs import require_columns

# Without a watermark, state grows with the number of keys. RocksDB keeps it off-heap, and each
# batch checkpoints only its changes. Settings already on the session take precedence.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the keys for the progress report would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LandingZone:
    """A folder with one subfolder per input table, where new Parquet files arrive continuously."""

    spark: SparkSession
    folder: str
    max_files_per_batch: int | None = None

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}"

    def check(self, table: Table) -> None:
        """Raise if a required column is missing. Only the last file in name order is checked."""
        reader = self.spark.read.schema(table.ddl).option("recursiveFileLookup", True)
        if files := reader.parquet(self.path(table)).inputFiles():
            require_columns(self.spark, unquote(max(files)), table)

    def stream(self, table: Table) -> DataFrame:
        reader = self.spark.readStream.schema(table.ddl).option(
            "recursiveFileLookup", True
        )
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(self.path(table))


class StreamJob(ABC):
    """Base class for a resumable job that stores its output and checkpoint under ``folder``."""

    inputs: tuple[Table, ...]
    keeps_state = True

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's query and sink from one stream per table in ``inputs``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, landing_zone: LandingZone, **trigger_kwargs) -> StreamingQuery:
        """Start the query or resume from its checkpoint. Keyword arguments go to Spark's ``trigger``."""
        writer = self.writer(*map(landing_zone.stream, self.inputs)).trigger(
            **trigger_kwargs
        )
        with _temporary_default_conf(
            self.spark, _build_state_store_conf(self.spark) if self.keeps_state else {}
        ):
            return writer.option(
                "checkpointLocation", f"{self.folder}/progress"
            ).start()

    def catch_up(self, landing_zone: LandingZone) -> None:
        """Process all available files, then stop."""
        self.start(landing_zone, availableNow=True).awaitTermination()


def _build_state_store_conf(spark: SparkSession) -> Mapping[str, str]:
    if not is_local(spark):
        return STATE_STORE_CONF
    # State partitions are never coalesced, and the default of 200 is far too many for one machine.
    n_cores = spark.sparkContext.defaultParallelism
    return {**STATE_STORE_CONF, "spark.sql.shuffle.partitions": str(n_cores)}


@contextmanager
def _temporary_default_conf(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset keys, so that a starting query copies them into its conf."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
