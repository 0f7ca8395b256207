"""Replay existing tables through a streaming job, for backfills or testing."""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censario.model.tables import Table
from censario.sources.inputs import InputReader
from censario.storage import scratch_path
from censario.streaming.job import LandingZone, StreamJob

# Ids of the deliveries written before each run. The job is stopped and restarted between runs.
DELIVERIES_BY_RUN = ((0, 1), (2,))


def replay_inputs(
    job: StreamJob,
    reader: InputReader,
    runs: Sequence[Sequence[int]] = DELIVERIES_BY_RUN,
) -> DataFrame:
    """Replay all of the job's input tables, with roughly one micro-batch per delivery.

    Downloads are assigned to deliveries by hash, so figures often arrive out of order.
    """
    landing_zone = LandingZone(job.spark, scratch_path(job.spark, "inbox"))
    dfs_by_table = {
        table: _assign_deliveries(reader, table, sum(map(len, runs)))
        for table in job.inputs
    }
    for run_index, delivery_ids in enumerate(runs):
        file_counts = [
            _write_deliveries(
                df, delivery_ids, f"{landing_zone.path(table)}/run-{run_index}"
            )
            for table, df in dfs_by_table.items()
        ]
        job.catch_up(
            replace(
                landing_zone,
                max_files_per_batch=math.ceil(max(file_counts) / len(delivery_ids)),
            )
        )
    return job.result()


def _assign_deliveries(
    reader: InputReader, table: Table, n_deliveries: int
) -> DataFrame:
    df = reader.read(replace(table, types={**table.types, "id_descarga": "bigint"}))
    delivery_id = F.pmod(F.xxhash64("id_descarga"), n_deliveries)
    return df.select(*table.columns, delivery_id.alias("delivery"))


def _write_deliveries(df: DataFrame, delivery_ids: Sequence[int], path: str) -> int:
    """Write each delivery to its own partition directory and return the total file count."""
    # A single partitioned write would force each task to sort its entire input.
    for delivery_id in delivery_ids:
        delivery_df = df.filter(F.col("delivery") == delivery_id).drop("delivery")
        delivery_df.write.parquet(f"{path}/delivery={delivery_id}")
    return len(df.sparkSession.read.schema(df.schema).parquet(path).inputFiles())
