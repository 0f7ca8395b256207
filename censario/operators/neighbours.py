"""Approximate nearest neighbours of every point, using an inverted file (IVF) over sampled pivots.

The space is partitioned into about sqrt(n) cells, one per pivot. Each point is indexed in the cell
of its nearest pivot and probes its few nearest cells for neighbours. The number of probes is tuned
automatically: exact neighbours are computed for a sample of query points, and the probe count is
chosen to reach the target recall on that sample.

Oversized cells are split into blocks of bounded size, so a task holds only one block at a time.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from censario.operators.distances import (
    nearest_pairs_excluding_self,
    nearest_indices,
    squared_distances,
    to_vector_matrix,
)
from censario.operators.reporting import top_n_per_group
from censario.storage import materialise

# These two limits bound the data collected or broadcast, regardless of the number of points.
MAX_PIVOTS = 65_536
N_RECALL_QUERIES = 500

BLOCK_ROWS = 20_000

_PAIRS_SCHEMA = "id bigint, neighbour bigint, distance double"


def nearest_neighbours(
    points: DataFrame, k: int, recall: float = 0.98, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``(id, neighbour, distance, rank)`` for each point's ``k`` approximate neighbours.

    Distances are exact and Euclidean. ``points`` has ``id`` and ``vector`` columns and is read
    several times, so it should be materialised.
    """
    # Points with identical vectors are interchangeable as neighbours, so keep at most k + 1 of each.
    targets = materialise(
        top_n_per_group(points, ["vector"], ["id"], k + 1, "copy"), "targets"
    )
    n_targets = targets.count()
    if n_targets < 2:
        return points.sparkSession.createDataFrame([], f"{_PAIRS_SCHEMA}, rank int")

    sampled = _sample_points(targets, n_targets, min(math.isqrt(n_targets), MAX_PIVOTS))
    pivots = points.sparkSession.sparkContext.broadcast(
        np.unique(to_vector_matrix(sampled), axis=0)
    )
    ground_truth = _exact_neighbours(
        _sample_points(points, points.count(), N_RECALL_QUERIES, seed=1), targets, k
    )
    # Each cell contains at least its pivot, so probing k + 1 cells always finds k other points.
    n_probes = max(k + 1, _estimate_cells_to_probe(ground_truth, pivots.value, recall))

    target_cells = _assign_cells(targets, pivots, 1).withColumn(
        "is_target", F.lit(True)
    )
    query_cells = _assign_cells(points, pivots, n_probes).withColumn(
        "is_target", F.lit(False)
    )
    assignments = materialise(target_cells.unionByName(query_cells), "routed-points")
    candidates = _search_blocks(_blocks(assignments, block_rows), k)
    return top_n_per_group(candidates, ["id"], ["distance", "neighbour"], k, "rank")


def _sample_points(
    points: DataFrame, n_points: int, size: int, seed: int = 0
) -> pa.Table:
    """Collect ``size`` random points, downsampling first to keep the sort small."""
    downsampled = points.select("id", "vector").sample(
        min(1.0, (2 * size + 50) / n_points), seed
    )
    return downsampled.orderBy(F.xxhash64("id", F.lit(seed))).limit(size).toArrow()


def _exact_neighbours(
    queries: pa.Table, targets: DataFrame, k: int
) -> list[tuple[np.ndarray, ...]]:
    """Return (query vector, neighbour vector) pairs for each query's ``k`` nearest targets."""

    def find_nearest_per_batch(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = nearest_pairs_excluding_self(queries, batch, k)
            columns = [
                pairs.point,
                pairs.distance,
                batch["vector"].take(pairs.candidate),
            ]
            yield pa.record_batch(columns, names=["trial", "distance", "vector"])

    schema = "trial bigint, distance double, vector array<double>"
    candidates = targets.mapInArrow(find_nearest_per_batch, schema)
    nearest = top_n_per_group(candidates, ["trial"], ["distance"], k, "rank").toArrow()
    return list(
        zip(to_vector_matrix(queries.take(nearest["trial"])), to_vector_matrix(nearest))
    )


def _estimate_cells_to_probe(
    ground_truth: list[tuple[np.ndarray, ...]], pivots: np.ndarray, recall: float
) -> int:
    """Estimate how many of its nearest cells a query must probe to reach the target ``recall``."""
    distances = (squared_distances(np.stack(pair), pivots) for pair in ground_truth)
    ranks = [
        (query_dists <= query_dists[neighbour_dists.argmin()]).sum()
        for query_dists, neighbour_dists in distances
    ]
    return math.ceil(np.quantile(ranks, recall))


def _assign_cells(points: DataFrame, pivots: Broadcast, n_cells: int) -> DataFrame:
    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = nearest_indices(to_vector_matrix(batch), pivots.value, n_cells)
            offsets = np.arange(0, cells.size + 1, cells.shape[1], dtype=np.int32)
            yield batch.append_column(
                "cells", pa.ListArray.from_arrays(offsets, cells.ravel())
            )

    schema = "id bigint, vector array<double>, cells array<bigint>"
    return points.select("id", "vector").mapInArrow(assign, schema)


def _blocks(assignments: DataFrame, block_rows: int) -> GroupedData:
    """Group by cell, salting oversized cells into a grid of target and query buckets."""
    is_target = F.col("is_target")
    exploded = assignments.select(
        "id", "vector", is_target, F.explode("cells").alias("cell")
    )
    sides = {"target_part": is_target, "seeker_part": ~is_target}
    bucket_counts = exploded.groupBy("cell").agg(
        *(
            (F.floor(F.count_if(side) / block_rows) + 1).alias(salt_column)
            for salt_column, side in sides.items()
        )
    )
    exploded = exploded.join(F.broadcast(bucket_counts), "cell")
    for salt_column, side in sides.items():
        hash_salt = F.array(F.pmod(F.xxhash64("id"), salt_column))
        all_salts = F.sequence(F.lit(0), F.col(salt_column) - 1)
        exploded = exploded.withColumn(
            salt_column, F.explode(F.when(side, hash_salt).otherwise(all_salts))
        )
    return exploded.groupBy("cell", *sides)


def _search_blocks(blocks: GroupedData, k: int) -> DataFrame:
    def search_block(block: pa.Table) -> pa.Table:
        is_target = block["is_target"].to_numpy()
        queries = block.filter(~is_target)
        targets = block.filter(is_target)
        pairs = nearest_pairs_excluding_self(queries, targets, k)
        ids = [queries["id"].take(pairs.point), targets["id"].take(pairs.candidate)]
        return pa.table([*ids, pairs.distance], names=["id", "neighbour", "distance"])

    return blocks.applyInArrow(search_block, _PAIRS_SCHEMA)
