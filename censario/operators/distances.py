"""NumPy routines that each nearest-neighbour search task runs on its block of points."""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DISTANCE_BATCH_SIZE = 1 << 22


class NeighbourPairs(NamedTuple):
    """Row indices of points and their candidate neighbours, with exact distances."""

    point: np.ndarray
    candidate: np.ndarray
    distance: np.ndarray


def to_vector_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the ``vector`` column to a 2D NumPy array."""
    return pc.list_flatten(rows["vector"]).to_numpy().reshape(len(rows), -1)


def squared_distances(vectors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    squared_norms = (vectors**2).sum(axis=1, keepdims=True) + (candidates**2).sum(
        axis=1
    )
    return squared_norms - 2 * vectors @ candidates.T


def nearest_indices(vectors: np.ndarray, candidates: np.ndarray, n: int) -> np.ndarray:
    """Return the row indices of each vector's ``n`` nearest candidates, in no particular order."""
    n = min(n, len(candidates))
    batch_size = max(1, _DISTANCE_BATCH_SIZE // len(candidates))
    nearest = np.empty((len(vectors), n), dtype=np.int64)
    for start in range(0, len(vectors), batch_size):
        distances = squared_distances(vectors[start : start + batch_size], candidates)
        nearest[start : start + batch_size] = distances.argpartition(n - 1, axis=1)[
            :, :n
        ]
    return nearest


def nearest_pairs_excluding_self(
    points: pa.Table, candidates: pa.Table | pa.RecordBatch, k: int
) -> NeighbourPairs:
    """Return pairs that include each point's ``k`` nearest candidates with a different ``id``."""
    if not len(points) or not len(candidates):
        return NeighbourPairs(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    vectors = to_vector_matrix(points)
    candidate_vectors = to_vector_matrix(candidates)
    nearest = nearest_indices(vectors, candidate_vectors, k + 1)
    point_idx = np.repeat(np.arange(len(points)), nearest.shape[1])
    candidate_idx = nearest.ravel()
    not_self = (
        points["id"].to_numpy()[point_idx] != candidates["id"].to_numpy()[candidate_idx]
    )
    point_idx = point_idx[not_self]
    candidate_idx = candidate_idx[not_self]
    return NeighbourPairs(
        point_idx,
        candidate_idx,
        np.linalg.norm(vectors[point_idx] - candidate_vectors[candidate_idx], axis=1),
    )
