"""Locally scaled, symmetric neighbour weights: the graph the map layout preserves.

For a film with neighbour distances ``d_1..d_k``: ``rho`` is the smallest distance
above 0, and ``sigma`` solves ``sum_j exp(-max(0, d_j - rho) / sigma) = log2(n_neighbors)``
by bisection, never below 0.001 times the mean distance. A film whose k is too small
to reach the target gets weight 1 on every edge. The two directions of an edge merge
as ``a + b - a*b``. The bisection runs for a whole batch of films at a time; each has a short
list of distances (at most ``n_neighbors - 1`` values).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_atlas.session import ship_with_tasks

BISECTION_STEPS = 64
MIN_SCALE = 1e-3


def list_weights(distances: np.ndarray, target: float) -> np.ndarray:
    """The weight of every neighbour; each row is one film's distances, filled up with infinity."""
    near = np.sort(distances, axis=1)  # sums don't depend on the order of the list
    there = np.isfinite(near)
    size = there.sum(1)
    rho = np.where(near > 0, near, np.inf).min(1, initial=np.inf)
    rho[np.isinf(rho)] = 0.0
    beyond = np.maximum(near - rho[:, None], 0.0)
    low, high, sigma = np.zeros(len(near)), np.full(len(near), np.inf), np.ones(len(near))
    for _ in range(BISECTION_STEPS):
        over = np.exp(-beyond / sigma[:, None]).sum(1) > target
        low, high = np.where(over, low, sigma), np.where(over, sigma, high)
        sigma = np.where(np.isinf(high), sigma * 2.0, (low + high) / 2.0)
    sigma = np.maximum(sigma, MIN_SCALE * np.where(there, near, 0.0).sum(1) / np.maximum(size, 1))
    weights = np.exp(-np.maximum(distances - rho[:, None], 0.0) / sigma[:, None])
    return np.where((size > target)[:, None], weights, 1.0)


def directed_weights(knn: DataFrame, n_neighbors: int = 15, key: str = "id",
                     group_cols: Sequence[str] = ()) -> DataFrame:
    """``(src, dst, w)`` for every neighbour row."""
    ship_with_tasks(__name__)
    target = math.log2(n_neighbors)

    @F.arrow_udf("array<double>")
    def weights(lists: pa.Array) -> pa.Array:
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        listed = np.arange(sizes.max(initial=0)) < sizes[:, None]
        distances = np.full(listed.shape, np.inf)
        distances[listed] = lists.flatten().to_numpy(zero_copy_only=False)
        ends = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
        return pa.ListArray.from_arrays(ends, pa.array(list_weights(distances, target)[listed]))

    per = knn.groupBy(*group_cols, key).agg(
        F.collect_list(F.struct("neighbour_id", "distance")).alias("_nb"))
    weighed = per.select(*group_cols, F.col(key).alias("src"), F.col("_nb.neighbour_id").alias("dst"),
                         weights("_nb.distance").alias("w"))
    return weighed.select(*group_cols, "src", F.explode(F.arrays_zip("dst", "w")).alias("_e")).select(
        *group_cols, "src", "_e.dst", "_e.w")


def fuzzy_graph(knn: DataFrame, n_neighbors: int = 15, key: str = "id",
                group_cols: Sequence[str] = ()) -> DataFrame:
    """One row per unordered pair with ``src < dst`` and the merged weight."""
    directed = directed_weights(knn, n_neighbors, key, group_cols)
    lo = F.least("src", "dst")
    forward = F.col("src") == lo
    merged = directed.groupBy(*group_cols, lo.alias("_s"), F.greatest("src", "dst").alias("_t")).agg(
        F.coalesce(F.max(F.when(forward, F.col("w"))), F.lit(0.0)).alias("_a"),
        F.coalesce(F.max(F.when(~forward, F.col("w"))), F.lit(0.0)).alias("_b"))
    return merged.select(*group_cols, F.col("_s").alias("src"), F.col("_t").alias("dst"),
                         (F.col("_a") + F.col("_b") - F.col("_a") * F.col("_b")).alias("weight"))
