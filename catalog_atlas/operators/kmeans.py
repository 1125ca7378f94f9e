"""k-means on the two-dimensional map.

Centroids are few (k per group). They travel with the tasks, and every point picks its
nearest centroid where it lies; the points are never shuffled to assign. They are few
bytes, so they are dealt over as many files as tasks run at a time before the first
iteration. One iteration is a single aggregate over the points whose result has one row
per centroid. Sums of coordinates are taken in decimal,
which is exact, so the centroids do not depend on how the points are partitioned.

Several settings (one per k) go through the same iterations side by side: each point
carries its group key ``g`` and picks from its group's centroids. Many small groups,
such as fetch runs, are each clustered whole in the task that holds them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_atlas.functions.geometry import TIE_DECIMALS, euclidean_distance, tie_key
from catalog_atlas.session import checkpointed, ship_with_tasks

Point = tuple[float, float]
FIXED_CENTROIDS: list[Point] = [
    # The ten reference starting centroids, numbered 0 to 9 in this order.
    (1.0, 1.0), (1.0, 5.0), (1.0, 9.0), (5.0, 1.0), (5.0, 5.0), (5.0, 9.0),
    (9.0, 1.0), (9.0, 5.0), (9.0, 9.0), (3.0, 3.0),
]
_EXACT = "decimal(38,18)"


def centroid_array(centroids: Sequence[Point]) -> Column:
    """Literal ``array<struct<c, cx, cy>>`` numbered in list order."""
    return F.array(*[
        F.struct(F.lit(i).alias("c"), F.lit(float(x)).alias("cx"), F.lit(float(y)).alias("cy"))
        for i, (x, y) in enumerate(centroids)
    ])


def nearest_centroid(x: Column, y: Column, centres: Column) -> Column:
    """``struct(t, cluster, distance)`` of the nearest centre; ties after rounding to the lower number."""
    def score(s: Column) -> Column:
        d = euclidean_distance(x, y, s["cx"], s["cy"])
        return F.struct(tie_key(d).alias("t"), s["c"].alias("cluster"), d.alias("distance"))
    return F.array_min(F.transform(centres, score))


def _labelled(points: DataFrame, centres: Mapping[object, Sequence[Point]]) -> DataFrame:
    """``g, x, y`` with the ``cluster`` and ``distance`` of ``nearest_centroid`` among the group's centres."""
    ship_with_tasks(__name__)
    places = {int(g): np.array(pts, dtype=float).reshape(-1, 2) for g, pts in centres.items()}

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group, x, y = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            cluster, distance = np.zeros(len(group), np.int32), np.zeros(len(group))
            for g, place in places.items():
                rows = np.flatnonzero(group == g)
                apart = np.sqrt((x[rows, None] - place[:, 0]) ** 2 + (y[rows, None] - place[:, 1]) ** 2)
                cluster[rows] = np.round(apart, TIE_DECIMALS).argmin(1)
                distance[rows] = apart[np.arange(len(rows)), cluster[rows]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cluster), pa.array(distance)],
                                             ["g", "x", "y", "cluster", "distance"])

    wanted = points.where(F.col("g").isin(list(places))).select(F.col("g").cast("long"), "x", "y")
    return wanted.mapInArrow(label, "g long, x double, y double, cluster int, distance double")


def _spread(points: DataFrame) -> DataFrame:
    """The points in as many files as tasks run at a time: every round reads them, and they are few bytes."""
    return checkpointed(points.repartition(points.sparkSession.sparkContext.defaultParallelism))


_CENTRES = "g long, _cs array<struct<c: int, cx: double, cy: double>>"


def _with_centres(points: DataFrame, centres: Mapping[object, Sequence[Point]]) -> DataFrame:
    """Attach each point's group centroids; groups are the few settings compared side by side."""
    rows = [(int(g), [(i, float(x), float(y)) for i, (x, y) in enumerate(pts)])
            for g, pts in centres.items()]
    table = points.sparkSession.createDataFrame(rows, _CENTRES)
    return points.join(F.broadcast(table), "g")


def assign(points: DataFrame, centroids: Sequence[Point]) -> DataFrame:
    """Add ``cluster`` and ``distance`` of the nearest of the given centroids."""
    best = nearest_centroid(F.col("x"), F.col("y"), centroid_array(centroids))
    return points.withColumn("_best", best).select(
        "*", F.col("_best.cluster").alias("cluster"), F.col("_best.distance").alias("distance")
    ).drop("_best")


def _stats(points: DataFrame, centres: Mapping[object, Sequence[Point]]) -> dict:
    rows = (
        _labelled(points, centres)
        .groupBy("g", "cluster")
        .agg(F.count(F.lit(1)).alias("n"),
             F.sum(F.col("x").cast(_EXACT)).alias("sx"),
             F.sum(F.col("y").cast(_EXACT)).alias("sy"),
             F.sum(F.col("distance") * F.col("distance")).alias("cost"))
        .collect()
    )
    out: dict = {}
    for r in rows:
        out[(r["g"], r["cluster"])] = (r["n"], float(r["sx"]), float(r["sy"]), r["cost"])
    return out


def _close(a: Point, b: Point) -> bool:
    return all(abs(p - q) <= 1e-12 * max(1.0, abs(q)) for p, q in zip(a, b))


def lloyd(points: DataFrame, start: Mapping[object, Sequence[Point]], max_iter: int = 300
          ) -> dict[object, list[tuple[Point, int, float]]]:
    """Run k-means per group from ``start`` until no centroid moves, or ``max_iter`` rounds.

    ``points`` has ``g``, ``x`` and ``y``. A centroid without points stays where it is.
    Returns, per group, ``(centroid, size, cost)`` for every cluster number.
    """
    pts = _spread(points.select("g", "x", "y"))
    centres = {g: [tuple(map(float, p)) for p in cs] for g, cs in start.items()}
    active = set(centres)
    for _ in range(max_iter):
        if not active:
            break
        stats = _stats(pts, {g: centres[g] for g in active})
        moved = set()
        for g in active:
            new = []
            for c, old in enumerate(centres[g]):
                n, sx, sy, _cost = stats.get((g, c), (0, 0.0, 0.0, 0.0))
                p = (sx / n, sy / n) if n else old
                if not _close(p, old):
                    moved.add(g)
                new.append(p)
            centres[g] = new
        active = moved
    final = _stats(pts, centres)
    return {
        g: [(p, final.get((g, c), (0,))[0], final.get((g, c), (0, 0, 0, 0.0))[3])
            for c, p in enumerate(cs)]
        for g, cs in centres.items()
    }


def _uniform(seed: int, step) -> Column:
    """Deterministic uniform number in (0, 1) per point, independent of partitioning."""
    h = F.xxhash64(F.col("_key"), F.lit(seed), step if isinstance(step, Column) else F.lit(step))
    return (F.pmod(h, F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)


def kmeans_plus_plus(points: DataFrame, k: int, seed: int = 42) -> dict[int, list[Point]]:
    """k-means++ seeding per group ``g``: each new centre drawn with probability ∝ D².

    Drawing is an exponential race keyed by a hash of the point's key, so one
    aggregate per step picks the next centre of every group at once and the choice
    does not depend on partitioning. A group with fewer than ``k`` distinct points
    gets one centre per distinct point.
    """
    pts = _spread(points.select(F.col("g").cast("long").alias("g"), F.col("key").alias("_key"), "x", "y"))
    firsts = pts.groupBy("g").agg(
        F.min_by(F.struct("x", "y"), F.struct(_uniform(seed, 0), F.col("_key"))).alias("_p")).collect()
    centres: dict[int, list[Point]] = {r["g"]: [(r["_p"]["x"], r["_p"]["y"])] for r in firsts}
    for _step in range(1, k):
        d = nearest_centroid(F.col("x"), F.col("y"), F.col("_cs"))["distance"]
        # The step number comes from the data (centres chosen so far), keeping the plan constant.
        race = -F.log(_uniform(seed, F.size("_cs"))) / (d * d)
        picks = (_with_centres(pts, centres).withColumn("_d", d).where(F.col("_d") > 0)
                 .groupBy("g").agg(F.min_by(F.struct("x", "y"), F.struct(race, F.col("_key"))).alias("_p"))
                 .collect())
        if not picks:
            break
        for r in picks:
            centres[r["g"]].append((r["_p"]["x"], r["_p"]["y"]))
    return centres


def relabel_by_position(result: list[tuple[Point, int, float]]) -> list[tuple[Point, int, float]]:
    """Number clusters by centroid x ascending, then y."""
    return sorted(result, key=lambda r: (r[0][0], r[0][1]))


def fit(points: DataFrame, k: int = 10, seed: int = 42, max_iter: int = 300
        ) -> list[tuple[Point, int, float]]:
    """Fit k clusters on ``(key, x, y)`` points; clusters numbered by centroid position."""
    single = points.select(F.lit(0).cast("long").alias("g"), "key", "x", "y")
    start = kmeans_plus_plus(single, k, seed)
    result = lloyd(single, start, max_iter)[0]
    return relabel_by_position(result)


def _cluster_group(xy: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Cluster numbers of one group's points: k-means++ start, then Lloyd rounds until nothing moves."""
    rng = np.random.default_rng(seed)
    centres = xy[rng.integers(len(xy))][None, :]
    while len(centres) < k:
        nearest = np.square(xy[:, None, :] - centres[None, :, :]).sum(-1).min(1)
        if nearest.sum() == 0:  # fewer distinct points than clusters
            break
        centres = np.vstack([centres, xy[rng.choice(len(xy), p=nearest / nearest.sum())]])
    for _ in range(300):
        labels = np.square(xy[:, None, :] - centres[None, :, :]).sum(-1).argmin(1)
        moved = np.array([xy[labels == c].mean(0) if (labels == c).any() else centres[c] for c in range(len(centres))])
        if np.allclose(moved, centres, rtol=1e-12, atol=0):
            break
        centres = moved
    order = np.lexsort((centres[:, 1], centres[:, 0]))
    return np.argsort(order)[np.square(xy[:, None, :] - centres[None, :, :]).sum(-1).argmin(1)]


def cluster_by_group(points: DataFrame, group: str, key: str, k: int = 10, seed: int = 42) -> DataFrame:
    """``points`` with a ``cluster`` from k-means within each group, numbered by centroid position.

    For any number of groups whose size is bounded, such as the catalogs of fetch runs.
    """
    ship_with_tasks(__name__)

    def fit_one(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(key)
        return rows.assign(cluster=_cluster_group(rows[["x", "y"]].to_numpy(float), k, seed).astype("int32"))

    kept = points.select(group, key, "x", "y")
    return kept.groupBy(group).applyInPandas(fit_one, T.StructType([*kept.schema, T.StructField("cluster", T.IntegerType())]))
