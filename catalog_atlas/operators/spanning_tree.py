"""Minimum spanning tree of points on the map, by gaps instead of plain distances.

The gap of two points is the largest of their distance and both cores. In each round every
part of the tree takes its smallest gap to another part, and the parts that are joined become
one. The number of parts at least halves each time.

The points are numbered along a curve through the map and cut into tiles of equal size. The
curve leaves every part somewhere, and the smallest gap where it does tells how far the part
has to look. So only points within that reach of another tile are compared with its points,
and tiles inside one part are left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_atlas.functions.geometry import euclidean_distance
from catalog_atlas.operators.ordering import dense_position
from catalog_atlas.session import checkpointed, ship_with_tasks

TILE_ROWS = 512
_CURVE_BITS = 30
_ROWS_AT_ONCE = 64
_MARGIN = 1 + 1e-12  # for the last digits of distances
EDGE = ["gap", "a", "b"]


def _roots(picked: DataFrame) -> DataFrame:
    """``part, root`` when each ``part`` joins its ``other``; two that chose each other end every path."""
    back = picked.select(F.col("part").alias("other"), F.col("other").alias("_back"))
    top = (F.col("_back") == F.col("part")) & (F.col("part") < F.col("other"))
    up = checkpointed(picked.join(back, "other").select("part", F.when(top, F.col("part")).otherwise(F.col("other")).alias("root")))
    while True:
        above = up.select(F.col("part").alias("root"), F.col("root").alias("_above"))
        higher = up.select(F.col("part").alias("_above"), F.col("root").alias("_top"))
        step = checkpointed(up.join(above, "root").join(higher, "_above").select(
            "part", F.col("_top").alias("root"), (F.col("_top") != F.col("root")).alias("_moved")))
        up = step.drop("_moved")
        if step.where("_moved").isEmpty():
            return up


def _smallest(edges: DataFrame) -> DataFrame:
    """Of ``part, other, gap, a, b`` the smallest edge of each part; ties go by the ends, alike from both sides."""
    best = edges.groupBy("part").agg(F.min(F.struct(*EDGE, "other")).alias("_e"))
    return checkpointed(best.select("part", "_e.*"))


def curve_place(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Place of whole-numbered points on a Hilbert curve, whose neighbours are neighbours on the map."""
    x, y, place = x.copy(), y.copy(), np.zeros(len(x), np.int64)
    for bit in range(_CURVE_BITS - 1, -1, -1):
        right, up = (x >> bit) & 1, (y >> bit) & 1
        place = place << 2 | (3 * right) ^ up
        flip = (up == 0) & (right == 1)
        x, y = (np.where(flip, ~v, v) & ((1 << bit) - 1) for v in (x, y))
        x, y = np.where(up == 0, y, x), np.where(up == 0, x, y)
    return place


def _tiles(points: DataFrame, tile_rows: int) -> DataFrame:
    """``points`` with their ``pos`` along the curve and their ``tile``."""
    x0, x1, y0, y1 = points.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    side = max((x1 or 0.0) - (x0 or 0.0), (y1 or 0.0) - (y0 or 0.0)) or 1.0

    @F.arrow_udf("long")
    def place(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array(curve_place(*(((v.to_numpy(zero_copy_only=False) - low) / side * ((1 << _CURVE_BITS) - 1)).astype(np.int64)
                                      for v, low in ((x, x0), (y, y0)))))

    ordered = dense_position(points.withColumn("_at", place("x", "y")), [F.col("_at"), F.col("id")])
    return ordered.drop("_at").withColumn("tile", F.floor(F.col("pos") / tile_rows).cast("long"))


def _box(rows: DataFrame, side: str, *more: Column) -> DataFrame:
    """Per tile, the box around its rows, its smallest core and the range of its parts."""
    return rows.groupBy(F.col("tile").alias(f"{side}_tile")).agg(
        *[f(c).alias(f"{side}_{c}{i}") for c in ("x", "y", "part") for i, f in enumerate((F.min, F.max))],
        F.min("core").alias(f"{side}_core"), *more)


def _beyond(low: Column, high: Column, side: str, axis: str) -> Column:
    """How far a stretch of one axis lies outside a box."""
    return F.greatest(F.col(f"{side}_{axis}0") - high, low - F.col(f"{side}_{axis}1"), F.lit(0.0))


def _within_reach(side: str, reach: str) -> Column:
    """Whether the point ``x, y`` is that near to a box."""
    x, y = (_beyond(F.col(axis), F.col(axis), side, axis) for axis in ("x", "y"))
    return F.sqrt(x * x + y * y) <= F.col(reach) * _MARGIN


def _smallest_between(key: tuple, seeds: pa.Table, others: pa.Table) -> pa.Table:
    """The smallest edge of each part of ``seeds`` to a point of ``others`` in another part."""
    others = others.sort_by("id")
    a, b = ({c: side[c].to_numpy() for c in ("id", "x", "y", "core", "part")} for side in (seeds, others))
    gap, at = np.full(len(seeds), np.inf), np.zeros(len(seeds), np.int64)
    for low in range(0, len(seeds) if len(others) else 0, _ROWS_AT_ONCE):
        some = slice(low, low + _ROWS_AT_ONCE)
        x, y, core, part = (a[c][some, None] for c in ("x", "y", "core", "part"))
        apart = np.maximum(np.maximum(np.sqrt((x - b["x"]) ** 2 + (y - b["y"]) ** 2), core), b["core"])
        apart[part == b["part"]] = np.inf
        at[some] = apart.argmin(1)
        gap[some] = apart[np.arange(len(apart)), at[some]]
    rows = np.flatnonzero(np.isfinite(gap))
    near = at[rows]
    ends = np.sort([a["id"][rows], b["id"][near]], axis=0)
    order = np.lexsort((ends[1], ends[0], gap[rows], a["part"][rows]))
    part = a["part"][rows][order]
    order = order[np.append(True, part[1:] != part[:-1])[:len(part)]]
    found = (a["part"][rows], b["part"][near], gap[rows], *ends)
    return pa.table([pa.array(column[order]) for column in found], names=["part", "other", *EDGE])


def _nearest_parts(now: DataFrame) -> DataFrame | None:
    """The smallest edge of every part to another one, as ``part, other, gap, a, b``; None if there is one part."""
    after = now.select((F.col("pos") - 1).alias("pos"), *[F.col(c).alias(f"_{c}") for c in ("x", "y", "core", "part")])
    steps = now.join(after, "pos").where("part != _part").select(
        F.explode(F.array("part", "_part")).alias("part"),
        F.greatest(euclidean_distance(F.col("x"), F.col("y"), F.col("_x"), F.col("_y")), "core", "_core").alias("reach"))
    reach = checkpointed(steps.groupBy("part").agg((F.min("reach") * _MARGIN).alias("reach")))
    if reach.isEmpty():
        return None
    seeds = checkpointed(now.join(reach, "part").where("core <= reach"))
    apart = [_beyond(F.col(f"s_{axis}0"), F.col(f"s_{axis}1"), "c", axis) for axis in ("x", "y")]
    one_part = F.expr("s_part0 = s_part1 AND c_part0 = c_part1 AND s_part0 = c_part0")
    # One row per tile on both sides.
    pairs = checkpointed(_box(seeds, "s", F.max("reach").alias("s_reach")).join(
        F.broadcast(_box(now, "c")),
        (F.sqrt(apart[0] * apart[0] + apart[1] * apart[1]) <= F.col("s_reach") * _MARGIN) & (F.col("c_core") <= F.col("s_reach")) & ~one_part))
    keys = ["s_tile", "c_tile"]
    near_seeds = seeds.join(F.broadcast(pairs), F.col("tile") == F.col("s_tile")).where(_within_reach("c", "reach"))
    near_others = now.join(F.broadcast(pairs), F.col("tile") == F.col("c_tile")).where(
        _within_reach("s", "s_reach") & (F.col("core") <= F.col("s_reach")))
    columns = ["id", "x", "y", "core", "part"]
    near_others = near_others.select(*[F.col(key).alias(key) for key in keys], *columns)  # names of its own for the cogroup
    met = near_seeds.select(*keys, *columns).groupBy(*keys).cogroup(near_others.groupBy(*keys))
    return _smallest(met.applyInArrow(_smallest_between, "part long, other long, gap double, a long, b long"))


def spanning_tree(points: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """The edges ``gap, a, b`` (``a < b``) of a minimum spanning tree of ``id, x, y, core``."""
    ship_with_tasks(__name__)
    now = _tiles(points, tile_rows).withColumn("part", F.col("id"))
    edges = points.sparkSession.createDataFrame([], "gap double, a long, b long")
    while True:
        now = checkpointed(now)
        picked = _nearest_parts(now)
        if picked is None:
            return edges
        edges = edges.union(picked.select(*EDGE).distinct())
        now = now.join(_roots(picked), "part").drop("part").withColumnRenamed("root", "part")


def joined_parts(edges: DataFrame) -> DataFrame:
    """``node, part``: the connected parts of a forest with edges ``u, v, gap, a, b``."""
    both = edges.select("u", "v", *EDGE).union(edges.select("v", "u", *EDGE)).toDF("part", "other", *EDGE)
    both = checkpointed(both)
    nodes = both.select(F.col("part").alias("node"), "part").distinct()
    while not both.isEmpty():
        roots = _roots(_smallest(both))
        nodes = checkpointed(nodes.join(roots, "part", "left").select("node", F.coalesce("root", "part").alias("part")))
        far = roots.select(F.col("part").alias("other"), F.col("root").alias("_other"))
        both = checkpointed(both.join(roots, "part").join(far, "other").where("root != _other")
                            .select(F.col("root").alias("part"), F.col("_other").alias("other"), *EDGE))
    return nodes
