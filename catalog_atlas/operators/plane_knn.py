"""Exact k nearest neighbours on the two-dimensional map without pairing everything.

Candidates lie in a tree of square cells, each split into 4 x 4 smaller ones. All seeds
descend it together, one level at a time. The number of eligible candidates in the cells
that a seed sees tells how far its k-th nearest can be at most; cells beyond that distance
are left out. Cells with few candidates are compared point by point. So a seed visits only
cells that can hold its answer, however dense the map is or however far off the seed lies.

Ranking is by distance rounded to 9 decimals, then by the candidate's order column,
so equal distances resolve as a first-match scan would.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_atlas.functions.geometry import euclidean_distance, tie_key
from catalog_atlas.session import checkpointed

_TIE_MARGIN = 2e-9
_LEVELS = 20
_BITS = 2 * _LEVELS  # of a cell number at the deepest level


def _first_at_each_point(candidates: DataFrame, k: int, g: list[str], skip: list[str]) -> DataFrame:
    """Drop candidates that can't be among the best ``k`` of any seed, as others at the same point precede them.

    At most ``k`` rows of a point share the key that a seed skips, so the first ``2 * k`` hold its best ``k``.
    """
    def first(rows: DataFrame, n: int, *keys: str) -> DataFrame:
        at = Window.partitionBy(*g, "c_x", "c_y", *keys).orderBy("c_order")
        return rows.withColumn("_nth", F.row_number().over(at)).where(F.col("_nth") <= n).drop("_nth")

    return first(first(candidates, k, *skip), 2 * k) if skip else first(candidates, k)


def _with_cells(candidates: DataFrame) -> DataFrame | None:
    """Add each candidate's cell at the deepest level; None if there are no candidates."""
    x0, x1, y0, y1 = candidates.agg(F.min("c_x"), F.max("c_x"), F.min("c_y"), F.max("c_y")).first()
    if x0 is None:
        return None
    side = max(x1 - x0, y1 - y0) or 1.0

    def cell(value: str, origin: float) -> Column:
        place = F.floor((F.col(value) - F.lit(origin)) / F.lit(side) * F.lit(float(1 << _BITS))).cast("long")
        return F.least(place, F.lit((1 << _BITS) - 1).cast("long"))

    return candidates.withColumn("_cx", cell("c_x", x0)).withColumn("_cy", cell("c_y", y0))


def _at_level(level: int) -> tuple[Column, Column]:
    shift = _BITS - 2 * level
    return F.shiftright("_cx", shift).alias("_gx"), F.shiftright("_cy", shift).alias("_gy")


def _descend(seen: DataFrame, candidates: DataFrame, level: int, k: int, g: list[str], skip: bool,
             leaf_rows: int) -> DataFrame:
    """From the cells that seeds see at one level to those at the next that can hold their answers."""
    cells = candidates.groupBy(*g, *_at_level(level)).agg(
        F.count(F.lit(1)).alias("_n"), F.min("c_x").alias("_x0"), F.max("c_x").alias("_x1"),
        F.min("c_y").alias("_y0"), F.max("c_y").alias("_y1"),
        F.min("c_core").alias("_core0"), F.max("c_core").alias("_core1"))
    inner = cells.withColumn("_px", F.shiftright("_gx", 2)).withColumn("_py", F.shiftright("_gy", 2))
    step = seen.join(inner, [*g, "_px", "_py"]).drop("_px", "_py")
    eligible = F.col("_n")
    if skip:
        skipped = (candidates.where(F.col("c_skip").isNotNull())
                   .groupBy(*g, *_at_level(level), F.col("c_skip").alias("s_skip")).agg(F.count(F.lit(1)).alias("_skipped")))
        step = step.join(skipped, [*g, "_gx", "_gy", "s_skip"], "left")
        eligible = F.col("_n") - F.coalesce("_skipped", F.lit(0))
    x, y = F.col("s_x"), F.col("s_y")
    least = euclidean_distance(x, y, F.greatest("_x0", F.least(x, "_x1")), F.greatest("_y0", F.least(y, "_y1")))
    most = F.sqrt(F.pow(F.greatest(F.abs(x - F.col("_x0")), F.abs(x - F.col("_x1"))), 2)
                  + F.pow(F.greatest(F.abs(y - F.col("_y0")), F.abs(y - F.col("_y1"))), 2))
    step = (step.withColumn("_eligible", eligible).where(F.col("_eligible") > 0)
            .withColumn("_least", F.greatest(least, "s_core", "_core0"))
            .withColumn("_most", F.greatest(most, "s_core", "_core1")))
    by_seed = Window.partitionBy(*g, "s_key")
    reached = F.sum("_eligible").over(by_seed.orderBy("_most").rangeBetween(Window.unboundedPreceding, 0))
    step = step.withColumn("_reached", reached)
    enough = F.min(F.when(F.col("_reached") >= k, F.col("_most"))).over(by_seed)
    step = step.withColumn("_within", F.least("_within", enough))  # ignores NULL: too few in sight
    near = step.where(F.col("_within").isNull() | (F.col("_least") <= F.col("_within") * (1 + 1e-12) + _TIE_MARGIN))
    return (near.withColumn("_open", (F.col("_n") > leaf_rows) & F.lit(level < _LEVELS))
            .drop("_n", "_x0", "_x1", "_y0", "_y1", "_core0", "_core1", "_skipped", "_eligible", "_least", "_most", "_reached"))


def pairs_to_compare(seeds: DataFrame, candidates: DataFrame, k: int, group_cols: Sequence[str] = (),
                     leaf_rows: int = 32) -> DataFrame | None:
    """Every seed with the candidates that can be among its best ``k``, and some more; None without candidates."""
    g = list(group_cols)
    skip = "s_skip" in seeds.columns
    if "s_core" not in seeds.columns:
        seeds, candidates = seeds.withColumn("s_core", F.lit(0.0)), candidates.withColumn("c_core", F.lit(0.0))
    placed = candidates.where(F.col("c_x").isNotNull() & F.col("c_y").isNotNull())
    placed = _with_cells(checkpointed(_first_at_each_point(placed, k, g, ["c_skip"] if skip else [])))
    if placed is None:
        return None
    root = F.lit(0).cast("long")
    seen = (seeds.where(F.col("s_x").isNotNull() & F.col("s_y").isNotNull())
            .withColumn("_px", root).withColumn("_py", root).withColumn("_within", F.lit(None).cast("double")))
    pairs = None
    for level in range(1, _LEVELS + 1):
        seen = checkpointed(_descend(seen, placed, level, k, g, skip, leaf_rows))
        small = seen.where(~F.col("_open")).drop("_open", "_within")
        found = small.join(placed.select("*", *_at_level(level)), [*g, "_gx", "_gy"]).drop("_gx", "_gy", "_cx", "_cy")
        pairs = found if pairs is None else pairs.unionByName(found)
        seen = seen.where("_open").drop("_open").withColumnsRenamed({"_gx": "_px", "_gy": "_py"})
        if seen.isEmpty():
            break
    return pairs.where(~F.coalesce(F.col("s_skip") == F.col("c_skip"), F.lit(False))) if skip else pairs


def nearest_on_plane(seeds: DataFrame, candidates: DataFrame, k: int, group_cols: Sequence[str] = (),
                     rank_by: Callable[[Column], Column] = tie_key) -> DataFrame:
    """Top ``k`` candidates per seed by Euclidean distance on the plane.

    ``seeds`` needs ``s_key``, ``s_x``, ``s_y``; ``candidates`` needs ``c_key``, ``c_x``, ``c_y``
    and ``c_order``, the tie-break after the rounded distance. With ``s_skip`` and ``c_skip``, a seed
    passes over candidates whose ``c_skip`` equals its ``s_skip``; NULL equals nothing.
    With ``s_core`` and ``c_core``, a distance is at least as large as both; candidates at one point
    share their core. ``rank_by`` turns distances into the values that are compared. Returns every
    ``s_*`` and ``c_*`` column plus ``distance`` and ``rank`` (1..k); seeds without any eligible
    candidate, or without a point, have no rows. With ``group_cols`` (present in both inputs) seeds
    only meet candidates of their own group, and ``s_key`` need only be unique per group.
    """
    g = list(group_cols)
    seeds = checkpointed(seeds)
    pairs = pairs_to_compare(seeds, candidates, k, g)
    if pairs is None:
        return _empty_result(seeds, candidates.drop(*g))
    distance = F.greatest(euclidean_distance(F.col("s_x"), F.col("s_y"), F.col("c_x"), F.col("c_y")), "s_core", "c_core")
    best = Window.partitionBy(*g, "s_key").orderBy(rank_by(F.col("distance")), "c_order")
    return (pairs.withColumn("distance", distance).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k))


def _empty_result(seeds: DataFrame, candidates: DataFrame) -> DataFrame:
    fields = list(seeds.schema.fields) + list(candidates.schema.fields) + [
        T.StructField("distance", T.DoubleType()), T.StructField("rank", T.IntegerType())]
    return seeds.sparkSession.createDataFrame([], T.StructType(fields))
