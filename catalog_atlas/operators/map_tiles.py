"""The scatter plot of a map too large to draw film by film: tiles at ten zoom levels.

A tile holds one row per colour (cluster) and symbol (category) with the number of films
and the one to draw. Films are grouped once, into the tiles of the finest level; coarser
levels add up those rows, so the films are shuffled once whatever the number of levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ZOOMS = 10
DRAWN = ["id", "x", "y", "title", "release_date", "vote_average"]


def _tile(value: str, low: float | None, high: float | None) -> Column:
    """Number of the tile at the finest level along one axis."""
    if low is None or high == low:
        return F.lit(0)
    share = F.round((F.col(value) - F.lit(low)) / F.lit(high - low), 9)
    last = 2 ** (ZOOMS - 1) - 1
    return F.least(F.floor(share * (last + 1)), F.lit(last)).cast("int")


def scatter_tiles(mapped: DataFrame) -> DataFrame:
    """``zoom, tile_x, tile_y, cluster, category, films`` and the film drawn for them, the first in catalog order.

    ``mapped`` is a catalog with ``x``, ``y`` and ``cluster``. An empty one has no tiles.
    """
    x0, x1, y0, y1 = mapped.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    kinds = ["cluster", "category"]
    finest = mapped.groupBy(_tile("x", x0, x1).alias("fine_x"), _tile("y", y0, y1).alias("fine_y"), *kinds).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("pos", *DRAWN)).alias("film"))
    levels = finest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(ZOOMS - 1))))
    shrink = F.pow(F.lit(2), F.lit(ZOOMS - 1) - F.col("zoom"))
    tile = [F.floor(F.col(f"fine_{axis}") / shrink).cast("int").alias(f"tile_{axis}") for axis in "xy"]
    return levels.groupBy("zoom", *tile, *kinds).agg(F.sum("n").alias("films"), F.min("film").alias("film")).select(
        "zoom", "tile_x", "tile_y", *kinds, "films", *[f"film.{c}" for c in DRAWN])
