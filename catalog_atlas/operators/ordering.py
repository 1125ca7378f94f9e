"""Gap-free row positions without funnelling rows through one partition.

``row_number()`` over a window without ``partitionBy`` moves every row to a single
task. Here the rows are range-partitioned and sorted by the order key, each row
gets its index inside its partition, and a tiny table of per-partition row counts
(one row per partition) turns those into global positions. The sorted, tagged rows
are checkpointed so that a recomputed partition can never shift a position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_atlas.session import checkpointed

_PART = "_position_part"
_MONO = "_position_mono"
_GLOBAL = "_position_global"


def dense_position(df: DataFrame, order: Sequence[Column], pos_col: str = "pos",
                   group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``pos``: 0-based, gap-free place of each row in ``order``.

    With ``group_cols`` the numbering restarts at 0 in every group. ``order`` must be
    a total order (end it with a unique key) for the result to be deterministic.
    """
    keys = [F.col(c).asc() for c in group_cols] + list(order)
    tagged = checkpointed(
        df.orderBy(*keys).select(
            "*",
            F.spark_partition_id().alias(_PART),
            F.monotonically_increasing_id().alias(_MONO),
        )
    )
    # One row per partition: bounded by the partition count, safe to broadcast.
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _PART,
        (F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    local_index = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("long"), 33)
    placed = tagged.join(F.broadcast(offsets), _PART).withColumn(
        _GLOBAL, F.col("_offset") + local_index
    )
    if group_cols:
        starts = placed.groupBy(*group_cols).agg(F.min(_GLOBAL).alias("_start"))
        placed = placed.join(starts, list(group_cols)).withColumn(
            pos_col, (F.col(_GLOBAL) - F.col("_start")).cast("int")
        ).drop("_start")
    else:
        placed = placed.withColumn(pos_col, F.col(_GLOBAL).cast("int"))
    return placed.drop(_PART, _MONO, _GLOBAL, "_offset")
