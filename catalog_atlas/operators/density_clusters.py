"""Clusters of any density and number on the map, with stragglers left out.

Films join at the gap between them (``operators/spanning_tree.py``). Read from large gaps to
small ones, the group of all films breaks up into smaller groups and loses single films. Of
all groups, those that last longest are the clusters.

The tree's edges are worked off in blocks, small gaps first. Between blocks, what has joined
so far is one row with its size, its open group and two sums, so a block never needs the
films behind it. Parts of a block that don't touch each other are separate tasks.
"""

from __future__ import annotations

import math
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_atlas.operators.ordering import dense_position
from catalog_atlas.operators.recommend import map_neighbours
from catalog_atlas.operators.spanning_tree import joined_parts, spanning_tree
from catalog_atlas.session import checkpointed, ship_with_tasks

LEAST_FILMS = 15
LEAST_LEVEL = 1e-6

_MERGED = ("kind string, node long, into long, films long, grp string, lasted double, inner double, "
           "parent string, chosen boolean")


def merge_part(nodes: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
    """Join the nodes of one part along its edges, in order of the gap; equal gaps join at once.

    ``lasted`` sums 1/level over a group's films, at the level where each leaves it; ``inner`` is the best
    total strength of the groups inside. Returns where each node went (``node``, with the group that a small
    one fell to), the groups that ended (``group``) and what remains (``state``).
    """
    state = {r.node: [r.films, r.grp if isinstance(r.grp, str) else None, r.lasted, r.inner] for r in nodes.itertuples()}
    root = {n: n for n in state}
    small = {n: [n] for n, s in state.items() if s[1] is None}
    fell_to, ended = {}, []

    def find(n):
        while root[n] != n:
            root[n] = root[root[n]]
            n = root[n]
        return n

    ordered = edges.sort_values(["gap", "a", "b"])
    links = zip(*(ordered[c].tolist() for c in ("gap", "u", "v", "a", "b")))
    for gap, batch in groupby(links, key=itemgetter(0)):
        per_film = 1.0 / max(gap, LEAST_LEVEL)
        joined, names = {}, {}
        for _, near, far, a, b in batch:
            u, v = find(near), find(far)
            if u == v:
                continue
            parts_u, parts_v = joined.pop(u, [u]), joined.pop(v, [v])
            if len(parts_u) < len(parts_v):
                u, v, parts_u, parts_v = v, u, parts_v, parts_u
            root[v] = u
            parts_u.extend(parts_v)
            joined[u], names[u] = parts_u, f"{a}-{b}"
        for top, parts in joined.items():
            films = sum(state[p][0] for p in parts)
            groups = [state[p] for p in parts if state[p][1] is not None]
            loose = [n for p in parts for n in small.pop(p, [])]
            if len(groups) == 1:
                n, name, lasted, inner = groups[0]
                state[top] = [films, name, lasted + (films - n) * per_film, inner]
            elif films >= LEAST_FILMS:
                inner = 0.0
                for n, name, lasted, best_inside in groups:
                    strength = lasted - n * per_film
                    chosen = strength >= best_inside * (1 - 1e-12)
                    ended.append((name, names[top], chosen))
                    inner += strength if chosen else best_inside
                state[top] = [films, names[top], films * per_film, inner]
            else:
                state[top] = [films, None, 0.0, 0.0]
                small[top] = loose
                continue
            fell_to.update(dict.fromkeys(loose, state[top][1]))
    columns = [c.split()[0] for c in _MERGED.split(", ")]
    rows = [("node", n, find(n), None, fell_to.get(n), None, None, None, None) for n in state]
    rows += [("group", None, None, None, name, None, None, parent, chosen) for name, parent, chosen in ended]
    rows += [("state", n, None, *state[n], None, None) for n in state if root[n] == n]
    return pd.DataFrame(rows, columns=columns).astype(
        {"node": "Int64", "into": "Int64", "films": "Int64", "chosen": "boolean"})


def _blocks(edges: DataFrame, block_edges: int) -> list[DataFrame]:
    n = max(1, math.ceil(edges.count() / block_edges))
    ends = sorted(set(edges.approxQuantile("gap", [i / n for i in range(1, n)], 0.1 / n))) if n > 1 else []
    gap = F.col("gap")
    return [edges.where((gap > low) & (gap <= high)) for low, high in zip([-1.0, *ends], [*ends, math.inf])]


def _group_tree(edges: DataFrame, start: DataFrame, block_edges: int) -> tuple[DataFrame, DataFrame]:
    """The group that each node of ``start`` fell to, and all ended groups with their parents."""
    ship_with_tasks(__name__)
    spark = edges.sparkSession
    state = start
    place = checkpointed(start.select("node", F.col("node").alias("now"), F.col("grp").alias("home")))
    ended = spark.createDataFrame([], "grp string, parent string, chosen boolean")
    blocks = _blocks(edges, block_edges)
    for i, block in enumerate(blocks):
        u = place.select(F.col("node").alias("a"), F.col("now").alias("u"))
        v = place.select(F.col("node").alias("b"), F.col("now").alias("v"))
        block = checkpointed(block.join(u, "a").join(v, "b"))
        if i + 1 < len(blocks):
            parts = joined_parts(block)
        else:  # the last edges hold the whole tree together
            parts = state.select("node", F.lit(0).cast("long").alias("part"))
        nodes = checkpointed(state.join(parts, "node"))
        linked = checkpointed(block.join(parts.withColumnRenamed("node", "u"), "u"))
        merged = checkpointed(nodes.groupBy("part").cogroup(linked.groupBy("part")).applyInPandas(merge_part, _MERGED))
        kept = state.join(parts, "node", "left_anti")
        state = checkpointed(kept.unionByName(merged.where("kind = 'state'").select(*kept.columns)))
        ended = ended.union(merged.where("kind = 'group'").select("grp", "parent", "chosen"))
        moved = merged.where("kind = 'node'").select(F.col("node").alias("now"), "into", F.col("grp").alias("_fell"))
        place = checkpointed(place.join(moved, "now", "left").select(
            "node", F.coalesce("into", "now").alias("now"), F.coalesce("home", "_fell").alias("home")))
    return place, checkpointed(ended)


def _outermost_chosen(groups: DataFrame) -> DataFrame:
    """``grp, cluster_group``: the largest chosen group around each one, found by doubling the steps upwards."""
    now = groups.select("grp", F.col("parent").alias("up"), F.when(F.col("chosen"), F.col("grp")).alias("outer"))
    while True:
        above = now.select(F.col("grp").alias("up"), F.col("up").alias("_up"), F.col("outer").alias("_outer"))
        now = checkpointed(now.join(above, "up", "left").select(
            "grp", F.col("_up").alias("up"), F.coalesce("_outer", "outer").alias("outer")))
        if now.where(F.col("up").isNotNull()).isEmpty():
            return now.select("grp", F.col("outer").alias("cluster_group"))


def density_clusters(points: DataFrame, block_edges: int = 100_000) -> DataFrame:
    """``id, x, y, cluster`` for every film of ``points``; NULL for films outside all clusters.

    Clusters are numbered from 0 by their smallest id. Fewer than 15 films, or films that never
    break up into several groups, have none.
    """
    points = checkpointed(points.select("id", "x", "y"))
    core = map_neighbours(points, LEAST_FILMS - 1).where(F.col("rank") == LEAST_FILMS - 1)
    cored = points.join(core.select("id", F.col("distance").alias("core")), "id")
    # Films at one point with 14 others are joined from the start.
    spot = ["x", "y", F.when(F.col("core") > 0, F.col("id")).alias("_alone")]
    spots = checkpointed(cored.groupBy(*spot).agg(F.min("id").alias("id"), F.first("core").alias("core"),
                                                  F.count(F.lit(1)).alias("films")))
    crowd = F.col("core") == 0
    start = spots.select(F.col("id").alias("node"), "films", F.when(crowd, F.col("id").cast("string")).alias("grp"),
                         F.when(crowd, F.col("films") / LEAST_LEVEL).otherwise(0.0).alias("lasted"),
                         F.lit(0.0).alias("inner"))
    edges = checkpointed(spanning_tree(spots.select("id", "x", "y", "core")))
    place, groups = _group_tree(edges, start, block_edges)
    homes = place.join(_outermost_chosen(groups), F.col("home") == F.col("grp")).where(
        F.col("cluster_group").isNotNull()).select("node", "cluster_group")
    alone = cored.where("core > 0").select("id", F.col("id").alias("node"))
    crowded = cored.where("core = 0").select("id", "x", "y").join(
        spots.where(crowd).select("x", "y", F.col("id").alias("node")), ["x", "y"]).select("id", "node")
    member = checkpointed(alone.union(crowded).join(homes, "node"))
    numbers = dense_position(member.groupBy("cluster_group").agg(F.min("id").alias("_first")), [F.col("_first")], "cluster")
    clustered = member.join(numbers, "cluster_group").select("id", "cluster")
    return points.join(clustered, "id", "left").select("id", "x", "y", "cluster")
