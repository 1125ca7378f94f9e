"""Density clusters against a plain computation that takes the map apart level by level."""

from __future__ import annotations

import numpy as np
import pytest

from catalog_atlas.operators.density_clusters import density_clusters
from catalog_atlas.operators.spanning_tree import spanning_tree


def gaps(pts):
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1))
    core = np.sort(d, axis=1)[:, 14]  # the film itself comes first
    return np.maximum(d, np.maximum(core[:, None], core[None, :])), core


def parts_below(gap, films, level):
    """Connected parts of ``films`` when only gaps below ``level`` join."""
    left, parts = set(films), []
    while left:
        part, todo = set(), [left.pop()]
        while todo:
            i = todo.pop()
            part.add(i)
            near = {j for j in left if gap[i, j] < level}
            left -= near
            todo.extend(near)
        parts.append(part)
    return parts


def plain_clusters(pts):
    """Cluster numbers by going down through all levels; -1 outside."""
    gap, _ = gaps(pts)
    levels = np.unique(gap[np.triu_indices(len(pts), 1)])[::-1]

    def best(films, began):
        """Strength of a group, and the best disjoint groups within it."""
        now, strength = set(films), 0.0
        for level in levels[levels <= began]:
            parts = parts_below(gap, now, level)
            if len(parts) == 1:
                continue
            per_film = 1 / max(level, 1e-6) - 1 / max(began, 1e-6)
            big = [p for p in parts if len(p) >= 15]
            if len(big) == 1:
                strength += (len(now) - len(big[0])) * per_film
                now = big[0]
                continue
            strength += len(now) * per_film
            inner = [best(p, level) for p in big]
            total = sum(t for t, _, _ in inner)
            inside = [g for _, chosen, _ in inner for g in chosen]
            return (strength, [set(films)], inside) if strength >= total else (total, inside, inside)
        raise AssertionError("a group always ends")

    labels = np.full(len(pts), -1)
    for n, films in enumerate(sorted(best(range(len(pts)), levels[0])[2], key=min)):
        labels[list(films)] = n
    return labels


def planted(seed=5):
    """Three groups of different density, stragglers, and 20 films at one point."""
    rng = np.random.default_rng(seed)
    return np.vstack([rng.normal((0, 0), 0.05, (40, 2)), rng.normal((1, 0), 0.08, (30, 2)),
                      rng.normal((6, 6), 0.8, (60, 2)), np.full((20, 2), 3.0), rng.uniform(-3, 10, (15, 2))])


def frame(spark, pts):
    return spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)], "id long, x double, y double")


@pytest.mark.parametrize("block_edges", [100_000, 60])
def test_matches_plain_computation(spark, block_edges):
    pts = planted()
    rows = density_clusters(frame(spark, pts), block_edges).orderBy("id").collect()
    got = [-1 if r.cluster is None else r.cluster for r in rows]
    assert got == plain_clusters(pts).tolist()
    assert len(set(got[:40])) == 1 and got[0] != got[45] and got[0] >= 0


def test_tree_weighs_as_little_as_a_plain_one(spark):
    pts = planted()[:130]
    gap, core = gaps(pts)
    points = spark.createDataFrame([(i, float(x), float(y), float(core[i])) for i, (x, y) in enumerate(pts)],
                                   "id long, x double, y double, core double")
    edges = spanning_tree(points).collect()
    away, total = gap[0].copy(), 0.0
    inside = np.zeros(len(pts), bool)
    inside[0] = True
    for _ in range(len(pts) - 1):
        i = int(np.argmin(np.where(inside, np.inf, away)))
        total += away[i]
        inside[i] = True
        away = np.minimum(away, gap[i])
    assert len(edges) == len(pts) - 1
    assert sum(e.gap for e in edges) == pytest.approx(total, rel=1e-12)


def test_tree_over_many_tiles(spark):
    pts = planted()[:130]
    gap, core = gaps(pts)
    points = spark.createDataFrame([(i, float(x), float(y), float(core[i])) for i, (x, y) in enumerate(pts)],
                                   "id long, x double, y double, core double")
    one, many = (sorted(map(tuple, spanning_tree(points, tile_rows=rows).collect())) for rows in (512, 12))
    assert one == many and len(many) == len(pts) - 1
    assert all(e[0] == pytest.approx(gap[e[1], e[2]], rel=1e-12) for e in many)


def test_few_films_have_no_clusters(spark):
    pts = planted()
    for n in (0, 1, 14, 15):
        rows = density_clusters(frame(spark, pts[:n]) if n else frame(spark, pts).limit(0)).collect()
        assert len(rows) == n and all(r.cluster is None for r in rows)
