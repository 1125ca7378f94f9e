"""Neighbour graph, layout and clustering jobs checked against numpy and their laws."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from catalog_atlas.operators import kmeans, vector_knn
from catalog_atlas.operators.fuzzy import fuzzy_graph, list_weights
from catalog_atlas.operators.layout import fit_ab, pca_layout, umap_layout
from catalog_atlas.operators.vector_knn import approximate_knn, exact_knn
from catalog_atlas.plans import map_queries as mq
from catalog_atlas.plans.catalog_queries import mapped_catalog


@pytest.fixture(scope="module")
def vectors(spark, sf_mid):
    df = mq.catalog_vectors(spark, sf_mid)
    pdf = df.toPandas().sort_values("id")
    return df, pdf["id"].to_numpy(), np.array(pdf["vector"].tolist(), dtype=float)


@pytest.fixture(scope="module")
def knn(vectors):
    return exact_knn(vectors[0]).toPandas()


def brute_knn(ids, mat, k=14):
    d = np.sqrt(((mat[:, None, :] - mat[None, :, :]) ** 2).sum(-1))
    out = {}
    for i in range(len(ids)):
        order = sorted((round(d[i, j], 9), ids[j], d[i, j]) for j in range(len(ids)) if j != i)[:k]
        out[ids[i]] = [(nid, dist) for _, nid, dist in order]
    return out


def test_exact_knn_matches_brute_force(vectors, knn):
    _, ids, mat = vectors
    expected = brute_knn(ids, mat)
    got = {}
    for r in knn.sort_values(["id", "rank"]).itertuples():
        got.setdefault(r.id, []).append((r.neighbour_id, r.distance))
    assert set(got) == set(expected)
    for fid, rows in expected.items():
        assert [n for n, _ in got[fid]] == [n for n, _ in rows]
        assert np.allclose([d for _, d in got[fid]], [d for _, d in rows], atol=1e-9)


def test_exact_knn_blocks_agree(vectors, knn):
    small_blocks = exact_knn(vectors[0], block_rows=16).toPandas()
    a = knn.sort_values(["id", "rank"])[["id", "rank", "neighbour_id"]].to_numpy()
    b = small_blocks.sort_values(["id", "rank"])[["id", "rank", "neighbour_id"]].to_numpy()
    assert (a == b).all()


def test_exact_knn_measures_few_pairs(monkeypatch):
    rng = np.random.default_rng(5)
    mat = rng.random((1500, 40)) * (rng.random((1500, 40)) < 0.3)
    mat[::3] = 0.0  # many films without a vector, all equally far from each other film
    mat[1::30] = mat[1]
    ids, measured = np.arange(1500) * 7, []
    real = vector_knn._distances
    monkeypatch.setattr(vector_knn, "_distances", lambda a, rows, b, cols: measured.append(len(rows)) or real(a, rows, b, cols))
    source, target, distance = vector_knn._top_pairs(ids, mat, ids, mat, 14)
    got = {}
    for i in np.lexsort((target, np.round(distance, 9), source)):
        got.setdefault(source[i], []).append(target[i])
    assert {i: near[:14] for i, near in got.items()} == {i: [n for n, _ in near] for i, near in brute_knn(ids, mat).items()}
    assert sum(measured) < 40 * len(ids)


def test_two_blocks_share_only_pairs_within_reach():
    rng = np.random.default_rng(6)
    mat = rng.random((1200, 40)) * (rng.random((1200, 40)) < 0.3)
    mat[::7] = 0.0  # films without a vector, and films with equal ones, in both blocks
    mat[1::30] = mat[1]
    ids, block = np.arange(1200) * 3, np.arange(1200) % 5 // 3
    lists, reach = {i: [] for i in ids}, np.zeros(1200)
    for b in (0, 1):
        own = np.flatnonzero(block == b)
        for i, near in brute_knn(ids[own], mat[own]).items():
            lists[i] += near
            reach[i // 3] = near[-1][1]
    filled = [np.flatnonzero(row) for row in mat]
    films = pa.table({"id": ids, "_b": block, "_lo": np.zeros(1200, int), "_hi": np.ones(1200, int), "_reach": reach,
                      "_index": pa.array(filled, pa.list_(pa.int64())),
                      "_value": pa.array([row[at] for row, at in zip(mat, filled)], pa.list_(pa.float64()))})
    pairs = vector_knn._block_kernel("id", [], 14)(films).to_pydict()
    assert len(pairs["id"]) < 12 * len(ids)
    for i, j, distance in zip(*pairs.values()):
        assert round(distance, 9) <= round(reach[i // 3], 9)
        lists[i].append((j, distance))
    merged = {i: [n for n, _ in sorted(near, key=lambda e: (round(e[1], 9), e[0]))[:14]] for i, near in lists.items()}
    assert merged == {i: [n for n, _ in near] for i, near in brute_knn(ids, mat).items()}


def test_approximate_knn_recall(vectors, knn):
    approx = approximate_knn(vectors[0], window=32, tables=4).toPandas()
    n = len(vectors[1])
    assert (approx.groupby("id").size() == min(14, n - 1)).all()
    assert (approx["id"] != approx["neighbour_id"]).all()
    exact_pairs = set(zip(knn["id"], knn["neighbour_id"]))
    recall = len(exact_pairs & set(zip(approx["id"], approx["neighbour_id"]))) / len(exact_pairs)
    assert recall >= 0.9


def _fuzzy_reference(dists, n_neighbors=15):
    target = math.log2(n_neighbors)
    pos = [d for d in dists if d > 0]
    rho = min(pos) if pos else 0.0
    if len(dists) <= target:
        return [1.0] * len(dists)
    psum = lambda s: sum(math.exp(-max(0.0, d - rho) / s) for d in dists)
    lo, hi, mid = 0.0, math.inf, 1.0
    for _ in range(64):
        if psum(mid) > target:
            hi = mid
            mid = (lo + hi) / 2
        else:
            lo = mid
            mid = mid * 2 if math.isinf(hi) else (lo + hi) / 2
    sigma = max(mid, 1e-3 * (sum(dists) / len(dists)))
    return [math.exp(-max(0.0, d - rho) / sigma) for d in dists]


def test_fuzzy_graph_matches_reference(spark, knn):
    got = {(r.src, r.dst): r.weight for r in fuzzy_graph(spark.createDataFrame(knn)).collect()}
    directed = {}
    for fid, rows in knn.sort_values(["id", "rank"]).groupby("id"):
        ws = _fuzzy_reference(list(rows["distance"]))
        for nid, w in zip(rows["neighbour_id"], ws):
            directed[(fid, nid)] = w
    expected = {}
    for (i, j), w in directed.items():
        key = (min(i, j), max(i, j))
        a = directed.get(key, 0.0)
        b = directed.get((key[1], key[0]), 0.0)
        expected[key] = a + b - a * b
    assert set(got) == set(expected)
    assert all(math.isclose(got[k], expected[k], rel_tol=1e-6, abs_tol=1e-12) for k in expected)


def test_weights_of_many_films_come_from_one_bisection():
    lists = [[0.2, 0.5, 0.9, 1.1, 1.2, 1.3], [0.0, 0.0, 0.7, 0.8, 1.0], [0.4]]
    filled = np.full((3, 6), np.inf)
    for row, distances in zip(filled, lists):
        row[:len(distances)] = distances
    got = list_weights(filled, np.log2(6))
    for row, distances in zip(got, lists):
        assert np.allclose(row[:len(distances)], _fuzzy_reference(distances, 6), atol=1e-9)


def test_fuzzy_small_case(spark):
    knn = spark.createDataFrame([(1, 1, 2, 1.0), (1, 2, 3, 2.0), (1, 3, 4, 3.0), (2, 1, 1, 2.0)],
                                "id long, rank int, neighbour_id long, distance double")
    w = {(r.src, r.dst): r.weight for r in fuzzy_graph(knn, n_neighbors=4).collect()}
    assert math.isclose(w[(1, 3)], 0.618034, abs_tol=1e-6)
    assert math.isclose(w[(1, 4)], 0.381966, abs_tol=1e-6)
    assert math.isclose(w[(1, 2)], 1.0, abs_tol=1e-9)


def test_pca_matches_numpy(vectors):
    df, ids, mat = vectors
    got = pca_layout(df).toPandas().set_index("id").loc[ids]
    centred = mat - mat.mean(0)
    vals, vecs = np.linalg.eigh(np.cov(centred, rowvar=False))
    axes = vecs[:, np.argsort(vals)[::-1][:2]]
    for j in range(2):
        if axes[np.argmax(np.abs(axes[:, j])), j] < 0:
            axes[:, j] *= -1
    proj = centred @ axes
    proj = (proj - proj.min(0)) / (proj.max(0) - proj.min(0)) * 10
    assert np.allclose(got[["x", "y"]].to_numpy(), proj, atol=1e-6)


def test_fit_ab_constants():
    a, b = fit_ab(0.1, 1.0)
    assert abs(a - 1.5769) < 2e-3 and abs(b - 0.8951) < 2e-3


def _mean_share(spark, knn_df, points):
    shares = mq.preservation(knn_df, points).agg(F.avg("share")).first()[0]
    return shares


def test_umap_laws(spark, vectors, knn):
    df, ids, _ = vectors
    knn_df = spark.createDataFrame(knn)
    graph = fuzzy_graph(knn_df)
    start = pca_layout(df)
    layout = umap_layout(start, graph).toPandas()
    assert len(layout) == len(ids) and np.isfinite(layout[["x", "y"]].to_numpy()).all()
    assert _mean_share(spark, knn_df, spark.createDataFrame(layout)) > _mean_share(spark, knn_df, start)
    pos = layout.set_index("id")
    strong = graph.where("weight > 0.5").toPandas()
    d_edge = np.hypot(pos.loc[strong.src, "x"].to_numpy() - pos.loc[strong.dst, "x"].to_numpy(),
                      pos.loc[strong.src, "y"].to_numpy() - pos.loc[strong.dst, "y"].to_numpy()).mean()
    xy = pos[["x", "y"]].to_numpy()
    d_all = np.sqrt(((xy[:, None, :] - xy[None, :, :]) ** 2).sum(-1)).mean()
    assert d_edge < d_all
    again = umap_layout(start.repartition(3), graph.repartition(5)).toPandas().set_index("id").loc[pos.index]
    assert np.allclose(again[["x", "y"]].to_numpy(), xy, atol=1e-9)


def test_kmeans_fit_laws(spark, sf_mid):
    points = mapped_catalog(spark, sf_mid).select("id", "x", "y")
    fit = mq.fit_clusters(points).orderBy("cluster").toPandas()
    xy = points.toPandas()[["x", "y"]].to_numpy()
    assert len(fit) == 10 and fit["size"].sum() == len(xy)
    centres = fit[["x", "y"]].to_numpy()
    assert list(map(tuple, centres)) == sorted(map(tuple, centres))
    d = np.sqrt(((xy[:, None, :] - centres[None, :, :]) ** 2).sum(-1))
    labels = np.argmin(np.round(d, 9), axis=1)
    for c in range(10):
        assert np.allclose(xy[labels == c].mean(0), centres[c], atol=1e-6)
    again = mq.fit_clusters(points.repartition(5)).orderBy("cluster").toPandas()
    assert np.allclose(again[["x", "y"]].to_numpy(), centres, atol=1e-9)


def test_preservation_matches_brute_force(spark, sf_mid, knn):
    pts = mapped_catalog(spark, sf_mid).select("id", "x", "y")
    got = {r.id: (r.kept, r.share) for r in mq.preservation(spark.createDataFrame(knn), pts).collect()}
    p = pts.toPandas().sort_values("id")
    ids, xy = p["id"].to_numpy(), p[["x", "y"]].to_numpy()
    on_map = brute_knn(ids, xy)
    by_id = knn.groupby("id")["neighbour_id"].apply(set).to_dict()
    for fid in ids:
        near = {n for n, _ in on_map[fid]}
        kept = len(by_id.get(fid, set()) & near)
        assert got[fid][0] == kept


def test_every_task_takes_part_in_a_kmeans_round(spark):
    points = spark.range(0, 400, 1, 1).select(
        (F.col("id") % 2).alias("g"), (F.col("id") % 20).cast("double").alias("x"), (F.col("id") / 40).alias("y"))
    dealt = kmeans._spread(points)
    assert dealt.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    centres = {0: [(9.0, 2.0), (3.0, 2.0), (3.0, 8.0)], 1: [(5.0, 5.0), (15.0, 5.0)]}  # many points lie between two
    got = kmeans._labelled(dealt, centres).collect()
    assert len(got) == 400
    for r in got:
        apart = [round(math.dist((r.x, r.y), c), 9) for c in centres[r.g]]
        assert r.cluster == apart.index(min(apart)) and math.isclose(r.distance, min(apart), abs_tol=1e-8)
