"""Lookup and clustering jobs checked against DuckDB statements and hand-sized cases."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalog_atlas.operators import kmeans
from catalog_atlas.operators import recommend as rec
from catalog_atlas.operators.plane_knn import nearest_on_plane, pairs_to_compare
from catalog_atlas.plans import cluster_queries as cq
from catalog_atlas.plans import lookup_queries as lq
from tests.conftest import check_against_sql

CASES = [
    (lq.resolve_seeds_job, lq.RESOLVE_SEEDS_SQL, ["input_title"]),
    (lq.closest_recent_job, lq.CLOSEST_RECENT_SQL, ["request_id"]),
    (lq.describe_matches_job, lq.DESCRIBE_MATCHES_SQL, ["request_id"]),
    (lq.unmatched_title_requests_job, lq.UNMATCHED_TITLE_REQUESTS_SQL, ["input_title"]),
    (lq.closest_recent_all_job, lq.CLOSEST_RECENT_ALL_SQL, ["id"]),
    (lq.recent_top_k_job, lq.RECENT_TOP_K_SQL, ["id", "rank"]),
    (cq.kmeans_assign_job, cq.KMEANS_ASSIGN_SQL, ["id"]),
    (cq.kmeans_cost_job, cq.KMEANS_COST_SQL, ["cluster"]),
    (cq.cluster_category_mix_job, cq.CLUSTER_CATEGORY_MIX_SQL, ["cluster", "category"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_mid(spark, sf_mid, job, sql, key):
    check_against_sql(spark, job, sql, sf_mid, key)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, job, sql, key):
    check_against_sql(spark, job, sql, odd_dir, key)


MAPPED_ROWS = [
    # pos, id, title, category, x, y, cluster: a hand-made map exercising every lookup rule.
    (0, 10, "Seed", "popular", 0.0, 0.0, 0),
    (1, 11, "Near", "popular", 0.5, 0.0, 0),
    (2, 18, "Twin", "popular", 3.0, 4.0, 2),
    (3, 17, "Far", "popular", 20.0, 21.0, 3),
    (4, 12, "Seed", "recent", 0.0, 1.0, 0),
    (5, 15, "B", "recent", 4.0, 3.0, 1),
    (6, 14, "C", "recent", 3.0, 4.0, 2),
    (7, 16, None, "recent", 20.0, 20.0, 3),
]


def _mapped(spark, rows=MAPPED_ROWS):
    return spark.createDataFrame(
        rows, "pos int, id bigint, title string, category string, x double, y double, cluster int")


def _requests(spark, titles):
    return spark.createDataFrame(
        [(i, t) for i, t in enumerate(titles)], "request_id bigint, title string"
    ).withColumn("requested_at", F.current_timestamp())


def test_closest_rules(spark):
    answers = rec.closest_recent(_requests(spark, ["Seed", "B", "Twin", "Far", "seed", None]),
                                 _mapped(spark)).orderBy("request_id").collect()
    got = [(r.status, r.title, None if r.distance is None else round(r.distance, 6), r.cluster)
           for r in answers]
    assert got == [
        ("found", "B", 5.0, 1),
        ("found", "C", 1.414214, 2),
        ("found", "C", 0.0, 2),
        ("found", None, 1.0, 3),
        ("not_found", None, None, None),
        ("not_found", None, None, None),
    ]


def test_no_candidate(spark):
    answers = rec.closest_recent(_requests(spark, ["Seed"]), _mapped(spark, MAPPED_ROWS[:5]))
    assert answers.collect()[0].status == "no_candidate"
    assert rec.describe_matches(answers).collect()[0].message is None


def test_message_rounding(spark):
    df = spark.createDataFrame([(1, "found", "A", "B", 3, 0.0625)],
                               "request_id long, status string, input_title string, title string, cluster int, distance double")
    msg = rec.describe_matches(df).collect()[0].message
    assert msg == "Le film le plus proche de 'A' est 'B' dans le cluster 3 à une distance de 0.062"


def test_plane_knn_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    # A dense blob plus a sparse spread: the grid must refine and still stay exact.
    pts = np.vstack([rng.normal(0, 0.01, (300, 2)), rng.uniform(-50, 50, (200, 2))])
    rows = [(int(i), float(x), float(y)) for i, (x, y) in enumerate(pts)]
    df = spark.createDataFrame(rows, "id long, x double, y double")
    got = rec.map_neighbours(df, k=3).orderBy("id", "rank").collect()
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1))
    expected = []
    for i in range(len(pts)):
        order = sorted((round(d[i, j], 9), j) for j in range(len(pts)) if j != i)[:3]
        expected += [(i, r + 1, j) for r, (_, j) in enumerate(order)]
    assert [(r.id, r.rank, r.neighbour_id) for r in got] == expected


def _plane(spark, seeds, cands):
    """Seeds and candidates as ``(key, x, y, skip)``; candidates rank by key."""
    s = spark.createDataFrame(seeds, "s_key long, s_x double, s_y double, s_skip string")
    c = spark.createDataFrame(cands, "c_key long, c_x double, c_y double, c_skip string")
    return s, c.withColumn("c_order", F.col("c_key"))


def test_far_seeds_visit_few_cells(spark):
    rng = np.random.default_rng(3)
    cands = [(i, float(x), float(y), None) for i, (x, y) in enumerate(rng.uniform(0, 1, (20_000, 2)))]
    seeds = [(i, float(x) + 1e4, float(y), None) for i, (x, y) in enumerate(rng.uniform(0, 1, (300, 2)))]
    s, c = _plane(spark, seeds, cands)
    assert pairs_to_compare(s, c, k=1).count() < 300 * 1000
    pts = np.array([p[1:3] for p in cands])
    got = {r.s_key: r.c_key for r in nearest_on_plane(s, c, k=1).collect()}
    for i, x, y, _ in seeds:
        d = np.round(np.sqrt((pts[:, 0] - x) ** 2 + (pts[:, 1] - y) ** 2), 9)
        assert got[i] == int(np.argmin(d))


def test_candidates_at_one_point_and_skipped_keys(spark):
    # Most candidates share a point and a key; the seeds that skip that key look past them.
    cands = [(i, 1.0, 1.0, "hot" if i % 50 else None) for i in range(3000)]
    cands += [(3000 + i, 2.0 + i, 1.0, "other") for i in range(5)]
    seeds = [(0, 1.0, 1.0, "hot"), (1, 0.0, 0.0, "other"), (2, 9.0, 9.0, None), (3, None, 1.0, "hot")]
    s, c = _plane(spark, seeds, cands)
    assert pairs_to_compare(s, c, k=3).count() < 100
    got = {}
    for r in nearest_on_plane(s, c, k=3).orderBy("s_key", "rank").collect():
        got.setdefault(r.s_key, []).append(r.c_key)
    assert got == {0: [0, 50, 100], 1: [0, 1, 2], 2: [3004, 3003, 3002]}


def test_plane_knn_without_candidates(spark):
    seeds = spark.createDataFrame([(1, 0.0, 0.0)], "s_key long, s_x double, s_y double")
    cands = spark.createDataFrame([], "c_key long, c_x double, c_y double, c_order int")
    assert nearest_on_plane(seeds, cands, k=1).count() == 0


def test_kmeans_two_blobs(spark):
    pts = [(0, 0.0, 0.0), (1, 0.0, 1.0), (2, 1.0, 0.0), (3, 10.0, 10.0), (4, 10.0, 11.0), (5, 11.0, 10.0)]
    df = spark.createDataFrame(pts, "key long, x double, y double")
    result = kmeans.fit(df, k=2, seed=42)
    centres = sorted((round(p[0], 6), round(p[1], 6)) for p, _, _ in result)
    assert centres == [(0.333333, 0.333333), (10.333333, 10.333333)]
    assert abs(sum(c for _, _, c in result) - 8 / 3) < 1e-9


def _numpy_lloyd(pts, start, max_iter=300):
    c = np.array(start, dtype=float)
    labels = None
    for _ in range(max_iter):
        d = np.sqrt(((pts[:, None, :] - c[None, :, :]) ** 2).sum(-1))
        new = np.lexsort((np.arange(len(c))[None, :].repeat(len(pts), 0), np.round(d, 9)), axis=1)[:, 0]
        if labels is not None and (new == labels).all():
            break
        labels = new
        for j in range(len(c)):
            if (labels == j).any():
                c[j] = pts[labels == j].mean(0)
    return c, labels


def test_kmeans_refine_matches_numpy(spark, sf_mid):
    out = cq.kmeans_refine_job(spark, sf_mid).orderBy("cluster").toPandas()
    mapped = cq.mapped_catalog(spark, sf_mid).select("x", "y").toPandas().to_numpy()
    centres, labels = _numpy_lloyd(mapped, kmeans.FIXED_CENTROIDS)
    np.testing.assert_allclose(out[["x", "y"]].to_numpy(), centres, atol=1e-9)
    assert list(out["size"]) == [int((labels == j).sum()) for j in range(10)]


def test_k_sweep_shape(spark, sf_mid):
    out = cq.kmeans_k_sweep_job(spark, sf_mid).orderBy("k").toPandas()
    assert list(out["k"]) == list(range(2, 13))
    assert (out["total_cost"] >= 0).all()
