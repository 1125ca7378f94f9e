"""Recall of the approximate neighbours, equal and empty vectors included."""

from __future__ import annotations

import numpy as np

from catalog_atlas.operators.neighbour_descent import _packed
from catalog_atlas.operators.vector_knn import approximate_knn

SCHEMA = "id long, vector array<double>"


def test_recall_with_many_equal_and_empty_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = np.zeros((3000, 60))
    for row in vectors[:1800]:  # topics: a few common elements and a few of its own
        topic = draw.integers(0, 50)
        row[[topic, (topic + 7) % 60, *draw.integers(0, 60, 4)]] = draw.random(6) + 0.2
        row /= np.linalg.norm(row)
    vectors[1800:2800] = vectors[5]  # a third are copies of one film
    vectors = vectors[draw.permutation(3000)]  # the last 200 were left empty
    rows = approximate_knn(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA)).toPandas()

    assert (rows.groupby("id").size() == 14).all() and rows["id"].nunique() == 3000
    assert not rows.duplicated(["id", "neighbour_id"]).any() and (rows["id"] != rows["neighbour_id"]).all()
    true = np.linalg.norm(vectors[rows["id"]] - vectors[rows["neighbour_id"]], axis=1)
    assert np.allclose(rows["distance"], true, atol=1e-9)
    found, hits = rows.groupby("id")["neighbour_id"].apply(set), 0
    for i, vector in enumerate(vectors):
        distance = np.round(np.linalg.norm(vectors - vector, axis=1), 9)
        distance[i] = np.inf
        hits += len(found[i] & set(np.argsort(distance, kind="stable")[:14]))
    assert hits / (14 * 3000) >= 0.9


def test_few_or_only_empty_vectors(spark):
    assert approximate_knn(spark.createDataFrame([], SCHEMA)).count() == 0
    assert approximate_knn(spark.createDataFrame([(1, [1.0, 0.0])], SCHEMA)).count() == 0
    rows = approximate_knn(spark.createDataFrame([(i, [0.0, 0.0]) for i in range(4)], SCHEMA)).collect()
    assert sorted((r["id"], r["rank"], r["neighbour_id"]) for r in rows)[:3] == [(0, 1, 1), (0, 2, 2), (0, 3, 3)]
    assert len(rows) == 12


def test_vectors_travel_to_meetings_in_four_bytes_an_element(spark):
    vector = np.zeros(500)
    vector[[3, 77, 499]] = [2e6, 1.0e6, -3e5]  # beyond the range of half precision itself
    rows = spark.createDataFrame([(1, vector.tolist())], SCHEMA)
    film = rows.select(_packed("vector", 500, "f2").alias("film")).first()["film"]
    assert len(film["cells"]) == 3 * 4
    cells = np.frombuffer(bytes(film["cells"]), [("place", np.uint16), ("value", np.float16)])
    assert cells["place"].tolist() == [3, 77, 499]
    assert np.allclose(cells["value"].astype(float) * film["scale"], [2e6, 1.0e6, -3e5], rtol=1e-3)
