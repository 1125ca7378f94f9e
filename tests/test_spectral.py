"""Spectral start positions compared with a dense eigenvalue computation."""

from __future__ import annotations

import numpy as np
import pytest

from catalog_atlas.operators import spectral
from catalog_atlas.operators.spectral import spectral_layout
from catalog_atlas.plans import map_queries as mq
from catalog_atlas.operators.fuzzy import fuzzy_graph
from catalog_atlas.operators.vector_knn import exact_knn

GRAPH = "src long, dst long, weight double"


def check(films, graph):
    """Lengths, right angles and the smallest possible cost."""
    rows = spectral_layout(films, graph).toPandas().sort_values("id")
    at = {film: i for i, film in enumerate(rows["id"])}
    weights = np.zeros((len(at), len(at)))
    for src, dst, weight in graph.collect():
        weights[at[src], at[dst]] = weights[at[dst], at[src]] = weight
    root = np.sqrt(weights.sum(0))
    scaled = np.eye(len(at)) - weights / np.outer(root, root)
    columns = np.column_stack([rows["x"], rows["y"], root / np.linalg.norm(root)])
    assert np.allclose(columns.T @ columns, np.eye(3), atol=1e-6)
    least = np.sort(np.linalg.eigvalsh(scaled))[1:3].sum()
    assert np.trace(columns[:, :2].T @ scaled @ columns[:, :2]) == pytest.approx(least, abs=1e-3)
    return rows


def test_catalog_graph(spark, sf_mid):
    vectors = mq.catalog_vectors(spark, sf_mid)
    graph = mq.checkpointed(fuzzy_graph(exact_knn(vectors)))
    rows = check(vectors, graph)
    again = spectral_layout(vectors.repartition(3), graph.repartition(5)).toPandas().sort_values("id")
    assert np.allclose(rows[["x", "y"]], again[["x", "y"]], atol=1e-9)


@pytest.mark.parametrize("links", [
    [(1, 2, 1.0), (2, 3, 0.5)],
    [(i, i + 1, 1.0) for i in range(60)],  # a path: close eigenvalues
    [(1, 2, 1.0), (2, 3, 1.0), (4, 5, 1.0), (5, 6, 0.5), (7, 8, 1.0), (8, 9, 1.0)],  # three separate parts
], ids=["three", "path", "parts"])
def test_small_graphs(spark, links):
    films = sorted({film for link in links for film in link[:2]})
    check(spark.createDataFrame([(f,) for f in films], "id long"), spark.createDataFrame(links, GRAPH))


def test_close_eigenvalues_settle_in_few_products(spark, monkeypatch):
    calls, product = [], spectral._product
    monkeypatch.setattr(spectral, "_product", lambda *args: calls.append(1) or product(*args))
    links = [(i, i + 1, 1.0) for i in range(60)]
    check(spark.createDataFrame([(f,) for f in range(61)], "id long"), spark.createDataFrame(links, GRAPH))
    assert len(calls) <= 50


def test_two_films_lie_at_zero(spark):
    rows = spectral_layout(spark.createDataFrame([(1,), (2,)], "id long"), spark.createDataFrame([(1, 2, 1.0)], GRAPH))
    assert sorted(map(tuple, rows.collect())) == [(1, 0.0, 0.0), (2, 0.0, 0.0)]
