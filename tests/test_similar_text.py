"""Placement of new films on a standing map, and the map's choices against the synopses."""

from __future__ import annotations

import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from catalog_atlas.operators import similar_text
from catalog_atlas.operators.text import tfidf
from catalog_atlas.plans import map_queries, quality_queries
from catalog_atlas.session import checkpointed
from catalog_atlas.sources import tables


def invented_catalog(seed: int, n: int, vocabulary: int = 60) -> list[tuple]:
    """Films with a few words each from several topics, shared and missing titles, some without any word."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        topic = rng.randrange(5) * vocabulary // 8
        words = [f"word{topic + int(rng.expovariate(0.2)) % vocabulary}" for _ in range(rng.choice([0, 1, 3, 8, 15]))]
        title = rng.choice([None, "Same", f"Film {i}", f"Film {i}"])
        rows.append((i, 1000 + (i * 7) % n, title, " ".join(words), None, 5.0, rng.choice(["popular", "recent", "recent"]),
                     rng.random() * 10, rng.random() * 10, i % 10))
    return rows


SCHEMA = ("pos int, id long, title string, overview string, release_date date, vote_average double, category string, "
          "x double, y double, cluster int")


def quality_by_comparing_all(mapped, weights) -> dict[int, tuple]:
    """``recommendation_quality`` from a matrix of all products."""
    ids, terms = mapped["id"].tolist(), sorted(set(weights["term"]))
    matrix = np.zeros((len(ids), len(terms)))
    matrix[[ids.index(i) for i in weights["id"]], [terms.index(t) for t in weights["term"]]] = weights["weight"]
    products = np.round(matrix @ matrix.T, 9)
    out, rows = {}, list(mapped.itertuples(index=False))
    for i, film in enumerate(rows):
        pool = [j for j, other in enumerate(rows) if other.category == "recent" and other.id != film.id
                and (film.title is None or other.title is None or film.title != other.title)]
        if not pool:
            out[film.id] = (None,) * 5
            continue
        near = min(pool, key=lambda j: (round(float(np.hypot(rows[j].x - film.x, rows[j].y - film.y)), 9), rows[j].pos))
        best = min(pool, key=lambda j: (-products[i, j], rows[j].pos))
        top = products[i, best]
        out[film.id] = (rows[best].id if top > 0 else None, top, rows[near].id, products[i, near],
                        1 + sum(products[i, j] > products[i, near] for j in pool))
    return out


@pytest.mark.parametrize("block, group", [(4096, 128), (40, 6)])
def test_quality_equals_a_comparison_of_all_films(spark, sf_small, monkeypatch, block, group):
    monkeypatch.setattr(similar_text, "BLOCK_ROWS", block)
    monkeypatch.setattr(similar_text, "GROUP_ROWS", group)
    mapped = spark.createDataFrame(invented_catalog(3, 130), SCHEMA)
    text = tfidf(mapped, tables.stop_words(spark, sf_small), max_features=50)
    weights = checkpointed(text["weights"])
    found = quality_queries.recommendation_quality(mapped, weights, text["vocabulary"])
    assert found.columns == ["id", "text_match_id", "text_similarity", "map_match_id", "map_similarity", "text_rank"]
    want = quality_by_comparing_all(mapped.toPandas().astype({"title": object}).replace({np.nan: None}), weights.toPandas())
    got = {r.id: tuple(r)[1:] for r in found.collect()}
    assert got.keys() == want.keys()
    for film, row in got.items():
        assert row == pytest.approx(want[film], abs=2e-9), film
    assert any(r[4] > 1 for r in got.values()) and any(r[0] is None for r in got.values())


def test_only_lists_that_change_are_sorted(monkeypatch):
    rng, n = np.random.default_rng(2), 600
    terms = [np.unique(rng.integers(0, 60, 8)) for _ in range(2 * n)]
    weights = [np.full(len(t), len(t) ** -0.5) for t in terms]
    asking = pd.DataFrame({"s_key": range(n), "s_title": None, "terms": terms[:n], "weights": weights[:n], "least": np.nan})
    others = pd.DataFrame({"c_key": range(n, 2 * n), "c_title": None, "c_order": range(n), "terms": terms[n:], "weights": weights[n:]})
    real, sizes = np.lexsort, []
    monkeypatch.setattr(similar_text, "GROUP_ROWS", 20)
    monkeypatch.setattr(np, "lexsort", lambda keys, axis=-1: sizes.append(len(keys[0]) if np.ndim(keys[0]) > 1 else 0) or real(keys, axis=axis))
    similar_text._compare(asking, others, 60, 1)
    assert sum(sizes) < n * 30 / 3  # there are 30 groups


def test_quality_without_candidates(spark, sf_small):
    rows = [(i, i, "Same", "lonely word", None, 1.0, "recent", 0.0, 0.0, 0) for i in range(3)]
    mapped = spark.createDataFrame(rows, SCHEMA)
    text = tfidf(mapped, tables.stop_words(spark, sf_small))
    found = quality_queries.recommendation_quality(mapped, text["weights"], text["vocabulary"]).collect()
    assert sorted(map(tuple, found)) == [(i, *[None] * 5) for i in range(3)]


@pytest.fixture(scope="module")
def placed(spark, sf_mid):
    """The map of the films landed first, the whole catalog, and all its films on that map."""
    stop_words = tables.stop_words(spark, sf_mid)
    result = checkpointed(map_queries.place_new_films_job(spark, sf_mid))
    before = tables.film_versions(spark, sf_mid).where(F.col("landed_at") < F.lit(map_queries.MAP_FITTED_AT))
    out_dir = map_queries.standing_map_dir(spark, sf_mid, before, stop_words)
    return result, map_queries.standing_map(spark, before, stop_words, out_dir), stop_words


def test_fitted_films_stay_and_new_ones_arrive(spark, sf_mid, placed):
    result, stored, _ = placed
    films = map_queries.catalog(spark, sf_mid)
    rows = {r.id: r for r in result.collect()}
    fitted = {r.id: r for r in stored["mapped_catalog"].collect()}
    assert sorted(rows) == sorted(r.id for r in films.select("id").collect())
    centres = [(r.x, r.y) for r in stored["centroids"].orderBy("cluster").collect()]
    for film, row in rows.items():
        assert row.placed == (film not in fitted) and np.isfinite([row.x, row.y]).all()
        if row.placed:
            assert row.cluster == int(np.argmin([np.hypot(x - row.x, y - row.y) for x, y in centres]))
        else:
            assert (row.x, row.y, row.cluster) == (fitted[film].x, fitted[film].y, fitted[film].cluster)
    assert sum(r.placed for r in rows.values()) > 10


def test_a_film_is_placed_alone_as_among_others(spark, sf_mid, placed):
    result, stored, stop_words = placed
    films = checkpointed(map_queries.catalog(spark, sf_mid).join(result.where("placed"), "id", "left_semi"))
    some = films.where("id % 3 = 0").unionByName(films.limit(1).withColumn("id", F.lit(-1).cast("long")).withColumn("overview", F.lit("")))
    alone = {r.id: tuple(r) for r in map_queries.place_films(
        some.repartition(5), stored["mapped_catalog"], stored["vocabulary"], stored["centroids"], stop_words).collect()}
    together = {r.id: (r.id, r.x, r.y, r.cluster) for r in result.collect()}
    assert len(alone) > 3 and np.isfinite(alone.pop(-1)).all()
    assert all(together[film] == row for film, row in alone.items())


def test_new_films_land_among_films_they_resemble(spark, sf_mid):
    """Of a placed film's nearest films by synopsis, more are near on the map than for exchanged places."""
    large = os.path.join(os.path.dirname(sf_mid), "sf0.1")
    stop_words = tables.stop_words(spark, large)
    result = map_queries.place_new_films_job(spark, large).toPandas().set_index("id")
    films = checkpointed(map_queries.catalog(spark, large))
    weights = tfidf(films, stop_words)["weights"].toPandas().pivot(index="id", columns="term", values="weight").fillna(0.0)
    both = result.join(weights, how="inner")
    new, old = both[both["placed"]], both[~both["placed"]]
    products = new[weights.columns].to_numpy() @ old[weights.columns].to_numpy().T
    similar = np.argsort(-products, axis=1, kind="stable")[:, :14]

    def share(points: np.ndarray) -> float:
        away = np.hypot(*(points[:, None, :] - old[["x", "y"]].to_numpy()[None]).transpose(2, 0, 1))
        near = np.argsort(away, axis=1, kind="stable")[:, :14]
        return float(np.mean([len(set(a) & set(b)) / 14 for a, b in zip(similar, near)]))

    points = new[["x", "y"]].to_numpy()
    assert len(new) >= 100
    assert share(points) > 2 * share(np.random.default_rng(0).permutation(points))
