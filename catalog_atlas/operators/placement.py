"""Place new films on a map that stands, without moving the films already there.

A new film's vector uses the vocabulary and idf that the map was fitted with. Its nearest
fitted films pull it with the weights of the map's own neighbour graph. It starts at the
neighbour where the pull is strongest and moves to the point where all pulls are in balance.
A pull fades within the radius that so many neighbours fill on the map, so the film ends among
those of its neighbours that lie together rather than between distant groups. Nothing but the
stored map enters, so that no new film depends on another.

A film without any term of the vocabulary goes where the fitted films without one are, or
else, like a film that shares no term with any fitted film, to the middle of the map.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_atlas.operators import kmeans, text
from catalog_atlas.operators.fuzzy import directed_weights
from catalog_atlas.operators.similar_text import most_similar, sparse_vectors
from catalog_atlas.operators.vector_knn import N_NEIGHBORS
from catalog_atlas.session import ship_with_tasks

STEPS = 60
#: Places are given to so many decimals, which hides the order of floating-point sums.
DECIMALS = 9


def balanced_point(xs: np.ndarray, ys: np.ndarray, pulls: np.ndarray, reach: float) -> tuple[float, float]:
    """Where the pulls of the neighbours on a point among them are in balance."""
    def strength(x: float, y: float) -> np.ndarray:
        return pulls * np.exp(-((xs - x) ** 2 + (ys - y) ** 2) / (2 * reach * reach))

    start = int(np.argmax([strength(x, y).sum() for x, y in zip(xs, ys)]))
    x, y = xs[start], ys[start]
    for _ in range(STEPS):
        share = strength(x, y)
        x, y = (share * xs).sum() / share.sum(), (share * ys).sum() / share.sum()
    return float(x), float(y)


def _vectors(films: DataFrame, vocabulary: DataFrame, stop_words: DataFrame) -> DataFrame:
    counts = text.term_counts(text.overview_tokens(films, stop_words))
    return sparse_vectors(text.tfidf_weights(counts, vocabulary), vocabulary)


def place_films(films: DataFrame, mapped: DataFrame, vocabulary: DataFrame, centroids: DataFrame,
                stop_words: DataFrame) -> DataFrame:
    """``id, x, y, cluster`` of ``films``, none of which is in the fitted map ``mapped``."""
    fitted = mapped.select("id", "x", "y").join(_vectors(mapped, vocabulary, stop_words), "id", "left")
    new = films.select("id").join(_vectors(films, vocabulary, stop_words), "id", "left")
    no_title, no_least = F.lit(None).cast("string"), F.lit(None).cast("double")
    width = (vocabulary.agg(F.max("index")).first()[0] or 0) + 1
    similar = most_similar(
        new.where("terms IS NOT NULL").select(F.col("id").alias("s_key"), no_title.alias("s_title"), "terms", "weights", no_least.alias("least")),
        fitted.where("terms IS NOT NULL").select(
            F.col("id").alias("c_key"), no_title.alias("c_title"), F.col("id").alias("c_order"), "terms", "weights"),
        width, N_NEIGHBORS - 1)
    # Vectors have length 1, so the distance follows from the product.
    pairs = similar.select(F.col("s_key").alias("id"), F.explode("matches").alias("_m")).select(
        "id", F.col("_m.c_key").alias("neighbour_id"), F.sqrt(F.greatest(2 - 2 * F.col("_m.similarity"), F.lit(0.0))).alias("distance"))
    pulls = directed_weights(pairs, N_NEIGHBORS).select(F.col("src").alias("_new"), F.col("dst").alias("id"), "w")
    placed_by = pulls.join(mapped.select("id", "x", "y"), "id").groupBy("_new").agg(
        F.sort_array(F.collect_list(F.struct("id", "x", "y", "w"))).alias("_n"))  # at most 14 each
    middle = fitted.agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.stddev_pop("x") * F.stddev_pop("y")).alias("spread"),
        *[F.avg(axis).alias(axis) for axis in ("x", "y")],
        *[F.avg(F.when(F.col("terms").isNull(), F.col(axis))).alias(f"e{axis}") for axis in ("x", "y")]).first()
    reach = max((middle["spread"] or 0.0) * math.sqrt(N_NEIGHBORS / max(middle["n"], 1)), 1e-6)
    ship_with_tasks(__name__)

    @F.pandas_udf("struct<x: double, y: double>")
    def balance(xs: pd.Series, ys: pd.Series, ws: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([balanced_point(*neighbours, reach) for neighbours in zip(xs, ys, ws)], columns=["x", "y"])

    points = placed_by.select(F.col("_new").alias("id"), balance("_n.x", "_n.y", "_n.w").alias("_p"))

    def place(axis: str) -> Column:
        centre = middle[axis] or 0.0
        blank = centre if middle[f"e{axis}"] is None else middle[f"e{axis}"]
        otherwise = F.when(F.col("terms").isNull(), F.lit(blank)).otherwise(F.lit(centre))
        return F.round(F.coalesce(F.col(f"_p.{axis}"), otherwise), DECIMALS).alias(axis)

    located = new.join(points, "id", "left").select("id", place("x"), place("y"))
    centres = [(r["x"], r["y"]) for r in centroids.orderBy("cluster").collect()]
    return kmeans.assign(located, centres).select("id", "x", "y", F.col("cluster").cast("int").alias("cluster"))
