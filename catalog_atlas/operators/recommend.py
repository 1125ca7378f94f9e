"""Closest recent film lookups on the map.

A lookup starts from the seed film: the first catalog row (lowest ``pos``) whose
title equals the requested title exactly, in either category. Candidates are the
recent films whose title differs from the requested one (a NULL title differs from
every title). The answer is the candidate nearest to the seed on the map, equal
distances going to the candidate first in catalog order. The answer's cluster is
reported, not the seed's.

Requests are reduced to distinct titles before any geometry, so a title asked by a
large share of all requests is answered once; answers are joined back at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_atlas.functions.messages import FOUND, NO_CANDIDATE, NOT_FOUND, describe_match
from catalog_atlas.operators.catalog import POPULAR, RECENT
from catalog_atlas.operators.plane_knn import nearest_on_plane

ANSWER_COLUMNS = ["request_id", "input_title", "status", "id", "title", "distance", "cluster"]


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id; rows repeated on arrival are copies."""
    return requests.dropDuplicates(["request_id"])


def seeds_by_title(mapped: DataFrame) -> DataFrame:
    """For every catalog title, the point of its first catalog row."""
    first = F.min_by(F.struct("id", "x", "y"), "pos")
    return (mapped.where(F.col("title").isNotNull()).groupBy("title").agg(first.alias("_s"))
            .select("title", F.col("_s.id").alias("seed_id"), F.col("_s.x").alias("x"),
                    F.col("_s.y").alias("y")))


def title_exists(titles: DataFrame, catalog: DataFrame, title_col: str = "title") -> tuple[DataFrame, DataFrame]:
    """Split distinct titles into those some catalog row carries exactly and the others."""
    known = catalog.where(F.col("title").isNotNull()).select(F.col("title").alias(title_col)).distinct()
    return (titles.join(known, title_col, "left_semi"), titles.join(known, title_col, "left_anti"))


def candidate_pool(mapped: DataFrame, category: str = RECENT) -> DataFrame:
    """Catalog rows that may be recommended, in the column layout of the plane search."""
    return mapped.where(F.col("category") == category).select(
        F.col("id").alias("c_key"), F.col("x").alias("c_x"), F.col("y").alias("c_y"),
        F.col("pos").alias("c_order"), F.col("title").alias("c_title"), F.col("title").alias("c_skip"),
        F.col("cluster").alias("c_cluster"))


def resolve_seeds(requests: DataFrame, mapped: DataFrame) -> DataFrame:
    """Per distinct non-NULL requested title: its seed film and point, or ``not_found``."""
    asked = (distinct_requests(requests).where(F.col("title").isNotNull()).groupBy("title")
             .agg(F.count("request_id").alias("n_requests")))
    seeds = seeds_by_title(mapped)
    joined = asked.join(seeds, "title", "left")
    return joined.select(
        F.col("title").alias("input_title"),
        F.when(F.col("seed_id").isNotNull(), F.lit(FOUND)).otherwise(F.lit(NOT_FOUND)).alias("status"),
        "seed_id", "x", "y", "n_requests")


def closest_by_title(titles: DataFrame, mapped: DataFrame) -> DataFrame:
    """Closest eligible recent film for each distinct title in ``titles`` (column ``title``)."""
    seeds = titles.join(seeds_by_title(mapped), "title").select(
        F.col("title").alias("s_key"), F.col("title").alias("s_skip"),
        F.col("x").alias("s_x"), F.col("y").alias("s_y"))
    best = nearest_on_plane(seeds, candidate_pool(mapped), k=1)
    return best.select(F.col("s_key").alias("title"), F.col("c_key").alias("match_id"),
                       F.col("c_title").alias("match_title"), "distance",
                       F.col("c_cluster").alias("match_cluster"))


def closest_recent(requests: DataFrame, mapped: DataFrame) -> DataFrame:
    """Answer every request id with the closest recent film, or a status saying why not."""
    reqs = distinct_requests(requests).select("request_id", "title")
    titles = reqs.where(F.col("title").isNotNull()).select("title").distinct()
    known = seeds_by_title(mapped).select("title")
    answers = titles.join(known, "title", "left_semi")
    best = closest_by_title(answers, mapped)
    per_title = answers.withColumn("_known", F.lit(True)).join(best, "title", "left")
    joined = reqs.join(per_title, "title", "left")
    status = (F.when(F.col("_known").isNull(), F.lit(NOT_FOUND))
              .when(F.col("match_id").isNull(), F.lit(NO_CANDIDATE)).otherwise(F.lit(FOUND)))
    return joined.select(
        "request_id", F.col("title").alias("input_title"), status.alias("status"),
        F.col("match_id").alias("id"), F.col("match_title").alias("title"),
        "distance", F.col("match_cluster").alias("cluster"))


def describe_matches(answers: DataFrame) -> DataFrame:
    """The printed sentence of each answer."""
    return answers.select("request_id", "status", describe_match(
        F.col("status"), F.col("input_title"), F.col("title"), F.col("cluster"),
        F.col("distance")).alias("message"))


def unmatched_titles(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Requested titles that no catalog title equals, with demand and first request time."""
    asked = (distinct_requests(requests).where(F.col("title").isNotNull()).groupBy("title")
             .agg(F.count("request_id").alias("n_requests"),
                  F.min("requested_at").alias("first_requested_at")))
    _, missing = title_exists(asked, catalog)
    return missing.select(F.col("title").alias("input_title"), "n_requests", "first_requested_at")


def closest_recent_all(mapped: DataFrame) -> DataFrame:
    """For every catalog film, the nearest recent film other than itself with another title."""
    # A film without a title differs from all others, but not from itself.
    same = F.struct("title", F.when(F.col("title").isNull(), F.col("id")).alias("id"))
    seeds = mapped.select(F.col("id").alias("s_key"), same.alias("s_skip"),
                          F.col("x").alias("s_x"), F.col("y").alias("s_y"))
    pool = candidate_pool(mapped).withColumn("c_skip", F.struct(
        F.col("c_title").alias("title"), F.when(F.col("c_title").isNull(), F.col("c_key")).alias("id")))
    best = nearest_on_plane(seeds, pool, k=1)
    return mapped.select(F.col("id")).join(
        best.select(F.col("s_key").alias("id"), F.col("c_key").alias("match_id"), "distance"),
        "id", "left")


def recent_top_k(mapped: DataFrame, k: int = 5) -> DataFrame:
    """For every popular film, its ``k`` nearest recent films with another title, ranked."""
    seeds = mapped.where(F.col("category") == POPULAR).select(
        F.col("id").alias("s_key"), F.col("title").alias("s_skip"),
        F.col("x").alias("s_x"), F.col("y").alias("s_y"))
    best = nearest_on_plane(seeds, candidate_pool(mapped), k=k)
    return best.select(F.col("s_key").alias("id"), F.col("rank").cast("int").alias("rank"),
                       F.col("c_key").alias("match_id"), "distance")


def map_neighbours(points: DataFrame, k: int = 14) -> DataFrame:
    """The ``k`` nearest other films of every film on the map, ties to the lower id."""
    seeds = points.select(F.col("id").alias("s_key"), F.col("id").alias("s_skip"),
                          F.col("x").alias("s_x"), F.col("y").alias("s_y"))
    cands = points.select(F.col("id").alias("c_key"), F.col("id").alias("c_skip"), F.col("x").alias("c_x"),
                          F.col("y").alias("c_y"), F.col("id").alias("c_order"))
    best = nearest_on_plane(seeds, cands, k=k)
    return best.select(F.col("s_key").alias("id"), F.col("rank").cast("int").alias("rank"),
                       F.col("c_key").alias("neighbour_id"), "distance")
