"""How well recommendations on the two-dimensional map agree with the synopses themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_atlas.operators.recommend import candidate_pool, closest_recent_all
from catalog_atlas.operators.similar_text import DECIMALS, most_similar, sparse_vectors
from catalog_atlas.plans.map_queries import map_catalog_job
from catalog_atlas.plans.text_queries import catalog_tfidf
from catalog_atlas.session import checkpointed


def pair_similarity(pairs: DataFrame, weights: DataFrame) -> DataFrame:
    """``id, match_id, similarity`` of every pair; 0 for films without a common term.

    Joined by film and term, so that a film recommended very often is spread over its terms.
    """
    own = pairs.join(weights, "id").select("id", "match_id", "term", F.col("weight").alias("_w"))
    other = weights.select(F.col("id").alias("match_id"), "term", "weight")
    shared = own.join(other, ["match_id", "term"]).groupBy("id").agg(F.sum(F.col("_w") * F.col("weight")).alias("_s"))
    return pairs.join(shared, "id", "left").select(
        "id", "match_id", F.round(F.coalesce("_s", F.lit(0.0)), DECIMALS).alias("similarity"))


def recommendation_quality(mapped: DataFrame, weights: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per film: the recent film with the most similar synopsis, and the map's choice and its rank by that measure.

    Without any candidate all columns but ``id`` are NULL; a film similar to no candidate has no
    text match. Similarities are rounded to 9 decimals.
    """
    on_map = closest_recent_all(mapped).where("match_id IS NOT NULL").select("id", "match_id")
    chosen = checkpointed(pair_similarity(on_map, weights))
    vectors = checkpointed(sparse_vectors(weights, vocabulary))
    titles = mapped.select("id", "title")
    asking = chosen.join(vectors, "id").join(titles, "id").select(
        F.col("id").alias("s_key"), F.col("title").alias("s_title"), "terms", "weights", F.col("similarity").alias("least"))
    pool = candidate_pool(mapped).select("c_key", "c_title", "c_order")
    candidates = pool.join(vectors.withColumnRenamed("id", "c_key"), "c_key")
    width = (vocabulary.agg(F.max("index")).first()[0] or 0) + 1
    best = most_similar(asking, candidates, width, 1).select(F.col("s_key").alias("id"), F.col("matches")[0].alias("_m"), "above")
    return mapped.select("id").join(chosen, "id", "left").join(best, "id", "left").select(
        "id", F.col("_m.c_key").alias("text_match_id"),
        F.when(F.col("match_id").isNotNull(), F.coalesce("_m.similarity", F.lit(0.0))).alias("text_similarity"),
        F.col("match_id").alias("map_match_id"), F.col("similarity").alias("map_similarity"),
        F.when(F.col("match_id").isNotNull(), 1 + F.coalesce("above", F.lit(0))).cast("long").alias("text_rank"))


def recommendation_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    text = catalog_tfidf(spark, tables_dir)
    weights, vocabulary = checkpointed(text["weights"]), checkpointed(text["vocabulary"])
    return recommendation_quality(map_catalog_job(spark, tables_dir), weights, vocabulary)
