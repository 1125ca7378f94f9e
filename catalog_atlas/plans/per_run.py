"""The reference flow rebuilt for every landed fetch run, all runs in the same jobs.

Per run: its own catalog from its pages, its own 500-term TF-IDF, exact neighbour
graph, fuzzy graph, PCA start and layout, ten k-means clusters, and closest recent
film lookups. Every operator runs with ``run_id`` as a group key, so the runs share
jobs and shuffles but never each other's vocabulary, neighbours, map or clusters.
A run's catalog is bounded by the pages it fetched, which is what lets the per-run
PCA start fit one numpy SVD per run.

Lookups: every distinct requested title is answered on the map of each run of its locale
that carries it; requests without a locale are asked of all runs. A title that none of
these runs carries gives one row without a run, with status ``not_found``. It isn't
repeated for every run, as runs times unknown titles would grow with their product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_atlas.functions.cleaning import canonical_locale
from catalog_atlas.functions.messages import FOUND, NO_CANDIDATE, NOT_FOUND
from catalog_atlas.operators import kmeans, text
from catalog_atlas.operators.fuzzy import fuzzy_graph
from catalog_atlas.operators.layout import pca_layout_by_group, umap_layout
from catalog_atlas.operators.plane_knn import nearest_on_plane
from catalog_atlas.operators.recommend import distinct_requests
from catalog_atlas.operators.vector_knn import N_NEIGHBORS, exact_knn
from catalog_atlas.session import checkpointed, job_dir, materialize
from catalog_atlas.sources import feed_pages as fp
from catalog_atlas.sources import tables

RUN = ("run_id",)
CLUSTERS = 10
SEED = 42
ANSWER_COLUMNS = ["run_id", "input_title", "n_requests", "status", "id", "title", "distance", "cluster"]


def map_runs(catalogs: DataFrame, stop_words: DataFrame, seed: int = SEED) -> DataFrame:
    """Each run's catalog with its own learned ``x``, ``y`` and ``cluster``."""
    films = checkpointed(catalogs)
    t = text.tfidf(films, stop_words, group_cols=RUN)
    vectors = checkpointed(text.dense_vectors(films, t["weights"], t["vocabulary"], group_cols=RUN))
    graph = checkpointed(fuzzy_graph(checkpointed(exact_knn(vectors, group_cols=RUN)), N_NEIGHBORS,
                                     group_cols=RUN))
    start = pca_layout_by_group(vectors, RUN)
    points = checkpointed(umap_layout(start, graph, min_dist=0.1, seed=seed, group_cols=RUN))
    assigned = kmeans.cluster_by_group(points, "run_id", "id", k=CLUSTERS, seed=seed)
    return films.join(assigned, ["run_id", "id"])


def answer_runs(mapped: DataFrame, requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Closest recent film for every requested title, by run; titles that no run carries are ``not_found``."""
    run_locale = pages.groupBy("run_id").agg(F.min(canonical_locale(F.col("language"))).alias("_loc"))
    asked = (distinct_requests(requests).where(F.col("title").isNotNull())
             .groupBy(canonical_locale(F.col("language")).alias("_loc"), "title")
             .agg(F.count("request_id").alias("n_requests")))
    firsts = mapped.where(F.col("title").isNotNull()).groupBy("run_id", "title").agg(
        F.min_by(F.struct("x", "y"), "pos").alias("_s"))
    carried = firsts.join(run_locale, "run_id").withColumnRenamed("_loc", "_run_loc")
    seeds = checkpointed(carried.join(asked, "title").where(F.col("_loc").isNull() | (F.col("_loc") == F.col("_run_loc")))
                         .groupBy("run_id", "title").agg(F.sum("n_requests").alias("n_requests"), F.first("_s").alias("_s"))
                         .select("run_id", "title", "n_requests", F.col("_s.x").alias("sx"), F.col("_s.y").alias("sy")))
    reached = carried.select("title", F.explode(F.array("_run_loc", F.lit(None))).alias("_loc")).distinct()
    unknown = asked.alias("a").join(reached.alias("r"), (F.col("a.title") == F.col("r.title"))
                                    & F.col("a._loc").eqNullSafe(F.col("r._loc")), "left_anti")
    not_found = unknown.groupBy(F.col("title").alias("input_title")).agg(F.sum("n_requests").alias("n_requests"))
    plane_seeds = seeds.select("run_id", F.col("title").alias("s_key"), F.col("title").alias("s_skip"),
                               F.col("sx").alias("s_x"), F.col("sy").alias("s_y"))
    best = nearest_on_plane(plane_seeds, _pool(mapped), k=1, group_cols=RUN)
    joined = seeds.join(best.select("run_id", F.col("s_key").alias("title"), "c_key", "c_title",
                                    "distance", "c_cluster"), ["run_id", "title"], "left")
    answered = joined.select(
        "run_id", F.col("title").alias("input_title"), "n_requests",
        F.when(F.col("c_key").isNull(), F.lit(NO_CANDIDATE)).otherwise(F.lit(FOUND)).alias("status"),
        F.col("c_key").alias("id"), F.col("c_title").alias("title"), "distance",
        F.col("c_cluster").cast("int").alias("cluster"))
    return answered.unionByName(not_found.withColumn("status", F.lit(NOT_FOUND)), allowMissingColumns=True)


def _pool(mapped: DataFrame) -> DataFrame:
    return mapped.where(F.col("category") == "recent").select(
        "run_id", F.col("id").alias("c_key"), F.col("x").alias("c_x"), F.col("y").alias("c_y"),
        F.col("pos").alias("c_order"), F.col("title").alias("c_title"), F.col("title").alias("c_skip"),
        F.col("cluster").alias("c_cluster"))


def recommend_per_run(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write every run's mapped catalog and its answers; return the answers."""
    pages = tables.feed_pages(spark, tables_dir)
    catalogs = fp.catalog_from_records(fp.ingest(pages))
    mapped = materialize(map_runs(catalogs, tables.stop_words(spark, tables_dir)),
                         f"{out_dir}/mapped_catalogs")
    answers = answer_runs(mapped, tables.title_requests(spark, tables_dir), pages)
    return materialize(answers.select(*ANSWER_COLUMNS), f"{out_dir}/answers")


def recommend_per_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend_per_run(spark, tables_dir, job_dir(spark, tables_dir, "per_run"))

