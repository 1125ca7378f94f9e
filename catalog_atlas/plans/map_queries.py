"""Jobs building the neighbour graph, the learned map and its clusters."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_atlas.operators import kmeans, text
from catalog_atlas.operators.catalog import CATALOG_COLUMNS, catalog_from_state, data_year
from catalog_atlas.operators.density_clusters import density_clusters
from catalog_atlas.operators.fuzzy import fuzzy_graph
from catalog_atlas.operators.film_state import CATALOG_VALUES, current_state
from catalog_atlas.operators.layout import pca_layout, umap_layout
from catalog_atlas.operators.placement import place_films
from catalog_atlas.operators.recommend import map_neighbours
from catalog_atlas.operators.spectral import spectral_layout
from catalog_atlas.operators.vector_knn import N_NEIGHBORS, approximate_knn, exact_knn
from catalog_atlas.plans.catalog_queries import attach_coordinates, catalog, mapped_catalog
from catalog_atlas.plans.text_queries import catalog_tfidf, run_tfidf
from catalog_atlas.session import checkpointed, content_tag, job_dir, materialize
from catalog_atlas.sources import table_store, tables

CLUSTERS = 10
SEED = 42


def catalog_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = catalog_tfidf(spark, tables_dir)
    return checkpointed(text.dense_vectors(t["catalog"], t["weights"], t["vocabulary"]))


def neighbour_graph(vectors: DataFrame, approximate: bool = False) -> DataFrame:
    """The exact neighbour graph, or the approximate one where the caller accepts its recall."""
    return checkpointed(approximate_knn(vectors) if approximate else exact_knn(vectors))


def knn_graph_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exact_knn(catalog_vectors(spark, tables_dir))


def knn_graph_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate_knn(catalog_vectors(spark, tables_dir))


def knn_graph_per_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact neighbours inside each fetch run, on that run's own TF-IDF vectors."""
    t = run_tfidf(spark, tables_dir)
    vectors = text.dense_vectors(t["catalog"], t["weights"], t["vocabulary"], group_cols=("run_id",))
    return exact_knn(vectors, group_cols=("run_id",))


def fuzzy_graph_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fuzzy_graph(exact_knn(catalog_vectors(spark, tables_dir)), N_NEIGHBORS)


def pca_layout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pca_layout(catalog_vectors(spark, tables_dir))


def spectral_layout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start positions from the neighbour graph itself: joined films lie close together."""
    vectors = catalog_vectors(spark, tables_dir)
    return spectral_layout(vectors.select("id"), fuzzy_graph(exact_knn(vectors), N_NEIGHBORS))


def learned_layout(vectors: DataFrame, seed: int = SEED, approximate: bool = False) -> DataFrame:
    """UMAP-style positions for the vectors: graph, PCA start, optimisation."""
    graph = fuzzy_graph(neighbour_graph(vectors, approximate), N_NEIGHBORS)
    return umap_layout(pca_layout(vectors), checkpointed(graph), min_dist=0.1, seed=seed)


def umap_layout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learned_layout(catalog_vectors(spark, tables_dir))


def preservation(knn: DataFrame, points: DataFrame, k: int = N_NEIGHBORS - 1) -> DataFrame:
    """Per film: how many of its vector neighbours are among its ``k`` nearest on the map."""
    on_map = map_neighbours(points.select("id", "x", "y"), k).select(
        "id", F.col("neighbour_id"), F.lit(1).alias("_hit"))
    joined = knn.select("id", "neighbour_id").join(on_map, ["id", "neighbour_id"], "left")
    per = joined.groupBy("id").agg(F.count(F.lit(1)).alias("_n"), F.count("_hit").alias("kept"))
    return points.select("id").join(per, "id", "left").select(
        "id", F.coalesce(F.col("kept"), F.lit(0)).cast("int").alias("kept"),
        (F.col("kept") / F.col("_n")).cast("double").alias("share"))


def neighbour_preservation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    knn = exact_knn(catalog_vectors(spark, tables_dir))
    return preservation(knn, mapped_catalog(spark, tables_dir))


CENTROID_SCHEMA = T.StructType([
    T.StructField("cluster", T.IntegerType()), T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()), T.StructField("size", T.LongType())])


def fit_clusters(points: DataFrame, k: int = CLUSTERS, seed: int = SEED) -> DataFrame:
    """k-means centroids numbered by position, as a small table."""
    result = kmeans.fit(points.select(F.col("id").alias("key"), "x", "y"), k=k, seed=seed)
    rows = [(i, p[0], p[1], int(n)) for i, (p, n, _) in enumerate(result)]
    return points.sparkSession.createDataFrame(rows, CENTROID_SCHEMA)


def kmeans_fit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit_clusters(mapped_catalog(spark, tables_dir))


def map_catalog(spark: SparkSession, catalog_df: DataFrame, stop_words: DataFrame, out_dir: str,
                seed: int = SEED) -> DataFrame:
    """Learn the map of a catalog and write the mapped catalog, vocabulary and centroids."""
    films = checkpointed(catalog_df)
    t = text.tfidf(films, stop_words)
    vocab = materialize(t["vocabulary"], f"{out_dir}/vocabulary")
    vectors = checkpointed(text.dense_vectors(films, t["weights"], vocab))
    points = learned_layout(vectors, seed)
    centres = materialize(fit_clusters(points, CLUSTERS, seed), f"{out_dir}/centroids")
    listed = [(r["x"], r["y"]) for r in centres.orderBy("cluster").collect()]
    assigned = kmeans.assign(points, listed).select("id", "x", "y", F.col("cluster").cast("int"))
    mapped = attach_coordinates(films, assigned)
    return materialize(mapped.select(*CATALOG_COLUMNS, "x", "y", "cluster"), f"{out_dir}/mapped_catalog")


def map_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return map_catalog(spark, catalog(spark, tables_dir), tables.stop_words(spark, tables_dir),
                       job_dir(spark, tables_dir, "map"))


def density_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As many clusters as the learned map has, instead of ten; stragglers belong to none."""
    return density_clusters(map_catalog_job(spark, tables_dir))


#: Films landed from here on find a map that stands.
MAP_FITTED_AT = datetime(2026, 7, 1, tzinfo=timezone.utc)


def standing_map_dir(spark: SparkSession, tables_dir: str, versions: DataFrame, stop_words: DataFrame) -> str:
    """Where the map of these rows is stored: other rows get another map."""
    rows = f"{content_tag(versions, 'version_id')}-{content_tag(stop_words, 'word')}"
    return job_dir(spark, tables_dir, f"standing_map/{rows}")


def standing_map(spark: SparkSession, versions: DataFrame, stop_words: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """The stored map of a catalog: ``mapped_catalog, vocabulary, centroids``. It is fitted if it isn't there yet."""
    if not table_store.is_complete(spark, f"{out_dir}/mapped_catalog"):  # the table written last
        films = catalog_from_state(current_state(versions, CATALOG_VALUES), year=data_year(versions))
        map_catalog(spark, films, stop_words, out_dir)
    return {name: spark.read.parquet(f"{out_dir}/{name}") for name in ("mapped_catalog", "vocabulary", "centroids")}


def place_new_films(films: DataFrame, stored: dict[str, DataFrame], stop_words: DataFrame) -> DataFrame:
    """``id, x, y, cluster, placed`` of a catalog: films of the stored map as they are there, the others placed on it."""
    mapped = stored["mapped_catalog"]
    there = films.select("id").join(mapped.select("id", "x", "y", "cluster"), "id")
    new = checkpointed(films.join(mapped, "id", "left_anti"))
    placed = place_films(new, mapped, stored["vocabulary"], stored["centroids"], stop_words)
    return there.withColumn("placed", F.lit(False)).unionByName(placed.withColumn("placed", F.lit(True)))


def place_new_films_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the map on the films landed by a day, then place the later films on it."""
    stop_words = tables.stop_words(spark, tables_dir)
    before = tables.film_versions(spark, tables_dir).where(F.col("landed_at") < F.lit(MAP_FITTED_AT))
    stored = standing_map(spark, before, stop_words, standing_map_dir(spark, tables_dir, before, stop_words))
    return place_new_films(checkpointed(catalog(spark, tables_dir)), stored, stop_words)
