"""Jobs computing the TF-IDF description of the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalog_atlas.functions.geometry import tie_key
from catalog_atlas.operators import kmeans
from catalog_atlas.operators import text
from catalog_atlas.plans.catalog_queries import catalog, mapped_catalog
from catalog_atlas.session import checkpointed
from catalog_atlas.sources import feed_pages as fp
from catalog_atlas.sources import tables


def catalog_tfidf(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """All TF-IDF tables of the fr-FR catalog, with the catalog itself under ``catalog``."""
    films = catalog(spark, tables_dir)
    out = text.tfidf(films, tables.stop_words(spark, tables_dir))
    out["catalog"] = films
    return out


def overview_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.overview_tokens(catalog(spark, tables_dir), tables.stop_words(spark, tables_dir))


def term_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.term_counts(overview_tokens_job(spark, tables_dir))


def term_idf_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_tfidf(spark, tables_dir)["idf"]


def tfidf_vocabulary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_tfidf(spark, tables_dir)["vocabulary"]


def tfidf_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_tfidf(spark, tables_dir)["weights"]


def dense_tfidf_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = catalog_tfidf(spark, tables_dir)
    return text.dense_vectors(t["catalog"], t["weights"], t["vocabulary"])


def empty_vector_films_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = catalog_tfidf(spark, tables_dir)
    return text.empty_vector_films(t["catalog"], t["tokens"], t["weights"])


def run_catalogs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetch run's own catalog, built from its landed pages."""
    return fp.catalog_from_records(fp.ingest(tables.feed_pages(spark, tables_dir)))


def run_tfidf(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    films = checkpointed(run_catalogs(spark, tables_dir))
    out = text.tfidf(films, tables.stop_words(spark, tables_dir), group_cols=("run_id",))
    out["catalog"] = films
    return out


def tfidf_per_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A separate 500-term TF-IDF fitted on each fetch run's catalog."""
    return run_tfidf(spark, tables_dir)["weights"].select("run_id", "id", "term", "weight")


def top_terms_per_cluster(assigned: DataFrame, weights: DataFrame, n_terms: int = 10) -> DataFrame:
    """The ``n_terms`` terms with the largest summed weight among each cluster's films."""
    sums = (weights.join(assigned.select("id", "cluster"), "id")
            .groupBy("cluster", "term").agg(F.sum("weight").alias("weight_sum")))
    order = Window.partitionBy("cluster").orderBy(tie_key(F.col("weight_sum")).desc(), F.col("term"))
    return (sums.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n_terms)
            .select(F.col("cluster").cast("int"), F.col("rank").cast("int"), "term", "weight_sum"))


def cluster_top_terms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = catalog_tfidf(spark, tables_dir)
    assigned = kmeans.assign(mapped_catalog(spark, tables_dir).drop("cluster"), kmeans.FIXED_CENTROIDS)
    return top_terms_per_cluster(assigned, t["weights"])
