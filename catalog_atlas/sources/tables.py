"""Input tables of the film catalog service.

Each table is one parquet dataset under a folder: ``film_versions`` (published film
records, one row per version), ``feed_pages`` (raw landed API responses),
``title_requests`` (lookup requests) and ``stop_words`` (fixed word lists).
Readers return lazy DataFrames so that Catalyst prunes columns and pushes filters
into the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FILM_VERSIONS = "film_versions"
FEED_PAGES = "feed_pages"
TITLE_REQUESTS = "title_requests"
STOP_WORDS = "stop_words"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def film_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FILM_VERSIONS)


def feed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEED_PAGES)


def title_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TITLE_REQUESTS)


def stop_words(spark: SparkSession, tables_dir: str, list_name: str = "english") -> DataFrame:
    """The words of one stop list, one row per word."""
    words = read_table(spark, tables_dir, STOP_WORDS)
    return words.where(words["list"] == list_name).select("word").distinct()
