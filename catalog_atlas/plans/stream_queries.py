"""Streaming jobs over a folder of landed tables, run until they have caught up.

Progress and outputs live in stable folders per input, so calling a job again
resumes from its checkpoint and only processes files that landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalog_atlas.operators.catalog import CATALOG_COLUMNS
from catalog_atlas.operators.film_state import STATE_COLUMNS
from catalog_atlas.plans.catalog_queries import mapped_catalog
from catalog_atlas.session import job_dir, materialize
from catalog_atlas.sources import table_store
from catalog_atlas.streaming.feed_pages import ingest_stream
from catalog_atlas.streaming.film_state import maintain_state
from catalog_atlas.streaming.lookups import answer_stream
from catalog_atlas.streaming.nightly import refresh_from_streams


def stream_upsert_film_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_dir(spark, tables_dir, "stream_film_state")
    maintain_state(spark, tables_dir, f"{root}/state", f"{root}/_checkpoint")
    state = table_store.read_current(spark, f"{root}/state")
    return state.select(*STATE_COLUMNS)


def stream_catalog_from_films_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_dir(spark, tables_dir, "stream_catalog")
    maintain_state(spark, tables_dir, f"{root}/state", f"{root}/_checkpoint",
                   catalog_table=f"{root}/catalog")
    return table_store.read_current(spark, f"{root}/catalog").select(*CATALOG_COLUMNS)


def stream_ingest_feed_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_dir(spark, tables_dir, "stream_feed_ingest")
    return ingest_stream(spark, tables_dir, f"{root}/log", f"{root}/_checkpoint")


def stream_closest_recent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer title requests on one map, built at the first start and kept from then on."""
    root = job_dir(spark, tables_dir, "stream_lookups")
    fixed = f"{root}/mapped_catalog"
    mapped = spark.read.parquet(fixed) if table_store.is_complete(spark, fixed) else materialize(
        mapped_catalog(spark, tables_dir), fixed)
    return answer_stream(spark, tables_dir, mapped, f"{root}/answers", f"{root}/_checkpoint")


def stream_nightly_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh_from_streams(spark, tables_dir, job_dir(spark, tables_dir, "stream_nightly"))
