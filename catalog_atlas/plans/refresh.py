"""The scheduled refresh: state, catalog, learned map, scatter export and answers.

Every step writes its output under a folder named after the rows that it reads and is
skipped when that output already committed. A restart on the same data therefore resumes
after the last completed write, new or late film versions start a new run, and new
requests alone are answered on the map that stands.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from catalog_atlas.operators import catalog as cat
from catalog_atlas.operators.film_state import merge_state
from catalog_atlas.operators.recommend import ANSWER_COLUMNS, closest_recent
from catalog_atlas.plans.catalog_queries import scatter_table
from catalog_atlas.plans.map_queries import map_catalog
from catalog_atlas.session import content_tag, job_dir
from catalog_atlas.sources import table_store, tables


def _step(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Read a committed step output, or build and write it."""
    if not table_store.is_complete(spark, path):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def published_map(spark: SparkSession, state: DataFrame, year: int | None, stop_words: DataFrame, run: str) -> DataFrame:
    """The mapped catalog of a film state. Catalog, map and scatter table are written under ``run`` once."""
    films = _step(spark, f"{run}/catalog", lambda: cat.catalog_from_state(state, year=year))
    map_dir = f"{run}/map"
    if table_store.is_complete(spark, f"{map_dir}/mapped_catalog"):
        mapped = spark.read.parquet(f"{map_dir}/mapped_catalog")
    else:
        mapped = map_catalog(spark, films, stop_words, map_dir)
    _step(spark, f"{run}/scatter_table", lambda: scatter_table(mapped))
    return mapped


def nightly_refresh(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Refresh everything from the landed tables and answer every title request."""
    versions = tables.film_versions(spark, tables_dir)
    stop_words = tables.stop_words(spark, tables_dir)
    run = f"{out_dir}/run={content_tag(versions, 'version_id')}-{content_tag(stop_words, 'word')}"
    state_table = f"{out_dir}/film_state"

    def upsert() -> DataFrame:
        merged = merge_state(table_store.read_current(spark, state_table), versions)
        return table_store.write_next(merged, state_table)

    state = _step(spark, f"{run}/state", upsert)
    mapped = published_map(spark, state, cat.data_year(versions), stop_words, run)
    requests = tables.title_requests(spark, tables_dir)
    answers = _step(spark, f"{run}/answers/{content_tag(requests, 'request_id')}", lambda: closest_recent(requests, mapped))
    return answers.select(*ANSWER_COLUMNS)


def nightly_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nightly_refresh(spark, tables_dir, job_dir(spark, tables_dir, "nightly"))
