"""The scheduled refresh over streams: it takes in what landed since the last one.

Films and requests are two streams with a checkpoint each. Film versions are merged into the
state first. The map belongs to a version of that state: it is built if the state has moved on,
or if an earlier refresh stopped before it was done, and stands otherwise. Requests not yet
answered are then answered on it. Whatever step a refresh stops at, the next one finds the
finished steps written and goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalog_atlas.operators.catalog import data_year
from catalog_atlas.plans.refresh import published_map
from catalog_atlas.session import content_tag
from catalog_atlas.sources import table_store, tables
from catalog_atlas.streaming.film_state import maintain_state
from catalog_atlas.streaming.lookups import answer_stream

_NO_FILMS = ("pos int, id long, title string, overview string, release_date date, vote_average double, "
             "category string, x double, y double, cluster int")


def current_map(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """The mapped catalog of the newest film state, built if it isn't there yet."""
    versions = table_store.committed_versions(spark, f"{out}/state")
    state = table_store.read_current(spark, f"{out}/state")
    if state is None:
        return spark.createDataFrame([], _NO_FILMS)
    stop_words = tables.stop_words(spark, tables_dir)
    run = f"{out}/maps/state={versions[-1]}-{content_tag(stop_words, 'word')}"
    return published_map(spark, state, data_year(state), stop_words, run)


def refresh_from_streams(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Refresh state, catalog, map and scatter table, answer the new requests and return all answers."""
    maintain_state(spark, tables_dir, f"{out}/state", f"{out}/_films")
    mapped = current_map(spark, tables_dir, out)
    return answer_stream(spark, tables_dir, mapped, f"{out}/answers", f"{out}/_requests")
