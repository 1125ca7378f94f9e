"""Current film state and catalog maintained from a stream of published versions.

Every micro-batch logs the newest version of each (film, locale) that it holds, as part
``batch_id + 1`` of the change log, so a replayed batch rewrites the same part. Once the
stream has caught up, the parts that the state table has not taken in yet are merged into
it in one pass. The new state bears the number of the last part in it, which tells a
restart where to go on. So a backlog costs one rewrite of the state however many files it
has, and nothing is kept in memory between batches. Late and repeated rows never win
against a newer version because the merge keeps the maximum by (published_at, version_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalog_atlas.operators import catalog as cat
from catalog_atlas.operators.film_state import STATE_COLUMNS, latest_versions, normalise_versions
from catalog_atlas.sources import table_store
from catalog_atlas.streaming.common import BATCH_BYTES, run_until_caught_up, table_stream


def _log_batch(changes: str):
    def log(versions: DataFrame, batch_id: int) -> None:
        table_store.write_version(latest_versions(normalise_versions(versions)), changes, batch_id + 1)
    return log


def _last_version(spark: SparkSession, table: str) -> int:
    return max(table_store.committed_versions(spark, table), default=0)


def _merge_changes(spark: SparkSession, changes: str, state_table: str) -> None:
    """Upsert the logged changes that the state table doesn't hold yet."""
    merged = _last_version(spark, state_table)
    new = [part for part in table_store.committed_versions(spark, changes) if part > merged]
    if not new:
        return
    rows = spark.read.parquet(*[table_store.version_path(changes, part) for part in new]).select(*STATE_COLUMNS)
    previous = table_store.read_current(spark, state_table)
    if previous is not None:
        rows = rows.unionByName(previous.select(*STATE_COLUMNS))
    table_store.write_version(latest_versions(rows), state_table, new[-1])


def maintain_state(spark: SparkSession, tables_dir: str, state_table: str, checkpoint: str,
                   catalog_table: str | None = None, language: str = cat.DEFAULT_LOCALE,
                   max_bytes: int = BATCH_BYTES) -> None:
    """Run the state (and optionally catalog) stream over everything landed so far."""
    changes = f"{state_table.rstrip('/')}_changes"
    versions = table_stream(spark, tables_dir, "film_versions", max_bytes)
    run_until_caught_up(versions.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_log_batch(changes)))
    _merge_changes(spark, changes, state_table)
    version = _last_version(spark, state_table)
    if catalog_table is not None and _last_version(spark, catalog_table) < version:
        state = table_store.read_current(spark, state_table)
        films = cat.catalog_from_state(state, language=language, year=cat.data_year(state))
        table_store.write_version(films, catalog_table, version)
