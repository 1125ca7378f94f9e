"""Landed pages ingested as a stream.

Every micro-batch logs, under its batch id, the header of each usable fetch
(page key, fetch id, request time), the records of those fetches and the unusable
fetches with their reason. The records table is the log compacted: per page the
fetch requested last (ties to the larger fetch id) wins, whatever order fetches
arrived in, so a late retry replaces a page's records only if it is newer. Nothing
is kept in memory between batches; a replayed batch rewrites its own log files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_atlas.session import materialize
from catalog_atlas.sources import feed_pages as fp
from catalog_atlas.sources.table_store import path_exists
from catalog_atlas.streaming.common import BATCH_BYTES, batch_path, run_until_caught_up, table_stream


def _log_batch(out: str):
    def log(pages: DataFrame, batch_id: int) -> None:
        classified = fp.classify(pages).dropDuplicates(["fetch_id"])
        usable = classified.where(F.col("outcome") == fp.OK)
        usable.select(*fp.PAGE_KEY, "fetch_id", "requested_at").write.mode("overwrite").parquet(
            batch_path(f"{out}/fetches", batch_id))
        fp.page_records(usable.select(*fp.PAGE_KEY, "fetch_id", "language", "results")).write.mode(
            "overwrite").parquet(batch_path(f"{out}/records_log", batch_id))
        (classified.where(F.col("outcome") != fp.OK).drop("results", "n_results")
         .withColumnRenamed("outcome", "reason").write.mode("overwrite")
         .parquet(batch_path(f"{out}/quarantine", batch_id)))
    return log


def compact(spark: SparkSession, out: str) -> DataFrame:
    """The records table: records of the winning fetch of every page seen so far."""
    if not path_exists(spark, f"{out}/fetches"):
        fields = ", ".join(f"{name} {kind}" for name, kind in fp.RECORD_FIELDS)
        return spark.createDataFrame(
            [], f"fetch_id long, run_id long, endpoint string, language string, page int, position int, {fields}")
    fetches = spark.read.parquet(f"{out}/fetches")
    winners = fetches.groupBy(*fp.PAGE_KEY).agg(
        F.max_by("fetch_id", F.struct("requested_at", "fetch_id")).alias("fetch_id"))
    records = spark.read.parquet(f"{out}/records_log")
    kept = records.join(winners.select("fetch_id"), "fetch_id", "left_semi").dropDuplicates(
        ["run_id", "endpoint", "page", "position"])
    return materialize(kept.select(*fp.RECORD_COLUMNS), f"{out}/records")


def ingest_stream(spark: SparkSession, tables_dir: str, out: str, checkpoint: str,
                  max_bytes: int = BATCH_BYTES) -> DataFrame:
    """Run the ingest stream over everything landed so far and return the records table."""
    pages = table_stream(spark, tables_dir, "feed_pages", max_bytes)
    writer = pages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_log_batch(out))
    run_until_caught_up(writer)
    return compact(spark, out)
