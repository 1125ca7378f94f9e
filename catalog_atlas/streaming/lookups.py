"""Title requests answered as they stream in, each request id exactly once.

Answers are an append-only table with one part per micro-batch. A request that the parts of
earlier micro-batches hold is a repeated or late copy and is left out, so the table itself is
the memory of the stream. A micro-batch that runs again after a failure keeps its part if
that was written whole: an answer once given never changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_atlas.operators.recommend import ANSWER_COLUMNS, closest_recent, distinct_requests
from catalog_atlas.session import scratch_dir
from catalog_atlas.sources.table_store import is_complete, path_exists
from catalog_atlas.streaming.common import BATCH_BYTES, batch_path, run_until_caught_up, table_stream

ANSWERS = ("request_id long, input_title string, status string, id long, title string, distance double, "
           "cluster int, batch long")


def answers_so_far(spark: SparkSession, out: str) -> DataFrame:
    """All answers given, with the micro-batch of each."""
    if not path_exists(spark, out):
        return spark.createDataFrame([], ANSWERS)
    return spark.read.schema(ANSWERS).parquet(out)


def answer_stream(spark: SparkSession, tables_dir: str, mapped: DataFrame, out: str,
                  checkpoint: str, max_bytes: int = BATCH_BYTES) -> DataFrame:
    """Run the lookup stream over everything landed so far and return all answers."""
    def answer(batch: DataFrame, batch_id: int) -> None:
        part = batch_path(out, batch_id)
        if is_complete(spark, part):
            return
        earlier = answers_so_far(spark, out).where(F.col("batch") < batch_id)
        new = distinct_requests(batch).select("request_id", "title").join(earlier, "request_id", "left_anti")
        # Every step of the search reads the requests. From a file they are reduced once, and the
        # steps run in the caller's session, with the adaptive plans that a stream's own session may lack.
        asked = scratch_dir(spark, "requests")
        new.write.parquet(asked)
        closest_recent(spark.read.parquet(asked), mapped).write.mode("overwrite").parquet(part)

    requests = table_stream(spark, tables_dir, "title_requests", max_bytes)
    run_until_caught_up(requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(answer))
    return answers_so_far(spark, out).select(*ANSWER_COLUMNS)
