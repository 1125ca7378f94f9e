"""Stream sources over the landed tables and helpers to run a query to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from catalog_atlas.sources.table_store import path_exists

#: Files count as new however old their modification time is; the source's own limit is a week.
ANY_AGE = "36500d"
#: Size of the files that one micro-batch takes in: the backlog of a first start comes in few batches.
BATCH_BYTES = 1 << 30


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream the files of one table, oldest first, about ``max_bytes`` and at least one file per micro-batch.

    A table is either ``<name>.parquet`` inside ``tables_dir`` or a folder of that name
    holding parquet files; new files landing there are picked up by later batches.
    """
    folder = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(folder).schema
    reader = (spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)
              .option("latestFirst", "false").option("maxFileAge", ANY_AGE))
    if path_exists(spark, f"{folder}/_SUCCESS") or _is_dir(spark, folder):
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Process everything available now, in as many micro-batches as it takes, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:010d}"
