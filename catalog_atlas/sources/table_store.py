"""Snapshot tables: a folder of numbered parquet versions.

Plain parquet cannot be updated in place, so an upserted table is written as a new
version ``v=<n>`` beside the previous ones and readers take the newest version that
finished writing (its ``_SUCCESS`` marker exists). A writer that dies halfway leaves
an unfinished folder that readers ignore, so a restart simply writes it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (``_SUCCESS`` is present)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    fs, hpath, jvm = _fs_and_path(spark, table)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[len(_PREFIX):]))
    return sorted(found)


def version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/{_PREFIX}{version:08d}"


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest committed version of ``table``, or None if there is none yet."""
    versions = committed_versions(spark, table)
    if not versions:
        return None
    return spark.read.parquet(version_path(table, versions[-1]))


def write_next(df: DataFrame, table: str) -> DataFrame:
    """Commit ``df`` as the next version of ``table`` and return it read back."""
    spark = df.sparkSession
    versions = committed_versions(spark, table)
    path = version_path(table, (versions[-1] + 1) if versions else 1)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_version(df: DataFrame, table: str, version: int) -> DataFrame:
    """Write ``df`` as exactly version ``version`` (rewriting it if a retry gets here again)."""
    path = version_path(table, version)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
