"""Where jobs keep their intermediate and output tables.

Jobs write under the shared folder that the cluster names in ``spark.checkpoint.dir``
so that every executor can read what another one wrote and a lost executor never
loses a materialised step. The folder is read from the session; nothing here
invents one.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PACKAGE_FOLDER = "catalog_atlas"
# Version of the layout of stored outputs and stream checkpoints. Raise it when a
# stored format changes, so resumable jobs never pick up files of an older layout.
STORAGE_LAYOUT = "layout-3"


def ship_with_tasks(module_name: str) -> None:
    """Send a module's functions to Python workers by value.

    Grouped-map kernels then run on executors that do not have this package
    installed; the functions travel with the task instead of being imported there.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def dataset_tag(tables_dir: str) -> str:
    """Short stable name for an input folder, so outputs of different inputs never mix."""
    norm = os.path.abspath(tables_dir) if "://" not in tables_dir else tables_dir
    base = os.path.basename(norm.rstrip("/")) or "tables"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


def job_dir(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Stable output folder of one job over one input folder; reruns find it again."""
    return f"{checkpoint_root(spark)}/{PACKAGE_FOLDER}/{STORAGE_LAYOUT}/{dataset_tag(tables_dir)}/{job}"


def content_tag(rows: DataFrame, *keys: str) -> str:
    """A name for the distinct rows of a table, whatever their order: their number and the sum of their hashes."""
    n, total = rows.select(*keys).distinct().agg(
        F.count(F.lit(1)), F.sum(F.xxhash64(*keys).cast("decimal(38,0)"))).first()
    return f"{n}-{int(total or 0) % (1 << 64):016x}"


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for the intermediate tables of one run."""
    return f"{checkpoint_root(spark)}/{PACKAGE_FOLDER}/scratch/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet and read it back, cutting the lineage at a shared table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage at a parquet table written once in the shared checkpoint folder.

    A single pass: unlike an eager RDD checkpoint of an uncached plan, the rows are
    computed once, and a lost executor re-reads the files instead of recomputing.
    """
    return materialize(df, scratch_dir(df.sparkSession, "checkpoint"))
