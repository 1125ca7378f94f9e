"""Jobs clustering the stand-in map with k-means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_atlas.operators import kmeans
from catalog_atlas.plans.catalog_queries import mapped_catalog
from catalog_atlas.plans.sql_common import CATALOG_CTE
from catalog_atlas.session import checkpointed

_FIXED_CTE = """
centre(cluster, cx, cy) AS (VALUES (0, 1.0, 1.0), (1, 1.0, 5.0), (2, 1.0, 9.0), (3, 5.0, 1.0),
  (4, 5.0, 5.0), (5, 5.0, 9.0), (6, 9.0, 1.0), (7, 9.0, 5.0), (8, 9.0, 9.0), (9, 3.0, 3.0)),
assigned AS (
  SELECT m.id, c.cluster, sqrt((m.x - c.cx) * (m.x - c.cx) + (m.y - c.cy) * (m.y - c.cy)) AS distance
  FROM mapped m, centre c
  QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY round(distance, 9), c.cluster) = 1
)"""


def _assigned(spark: SparkSession, tables_dir: str) -> DataFrame:
    mapped = mapped_catalog(spark, tables_dir).drop("cluster")
    return kmeans.assign(mapped, kmeans.FIXED_CENTROIDS)


def kmeans_assign_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest of the ten fixed centroids for every catalog film."""
    return _assigned(spark, tables_dir).select("id", F.col("cluster").cast("int"), "distance")


KMEANS_ASSIGN_SQL = f"WITH {CATALOG_CTE}, {_FIXED_CTE} SELECT id, cluster, distance FROM assigned"


def kmeans_cost_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, cost and mean point of every non-empty cluster of the fixed assignment."""
    return _assigned(spark, tables_dir).groupBy(F.col("cluster").cast("int").alias("cluster")).agg(
        F.count("id").alias("size"),
        F.sum(F.col("distance") * F.col("distance")).alias("cost"),
        F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y"))


KMEANS_COST_SQL = f"""
WITH {CATALOG_CTE}, {_FIXED_CTE}
SELECT a.cluster, count(*) AS size, sum(a.distance * a.distance) AS cost, avg(m.x) AS mean_x, avg(m.y) AS mean_y
FROM assigned a JOIN mapped m USING (id) GROUP BY a.cluster
"""


def cluster_category_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films per (cluster, category) of the fixed assignment."""
    return _assigned(spark, tables_dir).groupBy(
        F.col("cluster").cast("int").alias("cluster"), "category").agg(F.count("id").alias("films"))


CLUSTER_CATEGORY_MIX_SQL = f"""
WITH {CATALOG_CTE}, {_FIXED_CTE}
SELECT a.cluster, m.category, count(*) AS films FROM assigned a JOIN mapped m USING (id)
GROUP BY a.cluster, m.category
"""

REFINE_SCHEMA = T.StructType([
    T.StructField("cluster", T.IntegerType()), T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()), T.StructField("size", T.LongType()),
    T.StructField("cost", T.DoubleType()),
])


def refine(points: DataFrame, start: list[tuple[float, float]], max_iter: int = 300) -> DataFrame:
    """k-means from the given numbered centroids; one row per cluster with its final state."""
    spark = points.sparkSession
    result = kmeans.lloyd(points.select(F.lit(0).cast("long").alias("g"), "x", "y"), {0: start}, max_iter)[0]
    rows = [(c, p[0], p[1], int(n), float(cost)) for c, (p, n, cost) in enumerate(result)]
    return spark.createDataFrame(rows, REFINE_SCHEMA)


def kmeans_refine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refine(mapped_catalog(spark, tables_dir), kmeans.FIXED_CENTROIDS)


SWEEP_SCHEMA = T.StructType([
    T.StructField("k", T.IntegerType()), T.StructField("total_cost", T.DoubleType()),
    T.StructField("empty", T.IntegerType()),
])


def k_sweep(mapped: DataFrame, ks: range = range(2, 13), max_iter: int = 300) -> DataFrame:
    """k-means cost for every k, each started from the first k films in catalog order."""
    spark = mapped.sparkSession
    points = checkpointed(mapped.select("pos", "x", "y"))
    head = points.where(F.col("pos") < max(ks)).orderBy("pos").collect()
    starts = {k: [(r["x"], r["y"]) for r in head[:k]] for k in ks if k <= len(head)}
    if not starts:
        return spark.createDataFrame([], SWEEP_SCHEMA)
    copies = points.withColumn("g", F.explode(F.array(*[F.lit(k).cast("long") for k in starts])))
    result = kmeans.lloyd(copies, starts, max_iter)
    rows = [(int(k), float(sum(cost for _, _, cost in res)), sum(1 for _, n, _ in res if n == 0))
            for k, res in sorted(result.items())]
    return spark.createDataFrame(rows, SWEEP_SCHEMA)


def kmeans_k_sweep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return k_sweep(mapped_catalog(spark, tables_dir))
