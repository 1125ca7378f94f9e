"""Jobs that build the film state, the two feeds and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_atlas.operators import catalog as cat
from catalog_atlas.operators.catalog_changes import catalog_changes
from catalog_atlas.operators.film_state import CATALOG_VALUES, current_state, merge_state
from catalog_atlas.operators.map_tiles import scatter_tiles
from catalog_atlas.plans.sql_common import CATALOG_CTE, FILM_STATE_CTE, PARSED_DATE
from catalog_atlas.session import job_dir, materialize
from catalog_atlas.sources import table_store, tables

SCATTER_COLUMNS = ["id", "x", "y", "cluster", "category", "title", "release_date", "vote_average"]


def film_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of the catalog fields, computed from all film versions (lazy)."""
    return current_state(tables.film_versions(spark, tables_dir), CATALOG_VALUES)


def catalog(spark: SparkSession, tables_dir: str, language: str | None = cat.DEFAULT_LOCALE) -> DataFrame:
    """The uncapped catalog, with the data's current year as the recent feed's year."""
    versions = tables.film_versions(spark, tables_dir)
    return cat.catalog_from_state(current_state(versions, CATALOG_VALUES), language=language,
                                  year=cat.data_year(versions))


def stand_in_coordinates(films: DataFrame) -> DataFrame:
    """Map values derived from the id alone, for checking lookups independently of a learned map."""
    return films.select(
        "id",
        ((F.col("id") % 10007) / 1000.0).cast("double").alias("x"),
        ((F.col("id") % 10009) / 1000.0).cast("double").alias("y"),
        (F.col("id") % 10).cast("int").alias("cluster"),
    )


def attach_coordinates(catalog_df: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Catalog rows with ``x``, ``y`` and ``cluster`` joined by film id."""
    return catalog_df.join(coordinates.select("id", "x", "y", "cluster"), "id").select(
        *cat.CATALOG_COLUMNS, "x", "y", "cluster"
    )


def mapped_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog with stand-in map values."""
    catalog_df = catalog(spark, tables_dir)
    return attach_coordinates(catalog_df, stand_in_coordinates(catalog_df))


# ---------------------------------------------------------------- jobs


def extract_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every published version into the catalog fields."""
    versions = tables.film_versions(spark, tables_dir).dropDuplicates(["version_id"])
    return cat.extract_features(versions).select(
        "version_id", "id", "title", "overview", "release_date", "vote_average"
    )


EXTRACT_FEATURES_SQL = f"""
SELECT DISTINCT ON (version_id) version_id, id, title, coalesce(overview, '') AS overview,
       {PARSED_DATE} AS release_date, vote_average
FROM film_versions
"""


def upsert_film_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all film versions into the stored current-state table and return it."""
    table = job_dir(spark, tables_dir, "film_state")
    merged = merge_state(table_store.read_current(spark, table),
                         tables.film_versions(spark, tables_dir))
    return table_store.write_next(merged, table)


UPSERT_FILM_STATE_SQL = f"""
WITH {FILM_STATE_CTE}
SELECT id, language, version_id, title, original_title, original_language, overview, release_date,
       vote_average, vote_count, popularity, genre_ids, adult, published_at
FROM state
"""


def top_rated_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.top_rated_feed(film_state(spark, tables_dir))


TOP_RATED_FEED_SQL = f"""
WITH {FILM_STATE_CTE}
SELECT (row_number() OVER (ORDER BY vote_average DESC NULLS LAST, id) - 1)::INT AS pos,
       id, title, coalesce(overview, '') AS overview, {PARSED_DATE} AS release_date, vote_average
FROM state WHERE language = 'fr-FR' AND vote_count >= 1000
ORDER BY vote_average DESC NULLS LAST, id LIMIT 100
"""


def recent_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    versions = tables.film_versions(spark, tables_dir)
    return cat.recent_feed(current_state(versions, CATALOG_VALUES), year=cat.data_year(versions))


RECENT_FEED_SQL = f"""
WITH {FILM_STATE_CTE},
r AS (SELECT id, title, coalesce(overview, '') AS overview, {PARSED_DATE} AS release_date, vote_average
      FROM state WHERE language = 'fr-FR')
SELECT (row_number() OVER (ORDER BY release_date DESC, id) - 1)::INT AS pos, *
FROM r WHERE year(release_date) = 2026
ORDER BY release_date DESC, id LIMIT 100
"""


def catalog_from_films_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the fr-FR catalog from the current state and write the catalog table."""
    return materialize(catalog(spark, tables_dir), job_dir(spark, tables_dir, "catalog"))


CATALOG_FROM_FILMS_SQL = f"WITH {CATALOG_CTE} SELECT * FROM catalog"


def catalog_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films that enter or leave the fr-FR catalog, day by day, with the reason."""
    versions = tables.film_versions(spark, tables_dir)
    return catalog_changes(versions, cat.data_year(versions))


# Builds every day's catalog from scratch and compares it with the day before.
CATALOG_CHANGES_SQL = f"""
WITH fr AS (SELECT id, version_id, published_at, landed_at::DATE AS landed, vote_count, {PARSED_DATE} AS released
            FROM film_versions WHERE lower(language) = 'fr-fr'),
days AS (SELECT day, lag(day) OVER (ORDER BY day) AS day_before
         FROM (SELECT DISTINCT landed_at::DATE AS day FROM film_versions)),
daily AS (
  SELECT day, day_before, id, version_id,
         CASE WHEN vote_count >= 1000 THEN 'popular' WHEN year(released) = 2026 THEN 'recent' END AS category
  FROM days JOIN fr ON landed <= day
  QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY published_at DESC, version_id DESC) = 1)
SELECT d.day, d.id, CASE WHEN d.category IS NULL THEN 'leave' ELSE 'enter' END AS change,
       CASE WHEN b.id IS NULL THEN 'new_version'
            WHEN coalesce(d.category, b.category) = 'popular' THEN 'vote_count' ELSE 'release_year' END AS reason,
       coalesce(d.category, b.category) AS category, d.version_id
FROM daily d LEFT JOIN daily b ON b.day = d.day_before AND b.id = d.id
WHERE (d.category IS NULL) <> (b.category IS NULL)
"""


def catalog_by_locale_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog(spark, tables_dir, language=None)


CATALOG_BY_LOCALE_SQL = f"WITH {CATALOG_CTE} SELECT * FROM catalog_all"


def attach_coordinates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mapped_catalog(spark, tables_dir)


ATTACH_COORDINATES_SQL = f"WITH {CATALOG_CTE} SELECT * FROM mapped"


def scatter_table(mapped: DataFrame) -> DataFrame:
    """The data behind the scatter plot: position, colour, symbol and hover fields."""
    return mapped.select(*SCATTER_COLUMNS)


def scatter_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the scatter data of the stand-in map as parquet files."""
    out = job_dir(spark, tables_dir, "scatter_table")
    return materialize(scatter_table(mapped_catalog(spark, tables_dir)), out)


SCATTER_TABLE_SQL = f"""
WITH {CATALOG_CTE}
SELECT id, x, y, cluster, category, title, release_date, vote_average FROM mapped
"""


def scatter_tiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the scatter plot of the stand-in map as tiles, one folder per zoom level."""
    out = job_dir(spark, tables_dir, "scatter_tiles")
    tiles = scatter_tiles(mapped_catalog(spark, tables_dir))
    tiles.repartition("zoom", "tile_x").write.mode("overwrite").partitionBy("zoom").parquet(out)
    return spark.read.parquet(out).select(tiles.columns)


# Cuts every level from the films themselves instead of adding up the finest one.
SCATTER_TILES_SQL = f"""
WITH {CATALOG_CTE},
spans AS (SELECT min(x) AS x0, max(x) - min(x) AS dx, min(y) AS y0, max(y) - min(y) AS dy FROM mapped),
placed AS (SELECT m.*, CASE WHEN dx = 0 THEN 0 ELSE round((x - x0) / dx, 9) END AS u,
                  CASE WHEN dy = 0 THEN 0 ELSE round((y - y0) / dy, 9) END AS v FROM mapped m, spans),
tiled AS (SELECT p.*, zoom::INT AS zoom, least(floor(u * 2 ** zoom), 2 ** zoom - 1)::INT AS tile_x,
                 least(floor(v * 2 ** zoom), 2 ** zoom - 1)::INT AS tile_y FROM placed p, range(10) z(zoom))
SELECT zoom, tile_x, tile_y, cluster, category,
       count(*) OVER (PARTITION BY zoom, tile_x, tile_y, cluster, category) AS films,
       id, x, y, title, release_date, vote_average
FROM tiled QUALIFY row_number() OVER (PARTITION BY zoom, tile_x, tile_y, cluster, category ORDER BY pos) = 1
"""


def duplicate_titles(catalog_df: DataFrame) -> DataFrame:
    """Titles held by two or more films, with the film a title lookup would start from."""
    return (
        catalog_df.where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.count("id").alias("n_films"), F.min_by("id", "pos").alias("seed_id"))
        .where(F.col("n_films") >= 2)
    )


def duplicate_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_titles(catalog(spark, tables_dir))


DUPLICATE_TITLES_SQL = f"""
WITH {CATALOG_CTE}
SELECT title, count(*) AS n_films, arg_min(id, pos) AS seed_id
FROM catalog WHERE title IS NOT NULL GROUP BY title HAVING count(*) >= 2
"""
