"""Jobs over the landed API pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalog_atlas.sources import feed_pages as fp
from catalog_atlas.sources import tables
from catalog_atlas.session import job_dir, materialize
from catalog_atlas.plans.sql_common import PARSED_DATE

# Classification, kept fetch per page and records of the landed pages.
PAGES_CTE = """
fetches AS (SELECT DISTINCT ON (fetch_id) * FROM feed_pages),
cls AS (
  SELECT *,
    CASE WHEN status <> 200 THEN 'http_error'
         WHEN body IS NULL OR NOT coalesce(json_valid(body), false) THEN 'bad_json'
         WHEN json_type(body) <> 'OBJECT' THEN 'bad_json'
         WHEN coalesce(json_type(body, '$.results'), 'NULL') <> 'ARRAY' THEN 'no_results'
         ELSE 'ok' END AS outcome
  FROM fetches),
chosen AS (
  SELECT * FROM cls WHERE outcome = 'ok'
  QUALIFY row_number() OVER (PARTITION BY run_id, endpoint, page ORDER BY requested_at DESC, fetch_id DESC) = 1),
parsed AS (
  SELECT fetch_id, run_id, endpoint, language, page,
         json_transform(json_extract(body, '$.results'),
           '[{"id":"BIGINT","title":"VARCHAR","original_title":"VARCHAR","original_language":"VARCHAR",
              "overview":"VARCHAR","release_date":"VARCHAR","vote_average":"DOUBLE","vote_count":"BIGINT",
              "popularity":"DOUBLE","genre_ids":["INTEGER"]}]') AS recs
  FROM chosen),
records AS (
  SELECT fetch_id, run_id, endpoint, language, page, (generate_subscripts(recs, 1) - 1)::INT AS position,
         unnest(recs) AS r
  FROM parsed),
flat AS (
  SELECT fetch_id, run_id, endpoint, language, page, position, r.id AS id, r.title AS title,
         r.original_title AS original_title, r.original_language AS original_language,
         r.overview AS overview, r.release_date AS release_date, r.vote_average AS vote_average,
         r.vote_count AS vote_count, r.popularity AS popularity, r.genre_ids AS genre_ids
  FROM records)"""


def validate_feed_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fp.validate(tables.feed_pages(spark, tables_dir))


VALIDATE_FEED_PAGES_SQL = f"""
WITH {PAGES_CTE}
SELECT c.fetch_id, c.run_id, c.endpoint, c.page, c.status, c.outcome,
       CASE WHEN c.outcome = 'ok' THEN json_array_length(c.body, '$.results')::INT END AS n_results,
       (k.fetch_id IS NOT NULL) AS chosen
FROM cls c LEFT JOIN chosen k ON k.fetch_id = c.fetch_id
"""


def ingest_feed_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the records table and the quarantine of unusable fetches; return the records.

    Both tables are rewritten whole from the landed pages, so a rerun or a restart
    after a failure writes every record exactly once.
    """
    pages = tables.feed_pages(spark, tables_dir)
    out = job_dir(spark, tables_dir, "feed_ingest")
    materialize(fp.quarantine(pages), f"{out}/quarantine")
    return materialize(fp.ingest(pages), f"{out}/records")


INGEST_FEED_PAGES_SQL = f"WITH {PAGES_CTE} SELECT * FROM flat"


def feed_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the unusable fetches and whether a later retry succeeded."""
    return materialize(fp.quarantine(tables.feed_pages(spark, tables_dir)), job_dir(spark, tables_dir, "feed_quarantine"))


FEED_QUARANTINE_SQL = f"""
WITH {PAGES_CTE}
SELECT fetch_id, run_id, endpoint, page, requested_at, status, outcome AS reason,
       EXISTS (SELECT 1 FROM cls r WHERE r.outcome = 'ok' AND r.run_id = c.run_id AND r.endpoint = c.endpoint
                 AND r.page = c.page AND (r.requested_at > c.requested_at
                      OR (r.requested_at = c.requested_at AND r.fetch_id > c.fetch_id))) AS recovered,
       body
FROM cls c WHERE outcome <> 'ok'
"""


def catalog_from_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write one catalog per fetch run (partitioned by run)."""
    records = fp.ingest(tables.feed_pages(spark, tables_dir))
    catalogs = fp.catalog_from_records(records)
    path = job_dir(spark, tables_dir, "run_catalogs")
    catalogs.write.mode("overwrite").partitionBy("run_id").parquet(path)
    # Types of folder names would otherwise be guessed from their values.
    return spark.read.schema(catalogs.schema).parquet(path).select(*catalogs.columns)


CATALOG_FROM_PAGES_SQL = f"""
WITH {PAGES_CTE},
tagged AS (
  SELECT *, CASE WHEN endpoint = 'discover/movie' THEN 0 ELSE 1 END AS src FROM flat
  WHERE page BETWEEN 1 AND 5 AND id IS NOT NULL AND endpoint IN ('discover/movie', 'movie/popular')
  QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY src, page, position) = 1)
SELECT (row_number() OVER (PARTITION BY run_id ORDER BY src, page, position) - 1)::INT AS pos,
       id, title, coalesce(overview, '') AS overview, {PARSED_DATE} AS release_date, vote_average,
       CASE WHEN src = 0 THEN 'popular' ELSE 'recent' END AS category, run_id
FROM tagged
"""


def run_feed_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = tables.feed_pages(spark, tables_dir)
    return fp.run_summary(pages, fp.ingest(pages))


RUN_FEED_SUMMARY_SQL = f"""
WITH {PAGES_CTE},
runs AS (SELECT run_id, min(language) AS language FROM feed_pages GROUP BY run_id),
kept AS (SELECT run_id, count(*) FILTER (WHERE endpoint = 'discover/movie')::INT AS popular_pages,
                count(*) FILTER (WHERE endpoint = 'movie/popular')::INT AS recent_pages
         FROM chosen WHERE page BETWEEN 1 AND 5 GROUP BY run_id),
ids AS (SELECT run_id, id, bool_or(endpoint = 'discover/movie') AS p, bool_or(endpoint = 'movie/popular') AS r
        FROM flat WHERE page BETWEEN 1 AND 5 AND id IS NOT NULL GROUP BY run_id, id),
films AS (SELECT run_id, count(*) FILTER (WHERE p) AS popular_ids, count(*) FILTER (WHERE r) AS recent_ids,
                 count(*) FILTER (WHERE p AND r) AS overlap, count(*) FILTER (WHERE p OR r) AS catalog_rows
          FROM ids GROUP BY run_id)
SELECT runs.run_id, runs.language, coalesce(popular_pages, 0)::INT AS popular_pages,
       coalesce(recent_pages, 0)::INT AS recent_pages, coalesce(popular_ids, 0) AS popular_ids,
       coalesce(recent_ids, 0) AS recent_ids, coalesce(overlap, 0) AS overlap,
       coalesce(catalog_rows, 0) AS catalog_rows
FROM runs LEFT JOIN kept USING (run_id) LEFT JOIN films USING (run_id)
"""
