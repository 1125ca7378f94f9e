"""Jobs answering title lookups on the stand-in map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalog_atlas.operators import recommend as rec
from catalog_atlas.operators.film_state import current_state
from catalog_atlas.operators.title_match import known_titles, recover_titles
from catalog_atlas.operators.title_suggest import suggest_titles
from catalog_atlas.plans.catalog_queries import catalog, mapped_catalog
from catalog_atlas.plans.sql_common import CATALOG_CTE
from catalog_atlas.session import checkpointed, materialize, scratch_dir
from catalog_atlas.sources import tables

_REQUESTS_CTE = """
req AS (SELECT DISTINCT ON (request_id) request_id, title, requested_at FROM title_requests),
seed AS (SELECT title, arg_min(id, pos) AS seed_id, arg_min(x, pos) AS sx, arg_min(y, pos) AS sy
         FROM mapped WHERE title IS NOT NULL GROUP BY title),
cand AS (SELECT * FROM mapped WHERE category = 'recent'),
best AS (
  SELECT s.title AS input_title, c.id, c.title, c.cluster,
         sqrt((c.x - s.sx) * (c.x - s.sx) + (c.y - s.sy) * (c.y - s.sy)) AS distance
  FROM seed s JOIN cand c ON c.title IS DISTINCT FROM s.title
  QUALIFY row_number() OVER (PARTITION BY s.title ORDER BY round(distance, 9), c.pos) = 1
),
answers AS (
  SELECT r.request_id, r.title AS input_title,
         CASE WHEN s.title IS NULL THEN 'not_found'
              WHEN b.id IS NULL THEN 'no_candidate' ELSE 'found' END AS status,
         b.id, b.title, b.distance, b.cluster
  FROM req r LEFT JOIN seed s ON s.title = r.title LEFT JOIN best b ON b.input_title = r.title
)"""


def resolve_seeds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.resolve_seeds(tables.title_requests(spark, tables_dir), mapped_catalog(spark, tables_dir))


RESOLVE_SEEDS_SQL = f"""
WITH {CATALOG_CTE}, {_REQUESTS_CTE}
SELECT r.title AS input_title, CASE WHEN s.seed_id IS NULL THEN 'not_found' ELSE 'found' END AS status,
       s.seed_id, s.sx AS x, s.sy AS y, count(*) AS n_requests
FROM req r LEFT JOIN seed s ON s.title = r.title
WHERE r.title IS NOT NULL
GROUP BY r.title, s.seed_id, s.sx, s.sy
"""


def closest_recent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.closest_recent(tables.title_requests(spark, tables_dir), mapped_catalog(spark, tables_dir))


CLOSEST_RECENT_SQL = f"WITH {CATALOG_CTE}, {_REQUESTS_CTE} SELECT * FROM answers"


def describe_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    answers = materialize(closest_recent_job(spark, tables_dir), scratch_dir(spark, "answers"))
    return rec.describe_matches(answers)


DESCRIBE_MATCHES_SQL = f"""
WITH {CATALOG_CTE}, {_REQUESTS_CTE}
SELECT request_id, status,
       CASE WHEN status = 'found' THEN
              'Le film le plus proche de ''' || coalesce(input_title, '') || ''' est ''' ||
              coalesce(title, '') || ''' dans le cluster ' || coalesce(cluster::VARCHAR, '') ||
              ' à une distance de ' || printf('%.3f', distance)
            WHEN status = 'not_found' THEN
              'Le film ''' || coalesce(input_title, '') || ''' n''a pas été trouvé dans le dataset.'
       END AS message
FROM answers
"""


def unmatched_title_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.unmatched_titles(tables.title_requests(spark, tables_dir), catalog(spark, tables_dir))


UNMATCHED_TITLE_REQUESTS_SQL = f"""
WITH {CATALOG_CTE}, {_REQUESTS_CTE}
SELECT title AS input_title, count(*) AS n_requests, min(requested_at) AS first_requested_at
FROM req WHERE title IS NOT NULL AND title NOT IN (SELECT title FROM catalog WHERE title IS NOT NULL)
GROUP BY title
"""


def _all_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The film state in all languages, for the titles that films are known by."""
    return current_state(tables.film_versions(spark, tables_dir),
                         ["version_id", "title", "original_title", "published_at"])


def recover_unmatched_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog film that each unmatched title means, if only its form or language differs."""
    films = checkpointed(catalog(spark, tables_dir))
    unmatched = rec.unmatched_titles(tables.title_requests(spark, tables_dir), films)
    return recover_titles(unmatched, films, _all_titles(spark, tables_dir))


def suggest_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog films for requested titles that no film is known by, in case they are mistyped."""
    films = checkpointed(catalog(spark, tables_dir))
    state = checkpointed(_all_titles(spark, tables_dir))
    unmatched = rec.unmatched_titles(tables.title_requests(spark, tables_dir), films)
    unknown = recover_titles(unmatched, films, state).where("n_films = 0")
    return suggest_titles(unknown, known_titles(films, state), films)


def closest_recent_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.closest_recent_all(mapped_catalog(spark, tables_dir))


CLOSEST_RECENT_ALL_SQL = f"""
WITH {CATALOG_CTE},
best AS (
  SELECT s.id, c.id AS match_id,
         sqrt((c.x - s.x) * (c.x - s.x) + (c.y - s.y) * (c.y - s.y)) AS distance
  FROM mapped s JOIN mapped c ON c.category = 'recent' AND c.id <> s.id
       AND (c.title IS NULL OR s.title IS NULL OR c.title <> s.title)
  QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY round(distance, 9), c.pos) = 1
)
SELECT m.id, b.match_id, b.distance FROM mapped m LEFT JOIN best b ON b.id = m.id
"""


def recent_top_k_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.recent_top_k(mapped_catalog(spark, tables_dir), k=5)


RECENT_TOP_K_SQL = f"""
WITH {CATALOG_CTE},
ranked AS (
  SELECT s.id, c.id AS match_id,
         sqrt((c.x - s.x) * (c.x - s.x) + (c.y - s.y) * (c.y - s.y)) AS distance, c.pos AS cpos
  FROM mapped s JOIN mapped c ON c.category = 'recent'
       AND (c.title IS NULL OR s.title IS NULL OR c.title <> s.title)
  WHERE s.category = 'popular'
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY round(distance, 9), cpos))::INT AS rank,
       match_id, distance
FROM ranked
QUALIFY rank <= 5
"""
