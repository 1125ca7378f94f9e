"""SQL fragments shared by the DuckDB statements of the catalog jobs."""

# Latest version per film and canonical locale, then the fr-FR catalog of 2026.
FILM_STATE_CTE = """
state AS (
  SELECT * FROM (
    SELECT * EXCLUDE (language, landed_at),
           CASE WHEN strpos(language, '-') > 0
                THEN lower(split_part(language, '-', 1)) || '-' || upper(substr(language, strpos(language, '-') + 1))
                ELSE lower(language) END AS language
    FROM film_versions WHERE language IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY id, language ORDER BY published_at DESC, version_id DESC) = 1
)"""

PARSED_DATE = (
    "CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN try_strptime(release_date, '%Y-%m-%d')::DATE END"
)

CATALOG_CTE = FILM_STATE_CTE + f""",
clean AS (
  SELECT language, id, title, coalesce(overview, '') AS overview, {PARSED_DATE} AS release_date,
         vote_average, coalesce(vote_count >= 1000, false) AS is_popular
  FROM state
),
tagged AS (
  SELECT *, CASE WHEN is_popular THEN 'popular' ELSE 'recent' END AS category
  FROM clean WHERE is_popular OR coalesce(year(release_date) = 2026, false)
),
catalog_all AS (
  SELECT (row_number() OVER (PARTITION BY language ORDER BY category = 'recent',
            CASE WHEN category = 'popular' THEN vote_average END DESC NULLS LAST,
            CASE WHEN category = 'recent' THEN release_date END DESC NULLS LAST, id) - 1)::INT AS pos,
         id, title, overview, release_date, vote_average, category, language
  FROM tagged
),
catalog AS (
  SELECT pos, id, title, overview, release_date, vote_average, category FROM catalog_all
  WHERE language = 'fr-FR'
),
mapped AS (
  SELECT *, (id % 10007) / 1000.0 AS x, (id % 10009) / 1000.0 AS y, (id % 10)::INT AS cluster
  FROM catalog
)"""
