"""Catalog jobs checked against independent DuckDB statements on the test tables."""

from __future__ import annotations

import pytest

from catalog_atlas.plans import catalog_queries as q
from tests.conftest import check_against_sql

CASES = [
    (q.extract_features_job, q.EXTRACT_FEATURES_SQL, ["version_id"]),
    (q.upsert_film_state_job, q.UPSERT_FILM_STATE_SQL, ["id", "language"]),
    (q.top_rated_feed_job, q.TOP_RATED_FEED_SQL, ["id"]),
    (q.recent_feed_job, q.RECENT_FEED_SQL, ["id"]),
    (q.catalog_from_films_job, q.CATALOG_FROM_FILMS_SQL, ["id"]),
    (q.catalog_by_locale_job, q.CATALOG_BY_LOCALE_SQL, ["language", "id"]),
    (q.attach_coordinates_job, q.ATTACH_COORDINATES_SQL, ["id"]),
    (q.scatter_table_job, q.SCATTER_TABLE_SQL, ["id"]),
    (q.scatter_tiles_job, q.SCATTER_TILES_SQL, ["zoom", "tile_x", "tile_y", "cluster", "category"]),
    (q.duplicate_titles_job, q.DUPLICATE_TITLES_SQL, ["title"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_mid(spark, sf_mid, job, sql, key):
    check_against_sql(spark, job, sql, sf_mid, key)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, job, sql, key):
    check_against_sql(spark, job, sql, odd_dir, key)


def test_upsert_is_idempotent(spark, sf_small):
    first = q.upsert_film_state_job(spark, sf_small).toPandas()
    second = q.upsert_film_state_job(spark, sf_small).toPandas()
    key = ["id", "language"]
    a = first.sort_values(key).reset_index(drop=True)
    b = second.sort_values(key).reset_index(drop=True)
    assert a.drop(columns=["genre_ids"]).equals(b.drop(columns=["genre_ids"]))


def test_catalog_positions_gap_free(spark, sf_mid):
    pdf = q.catalog_from_films_job(spark, sf_mid).toPandas()
    assert sorted(pdf["pos"]) == list(range(len(pdf)))
    assert pdf["id"].is_unique
