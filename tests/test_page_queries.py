"""Landed page jobs checked against DuckDB statements and hand-made pages."""

from __future__ import annotations

import pytest

from catalog_atlas.plans import page_queries as pq
from catalog_atlas.sources import feed_pages as fp
from tests.conftest import check_against_sql

CASES = [
    (pq.validate_feed_pages_job, pq.VALIDATE_FEED_PAGES_SQL, ["fetch_id"]),
    (pq.ingest_feed_pages_job, pq.INGEST_FEED_PAGES_SQL, ["run_id", "endpoint", "page", "position"]),
    (pq.catalog_from_pages_job, pq.CATALOG_FROM_PAGES_SQL, ["run_id", "id"]),
    (pq.run_feed_summary_job, pq.RUN_FEED_SUMMARY_SQL, ["run_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_mid(spark, sf_mid, job, sql, key):
    check_against_sql(spark, job, sql, sf_mid, key)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, job, sql, key):
    check_against_sql(spark, job, sql, odd_dir, key)


def _pages(spark, rows):
    return spark.createDataFrame(
        rows, "fetch_id long, run_id long, endpoint string, language string, page int, "
              "requested_at timestamp, status int, body string")


def test_hand_made_pages(spark):
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    # Made-up page bodies covering numbers, NULL overviews, escapes and bad dates.
    rows = [
        (1, 1, "discover/movie", "fr-FR", 1, t, 200,
         '{"page":1,"results":[{"id":7,"title":"A","overview":"un \\u00e9t\\u00e9","release_date":"2014-11-05","vote_average":8,"extra":1},'
         '{"id":3,"title":"B","overview":null,"release_date":"","vote_average":7.5}]}'),
        (2, 1, "discover/movie", "fr-FR", 2, t, 200,
         '{"page":2,"results":[{"id":3,"title":"B again","overview":"x","release_date":"2000-01-01","vote_average":7.5}]}'),
        (3, 1, "movie/popular", "fr-FR", 1, t, 200,
         '{"page":1,"results":[{"id":7,"title":"A again","overview":"y","release_date":"2014-11-05","vote_average":8.0},'
         '{"id":9,"title":"C","release_date":"2001-02-30","vote_average":6.0}]}'),
        (4, 1, "movie/popular", "fr-FR", 2, t, 200, '{"page":2,"results":[]}'),
        (5, 1, "movie/popular", "fr-FR", 3, t, 200, '{"page":3,"results":[{"id":'),
        (6, 1, "movie/popular", "fr-FR", 4, t, 200, '{"page":4}'),
        (7, 1, "movie/popular", "fr-FR", 5, t, 503, '{"status_message":"down"}'),
    ]
    pages = _pages(spark, rows)
    outcomes = {r.fetch_id: (r.outcome, r.n_results) for r in fp.validate(pages).collect()}
    assert outcomes == {1: ("ok", 2), 2: ("ok", 1), 3: ("ok", 2), 4: ("ok", 0),
                        5: ("bad_json", None), 6: ("no_results", None), 7: ("http_error", None)}
    catalog = fp.catalog_from_records(fp.ingest(pages)).orderBy("pos").collect()
    got = [(r.id, r.title, r.overview, str(r.release_date), r.vote_average, r.category) for r in catalog]
    assert got == [(7, "A", "un été", "2014-11-05", 8.0, "popular"),
                   (3, "B", "", "None", 7.5, "popular"),
                   (9, "C", "", "None", 6.0, "recent")]
