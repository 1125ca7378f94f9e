"""Catalog changes, quarantined fetches and recovered titles."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pytest

from catalog_atlas.operators.catalog_changes import catalog_changes
from catalog_atlas.operators.title_match import folded_title, recover_titles
from catalog_atlas.plans import catalog_queries as cq
from catalog_atlas.plans import lookup_queries as lq
from catalog_atlas.plans import page_queries as pq
from catalog_atlas.plans.sql_common import CATALOG_CTE
from tests.conftest import assert_same_rows, check_against_sql, duckdb_result

CASES = [
    (cq.catalog_changes_job, cq.CATALOG_CHANGES_SQL, ["day", "id"]),
    (pq.feed_quarantine_job, pq.FEED_QUARANTINE_SQL, ["fetch_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_mid(spark, sf_mid, job, sql, key):
    assert len(check_against_sql(spark, job, sql, sf_mid, key))


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, job, sql, key):
    check_against_sql(spark, job, sql, odd_dir, key)


def test_films_come_and_go(spark):
    def version(number, film, day, votes, released, hour=0, language="fr-fr"):
        at = dt.datetime(2026, 1, day, hour)
        return number, film, language, released, votes, at, at

    rows = [
        version(1, 1, 1, 2000, "1999-01-01"), version(2, 1, 3, 10, "1999-01-01"), version(3, 1, 5, 1000, "1999-01-01"),
        version(4, 2, 1, 5, "2026-02-01"), version(5, 2, 2, 5, "2027-02-01"), version(6, 2, 2, 5, "2026-03-01", hour=5),
        version(7, 3, 2, None, None), version(8, 3, 4, 0, "2026-12-31"), version(8, 3, 4, 0, "2026-12-31"),
        version(9, 4, 1, 5000, "2026-01-01", language="en-US"),
    ]
    versions = spark.createDataFrame(rows, "version_id long, id long, language string, release_date string, "
                                           "vote_count long, published_at timestamp, landed_at timestamp")
    found = catalog_changes(versions, 2026).orderBy("id", "day").collect()
    assert [(r.id, r.day.day, r.change, r.reason, r.category, r.version_id) for r in found] == [
        (1, 1, "enter", "new_version", "popular", 1), (1, 3, "leave", "vote_count", "popular", 2),
        (1, 5, "enter", "vote_count", "popular", 3), (2, 1, "enter", "new_version", "recent", 4),
        (3, 4, "enter", "release_year", "recent", 8)]
    assert catalog_changes(versions.limit(0), 2026).count() == 0


def test_titles_fold_alike():
    accented = "Été à  Paris"
    assert folded_title(f"\u3000{unicodedata.normalize('NFD', accented).lower()}\t") == folded_title(accented)
    assert folded_title("Straße") == folded_title("STRASSE")
    assert folded_title("ete a paris") != folded_title(accented)
    assert folded_title("  ") == "" and folded_title(None) is None


def test_recovers_the_first_film_known_by_a_title(spark):
    unmatched = spark.createDataFrame(
        [("the sea", 3), ("LA  MER ", 2), ("nothing", 1), (" ", 4)], "input_title string, n_requests long")
    catalog = spark.createDataFrame([(0, 5), (1, 2)], "pos int, id long")
    state = spark.createDataFrame(
        [(5, "La mer", "Umi"), (5, "The Sea", "Umi"), (2, "The Sea", None), (2, "", "  "), (9, "nothing", "nothing")],
        "id long, title string, original_title string")
    found = {r.input_title: (r.n_requests, r.n_films, r.seed_id) for r in recover_titles(unmatched, catalog, state).collect()}
    assert found == {"the sea": (3, 2, 5), "LA  MER ": (2, 1, 5), "nothing": (1, 0, None), " ": (4, 0, None)}


def test_recovered_titles_equal_a_plain_search(spark, sf_mid):
    names = duckdb_result(sf_mid, f"""
        WITH {CATALOG_CTE}
        SELECT c.id, c.pos, unnest([s.title, s.original_title]) AS name FROM catalog c JOIN state s ON s.id = c.id""")
    films: dict[str, set] = {}
    for film, pos, name in names.dropna().itertuples(index=False):
        films.setdefault(folded_title(name), set()).add((pos, film))
    expected = duckdb_result(sf_mid, lq.UNMATCHED_TITLE_REQUESTS_SQL)[["input_title", "n_requests"]]
    meant = [films.get(folded_title(t), set()) if folded_title(t) else set() for t in expected["input_title"]]
    expected["n_films"] = [len(m) for m in meant]
    expected["seed_id"] = [min(m)[1] if m else None for m in meant]
    actual = lq.recover_unmatched_titles_job(spark, sf_mid).toPandas()
    assert_same_rows(actual, expected, ["input_title"])
    assert (actual["n_films"] > 0).any()
