"""The refresh over streams, stopped at every step and started again."""

from __future__ import annotations

import os

import pytest

from catalog_atlas.plans import refresh
from catalog_atlas.plans.lookup_queries import closest_recent_job
from catalog_atlas.sources import table_store
from catalog_atlas.streaming import lookups, nightly
from tests.test_streaming import land


class Stopped(Exception):
    pass


def stop_once(monkeypatch, module, name: str, after: bool):
    """Make the next call of a function fail, before or after its work."""
    real, calls = getattr(module, name), []

    def failing(*args, **kwargs):
        if calls:
            return real(*args, **kwargs)
        calls.append(name)
        if after:
            real(*args, **kwargs)
        raise Stopped(name)

    monkeypatch.setattr(module, name, failing)


def maps_built(out: str) -> list[str]:
    return sorted(os.listdir(f"{out}/maps"))


def test_refresh_answers_new_requests_once(spark, sf_small, tmp_path, monkeypatch):
    landed, out = str(tmp_path / "landed"), str(tmp_path / "out")
    os.makedirs(landed)
    os.symlink(f"{sf_small}/stop_words.parquet", f"{landed}/stop_words.parquet")
    land(sf_small, landed, "film_versions", 2, 1)
    land(sf_small, landed, "title_requests", 3, 1)

    # Stopped before the map, after the map, and after the answers were written: then it goes on.
    for module, name, after in ((nightly, "published_map", False), (nightly, "published_map", True),
                                (lookups, "answers_so_far", False)):
        stop_once(monkeypatch, module, name, after)
        with pytest.raises(Exception, match=name):
            nightly.refresh_from_streams(spark, landed, out)
    first = {r.request_id: tuple(r) for r in nightly.refresh_from_streams(spark, landed, out).collect()}
    assert first and len(maps_built(out)) == 1

    # New requests alone are answered on the map that stands.
    land(sf_small, landed, "title_requests", 3, 2)
    second = {r.request_id: tuple(r) for r in nightly.refresh_from_streams(spark, landed, out).collect()}
    assert len(second) > len(first) and first.items() <= second.items() and len(maps_built(out)) == 1

    # New films alone give a new map and no answer.
    land(sf_small, landed, "film_versions", 2, 2)
    third = nightly.refresh_from_streams(spark, landed, out).collect()
    assert {r.request_id: tuple(r) for r in third} == second and len(maps_built(out)) == 2

    land(sf_small, landed, "title_requests", 3, 3)
    last = nightly.refresh_from_streams(spark, landed, out).collect()
    rows = {r.request_id: tuple(r) for r in last}
    assert len(rows) == len(last) and second.items() <= rows.items()
    whole = {r.request_id: (r.input_title, r.status) for r in closest_recent_job(spark, sf_small).collect()}
    assert rows.keys() == whole.keys()
    assert all((r.input_title, r.status) == whole[r.request_id] for r in last if r.request_id not in second)
    newest = f"{out}/maps/{maps_built(out)[-1]}"
    assert all(table_store.is_complete(spark, f"{newest}/{step}") for step in ("catalog", "map/mapped_catalog", "scatter_table"))
    assert refresh.ANSWER_COLUMNS == last[0].__fields__


def test_requests_before_any_film(spark, sf_small, tmp_path):
    landed = str(tmp_path / "landed")
    land(sf_small, landed, "title_requests", 1, 1)
    land(sf_small, landed, "film_versions", 1, 1)
    mapped = spark.createDataFrame([], nightly._NO_FILMS)
    found = lookups.answer_stream(spark, landed, mapped, str(tmp_path / "answers"), str(tmp_path / "_progress"))
    assert {r.status for r in found.select("status").collect()} == {"not_found"}
