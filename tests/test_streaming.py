"""Streaming jobs: stop after some landed files, restart with the rest, compare with batch."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from catalog_atlas.operators import catalog as cat
from catalog_atlas.operators.film_state import STATE_COLUMNS, current_state
from catalog_atlas.operators.recommend import closest_recent
from catalog_atlas.plans.catalog_queries import mapped_catalog
from catalog_atlas.session import materialize
from catalog_atlas.sources import feed_pages as fp
from catalog_atlas.sources import table_store
from catalog_atlas.streaming.feed_pages import ingest_stream
from catalog_atlas.streaming.film_state import maintain_state
from catalog_atlas.streaming.lookups import answer_stream
from tests.conftest import assert_same_rows


def land(source_dir: str, target_dir: str, name: str, parts: int, upto: int) -> None:
    """Copy a table as ``parts`` files in stored order, landing files ``[0, upto)``."""
    table = pq.read_table(os.path.join(source_dir, f"{name}.parquet"))
    folder = os.path.join(target_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(upto):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(table.slice(i * step, step), path)


@pytest.fixture(params=["mid", "odd"])
def source(request, sf_mid, odd_dir):
    return sf_mid if request.param == "mid" else odd_dir


def test_state_and_catalog_survive_restart(spark, source, tmp_path):
    landed, out = str(tmp_path / "landed"), str(tmp_path / "out")
    land(source, landed, "film_versions", 4, 2)
    maintain_state(spark, landed, f"{out}/state", f"{out}/ckpt", catalog_table=f"{out}/catalog")
    land(source, landed, "film_versions", 4, 4)
    maintain_state(spark, landed, f"{out}/state", f"{out}/ckpt", catalog_table=f"{out}/catalog")
    versions = spark.read.parquet(os.path.join(source, "film_versions.parquet"))
    expected_state = current_state(versions).select(*STATE_COLUMNS).toPandas()
    got_state = table_store.read_current(spark, f"{out}/state").select(*STATE_COLUMNS).toPandas()
    assert_same_rows(got_state, expected_state, ["id", "language"])
    expected_cat = cat.catalog_from_state(current_state(versions), year=cat.data_year(versions)).toPandas()
    got_cat = table_store.read_current(spark, f"{out}/catalog").select(*cat.CATALOG_COLUMNS).toPandas()
    assert_same_rows(got_cat, expected_cat, ["id"])


def test_backlog_rewrites_the_state_once(spark, sf_small, tmp_path):
    landed, out = str(tmp_path / "landed"), str(tmp_path / "out")
    for upto in (3, 5):
        land(sf_small, landed, "film_versions", 5, upto)
        maintain_state(spark, landed, f"{out}/state", f"{out}/ckpt", catalog_table=f"{out}/catalog", max_bytes=1)
    assert table_store.committed_versions(spark, f"{out}/state_changes") == [1, 2, 3, 4, 5]
    assert table_store.committed_versions(spark, f"{out}/state") == [3, 5]
    assert table_store.committed_versions(spark, f"{out}/catalog") == [3, 5]
    expected = current_state(spark.read.parquet(f"{sf_small}/film_versions.parquet")).select(*STATE_COLUMNS).toPandas()
    got = table_store.read_current(spark, f"{out}/state").select(*STATE_COLUMNS).toPandas()
    assert_same_rows(got, expected, ["id", "language"])


def test_backlog_of_requests_is_answered_at_once(spark, sf_small, tmp_path):
    landed, out = str(tmp_path / "landed"), str(tmp_path / "out")
    mapped = materialize(mapped_catalog(spark, sf_small), str(tmp_path / "mapped"))
    land(sf_small, landed, "title_requests", 5, 5)
    got = answer_stream(spark, landed, mapped, f"{out}/answers", f"{out}/ckpt").toPandas()
    assert len([part for part in os.listdir(f"{out}/answers") if part.startswith("batch=")]) == 1
    expected = closest_recent(spark.read.parquet(f"{sf_small}/title_requests.parquet"), mapped).toPandas()
    assert_same_rows(got, expected, ["request_id"])


def test_ingest_survives_restart(spark, source, tmp_path):
    landed, out = str(tmp_path / "landed"), str(tmp_path / "out")
    land(source, landed, "feed_pages", 3, 1)
    ingest_stream(spark, landed, f"{out}/log", f"{out}/ckpt")
    land(source, landed, "feed_pages", 3, 3)
    got = ingest_stream(spark, landed, f"{out}/log", f"{out}/ckpt").toPandas()
    expected = fp.ingest(spark.read.parquet(os.path.join(source, "feed_pages.parquet"))).toPandas()
    assert_same_rows(got, expected, ["run_id", "endpoint", "page", "position"])


def test_backlog_of_pages_is_ingested_at_once(spark, sf_small, tmp_path):
    landed, out = str(tmp_path / "landed"), str(tmp_path / "out")
    land(sf_small, landed, "feed_pages", 4, 4)
    got = ingest_stream(spark, landed, f"{out}/log", f"{out}/ckpt").toPandas()
    assert len([part for part in os.listdir(f"{out}/log/fetches") if part.startswith("batch=")]) == 1
    expected = fp.ingest(spark.read.parquet(f"{sf_small}/feed_pages.parquet")).toPandas()
    assert_same_rows(got, expected, ["run_id", "endpoint", "page", "position"])


def test_lookups_answer_each_request_once(spark, source, tmp_path):
    landed, out = str(tmp_path / "landed"), str(tmp_path / "out")
    mapped = materialize(mapped_catalog(spark, source), str(tmp_path / "mapped"))
    land(source, landed, "title_requests", 3, 2)
    answer_stream(spark, landed, mapped, f"{out}/answers", f"{out}/ckpt")
    land(source, landed, "title_requests", 3, 3)
    got = answer_stream(spark, landed, mapped, f"{out}/answers", f"{out}/ckpt").toPandas()
    requests = spark.read.parquet(os.path.join(source, "title_requests.parquet"))
    expected = closest_recent(requests, mapped).toPandas()
    assert_same_rows(got, expected, ["request_id"])
