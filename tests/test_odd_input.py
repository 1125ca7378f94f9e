"""Rows that a careless reader would lose or misread. All bodies and titles are made up for these tests."""

from __future__ import annotations

import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalog_atlas.operators import text
from catalog_atlas.operators.fuzzy import fuzzy_graph
from catalog_atlas.operators.layout import pca_layout, umap_layout
from catalog_atlas.operators.vector_knn import exact_knn
from catalog_atlas.plans import map_queries as mq
from catalog_atlas.plans import page_queries, per_run, refresh
from catalog_atlas.sources import feed_pages as fp
from catalog_atlas.streaming import common

BODIES = {
    '{"results":[]}': "ok", ' {"results":[{"id":1}],"page":1} ': "ok", '{"results":[]} junk': "bad_json",
    "{'results':[]}": "bad_json", '{"results":[]},{}': "bad_json", "[1]": "bad_json", "null": "bad_json", "": "bad_json",
    '{"results":"[1]"}': "no_results", '{"results":{"id":1}}': "no_results", '{"results":null}': "no_results", "{}": "no_results",
}


def _pages(spark, bodies):
    rows = [(i, 1, "discover/movie", "fr-FR", i, 200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "fetch_id long, run_id long, endpoint string, language string, page int, status int, "
                                       "body string").withColumn("requested_at", F.lit("2026-01-01").cast("timestamp"))


def test_only_whole_objects_with_an_array_are_usable(spark):
    found = {r.fetch_id: r.outcome for r in fp.validate(_pages(spark, BODIES)).collect()}
    assert [found[i] for i in range(len(BODIES))] == list(BODIES.values())


def test_numbers_take_the_column_type(spark):
    body = '{"results":[{"id":9007199254740993,"vote_count":1000.0,"vote_average":8,"genre_ids":[1,2.0]}]}'
    row = fp.ingest(_pages(spark, [body])).first()
    assert (row.id, row.vote_count, row.vote_average, row.genre_ids) == (9007199254740993, 1000, 8.0, [1, 2])


def test_run_id_keeps_its_type(spark, sf_small):
    assert dict(page_queries.catalog_from_pages_job(spark, sf_small).dtypes)["run_id"] == "bigint"


def test_stream_reads_old_files(spark, sf_small, tmp_path):
    """A file that lands with an old modification time after newer ones is read like any other."""
    folder = tmp_path / "title_requests.parquet"
    folder.mkdir()
    out, mark = str(tmp_path / "out"), str(tmp_path / "mark")
    total = 0
    for name, age_days in (("a.parquet", 0), ("b.parquet", 400)):
        shutil.copy(f"{sf_small}/title_requests.parquet", folder / name)
        when = os.stat(folder / name).st_mtime - age_days * 86_400
        os.utime(folder / name, (when, when))
        stream = common.table_stream(spark, str(tmp_path), "title_requests")
        common.run_until_caught_up(stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", mark))
        total += spark.read.parquet(str(folder / name)).count()
        assert spark.read.parquet(out).count() == total


def test_runs_without_vocabulary_keep_their_films(spark):
    films = spark.createDataFrame([(1, 1, "space travel"), (1, 2, ""), (2, 3, ""), (2, 4, "")], "run_id long, id long, overview string")
    t = text.tfidf(films, spark.createDataFrame([("the",)], "word string"), group_cols=("run_id",))
    vectors = text.dense_vectors(films, t["weights"], t["vocabulary"], group_cols=("run_id",))
    assert {r.id: len(r.vector) for r in vectors.collect()} == {1: 2, 2: 2, 3: 0, 4: 0}


def test_refresh_answers_new_requests_and_uses_late_versions(spark, sf_small, tmp_path):
    tables_dir, out = tmp_path / "tables", str(tmp_path / "out")
    tables_dir.mkdir()
    shutil.copy(f"{sf_small}/stop_words.parquet", tables_dir)
    requests = spark.read.parquet(f"{sf_small}/title_requests.parquet")
    versions = spark.read.parquet(f"{sf_small}/film_versions.parquet")
    last = versions.agg(F.max("published_at")).first()[0]
    late = (F.col("version_id") % 3 == 0) & (F.col("published_at") < F.lit(last))

    def answers(some_requests, some_versions, run):
        some_requests.write.mode("overwrite").parquet(str(tables_dir / "title_requests.parquet"))
        some_versions.write.mode("overwrite").parquet(str(tables_dir / "film_versions.parquet"))
        return sorted((r.request_id, r.status) for r in refresh.nightly_refresh(spark, str(tables_dir), run).collect())

    few = answers(requests.where("request_id % 2 = 0"), versions.where(~late), out)
    more = answers(requests, versions.where(~late), out)
    assert len(more) == requests.select("request_id").distinct().count() > len(few)
    assert answers(requests, versions, out) == answers(requests, versions, str(tmp_path / "fresh"))


def test_unknown_titles_and_requests_without_locale(spark):
    mapped = spark.createDataFrame(
        [(1, 10, 0, "A", "popular", 0.0, 0.0, 0), (1, 11, 1, "B", "recent", 1.0, 0.0, 1)],
        "run_id long, id long, pos int, title string, category string, x double, y double, cluster int")
    pages = spark.createDataFrame([(1, "fr-FR")], "run_id long, language string")
    asked = [(1, "A", "fr-FR"), (2, "A", None), (3, "A", "en-US"), (4, "Z", "fr-FR"), (5, "Z", None)]
    requests = spark.createDataFrame(asked, "request_id long, title string, language string").withColumns(
        {"client": F.lit("web"), "requested_at": F.lit("2026-01-01").cast("timestamp")})
    found = {(r.run_id, r.input_title): (r.n_requests, r.status, r.id) for r in per_run.answer_runs(mapped, requests, pages).collect()}
    assert found == {(1, "A"): (2, "found", 11), (None, "A"): (1, "not_found", None), (None, "Z"): (2, "not_found", None)}


@pytest.mark.parametrize("block_rows", [5_000, 100])
def test_layout_keeps_more_neighbours_than_its_start(spark, block_rows):
    """On a catalog of hundreds of films with many empty vectors, in one block and in many."""
    root = os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    vectors = mq.catalog_vectors(spark, f"{root}/sf0.1")
    knn = mq.neighbour_graph(vectors)
    start = pca_layout(vectors)

    def share(points):
        return mq.preservation(knn, points).agg(F.avg("share")).first()[0]

    assert share(umap_layout(start, fuzzy_graph(knn), block_rows=block_rows)) > share(start)


def test_layout_does_not_depend_on_partitioning(spark, sf_mid):
    """Everything from the films on is rebuilt from other partitions."""
    films = mq.catalog(spark, sf_mid)
    stop = spark.read.parquet(f"{sf_mid}/stop_words.parquet").where("list = 'english'").select("word")
    found = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts, shuffles in ((1, 3), (7, 11)):
            spark.conf.set("spark.sql.shuffle.partitions", shuffles)
            dealt = films.repartition(parts)
            t = text.tfidf(dealt, stop)
            vectors = text.dense_vectors(dealt, t["weights"], t["vocabulary"]).repartition(parts)
            layout = umap_layout(pca_layout(vectors), fuzzy_graph(exact_knn(vectors)))
            found.append(layout.orderBy("id").toPandas()[["x", "y"]].to_numpy())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert np.array_equal(*found)
