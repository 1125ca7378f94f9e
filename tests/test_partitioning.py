"""Order-sensitive operators give the same rows whatever the input partitioning."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from catalog_atlas.operators import catalog as cat
from catalog_atlas.operators import text
from catalog_atlas.operators.film_state import current_state
from catalog_atlas.operators.ordering import dense_position
from catalog_atlas.operators.recommend import closest_recent
from catalog_atlas.plans.catalog_queries import mapped_catalog
from catalog_atlas.sources import feed_pages as fp
from tests.conftest import assert_same_rows


def _both(df_fn, spark_df, key):
    one = df_fn(spark_df.repartition(1)).toPandas()
    seven = df_fn(spark_df.repartition(7)).toPandas()
    assert_same_rows(seven, one, key)


def test_catalog(spark, sf_mid):
    versions = spark.read.parquet(f"{sf_mid}/film_versions.parquet")
    _both(lambda v: cat.catalog_from_state(current_state(v), year=2026), versions, ["id"])
    _both(lambda v: cat.catalog_from_state(current_state(v), language=None, year=2026), versions,
          ["language", "id"])


def test_page_catalogs(spark, sf_mid):
    pages = spark.read.parquet(f"{sf_mid}/feed_pages.parquet")
    _both(lambda p: fp.catalog_from_records(fp.ingest(p)), pages, ["run_id", "id"])


def test_lookups(spark, sf_mid):
    mapped = mapped_catalog(spark, sf_mid)
    requests = spark.read.parquet(f"{sf_mid}/title_requests.parquet")
    _both(lambda r: closest_recent(r, mapped), requests, ["request_id"])


def test_vocabulary(spark, sf_mid):
    versions = spark.read.parquet(f"{sf_mid}/film_versions.parquet")
    films = cat.catalog_from_state(current_state(versions), year=2026)
    stop = spark.read.parquet(f"{sf_mid}/stop_words.parquet").where("list = 'english'").select("word")
    _both(lambda f: text.tfidf(f, stop)["weights"], films, ["id", "term"])


def test_dense_position_with_groups(spark):
    rows = [(g, i, float((i * 37) % 11)) for g in range(3) for i in range(50)]
    df = spark.createDataFrame(rows, "g int, i int, v double")
    placed = dense_position(df.repartition(5), [F.col("v").desc(), F.col("i")], group_cols=["g"]).toPandas()
    for g, part in placed.groupby("g"):
        expected = part.sort_values(["v", "i"], ascending=[False, True])["i"].tolist()
        assert part.sort_values("pos")["i"].tolist() == expected
        assert sorted(part["pos"]) == list(range(len(part)))
    assert isinstance(placed, pd.DataFrame)


def test_large_stop_list_uses_join_path(spark, monkeypatch):
    monkeypatch.setattr(text, "MAX_LISTED_STOP_WORDS", 1)
    films = spark.createDataFrame([(1, "the space travel of the space"), (2, "")], "id long, overview string")
    stop = spark.createDataFrame([("the",), ("of",)], "word string")
    got = {r.id: list(r.tokens) for r in text.overview_tokens(films, stop).collect()}
    assert got == {1: ["space", "travel", "space"], 2: []}
