"""Text jobs checked against a plain-Python TF-IDF and hand-sized cases."""

from __future__ import annotations

import math

import pytest

from catalog_atlas.operators import text
from catalog_atlas.plans import text_queries as tq
from tests.text_reference import tfidf as python_tfidf


@pytest.fixture(scope="module", params=["mid", "odd"])
def text_case(request, spark, sf_mid, odd_dir):
    tables_dir = sf_mid if request.param == "mid" else odd_dir
    t = tq.catalog_tfidf(spark, tables_dir)
    films = {r.id: r.overview for r in t["catalog"].collect()}
    stop = {r.word for r in spark.read.parquet(f"{tables_dir}/stop_words.parquet")
            .where("list = 'english'").collect()}
    return tables_dir, t, python_tfidf(films, stop)


def test_tokens(text_case):
    _, t, (toks, *_rest) = text_case
    got = {r.id: list(r.tokens) for r in t["tokens"].collect()}
    assert got == toks


def test_counts_idf_vocabulary(text_case):
    _, t, (_toks, counts, df, idf, total, vocab, _w) = text_case
    got_counts = {(r.id, r.term): r["count"] for r in t["counts"].collect()}
    assert got_counts == {(i, k): v for i, c in counts.items() for k, v in c.items()}
    got_idf = {r.term: (r.df, r.idf) for r in t["idf"].collect()}
    assert set(got_idf) == set(df)
    assert all(got_idf[k][0] == df[k] and math.isclose(got_idf[k][1], idf[k], rel_tol=1e-12) for k in df)
    got_vocab = {r.term: (r["index"], r.total) for r in t["vocabulary"].collect()}
    assert got_vocab == {k: (i, total[k]) for k, i in vocab.items()}


def test_weights_and_vectors(text_case, spark):
    _, t, (*_r, vocab, weights) = text_case
    got = {(r.id, r.term): r.weight for r in t["weights"].collect()}
    assert set(got) == set(weights)
    assert all(math.isclose(got[k], weights[k], rel_tol=1e-9) for k in weights)
    dense = {r.id: list(r.vector) for r in
             text.dense_vectors(t["catalog"], t["weights"], t["vocabulary"]).collect()}
    inv = {i: k for k, i in vocab.items()}
    for fid, vec in dense.items():
        assert len(vec) == len(vocab)
        for i, v in enumerate(vec):
            assert math.isclose(v, weights.get((fid, inv[i]), 0.0), rel_tol=1e-9, abs_tol=1e-15)


def test_empty_vector_reasons(text_case):
    _, t, (toks, *_r, weights) = text_case
    got = {r.id: r.reason for r in text.empty_vector_films(t["catalog"], t["tokens"], t["weights"]).collect()}
    with_rows = {i for i, _ in weights}
    films = {r.id: r.overview for r in t["catalog"].collect()}
    expected = {}
    for fid, ov in films.items():
        if fid in with_rows:
            continue
        expected[fid] = "empty_overview" if ov == "" else ("no_tokens" if not toks[fid] else "no_vocabulary_term")
    assert got == expected


def test_hand_sized_tfidf(spark):
    films = spark.createDataFrame(
        [(1, "space travel space"), (2, "The space station"), (3, "L'été à Paris"),
         (4, ""), (5, "Paris travel"), (6, "the of")], "id long, overview string")
    stop = spark.createDataFrame([("the",), ("of",)], "word string")
    t = text.tfidf(films, stop)
    idf = {r.term: round(r.idf, 6) for r in t["idf"].collect()}
    assert idf == {"space": 1.847298, "travel": 1.847298, "paris": 1.847298,
                   "station": 2.252763, "été": 2.252763}
    w = {(r.id, r.term): round(r.weight, 6) for r in t["weights"].collect()}
    assert w[(1, "space")] == 0.894427 and w[(1, "travel")] == 0.447214
    assert w[(3, "été")] == 0.773262
    small = text.tfidf(films, stop, max_features=2)["vocabulary"]
    assert sorted((r.term, r["index"]) for r in small.collect()) == [("paris", 0), ("space", 1)]


def test_per_run_vocabularies_are_independent(spark, sf_mid):
    t = tq.run_tfidf(spark, sf_mid)
    sums = t["weights"].groupBy("run_id", "id").agg({"weight": "collect_list"}).collect()
    for r in sums:
        assert math.isclose(sum(v * v for v in r[2]), 1.0, rel_tol=1e-9)
    per_run = t["vocabulary"].groupBy("run_id").count().collect()
    assert all(r["count"] <= 500 for r in per_run)


def test_synopses_are_tokenised_once_for_all_tables(spark, tmp_path):
    films = [(1, "un chat noir"), (2, "un chien"), (3, "")]
    spark.createDataFrame(films, "id long, overview string").write.parquet(str(tmp_path / "films"))
    stop_words = spark.createDataFrame([("un",)], "word string")
    t = text.tfidf(spark.read.parquet(str(tmp_path / "films")), stop_words)
    for name in ("counts", "vocabulary", "weights"):
        assert not [f for f in t[name].inputFiles() if str(tmp_path) in f], name
    assert {(r["id"], r["term"]) for r in t["weights"].collect()} == {(1, "chat"), (1, "noir"), (2, "chien")}
