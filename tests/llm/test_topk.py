from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from catalog_atlas.llm import topk


def test_equals_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATE_BLOCK", 90)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 4)
    rng = random.Random(4)
    same = [rng.uniform(-1, 1) for _ in range(20)]
    rows = [(i, same if i % 4 == 0 else [rng.gauss(0, 0.3) for _ in range(20)], "x") for i in range(400)]
    rows += [(1000, None, ""), (1001, [], ""), (1002, [None] * 20, ""), (1003, [math.nan] * 20, ""), (1004, [math.inf] * 20, ""),
             (1010, [0.5, 0.5], ""), (1020, [0.25, 0.5], ""), (2000, [0.0] * 20, "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    found = {}
    for r in topk.top_k(table, "vec_id", "embedding", F.col("vec_id") % 10 == 0, k=10).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    whole = {r.vec_id: [math.floor(1024 * x) for x in r.embedding] for r in table.collect()
             if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)}
    for q, vector in whole.items():
        if q % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(vector, other)), i) for i, other in whole.items()
                            if i != q and len(other) == len(vector))
            assert sorted(found.get(q, [])) == [(n + 1, i, -s) for n, (s, i) in enumerate(scores[:10])]
    assert set(found) <= {q for q in whole if q % 10 == 0}


def test_empty_table_and_large_numbers(spark):
    schema = "vec_id long, embedding array<double>"
    assert topk.top_k(spark.createDataFrame([], schema), "vec_id", "embedding", F.lit(True)).count() == 0
    big = spark.createDataFrame([(1, [1e5, 1.0]), (2, [1e6, 3.0]), (3, [-1e5, 0.0])], schema)
    found = [(r.vec_id, r.score) for r in topk.top_k(big, "vec_id", "embedding", F.col("vec_id") == 2).orderBy("rank").collect()]
    scale = 1024 * 1024
    assert found == [(1, (10**11 + 3) * scale), (3, -(10**11) * scale)]
