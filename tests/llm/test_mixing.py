from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from catalog_atlas.llm import mixing
from catalog_atlas.llm.text import word_count


def shared_out(sizes: dict, weights=(3, 1, 2), share=1.5, limit=2.0) -> dict:
    """Targets by handing out the excess again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    budget, full = share * sum(sizes.values()), set()
    while True:
        rest = budget - sum(limit * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in order if s not in full)
        targets = {s: limit * sizes[s] if s in full else rest * weight[s] / open_weight for s in order}
        over = {s for s in order if s not in full and targets[s] > limit * sizes[s]}
        if not over:
            return targets
        full |= over


def planned(docs):
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), mixing.ticket(F.col("doc_id")).alias("ticket"))
    return mixing.times_taken(sizes, mixing.mix_sizes(sizes), "times").collect()


def test_each_source_comes_near_its_target(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 9)), f"s{min(i % 11, 5)}" if i % 13 else None) for i in range(3_000)]
    found = planned(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in found:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.times
        assert 0 <= r.times <= 2
    expected = shared_out(sizes)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
    assert all(abs(taken[s] - expected[s]) <= 9 for s in sizes)


def test_odd_rows_and_reruns(corpus, empty_corpus, corpus_rows):
    first, again = sorted(planned(corpus)), sorted(planned(corpus.repartition(5)))
    assert first == again and len(first) == len(corpus_rows)
    mixed = mixing.mix(corpus, word_count(F.col("text")), F.col("doc_id"), F.col("source"))
    assert mixed.schema == corpus.schema
    assert mixed.count() == sum(r.times for r in first)
    assert planned(empty_corpus) == []
