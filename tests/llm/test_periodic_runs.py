from __future__ import annotations

import random

import numpy as np
import pytest

from catalog_atlas.llm import periodic_runs


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run, by trying each period at each place."""
    out = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            part = words[start:start + length]
            if length >= max(24, 3 * period) and not any(
                    part[d:] == part[:-d] for d in range(1, period)):
                out.append((start, period, length))
            start = end + 1
    return [(start, length, period) for start, period, length in sorted(out)]


def repetitive(rng: random.Random) -> list[int]:
    """Words from few letters in blocks that repeat, and some that don't."""
    words: list[int] = []
    while len(words) < rng.choice([10, 40, 120, 300]):
        letters = rng.choice([1, 2, 3, 50])
        block = [rng.randrange(letters) for _ in range(rng.randint(1, rng.choice([3, 9, 20, 45])))]
        words += (block * rng.randint(1, 9))[:rng.randint(1, 200)] + [rng.randrange(1000) for _ in range(rng.randint(0, 9))]
    return words


@pytest.mark.parametrize("seed", range(20))
def test_runs_equal_those_of_all_periods_at_all_places(seed):
    rng = random.Random(seed)
    for _ in range(15):
        words = repetitive(rng)
        assert [tuple(r) for r in periodic_runs.runs_in(np.array(words)).tolist()] == all_runs(words)


@pytest.mark.parametrize("n", [1, 7, 64, 1000])
def test_successor_equals_a_scan(n):
    rng = np.random.default_rng(n)
    values = rng.permutation(n)
    low, high = np.sort(rng.integers(0, n + 1, (2, 200)), axis=0)
    least = rng.integers(0, n + 1, 200)
    found = periodic_runs.WaveletTree(values).successor(low, high, least)
    assert found.tolist() == [min((v for v in values[a:b].tolist() if v >= x), default=-1) for a, b, x in zip(low, high, least)]


def collapsed(words: list, runs: list) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_documents(spark, corpus, corpus_rows, monkeypatch):
    monkeypatch.setattr(periodic_runs, "CHUNK_WORDS", 500)  # several searches in each task
    rng = random.Random(1)
    texts = [" \n".join(f"w{w}" for w in repetitive(rng)) for _ in range(30)]
    texts += [texts[0], "a " * 23, "a " * 24, "  " * 30, "x y z\x1c\t" * 12 + "end"]
    rows = [r[:2] for r in corpus_rows] + [(1_000 + i, t) for i, t in enumerate(texts)] + [(None, texts[1])]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, runs int, collapsed string")
    found = periodic_runs.find_runs(docs.repartition(3), "doc_id", "text").collect()
    want = []
    for doc_id, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = all_runs(words) if len(words) < 5_000 else []
        want.append((str(doc_id), runs, collapsed(words, runs)))
    assert sorted((str(r.doc_id), [tuple(x) for x in r.runs], r.collapsed) for r in found) == sorted(want)
    assert sum(bool(runs) for _, runs, _ in want) > 20


def test_empty_table(empty_corpus):
    found = periodic_runs.find_runs(empty_corpus, "doc_id", "text")
    assert found.count() == 0 and found.columns == ["doc_id", "runs", "collapsed"]
