"""Suggestions for mistyped titles against a comparison of every title with every other."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from catalog_atlas.operators.title_match import folded_title
from catalog_atlas.operators.title_suggest import near_titles
from catalog_atlas.plans import lookup_queries as lq


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def mistyped(rng: random.Random, title: str, times: int) -> str:
    letters = list(title)
    for _ in range(times):
        at = rng.randrange(len(letters) + 1)
        letters[at:at + rng.randint(0, 1)] = rng.choice([[], [rng.choice("abc é漢")]])
    return "".join(letters)


@pytest.mark.parametrize("letters", ["ab", "abcdefgh é漢😀"])
def test_near_titles_equal_a_comparison_of_all(spark, letters):
    rng = random.Random(len(letters))
    known = {"".join(rng.choices(letters, k=rng.randint(1, 14))) for _ in range(150)} | {"long title " * 60, ""}
    asked = {mistyped(rng, rng.choice(sorted(known)), rng.randint(0, 4)) for _ in range(150)} | {"lon title " + "long title " * 59, ""}
    found = near_titles(spark.createDataFrame([(a,) for a in asked], "key string"),
                        spark.createDataFrame([(k,) for k in known], "key string"))
    want = {(a, k, edits(a, k)) for a in asked for k in known if abs(len(a) - len(k)) <= 2}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == {(a, k, n) for a, k, n in want if n <= 2 and 2 * n < len(a)}


@pytest.mark.parametrize("source", ["mid", "odd"])
def test_suggestions(spark, sf_mid, odd_dir, source):
    tables_dir = sf_mid if source == "mid" else odd_dir
    films = {r.id: r for r in lq.catalog(spark, tables_dir).collect()}
    names = defaultdict(set)
    for r in lq._all_titles(spark, tables_dir).collect():
        if r.id in films:
            names[r.id] |= {folded_title(t) for t in (r.title, r.original_title) if t is not None} - {""}
    want = []
    for r in lq.recover_unmatched_titles_job(spark, tables_dir).where("n_films = 0").collect():
        key = folded_title(r.input_title)
        near = []
        for film, titles in names.items():
            n = min((edits(key, t) for t in titles if abs(len(key) - len(t)) <= 2), default=9)
            if n <= 2 and 2 * n < len(key):
                near.append((n, films[film].pos, film))
        want += [(r.input_title, i + 1, film, films[film].title, n) for i, (n, _, film) in enumerate(sorted(near)[:5])]
    found = lq.suggest_titles_job(spark, tables_dir)
    assert found.columns == ["input_title", "rank", "id", "title", "edits"]
    assert sorted(map(tuple, found.collect())) == sorted(want)
