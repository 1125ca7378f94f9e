from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from catalog_atlas.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def compared(counts: dict[str, int]) -> list[tuple]:
    """Every word against every other word."""
    forms, rows = {}, []
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best is not None and counts[best] >= 5 * n else None
        rows.append((word, n, len(near)))
    out = []
    for word, n, n_near in rows:
        root = word
        while forms[root]:
            root = forms[root]
        out.append((word, forms[word], root, n, n_near, counts[forms[word]] if forms[word] else None))
    return sorted(out)


def vocabulary(seed: int, size: int, letters: str) -> dict[str, int]:
    """Words a few edits around some stems, with very different counts."""
    rng, counts = random.Random(seed), {}
    stems = ["".join(rng.choices(letters, k=rng.randint(6, 12))) for _ in range(size // 20)]
    while len(counts) < size:
        word = list(rng.choice(stems))
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(word))
            word[at:at + rng.randint(0, 1)] = rng.choice([[], [rng.choice(letters)]])
        if len(word) >= 6:
            counts["".join(word)] = 5 ** rng.randint(1, 6) + rng.randint(0, 2)
    return counts


@pytest.mark.parametrize("group_words", [20_000, 7])
def test_groups_equal_a_comparison_of_all_words(spark, monkeypatch, group_words):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group_words)  # small groups are split and meet in parts
    counts = vocabulary(1, 600, "ab") | vocabulary(2, 600, "abcdefghijéÿ×z")
    found = spelling.variant_groups(spark.createDataFrame(list(counts.items()), "word string, n int"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect())) == compared(counts)


def test_words_of_whole_texts(spark, corpus, corpus_rows):
    words = Counter(w for r in corpus_rows for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or "")))
    odd = spark.createDataFrame([("HARBOUR Harbours,harbour\nÉTÉxyz étéxyz",)] * 5, "text string")
    found = spelling.word_counts(corpus.select("text").union(odd), "text")
    want = {w: n for w, n in words.items() if len(w) >= 6 and n >= 5}
    want["harbour"], want["harbours"] = words["harbour"] + 10, words["harbours"] + 5
    want |= {"ÉtÉxyz": 5, "étéxyz": 5}
    assert dict(map(tuple, found.collect())) == want


def test_empty_table(empty_corpus):
    assert spelling.variant_groups(spelling.word_counts(empty_corpus, "text")).count() == 0
