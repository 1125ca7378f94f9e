"""Small corpora with odd rows, all invented for these tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row string, fingerprint string"


def sentence(rng: random.Random, words: int) -> str:
    stems = ["the", "of", "and", "to", "river", "stone", "walks", "green", "in", "a", "quiet", "harbour", "is", "that"]
    return " ".join(rng.choice(stems) + rng.choice(["", "", "s", "ly"]) for _ in range(words))


@pytest.fixture(scope="session")
def corpus_rows() -> list[tuple]:
    """Documents with NULLs, empty and blank texts, one long text, exact and near copies and a repeated row."""
    rng = random.Random(5)
    texts = ["\n".join(sentence(rng, rng.randint(3, 70)) for _ in range(rng.randint(1, 6))) for _ in range(40)]
    texts += [None, "", " \t\n ", "word", "two words", "a b a b a b a b a b a b a b a b a b a b a b a b"]
    texts += [sentence(rng, 20_000), texts[0], texts[0], texts[1] + " more", "É\u00a0x\u3000y\x1cz " * 9, "\n\n a  b\n\n\nc \td"]
    rows = [(i, t, ["en", None, "fr"][i % 3], ["s1", None, "s2", "Ω"][min(3, i % 7)], len(t or ""), "x", "y")
            for i, t in enumerate(texts)]
    return rows + [rows[3]]


@pytest.fixture(scope="session")
def corpus(spark, corpus_rows):
    return spark.createDataFrame(corpus_rows, SCHEMA)


@pytest.fixture(scope="session")
def empty_corpus(spark):
    return spark.createDataFrame([], SCHEMA)
