from __future__ import annotations

import random

from catalog_atlas.llm import toxicity


def corpus(rng: random.Random, rows: int) -> list[tuple]:
    """Invented prose; toxic rows hold listed insults or made-up ones that share a beginning."""
    plain = [f"{a}{b}" for a in ("mor", "tal", "ven", "sil", "kor") for b in ("an", "eth", "ing", "os", "u", "ily")]
    ends = ["en", "ung", "isch", "er", "ling", "haft", "lein", "keit"]
    out = []
    for i in range(rows):
        words = rng.choices(plain, k=rng.randint(15, 80))
        toxic = i % 5 == 0
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["idiot", "scum"]) if i % 2 else "grumpf" + rng.choice(ends))
        out.append((i, " ".join(words), int(toxic), "x"))
    return out


def test_held_out_accuracy(spark):
    rows = corpus(random.Random(1), 800)
    rows += [(9000, None, 0, ""), (9001, "", 0, ""), (9002, rows[1][1] + " word" * 50_000, None, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int, score string")
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(
        table, "doc_id", "text", table.where("doc_id % 4 != 1").select("doc_id", "label")).collect()}
    assert len(found) == len(rows) and all(0 <= s <= 1 for s in found.values())
    held = [(found[i], label) for i, _, label, _ in rows[:800] if i % 4 == 1]
    right = sum((s >= 0.3) == (label == 1) for s, label in held)
    assert right >= 0.97 * len(held)
    assert found[9000] < 0.3 and found[9001] < 0.3 and found[9002] < 0.3


def test_without_labels_or_rows(spark):
    table = spark.createDataFrame([(1, "a b", 0)], "doc_id long, text string, label int")
    assert [r.score for r in toxicity.score_toxicity(table, "doc_id", "text", table.select("doc_id", "label").limit(0)).collect()] == [0.0]
    assert toxicity.score_toxicity(table.limit(0), "doc_id", "text", table.select("doc_id", "label")).count() == 0
