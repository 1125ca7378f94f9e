from __future__ import annotations

import random

from catalog_atlas.llm import line_dedup


def plain_dedup(rows: list[tuple[int, str | None]], min_words: int) -> dict[int, str | None]:
    """Mark every run of lines that has enough words and an earlier copy, comparing all runs."""
    docs = {i: [x for x in (t or "").split("\n") if x.split()] for i, t in rows}
    seen: set[tuple] = set()
    gone: dict[int, set[int]] = {i: set() for i in docs}
    for i in sorted(docs):
        for start in range(len(docs[i])):
            for end in range(start + 1, len(docs[i]) + 1):
                run = tuple(docs[i][start:end])
                if sum(len(x.split()) for x in run) >= min_words:
                    if run in seen:
                        gone[i].update(range(start, end))
                    seen.add(run)
    return {i: [x for n, x in enumerate(docs[i]) if n not in gone[i]] for i in docs}


def test_equals_a_comparison_of_all_runs(spark):
    rng = random.Random(8)
    pool = [" ".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 6))) for _ in range(12)]
    rows = []
    for i in range(60):
        lines = [rng.choice(pool + [f"only {i} {n}"]) for n in range(rng.randint(0, 12))]
        if i % 3 == 0:
            lines += pool[2:9]
        rows.append((i, "\n".join(x for line in lines for x in ([line, ""] if rng.random() < 0.2 else [line]))))
    rows += [(100, None), (101, ""), (102, "a b\n" * 30), (103, "\n".join(pool[2:9])), (104, "\n".join(pool[2:9]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for min_words in (4, 15):
        found = {r.doc_id: r.text for r in line_dedup.dedup_lines(docs, "doc_id", "text", min_words).collect()}
        expected = plain_dedup(rows, min_words)
        assert {i: [x for x in (t or "").split("\n") if x.split()] for i, t in found.items()} == expected
        assert found[100] is None and found[101] == ""


def test_other_columns_and_repeated_rows(corpus, empty_corpus, corpus_rows):
    found = line_dedup.dedup_lines(corpus, "doc_id", "text")
    assert found.schema == corpus.schema
    rows = found.collect()
    assert len(rows) == len(corpus_rows)
    text = {r.doc_id: r.text for r in rows}
    assert text[0] == corpus_rows[0][1] and len(text[47]) < len(text[0]) and text[3] == corpus_rows[3][1]
    assert line_dedup.dedup_lines(empty_corpus, "doc_id", "text").count() == 0
