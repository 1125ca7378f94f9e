from __future__ import annotations

import random
import re
from collections import Counter

from catalog_atlas.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_base_counts_equal_a_plain_count(corpus, corpus_rows):
    found = quality.quality_report(corpus, "doc_id", "text", "lang").collect()
    assert len(found) == len(corpus_rows)
    expected = {r[0]: counted(r[1]) for r in corpus_rows}
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected[r.doc_id]
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_junk_goes_and_prose_stays(spark):
    """Shouted and symbol-ridden texts are made from the same prose."""
    prose = ("The harbour is quiet in the morning, and the boats of the village lie on the sand. It was a long winter "
             "for the people, but the sea gave them what they needed. On the hill, a small house looks to the west. ")
    texts = [f"{prose}Then number {i} came with a {w} lamp. {prose.replace('quiet', w).replace('small', w + 'er')}"
             for i, w in enumerate(["red", "blue", "green", "dark", "bright", "old", "new", "cold"])]
    texts = [t[:len(t) - 7 * i] for i, t in enumerate(texts)]
    words = "lamp stone river cloud window garden mountain ladder copper engine basket needle orchard signal velvet " * 1
    junk = [" ".join(f"{w}{i}$$$" for i in range(4) for w in words.split()), " | ".join(f"{w}{i}" for i in range(4) for w in words.split())]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts + junk)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality.keep_good(docs, "text", "lang").collect()}
    report = {r.doc_id: r for r in quality.quality_report(docs, "doc_id", "text", "lang").collect()}
    assert not kept & {8, 9}
    assert kept == {i for i in range(8) if not report[i].base_failed}


def test_prose_in_any_language_stays(spark):
    """Polish and unmarked prose stays beside English; symbols marked as Polish go. All texts are made up for this test."""
    english = "The harbour is quiet in the morning, and the boats of the village lie on the sand near number {}. " * 2
    polish = ["Nad rzeką stoi stary dom i nikt w nim nie mieszka", "Rano dzieci idą do szkoły, a pies czeka na nie przy bramie",
              "W lesie jest cicho i nie widać drogi", "Na stole leży chleb, który babcia upiekła w nocy",
              "Wiatr wieje od morza i łodzie nie wypływają", "To jest długa zima, ale ludzie się jej nie boją",
              "Po południu wraca listonosz i opowiada, co się dzieje w mieście", "Kot śpi na piecu i nie słyszy deszczu"]
    prose = [". ".join(polish[i:] + polish[:i]) + "." for i in range(8)]
    rows = [(english.format(i, i + 1) + " ".join(f"It was a long winter for {w}." for w in ("us", "them", "all", "me", str(i))), "en") for i in range(8)]
    rows += [(p, "pl") for p in prose] + [(prose[0] + " Koniec.", None), (" | ".join(f"$${i}#" for i in range(90)), "pl")]
    docs = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate(rows)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality.keep_good(docs, "text", "lang").collect()}
    assert kept >= set(range(8, 17)) and 17 not in kept


def test_junk_goes_in_every_language(spark):
    """The same symbols are no text, whatever language they are marked with. Rows are made up for this test."""
    prose = ["The harbour is quiet in the morning", "All the boats of the village lie on the sand", "It was a long winter for them",
             "On the hill a small house looks to the west", "The sea gave the people what they needed", "A dog waits at the gate for the children",
             "Nobody knows who lit the lamp in the tower", "With the spring came the traders and their songs"]
    rows = [(". ".join(random.Random(i).sample(prose, 8)) + ".", "en") for i in range(40)]
    junk = " ".join(f"$${i}# |" for i in range(60))
    rows += [(junk, lang) for lang in ("en", "xx", None)] + [(rows[0][0], "xx"), (rows[1][0], None)]
    docs = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate(rows)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality.keep_good(docs, "text", "lang").collect()} == {*range(40), 43, 44}


def test_filter_keeps_rows_as_they_are(corpus, empty_corpus, corpus_rows):
    kept = quality.keep_good(corpus, "text", "lang")
    assert kept.schema == corpus.schema
    assert {tuple(r) for r in kept.collect()} <= set(corpus_rows)
    assert quality.keep_good(empty_corpus, "text", "lang").count() == 0
