from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from catalog_atlas.llm import simhash

ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def plain_fingerprint(text: str | None, size: int) -> int:
    words = [w for w in "".join(" " if c in " \t\n\r\x0b\x0c" else c for c in (text or "").translate(ASCII_LOWER)).split(" ") if w]
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values: list[int], distance: int) -> dict[int, int]:
    """The smallest value that each can reach, by comparing all pairs."""
    root = {v: v for v in values}

    def find(v: int) -> int:
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(values):
        for b in values[:i]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= distance:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {v: find(v) for v in values}


def test_fingerprints(corpus, corpus_rows):
    found = {r.doc_id: r.f for r in corpus.select("doc_id", simhash.fingerprint(F.col("text"), 3).alias("f")).collect()}
    for row in corpus_rows:
        if len(row[1] or "") < 10_000:
            assert found[row[0]] & (2**64 - 1) == plain_fingerprint(row[1], 3)


@pytest.mark.parametrize("distance", [1, 2])
def test_links_connect_what_all_pairs_connect(spark, distance):
    """A crowd around one fingerprint, chains of small steps and lone values."""
    rng = random.Random(distance)
    signed = [rng.getrandbits(64) - 2**63 for _ in range(60)]
    centre = signed[0]
    crowd = [centre ^ (1 << rng.randrange(20)) ^ (1 << rng.randrange(20)) for _ in range(150)]
    chain = [signed[1]]
    for _ in range(40):
        chain.append(chain[-1] ^ (1 << rng.randrange(63)))
    values = sorted({*signed, *crowd, *chain, 0})
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    pairs = [(r.a, r.b) for r in simhash.close_pairs(table, distance).collect()]
    assert all(((a ^ b) & (2**64 - 1)).bit_count() <= distance for a, b in pairs)
    found = {r.node: r.component for r in simhash.connected_components(simhash.close_pairs(table, distance), "a", "b").collect()}
    assert {v: found.get(v, v) for v in values} == groups(values, distance)


def test_one_of_each_group_stays(corpus, empty_corpus, corpus_rows):
    found = simhash.near_duplicates(corpus, F.col("doc_id"), F.col("text")).collect()
    assert len(found) == len(corpus_rows)
    component = {r.doc_id: r.component_id for r in found}
    assert component[47] == component[48] == 0 and component[41] == component[42] == component[40]
    kept = simhash.keep_first(corpus, "doc_id", "text")
    assert kept.schema == corpus.schema
    assert {r.doc_id for r in kept.collect()} == set(component.values())
    assert simhash.keep_first(empty_corpus, "doc_id", "text").count() == 0


def test_first_of_each_group_with_clashing_column_names(spark):
    text = "the same few words stand in both of these rows"
    docs = spark.createDataFrame([(1, text, 5, 9), (2, text, 1, 9), (3, "something else altogether", 2, 9)],
                                 "doc_id long, text string, _kept int, component_id int")
    kept = simhash.keep_first(docs, "doc_id", "text")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3]
