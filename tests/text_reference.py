"""Plain-Python TF-IDF used as an independent check of the Spark text jobs."""

from __future__ import annotations

import math
from collections import Counter

import regex

TOKEN = regex.compile(r"[\p{L}\p{N}_]{2,}")


def tokens(text: str, stop: set[str]) -> list[str]:
    return [t for t in TOKEN.findall((text or "").lower()) if t not in stop]


def tfidf(docs: dict[int, str], stop: set[str], max_features: int = 500):
    toks = {i: tokens(t, stop) for i, t in docs.items()}
    counts = {i: Counter(t) for i, t in toks.items()}
    n = len(docs)
    df = Counter()
    total = Counter()
    for c in counts.values():
        df.update(c.keys())
        total.update(c)
    idf = {t: math.log((1 + n) / (1 + d)) + 1 for t, d in df.items()}
    kept = sorted(total, key=lambda t: (-total[t], t))[:max_features]
    vocab = {t: i for i, t in enumerate(sorted(kept))}
    weights = {}
    for i, c in counts.items():
        raw = {t: k * idf[t] for t, k in c.items() if t in vocab}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        for t, v in raw.items():
            weights[(i, t)] = v / norm
    return toks, counts, df, idf, total, vocab, weights
