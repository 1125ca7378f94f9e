from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from catalog_atlas.llm import packing, tokens


@pytest.fixture(scope="module")
def vocabulary() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return packing.default_tokenizer()


def test_ids_equal_those_of_the_tokenizers_library(vocabulary, corpus_rows):
    reference, encode = Tokenizer.from_file(vocabulary), tokens.encoder(tokens.read_vocabulary(vocabulary))
    rng = random.Random(2)
    signs = [" ", "  ", "\n", "\t", "a", "'s", "B", "é", "7", ".", "\u00a0", "\u2028", "\x1c", "漢", "😀", "don't", "<|endoftext|>"]
    texts = [r[1] or "" for r in corpus_rows] + ["".join(rng.choices(signs[:-1], k=30)) for _ in range(2_000)] + [
        "".join(rng.choices(signs, k=20)) for _ in range(200)]
    for text in texts:
        assert np.frombuffer(encode(text), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids, repr(text)


def test_every_token_is_packed_once(corpus, corpus_rows, vocabulary):
    reference = Tokenizer.from_file(vocabulary)
    pieces = packing.token_pieces(corpus, "doc_id", "text", vocabulary, 64, 2)
    found = packing.pack(pieces, 64, ["doc_id", "piece"]).collect()
    by_doc, by_sequence = defaultdict(set), defaultdict(list)
    for r in found:
        by_doc[r.doc_id].add((r.piece, r.start, r.length, r.ids_crc32))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for row in corpus_rows:
        ids = np.array([*reference.encode(row[1] or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted(by_doc[row[0]])
        assert [p for p, *_ in own] == list(range(len(own)))
        assert all(length == 64 for _, _, length, _ in own[1:])
        at = 0
        for _, start, length, crc in own:
            assert start == at and crc == zlib.crc32(ids[at:at + length].tobytes())
            at += length
        assert at == len(ids)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    total = sum(r.length for r in found)
    assert len(by_sequence) <= 1.2 * total / 64 + 1


@pytest.mark.parametrize("seed", range(6))
def test_best_fit_places_all_pieces_without_overlap(seed):
    rng = random.Random(seed)
    counts = {length: rng.randint(1, 400) for length in rng.sample(range(1, 101), 40)}
    used, ranks = defaultdict(list), Counter()
    for length, first, pieces, sequence, offset in packing.best_fit(counts, 100):
        for i in range(pieces):
            used[sequence + i].append((offset, length))
        ranks[length] += pieces
    assert ranks == counts
    for places in used.values():
        ends = [0, *(o + n for o, n in sorted(places))]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 100
    volume = sum(n * c for n, c in counts.items())
    assert len(used) <= 1.25 * volume / 100 + 1


def test_empty_table(empty_corpus, vocabulary):
    assert packing.pack(packing.token_pieces(empty_corpus, "doc_id", "text", vocabulary, 64, 2), 64, ["doc_id", "piece"]).count() == 0
