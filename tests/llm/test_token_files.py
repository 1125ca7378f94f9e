from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from catalog_atlas.llm import packing, simple8b, token_files

SIZES = [0, 1, 59, simple8b.BLOCK - 1, simple8b.BLOCK, 3 * simple8b.BLOCK + 1]


@pytest.mark.parametrize("n", SIZES)
@pytest.mark.parametrize("top", [1, 2, 50_257, 1 << 31, 1 << 63])
def test_integers_of_any_width_come_back(n, top):
    rng = np.random.default_rng(n)
    values = np.where(rng.random(n) < 0.8, rng.integers(0, min(top, 300), n), rng.integers(0, top, n)).astype(np.uint64)
    words, in_block, escapes = simple8b.encode(values)
    assert simple8b.decode(words, in_block, n, escapes).tolist() == values.tolist()
    assert set(escapes.tolist()) == {int(v) for v in values if v >= 1 << 60}


def test_small_integers_share_words():
    words, _, _ = simple8b.encode(np.arange(4_000) % 16)
    assert len(words) == 267  # fifteen of four bits in each


@pytest.fixture(scope="module")
def vocabulary() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return packing.default_tokenizer()


def expected(rows: list[tuple], vocabulary: str) -> list[tuple]:
    reference, start, out = Tokenizer.from_file(vocabulary), 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        out.append((doc_id, start, ids))
        start += len(ids)
    return out


def test_documents_come_back_in_order(spark, corpus, corpus_rows, vocabulary, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "TASK_IDS", 5_000)
    folder = str(tmp_path / "ids")
    docs = corpus.union(corpus.limit(1).selectExpr("NULL", *corpus.columns[1:])).repartition(7)
    index = token_files.write_token_files(docs, "doc_id", "text", vocabulary, 2, folder)
    found = token_files.read_token_files(index, folder)
    assert found.columns == ["doc_id", "start", "ids"] and found.rdd.getNumPartitions() > 3
    rows = sorted(found.collect(), key=lambda r: r.start)
    want = expected([r[:2] for r in corpus_rows] + [(None, corpus_rows[0][1])], vocabulary)
    assert [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in rows] == want


def test_single_documents_are_read_through_the_index(corpus, vocabulary, tmp_path):
    folder = str(tmp_path / "ids")
    index = token_files.write_token_files(corpus, "doc_id", "text", vocabulary, 2, folder)
    whole = {(r.doc_id, r.start, bytes(r.ids)) for r in token_files.read_token_files(index, folder).collect()}
    some = token_files.read_token_files(index.where("doc_id % 7 = 3"), folder).collect()
    assert some and all((r.doc_id, r.start, bytes(r.ids)) in whole for r in some)


def test_empty_table(empty_corpus, vocabulary, tmp_path):
    index = token_files.write_token_files(empty_corpus, "doc_id", "text", vocabulary, 2, str(tmp_path / "ids"))
    assert token_files.read_token_files(index, str(tmp_path / "ids")).count() == 0
