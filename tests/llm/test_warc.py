from __future__ import annotations

import base64
import gzip
import hashlib

from catalog_atlas.llm import warc
from catalog_atlas.session import checkpointed, scratch_dir

SCHEMA = "page_id long, url string, html string, file string"


def test_round_trip(spark):
    rows = [(i, f"http://h/{i}\r\nx", f"<p>é{i % 5}</p>\r\n\r\n" if i % 3 else None, "f") for i in range(60)]
    rows += [(100, None, "<b>" + "long " * 200_000, "f"), (101, "u", "", "f"), rows[7]]
    folder = scratch_dir(spark, "warc-test")
    pages = spark.createDataFrame(rows, SCHEMA).repartition(4)
    index = checkpointed(warc.write_archives(warc.with_originals(pages), folder))
    assert index.count() == len(rows)
    found = warc.read_records(index, folder).collect()
    assert len(found) == len(rows)
    html = {r[0]: r[2] or "" for r in rows}
    last = {}
    for page, text in html.items():
        last[text] = max(page, last.get(text, page))
    for r in found:
        text = html[r.page_id]
        assert r.payload_bytes == len(text.encode())
        assert r.payload_digest == base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        original = last[text]
        assert (r.record_type, r.refers_to) == (("response", None) if original == r.page_id else ("revisit", original))
        assert r.html == (text if original == r.page_id else None)
    one = index.where("page_id = 100")
    assert [r.page_id for r in warc.read_records(one, folder).collect()] == [100]
    name = index.first()["file"]
    with gzip.open(name) as file:
        assert file.read().startswith(b"WARC/1.1\r\n")


def test_small_payloads_can_stay_apart(spark):
    pages = spark.createDataFrame([(1, "u", "ab", ""), (2, "u", "ab", ""), (3, "u", "abcd", ""), (4, "u", "abcd", "")], SCHEMA)
    found = {r.page_id: r.refers_to for r in warc.with_originals(pages, least_bytes=3).collect()}
    assert found == {1: None, 2: None, 3: 4, 4: None}


def test_columns_with_clashing_names(spark):
    pages = spark.createDataFrame([(1, "u", "ab", 7, "x", 0), (2, "v", "ab", 8, "y", 0)],
                                  "page_id long, url string, html string, refers_to long, payload_digest string, _page int")
    folder = scratch_dir(spark, "warc-test")
    index = checkpointed(warc.write_archives(warc.with_originals(pages), folder))
    assert {r.page_id: r.refers_to for r in warc.read_records(index, folder).collect()} == {1: 2, 2: None}


def test_reading_back_uses_a_task_for_so_many_bytes(spark, monkeypatch):
    folder = scratch_dir(spark, "warc-test")
    pages = spark.createDataFrame([(i, "u", f"page {i}") for i in range(100)], "page_id long, url string, html string")
    index = checkpointed(warc.write_archives(warc.with_originals(pages), folder))
    monkeypatch.setattr(warc, "TASK_BYTES", index.agg({"length": "sum"}).first()[0] // 5)
    found = warc.read_records(index, folder)
    assert found.rdd.getNumPartitions() >= 5 and found.count() == 100


def test_empty_table(spark):
    folder = scratch_dir(spark, "warc-test")
    index = checkpointed(warc.write_archives(warc.with_originals(spark.createDataFrame([], SCHEMA)), folder))
    assert warc.read_records(index, folder).count() == 0
