"""WARC archives with an index: write once, then read only the records asked for.

Writing returns the index first: one row per record with its file, offset, length, URL
and payload digest. Reading starts from index rows: they are sorted by file and offset,
neighbouring byte ranges are read at once, and each record is parsed from its own range.

Every record is a gzip member of its own, as usual for such archives. Pages with equal
payloads are stored once: the page with the largest id is the response, the others are
revisit records that name it. A task that runs twice writes a second file that no index
row names. A NULL html is an empty payload, a NULL url an empty one. Rows equal in id
and html are stored alike. An empty table gives an empty index.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import math
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_atlas.session import ship_with_tasks

INDEX = "page_id long, file string, offset long, length long, url string, payload_digest string"
#: Compressed bytes that one task reads back, about.
TASK_BYTES = 16 * 1024 * 1024
#: Ranges closer than this are read at once, up to so many bytes.
READ_GAP, READ_BYTES = 64 * 1024, 16 * 1024 * 1024
_BASE16, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def digest(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: each 5 hexadecimal digits are 4 digits to base 32."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), _BASE16, _BASE32)


def with_originals(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id, url, html, payload_digest, refers_to`` of every page; the last is the largest id with the same payload, NULL for that page itself.

    Payloads of fewer than ``least_bytes`` bytes are never shared. Only ids and digests
    are grouped; ``html`` moves once, by page id. Other columns of ``pages`` are left out.
    """
    pages = pages.select("page_id", "url", "html")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    marks = pages.select("page_id", digest(payload).alias("payload_digest"), F.octet_length(payload).alias("_bytes"))
    shared = marks.where(F.col("_bytes") >= least_bytes).groupBy("payload_digest").agg(
        F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    revisits = marks.join(shared, "payload_digest").where("page_id < refers_to").select(
        F.col("page_id").alias("_page"), F.col("payload_digest").alias("_digest"), "refers_to").distinct()
    keyed = pages.withColumn("payload_digest", digest(payload))
    return keyed.join(revisits, (F.col("page_id") == F.col("_page")) & (F.col("payload_digest") == F.col("_digest")),
                      "left").drop("_page", "_digest")


def _record(page_id: int | None, url: str | None, html: str | None, name: str, refers_to: int | None) -> bytes:
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{name}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{refers_to}')}>"
        headers["X-Refers-To-Page"] = str(refers_to)
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 5, mtime=0)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write the pages to new files under ``folder`` and return their index.

    ``folder`` is shared by all executors: a URI that ``pyarrow.fs`` can open. The index
    is lazy; write it down once and read from there, as every run writes new files.
    """
    ship_with_tasks(__name__)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name, offset, out = f"{path}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            if out is None:
                store.create_dir(path, recursive=True)
                out = store.open_output_stream(name, compression=None)
            offsets, lengths = [], []
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "payload_digest", "refers_to"))):
                record = _record(*(value.as_py() for value in row))
                out.write(record)
                offsets.append(offset)
                lengths.append(len(record))
                offset += len(record)
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id").cast(pa.int64()), pa.array([name] * len(offsets), pa.string()),
                 pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64()), batch.column("url"),
                 batch.column("payload_digest")],
                ["page_id", "file", "offset", "length", "url", "payload_digest"])
        if out is not None:
            out.close()

    return pages.select("page_id", "url", "html", "payload_digest", "refers_to").mapInArrow(write, INDEX)


def _parsed(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC headers, HTTP headers and payload of one gzip member."""
    def headers(lines: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:] if ": " in line)

    head, _, rest = gzip.GzipFile(fileobj=io.BytesIO(data)).read().partition(b"\r\n\r\n")
    warc = headers(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, headers(http), payload


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records that the index rows name: type, digest, size and text.

    For a revisit the size and digest are those of the payload it refers to, and the
    text is NULL. Of responses, the digest is computed anew from the bytes read.
    """
    ship_with_tasks(__name__)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            batch = batch.sort_values(["file", "offset"], kind="stable")
            for name, part in batch.groupby("file", sort=False):
                with store.open_input_file(name) as file:
                    for rows, start, data in _ranges(file, part):
                        yield pd.DataFrame([_row(r, data[r.offset - start:r.offset - start + r.length]) for r in rows],
                                           columns=["page_id", "record_type", "payload_digest", "payload_bytes",
                                                    "refers_to", "html"]).astype({"refers_to": "Int64", "page_id": "Int64"})

    def _row(entry, data: bytes) -> tuple:
        warc, http, payload = _parsed(data)
        page_id = None if pd.isna(entry.page_id) else int(entry.page_id)
        if warc["WARC-Type"] == "revisit":
            return (page_id, "revisit", warc["WARC-Payload-Digest"].removeprefix("sha1:"), int(http["Content-Length"]),
                    int(warc["X-Refers-To-Page"]), None)
        name = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return page_id, "response", name, len(payload), None, payload.decode() if payloads else None

    # Sorted by place, so that a task's records lie next to each other in few files. The index is small
    # beside the archives, so the number of tasks follows from the bytes to read, not from its own size.
    tasks = math.ceil((index.agg(F.sum("length")).first()[0] or 1) / TASK_BYTES)
    placed = index.select("page_id", "file", "offset", "length").repartitionByRange(tasks, "file", "offset")
    return placed.sortWithinPartitions("file", "offset").mapInPandas(
        read, "page_id long, record_type string, payload_digest string, payload_bytes long, refers_to long, html string")


def _ranges(file, part: pd.DataFrame) -> Iterator[tuple[list, int, bytes]]:
    """Index rows in runs that lie close together, each with the bytes that hold them."""
    rows: list = []
    for entry in part.itertuples(index=False):
        if rows and (entry.offset - end > READ_GAP or entry.offset + entry.length - rows[0].offset > READ_BYTES):
            yield rows, rows[0].offset, file.read_at(end - rows[0].offset, rows[0].offset)
            rows = []
        rows.append(entry)
        end = entry.offset + entry.length
    if rows:
        yield rows, rows[0].offset, file.read_at(end - rows[0].offset, rows[0].offset)
