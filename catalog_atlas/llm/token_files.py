"""Token ids of a corpus in binary files, and reads of single documents from them.

Files follow the order of the document ids. Each holds the ids of its documents end to
end in the coding of ``simple8b``: first the words of all blocks, then the escaped
integers, the number of words in each block, and a trailer with the three lengths. A block
has a fixed number of ids, so the place of an id gives the bytes to read. The index has one
row per document with its file, its place there and its number of ids.

A NULL text is an empty one; it still gets its end token. A NULL document id sorts first,
and repeated rows are written like any other. An empty table gives no files and an empty
index. A task that runs twice writes a second file that no index row names.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_atlas.llm import simple8b, tokens
from catalog_atlas.session import checkpointed, ship_with_tasks

#: Ids coded or read at once, and ids that one task reads back.
CHUNK_IDS, TASK_IDS = 256 * simple8b.BLOCK, 16 * 1024 * 1024
_TRAILER = "<8sqqq"
_MAGIC = b"S8B-IDS1"


class _Writer:
    """One file, written while its ids arrive."""

    def __init__(self, out):
        self.out, self.waiting, self.n = out, bytearray(), 0
        self.blocks: list[np.ndarray] = []
        self.escapes: list[np.ndarray] = []

    def add(self, ids: bytes) -> None:
        self.waiting += ids
        self.n += len(ids) // 4
        if len(self.waiting) >= 4 * CHUNK_IDS:
            self._code(len(self.waiting) // (4 * simple8b.BLOCK) * 4 * simple8b.BLOCK)

    def _code(self, size: int) -> None:
        values = np.frombuffer(bytes(self.waiting[:size]), "<u4")
        words, in_block, escaped = simple8b.encode(values, sum(map(len, self.escapes)))
        self.out.write(words.astype("<u8").tobytes())
        self.blocks.append(in_block)
        self.escapes.append(escaped)
        del self.waiting[:size]

    def close(self) -> None:
        self._code(len(self.waiting))
        blocks, escapes = np.concatenate(self.blocks), np.concatenate(self.escapes)
        self.out.write(escapes.astype("<u8").tobytes() + blocks.astype("<u2").tobytes()
                       + struct.pack(_TRAILER, _MAGIC, self.n, len(blocks), len(escapes)))
        self.out.close()


class _Reader:
    """Any range of ids of one file, by reading the blocks that hold it."""

    def __init__(self, file):
        self.file, trailer = file, struct.calcsize(_TRAILER)
        end = file.size() - trailer
        magic, self.n, blocks, escapes = struct.unpack(_TRAILER, file.read_at(trailer, end))
        if magic != _MAGIC:
            raise ValueError("not a token file")
        tail = 8 * escapes + 2 * blocks
        read = file.read_at(tail, end - tail)
        self.escapes = np.frombuffer(read, "<u8", escapes)
        self.in_block = np.frombuffer(read, "<u2", blocks, 8 * escapes).astype(np.int64)
        self.first_word = np.concatenate([[0], np.cumsum(self.in_block)])

    def ids(self, first: int, end: int) -> np.ndarray:
        low, high = first // simple8b.BLOCK, -(-end // simple8b.BLOCK)
        start, stop = self.first_word[low], self.first_word[high]
        words = np.frombuffer(self.file.read_at(8 * (stop - start), 8 * start), "<u8")
        offset = low * simple8b.BLOCK
        n = min(high * simple8b.BLOCK, self.n) - offset
        return simple8b.decode(words, self.in_block[low:high], n, self.escapes)[first - offset:end - offset].astype("<u4")


def write_token_files(docs: DataFrame, doc_id: str, text: str, tokenizer_file: str, end_token: int,
                      folder: str) -> DataFrame:
    """Tokenise the documents into new files under ``folder`` and return their index.

    Each document's ids end with ``end_token``. ``folder`` is shared by all executors: a URI
    that ``pyarrow.fs`` can open. The index has ``doc_id, start, file, first, n_tokens``:
    ``start`` counts the ids of all documents before this one, ``first`` those in its file.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokens.read_vocabulary(tokenizer_file))  # a few MB
    for module in (simple8b.__name__, tokens.__name__, __name__):
        ship_with_tasks(module)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = tokens.encoder(vocabulary.value), end_token.to_bytes(4, "little")
        store, path = fs.FileSystem.from_uri(folder)
        part, name, writer = TaskContext.get().partitionId(), f"{path}/{uuid.uuid4().hex}.ids", None
        for batch in batches:
            if writer is None:
                store.create_dir(path, recursive=True)
                writer = _Writer(store.open_output_stream(name, compression=None))
            ends = [writer.n]
            for content in batch.column(1):
                writer.add(encode(content.as_py() or "") + end)
                ends.append(writer.n)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([part] * len(batch), pa.int32()), pa.array([name] * len(batch), pa.string()),
                 pa.array(ends[:-1], pa.int64()), pa.array(np.diff(ends), pa.int64())],
                ["doc_id", "part", "file", "first", "n_tokens"])
        if writer is not None:
            writer.close()

    ordered = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id", "text")
    kind = docs.schema[doc_id].dataType.simpleString()
    index = checkpointed(ordered.mapInArrow(write, f"doc_id {kind}, part int, file string, first long, n_tokens long"))
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    before = files.select("part", (F.sum("_n").over(Window.orderBy("part")) - F.col("_n")).alias("_before"))  # a row per file
    return index.join(before, "part").select(
        "doc_id", (F.col("_before") + F.col("first")).alias("start"), "file", "first", "n_tokens")


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, ids`` of every index row, decoded from the files.

    ``ids`` is a binary of little-endian unsigned 32-bit integers.
    """
    ship_with_tasks(simple8b.__name__)
    ship_with_tasks(__name__)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        name, reader = None, None
        for batch in batches:
            rows = batch.select(["file", "first", "n_tokens"]).to_pandas()
            for low, high in _stretches(rows):
                if rows["file"][low] != name:
                    name = rows["file"][low]
                    reader = _Reader(store.open_input_file(name))
                first = rows["first"][low:high].to_numpy()
                ends = first + rows["n_tokens"][low:high].to_numpy()
                ids = reader.ids(first[0], ends[-1])
                found = [ids[a:b].tobytes() for a, b in zip(first - first[0], ends - first[0])]
                yield pa.RecordBatch.from_arrays(
                    [*batch.select(["doc_id", "start"]).slice(low, high - low).columns, pa.array(found, pa.binary())],
                    ["doc_id", "start", "ids"])

    kind = index.schema["doc_id"].dataType.simpleString()
    total = index.agg(F.sum("n_tokens")).first()[0] or 0
    tasks = max(1, -(-total // TASK_IDS))
    return index.repartitionByRange(tasks, "start").sortWithinPartitions("start").mapInArrow(
        read, f"doc_id {kind}, start long, ids binary")


def _stretches(rows: pd.DataFrame) -> Iterator[tuple[int, int]]:
    """Rows that lie side by side in one file, with ``CHUNK_IDS`` ids at most unless one document has more."""
    names, first = rows["file"].tolist(), rows["first"].tolist()
    ends = (rows["first"] + rows["n_tokens"]).tolist()
    low = 0
    for i in range(1, len(rows) + 1):
        if i == len(rows) or names[i] != names[low] or first[i] != ends[i - 1] or ends[i] - first[low] > CHUNK_IDS:
            yield low, i
            low = i
