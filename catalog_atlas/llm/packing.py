"""Pack tokenised documents into sequences of a fixed length, best fit first.

The plan is made from a histogram of piece lengths, not from pieces: at most one row
per length reaches the driver, best fit puts whole runs of equal pieces into runs of
equally full sequences, and each piece then finds its place from its rank among the
pieces of its length. Work on the driver depends on the sequence length only.

A NULL text is an empty one; it still gets its end token. Repeated rows are packed
like any other. An empty table gives no pieces.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_atlas.llm import tokens
from catalog_atlas.session import checkpointed, ship_with_tasks

#: Groups in which the pieces of one length are ranked side by side.
RANK_GROUPS = 256

Run = tuple[int, int, int, int, int]


def best_fit(counts: dict[int, int], capacity: int) -> list[Run]:
    """Place ``counts[length]`` pieces of each length, longest first, each in the fullest sequence it fits.

    Returns runs ``(length, first rank, pieces, first sequence, offset)``: pieces of that
    length with ranks from the first one on go to consecutive sequences at that offset.
    """
    runs: list[Run] = []
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> runs of sequences
    next_sequence = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]

        def fill(first: int, sequences: int, room: int) -> int:
            """Fill these sequences one after the other while pieces are left; returns how many it placed."""
            each = room // length
            full = min(sequences, left // each)
            partly = left - full * each if full < sequences else 0
            placed = 0
            for start, width, layers in ((first, full, each), (first + full, int(partly > 0), partly)):
                if width:
                    for layer in range(layers):
                        runs.append((length, rank + placed, width, start, capacity - room + layer * length))
                        placed += width
                    rooms[room - layers * length].append((start, width))
            untouched = sequences - full - int(partly > 0)
            if untouched:
                rooms[room].append((first + sequences - untouched, untouched))
            return placed

        for room in range(length, capacity):
            while left and rooms[room]:
                placed = fill(*rooms[room].pop(), room)
                rank, left = rank + placed, left - placed
        if left:
            sequences = -(-left // (capacity // length))
            fill(next_sequence, sequences, capacity)
            next_sequence += sequences
    return runs


def pack(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which has a ``length`` column (int or long).

    ``order`` names the columns that identify a piece; they fix its rank.
    """
    grouped = checkpointed(pieces.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(RANK_GROUPS)).cast("int")))
    sizes = grouped.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n"))
    # One row per length and group, so a bounded table; ranks continue from one group to the next.
    starts = sizes.select("length", "_group", (F.sum("_n").over(
        Window.partitionBy("length").orderBy("_group")) - F.col("_n")).alias("_start"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    runs = np.array(sorted(best_fit(counts, capacity)), dtype=np.int64).reshape(-1, 5)
    ranked = grouped.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("length", "_group").orderBy(*order)) - 1
    ).join(F.broadcast(starts), ["length", "_group"]).withColumn("_rank", F.col("_rank") + F.col("_start"))
    ship_with_tasks(__name__)
    place = F.pandas_udf(_placer(runs), "struct<sequence_id: long, offset: long>")
    return ranked.withColumn("_place", place(F.col("length").cast("long"), F.col("_rank"))).select(
        *pieces.columns, "_place.*")


def _placer(runs: np.ndarray):
    span = int((runs[:, 1] + runs[:, 2]).max(initial=0)) + 1
    first = runs[:, 0] * span + runs[:, 1]

    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(first, length.to_numpy() * span + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": runs[at, 3] + rank.to_numpy() - runs[at, 1], "offset": runs[at, 4]})

    return place


def token_pieces(docs: DataFrame, doc_id: str, text: str, tokenizer_file: str, capacity: int,
                 end_token: int) -> DataFrame:
    """The pieces of every tokenised document: ``doc_id, piece, start, length, ids_crc32``.

    Documents of at most ``capacity`` tokens stay whole. Longer ones are cut so that
    all pieces but the first have exactly ``capacity`` tokens.
    """
    vocabulary = tokens.read_vocabulary(tokenizer_file)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one vocabulary file, a few MB
    ship_with_tasks(tokens.__name__)
    ship_with_tasks(__name__)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.encoder(shared.value)
        end = end_token.to_bytes(4, "little")
        for batch in batches:
            found = [(row, *piece) for row, content in enumerate(batch.column(1))
                     for piece in tokens.pieces(encode(content.as_py() or "") + end, capacity)]
            if found:
                row, piece, start, length, crc = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                    [doc_id, "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        cut, f"`{doc_id}` {kind}, piece int, start long, length long, ids_crc32 long")


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
