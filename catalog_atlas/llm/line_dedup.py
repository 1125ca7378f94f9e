"""Delete repeated runs of lines, wherever in the corpus they repeat.

The corpus is one sequence of line ids. Prefix doubling names every run of 1, 2, 4, ...
lines: two runs of 2k lines are equal if their halves have equal names. Positions with
the same name are what a suffix array lists side by side, an interval of suffixes with a
common prefix of that length; positions whose run occurs once drop out, so each round
works on repeated text only. A run counts as repeated text from ``min_words`` words on.
The doubling needs to go only as far as the shortest runs with that many words, since
any longer repeated run is covered by them: the deleted lines are exactly those of the
maximal repeated runs.

The first copy, by document id and place, stays; lines of later copies go, and blank
lines go with the line before them. Blank lines are skipped when runs are compared.
NULL texts stay NULL. Rows equal in id and text are one document, kept or cut alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_atlas.session import checkpointed, ship_with_tasks

_DOC = ["doc", "version"]


def _runs(words: np.ndarray, min_words: int) -> list[list[int]]:
    """For each line, the lengths of the shortest runs from it on that have ``min_words`` words.

    Shortest means that the run would fall below without its last or without its first line.
    """
    total = np.concatenate([[0], np.cumsum(words)])
    lengths: list[set[int]] = [set() for _ in words]
    ends = np.searchsorted(total, total[:-1] + min_words)  # run [i, end) is the shortest from i on
    starts = np.searchsorted(total, total[1:] - min_words, side="right") - 1  # run [start, j] is the shortest up to j
    for i, (end, start) in enumerate(zip(ends, starts)):
        if end < len(total):
            lengths[i].add(int(end) - i)
        if start >= 0:
            lengths[start].add(i + 1 - int(start))
    return [sorted(x) for x in lengths]


def line_table(docs: DataFrame, doc_id: str, text: str, min_words: int) -> DataFrame:
    """Every line with a word: its document, place among such lines, 128-bit id and the run lengths to compare."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            rows, places, ids, runs = [], [], [], []
            for row, content in enumerate(batch.column("_text")):
                lines = [line for line in (content.as_py() or "").encode().split(b"\n") if line.strip()]
                rows += [row] * len(lines)
                places += range(len(lines))
                ids += [xxhash.xxh3_128_digest(line) for line in lines]
                runs += _runs(np.array([len(line.split()) for line in lines], np.int64), min_words) if lines else []
            kept = batch.select(["doc_id", *_DOC]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(places, pa.int32()), pa.array(ids, pa.binary()), pa.array(runs, pa.list_(pa.int32()))],
                ["doc_id", *_DOC, "place", "name", "runs"])

    ship_with_tasks(__name__)
    kind = docs.schema[doc_id].dataType.simpleString()
    keyed = docs.select(F.col(doc_id).alias("doc_id"), *_doc_key(doc_id, text), F.col(text).alias("_text"))
    return keyed.mapInArrow(
        split, f"doc_id {kind}, doc long, version long, place int, name binary, runs array<int>")


def _doc_key(doc_id: str, text: str) -> list:
    return [F.xxhash64(doc_id).alias("doc"), F.xxhash64(text).alias("version")]


def _repeated(rows: DataFrame, key: list[str]) -> DataFrame:
    """The rows whose key occurs at two places or more, with the first place that has it as ``first``."""
    at = F.struct("doc_id", *_DOC, "place")
    found = rows.groupBy(*key).agg(F.min(at).alias("first"), F.max(at).alias("_last")).where("first != _last")
    return rows.join(found.drop("_last"), key)


def later_copies(lines: DataFrame) -> DataFrame:
    """``doc, version, place, length`` of every run of lines that an earlier place already has.

    ``lines`` comes from ``line_table``.
    """
    named = checkpointed(_repeated(lines, ["name"]).dropDuplicates([*_DOC, "place"]).drop("first"))
    wanted = named.select("doc_id", *_DOC, "place", F.explode("runs").alias("length"))
    named = named.drop("runs")
    longest = wanted.agg(F.max("length")).first()[0] or 0
    later, half = [], 1
    while half <= longest:
        # Runs of half to 2 * half - 1 lines are two named runs that overlap.
        head = named.select(*_DOC, "place", F.col("name").alias("head"))
        tail = named.select(*_DOC, (F.col("place") + half).alias("_end"), F.col("name").alias("tail"))
        runs = (wanted.where(F.col("length").between(half, 2 * half - 1)).withColumn("_end", F.col("place") + F.col("length"))
                .join(head, [*_DOC, "place"]).join(tail, [*_DOC, "_end"]))
        later.append(checkpointed(
            _repeated(runs, ["length", "head", "tail"]).where(F.struct("doc_id", *_DOC, "place") != F.col("first"))
            .select(*_DOC, "place", "length")))
        if 2 * half <= longest:
            beyond = Window.partitionBy(*_DOC).orderBy("place").rangeBetween(half, half)
            pairs = named.withColumn("_next", F.first("name").over(beyond)).where("_next IS NOT NULL")
            pairs = _repeated(pairs.withColumnRenamed("name", "_half"), ["_half", "_next"])
            named = checkpointed(pairs.select(
                "doc_id", *_DOC, "place", F.unhex(F.md5(F.to_json("first"))).alias("name")))
        half *= 2
    if not later:
        return wanted.select(*_DOC, "place", "length").limit(0)
    out = later[0]
    for more in later[1:]:
        out = out.union(more)
    return out


def _without(text: str | None, places: np.ndarray | None) -> str | None:
    if text is None or places is None:
        return text
    gone, kept, place, dropping = set(places.tolist()), [], -1, False
    for line in text.split("\n"):
        if line.strip(" \t\n\r\x0b\x0c"):
            place += 1
            dropping = place in gone
        if not dropping:
            kept.append(line)
    return "\n".join(kept)


def dedup_lines(docs: DataFrame, doc_id: str, text: str, min_words: int = 50, removed: str | None = None) -> DataFrame:
    """``docs`` with later copies of repeated runs of lines cut from ``text``.

    ``removed`` names an extra column for the number of lines cut. A document that
    consists of later copies only keeps its row, with an empty text.
    """
    copies = later_copies(line_table(docs, doc_id, text, min_words))
    places = copies.select(*_DOC, F.explode(F.sequence("place", F.col("place") + F.col("length") - 1)).alias("place"))
    cut = places.groupBy(*_DOC).agg(F.collect_set("place").alias("_cut"))  # bounded by the lines of one document
    ship_with_tasks(__name__)

    @F.pandas_udf("string")
    def shortened(texts: pd.Series, gone: pd.Series) -> pd.Series:
        return pd.Series([_without(t, g) for t, g in zip(texts, gone)], dtype=object)

    boxed = docs.select(F.struct("*").alias("_row"), *_doc_key(doc_id, text)).join(cut, _DOC, "left")
    new_text = F.when(F.col("_cut").isNull(), F.col("_row")[text]).otherwise(shortened(F.col("_row")[text], F.col("_cut")))
    columns = [new_text.alias(c) if c == text else F.col("_row")[c].alias(c) for c in docs.columns]
    if removed:
        columns.append(F.coalesce(F.size("_cut"), F.lit(0)).alias(removed))
    return boxed.select(*columns)
