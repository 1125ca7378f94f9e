"""Find stretches of words that repeat with a period, and cut the repeats.

A run is a stretch of consecutive words in which words ``period`` apart are equal, that no
neighbouring word extends. Runs count from ``LEAST_LENGTH`` words and ``LEAST_COPIES`` periods on.

Documents are searched by internal pattern matching, many at once. Fragments of a few dyadic
blocks ask where they occur next: the fragment's occurrences are an interval of the suffix
array, and a wavelet tree over the array gives the smallest place behind the fragment in it.
Fragments are as long as the periods they look for, so that their occurrences within a run
form one progression, and its step is the smallest period. Names of fragments by prefix
doubling then tell how far the text goes on with that period. Of every run, some fragment
that starts at a dyadic boundary lies at least one period before the run's end.

Words are separated by ASCII white space. A NULL text has no words, and its collapsed text is
empty. Repeated rows are searched like any other. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_atlas.session import ship_with_tasks

LEAST_LENGTH, LEAST_COPIES = 24, 3
#: Documents are searched together until they have so many words.
CHUNK_WORDS = 500_000
#: Every window of so many words of a run occurs twice in the run.
_WINDOW = 8
_RUNS = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class WaveletTree:
    """Range queries over an array of integers below its length, many at a time."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(len(values)).bit_length())
        self.zeros_before, self.zeros = [], []
        for bit in reversed(range(self.bits)):
            low = (values >> bit & 1) == 0
            self.zeros_before.append(np.concatenate([[0], np.cumsum(low, dtype=np.int32)]))
            self.zeros.append(self.zeros_before[-1][-1])
            values = np.concatenate([values[low], values[~low]])

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest value from ``least`` on among the places ``low`` to ``high``; -1 if there is none."""
        smaller = self._count_smaller(low, high, least)
        found = np.full(len(low), -1, np.int64)
        some = np.flatnonzero(smaller < high - low)
        found[some] = self._in_order(low[some], high[some], smaller[some])
        return found

    def _count_smaller(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        count = np.zeros(len(low), np.int64)
        for depth, (before, zeros) in enumerate(zip(self.zeros_before, self.zeros)):
            one = (value >> (self.bits - 1 - depth) & 1) == 1
            low0, high0 = before[low], before[high]
            count += np.where(one, high0 - low0, 0)
            low, high = np.where(one, low - low0 + zeros, low0), np.where(one, high - high0 + zeros, high0)
        return count

    def _in_order(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value that has ``rank`` smaller ones between ``low`` and ``high``."""
        value = np.zeros(len(low), np.int64)
        for before, zeros in zip(self.zeros_before, self.zeros):
            low0, high0 = before[low], before[high]
            one = rank >= high0 - low0
            rank = np.where(one, rank - (high0 - low0), rank)
            low, high = np.where(one, low - low0 + zeros, low0), np.where(one, high - high0 + zeros, high0)
            value = value * 2 + one
        return value


def fragment_names(text: np.ndarray) -> list[np.ndarray]:
    """Names of all fragments of 1, 2, 4, ... words in their order, until no fragment occurs twice.

    Equal fragments have equal names. The last list is the inverse of the suffix array.
    """
    n = len(text)
    names = [np.unique(text, return_inverse=True)[1].astype(np.int32)]
    half = 1
    while len(names[-1]) and names[-1].max() < n - 1:
        follows = np.zeros(n, np.int64)  # nothing follows the end: a name below all others
        follows[:max(n - half, 0)] = names[-1][half:] + 1
        names.append(np.unique(names[-1] * np.int64(n + 1) + follows, return_inverse=True)[1].astype(np.int32))
        half *= 2
    return names


def _fragments() -> Iterator[tuple[int, int, int]]:
    """``(length, step, longest shorter period)`` of the fragments that find each range of periods."""
    yield 12, 4, 0
    shorter, step = 12, 8
    while True:
        for length in (2 * step, 3 * step):
            yield length, step, shorter
            shorter = length
        step *= 2


def _repeats(text: np.ndarray, names: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places, a period apart, at which the same fragment starts."""
    n = len(text)
    order = np.empty(n, np.int64)
    order[names[-1]] = np.arange(n)
    asked = []
    for length, step, shorter in _fragments():
        power = length.bit_length() - 1
        if power >= len(names) or length > n:
            break
        head = names[power]
        tail = np.append(head[length - (1 << power):], np.full(length - (1 << power), -1, head.dtype))
        new = np.ones(n, bool)
        new[1:] = (head[order[1:]] != head[order[:-1]]) | (tail[order[1:]] != tail[order[:-1]])
        bounds = np.append(np.flatnonzero(new), n)
        at = np.arange(0, n - length + 1, step)
        interval = (np.cumsum(new) - 1)[names[-1][at]]
        again = bounds[interval + 1] - bounds[interval] > 1
        at, interval = at[again], interval[again]
        asked.append(np.stack([at, bounds[interval], bounds[interval + 1], np.full(len(at), shorter), np.full(len(at), length)]))
    if not asked:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at, low, high, shorter, length = np.concatenate(asked, axis=1)
    then = WaveletTree(order).successor(low, high, at + 1)
    near = (then - at > shorter) & (then - at <= length)
    return at[near], then[near]


def _extend(at: np.ndarray, then: np.ndarray, names: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """How many words before and from the two places on are equal."""
    forward, back = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    for power in reversed(range(len(names))):
        name = np.append(names[power], -1)
        end = len(name) - 1
        forward += (name[at + forward] == name[np.minimum(then + forward, end)]).astype(np.int64) << power
        first = np.maximum(at - back - (1 << power), 0)
        fits = at - back >= 1 << power
        back += (fits & (name[first] == name[first + then - at])).astype(np.int64) << power
    return back, forward


def runs_in(text: np.ndarray) -> np.ndarray:
    """All runs of a sequence of integers as rows ``start, length, period``, by start and period."""
    windows = np.zeros(max(0, len(text) - _WINDOW + 1), np.uint64)
    for i in range(_WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + text[i:i + len(windows)].astype(np.uint64)
    ordered = np.sort(windows)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    starts = np.flatnonzero(np.isin(windows, twice)) if len(twice) else np.zeros(0, np.int64)
    # Only text covered by windows that occur twice can hold a run.
    cover = np.zeros(len(text) + 1, np.int64)
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + _WINDOW, -1)
    kept = np.flatnonzero(np.cumsum(cover[:-1]) > 0)
    gaps = np.flatnonzero(np.diff(kept) > 1) + 1
    place = np.insert(kept, gaps, -1)
    short = np.insert(text[kept], gaps, text.max(initial=0) + 1 + np.arange(len(gaps)))  # nothing reaches across a gap
    names = fragment_names(short)
    at, then = _repeats(short, names)
    back, forward = _extend(at, then, names)
    period = then - at
    length = back + forward + period
    long = length >= np.maximum(LEAST_LENGTH, LEAST_COPIES * period)
    found = np.stack([place[(at - back)[long]], period[long], length[long]], axis=1)
    return np.unique(found, axis=0)[:, [0, 2, 1]]


def _search(texts: list[bytes]) -> tuple[pa.Array, pa.Array]:
    """The runs of each text and the text without repeats."""
    words = [text.split() for text in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    first = np.cumsum(sizes) - sizes
    numbers, _ = pd.factorize(np.array([w for ws in words for w in ws], object))
    doc = np.repeat(np.arange(len(texts)), sizes)
    # A word has another number in each document, so that nothing repeats across documents.
    runs = runs_in(numbers + doc * (numbers.max(initial=0) + 1))
    per_text = np.searchsorted(runs[:, 0], np.append(first, len(doc)))
    dropped = np.zeros(len(doc) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    dropped = np.cumsum(dropped[:-1]) > 0
    collapsed = []
    for i, ws in enumerate(words):
        if per_text[i] < per_text[i + 1]:
            ws = [w for w, gone in zip(ws, dropped[first[i]:first[i] + sizes[i]].tolist()) if not gone]
        collapsed.append(b" ".join(ws))
    local = runs[:, 0] - first[doc[runs[:, 0]]] if len(runs) else runs[:, 0]
    rows = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (local, runs[:, 1], runs[:, 2])], fields=list(_RUNS))
    return pa.ListArray.from_arrays(pa.array(per_text, pa.int32()), rows), pa.array(collapsed, pa.binary()).cast(pa.string())


def find_runs(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``doc_id, runs, collapsed`` of every document.

    ``runs`` lists start, length and period in words, by start and period. ``collapsed`` holds
    the words joined by one space, without those that a run repeats after its first period.
    """
    ship_with_tasks(__name__)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waiting, size, low = [], 0, 0
            for i, content in enumerate(batch.column(1)):
                waiting.append((content.as_py() or "").encode())
                size += len(waiting[-1])
                if size >= 6 * CHUNK_WORDS or i == len(batch) - 1:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(low, len(waiting)), *_search(waiting)], ["doc_id", "runs", "collapsed"])
                    waiting, size, low = [], 0, i + 1

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        search, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
