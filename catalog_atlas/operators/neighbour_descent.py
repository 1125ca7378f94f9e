"""Refine lists of near neighbours: a neighbour's neighbour is likely a neighbour too.

In each round every row invites its listed neighbours and some of the rows that list it
to a meeting, where all guests are compared with each other. Pairs closer than the worst
entry of a guest's list replace that entry. Only pairs with a guest that is new to the
list are compared, so the rounds get cheaper, and they end when hardly any entry changes.

A meeting has at most ``2 * width + 1`` guests, also for a row that a large part of the
table lists. Every row is a guest of many meetings, so its vector travels there as its non-zero
elements in half precision, which is enough to tell near rows from far ones. The distances of
the lists that remain are measured once more, from the whole vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_atlas.functions.geometry import tie_key
from catalog_atlas.session import checkpointed, ship_with_tasks

#: Refinement ends when fewer than this share of the entries are new.
SETTLED = 0.03
#: Entries kept beyond the wanted ones while refining; they lead out of tight groups.
SPARE = 2
#: Meetings compared at a time in a task.
AT_ONCE = 32
#: Decimals that hold in distances between vectors in half precision; others depend on the order of sums.
ROUGH_DECIMALS = 4


def _element(dim: int, value: str) -> np.dtype:
    """A non-zero element of a packed vector: its place and its value."""
    return np.dtype([("place", np.min_scalar_type(dim)), ("value", value)])


def _packed(vector: str, dim: int, value: str) -> Column:
    """``struct(scale, cells)``: the non-zero elements of a vector, as parts of ``scale``."""
    element = _element(dim, value)

    @F.arrow_udf("scale double, cells binary")
    def pack(vectors: pa.Array) -> pa.Array:
        mat = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), dim)
        # Half precision has a short range, so its values are parts of the largest one.
        scale = np.abs(mat).max(1, initial=0) if value == "f2" else np.ones(len(mat))
        rows, places = np.nonzero(mat)
        cells = np.empty(len(rows), element)
        cells["place"], cells["value"] = places, mat[rows, places] / scale[rows]
        ends = np.searchsorted(rows, np.arange(len(mat) + 1)) * element.itemsize
        packed = pa.Array.from_buffers(pa.binary(), len(mat), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(cells.tobytes())])
        return pa.StructArray.from_arrays([pa.array(scale), packed], ["scale", "cells"])
    return pack(vector)


def _dense(films: pa.StructArray, dim: int, value: str) -> np.ndarray:
    """The packed vectors as the rows of a matrix."""
    element = _element(dim, value)
    scale, packed = films.flatten()
    filled = pc.binary_length(packed).to_numpy(zero_copy_only=False) // element.itemsize
    cells = np.frombuffer(b"".join(packed.to_pylist()), element)
    rows = np.repeat(np.arange(len(films)), filled)
    out = np.zeros((len(films), dim), np.float32 if value == "f2" else float)
    out[rows, cells["place"]] = cells["value"] * scale.to_numpy(zero_copy_only=False)[rows]
    return out


def _compare(dim: int):
    def distances(sizes: np.ndarray, guests: pa.StructArray) -> Iterator[pa.RecordBatch]:
        ids, worst, fresh, films = guests.flatten()
        ids, worst, fresh = (column.to_numpy(zero_copy_only=False) for column in (ids, worst, fresh))
        row_ends = np.append(0, np.cumsum(sizes))
        for low in range(0, len(sizes), AT_ONCE):
            size = sizes[low:low + AT_ONCE]
            a, b = row_ends[low], row_ends[low + len(size)]
            meeting = np.repeat(np.arange(len(size)), size)
            place = np.arange(b - a) - np.repeat(row_ends[low:low + len(size)] - a, size)
            shape = len(size), size.max()
            dense = np.zeros((*shape, dim), np.float32)
            dense[meeting, place] = _dense(films[a:b], dim, "f2")
            guest, limit, new = np.full(shape, -1), np.full(shape, -1.0), np.zeros(shape, bool)
            there = np.zeros(shape, bool)
            guest[meeting, place], limit[meeting, place] = ids[a:b], worst[a:b]
            new[meeting, place], there[meeting, place] = fresh[a:b], True
            square = (dense * dense).sum(-1)
            apart = square[:, :, None] + square[:, None, :] - 2 * (dense @ dense.transpose(0, 2, 1))
            apart = np.round(np.sqrt(np.maximum(apart, 0)).astype(float), ROUGH_DECIMALS)
            wanted = (apart <= limit[:, :, None]) & there[:, None, :] & (new[:, :, None] | new[:, None, :])
            m, i, j = np.nonzero(wanted & ~np.eye(shape[1], dtype=bool))
            yield pa.RecordBatch.from_arrays([pa.array(guest[m, i]), pa.array(guest[m, j]), pa.array(apart[m, i, j])],
                                             ["id", "neighbour_id", "distance"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            meetings = batch.column("guests")
            if len(meetings):
                yield from distances(meetings.value_lengths().to_numpy(), meetings.flatten())
    return compare


def _measured(vectors: DataFrame, lists: DataFrame, dim: int) -> DataFrame:
    """``id, neighbour_id, distance`` of the lists, with distances from the whole vectors."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), AT_ONCE * AT_ONCE):
                ids, film, near = batch.slice(low, AT_ONCE * AT_ONCE).columns
                neighbours, films = near.flatten().flatten()
                rows = np.repeat(np.arange(len(ids)), near.value_lengths().to_numpy())
                apart = _dense(film, dim, "f8")[rows] - _dense(films, dim, "f8")
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), neighbours, pa.array(np.sqrt((apart * apart).sum(1)))],
                                                 ["id", "neighbour_id", "distance"])

    films = checkpointed(vectors.select("id", _packed("vector", dim, "f8").alias("film")))
    listed = lists.select("id", "neighbour_id").join(films.withColumnRenamed("id", "neighbour_id"), "neighbour_id")
    near = listed.groupBy("id").agg(F.collect_list(F.struct("neighbour_id", "film")).alias("near"))  # at most ``width`` each
    return films.join(near, "id").select("id", "film", "near").mapInArrow(measure, "id long, neighbour_id long, distance double")


def _best(pairs: DataFrame, width: int) -> DataFrame:
    """The ``width`` nearest of each row; an entry is fresh if no earlier list had it."""
    merged = pairs.groupBy("id", "neighbour_id").agg(F.min("distance").alias("distance"), F.min("fresh").alias("fresh"))
    order = Window.partitionBy("id").orderBy(tie_key(F.col("distance")), "neighbour_id")
    return checkpointed(merged.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= width).drop("_r"))


def refined(vectors: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """``id, neighbour_id, distance``: the lists in ``pairs``, refined to about the ``k`` nearest rows of each.

    ``vectors`` has distinct ``id`` and ``vector`` of one length.
    """
    ship_with_tasks(__name__)
    width, dim = k + SPARE, vectors.select(F.size("vector")).first()[0]
    rough = checkpointed(vectors.select("id", _packed("vector", dim, "f2").alias("film")))
    lists = _best(pairs.withColumn("fresh", F.lit(True)), width)
    while True:
        entries, fresh = lists.agg(F.count(F.lit(1)), F.count_if("fresh")).first()
        if fresh <= SETTLED * entries:
            return _measured(vectors, lists, dim)
        worst = lists.groupBy("id").agg(F.max("distance").alias("d"), F.count(F.lit(1)).alias("n")).select(
            "id", F.when(F.col("n") < width, F.lit(float("inf"))).otherwise(F.col("d")).alias("worst"))
        guests = rough.join(worst, "id", "left").select(
            F.col("id").alias("guest"), F.coalesce("worst", F.lit(float("inf"))).alias("worst"), "film")
        some = Window.partitionBy("neighbour_id").orderBy(F.desc("fresh"), F.xxhash64("id"))
        listing = lists.withColumn("_r", F.row_number().over(some)).where(F.col("_r") <= width)
        invited = (lists.select(F.col("id").alias("host"), F.col("neighbour_id").alias("guest"), "fresh")
                   .union(listing.select("neighbour_id", "id", "fresh"))
                   .groupBy("host", "guest").agg(F.max("fresh").alias("fresh")))
        meetings = invited.join(guests, "guest").groupBy("host").agg(
            F.collect_list(F.struct("guest", "worst", "fresh", "film")).alias("guests"), F.max("fresh").alias("any"))
        met = meetings.where("any").select("guests").mapInArrow(_compare(dim), "id long, neighbour_id long, distance double")
        lists = _best(lists.withColumn("fresh", F.lit(False)).unionByName(met.withColumn("fresh", F.lit(True))), width)
