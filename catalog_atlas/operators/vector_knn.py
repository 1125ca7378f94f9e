"""Nearest neighbours between TF-IDF vectors.

Exact mode: films are hashed into blocks. First every block meets itself in one group of
``applyInArrow``, which gives each film a list and with it a reach: no film farther away
than the last one listed can be among its nearest. Then every pair of blocks meets in one
group. There one matrix product in single precision serves the films of both blocks, only
pairs within the reach of either film are measured exactly, and a short list per film
remains. A final rank window per film merges the lists. Vectors travel as their non-zero
elements. Blocks are balanced by the hash, so no film or block is larger than any other,
and the work is the unavoidable all-pairs product spread over ``blocks²/2`` groups of
bounded memory.

Approximate mode: films are ordered by a random-hyperplane code (similar vectors get
similar codes) and cut into consecutive windows of ``window`` films, twice with a
half-window shift, for several independent hyperplane sets. Films sharing a window are
compared; the lists found so are then refined through neighbours of neighbours
(``neighbour_descent``) until they hardly change, so both steps grow linearly with the
catalog and the recall does not fall with its size. Films with equal vectors take part
once and are expanded afterwards. The zero vector is handled exactly: it lies at distance
``|v|`` from any vector ``v``, so it is every film's candidate, and its own neighbours are
the shortest vectors.

Ties: distances equal after rounding to 9 decimals go to the lower neighbour id.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_atlas.functions.geometry import tie_key
from catalog_atlas.operators.neighbour_descent import refined
from catalog_atlas.session import checkpointed, ship_with_tasks

ship_with_tasks(__name__)

N_NEIGHBORS = 15
BLOCK_ROWS = 16_384
_EXTRA = 4
_SINGLE_ERROR = 1e-5  # of a squared distance in single precision, for vectors of length 1
_ROWS_AT_ONCE, _PAIRS_AT_ONCE = 256, 4_096


def _pair_schema(group_cols: Sequence[str], source: DataFrame, key: str) -> T.StructType:
    fields = [source.schema[c] for c in group_cols]
    return T.StructType(fields + [
        T.StructField(key, T.LongType()), T.StructField("neighbour_id", T.LongType()),
        T.StructField("distance", T.DoubleType())])


def _dense(index: pa.ListArray, value: pa.ListArray, dim: int) -> np.ndarray:
    rows = np.repeat(np.arange(len(index)), index.value_lengths().to_numpy())
    out = np.zeros((len(index), dim))
    out[rows, index.flatten().to_numpy()] = value.flatten().to_numpy()
    return out


def _place_in_run(ordered: np.ndarray) -> np.ndarray:
    """Place of each element among the equal ones of a sorted array."""
    return np.arange(len(ordered)) - np.searchsorted(ordered, ordered)


def _copies(mat: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First row of each distinct vector, the vector of each row, and the row's place among its copies."""
    _, first, which = np.unique(mat.view(np.dtype((np.void, mat.dtype.itemsize * mat.shape[1]))).ravel(),
                                return_index=True, return_inverse=True)
    order = np.argsort(which, kind="stable")
    place = np.empty(len(which), dtype=np.int64)
    place[order] = _place_in_run(which[order])
    return first, which, place


def _distances(mat_a: np.ndarray, rows: np.ndarray, mat_b: np.ndarray, cols: np.ndarray) -> np.ndarray:
    out = np.empty(len(rows))
    for low in range(0, len(rows), _PAIRS_AT_ONCE):
        part = slice(low, low + _PAIRS_AT_ONCE)
        diff = mat_a[rows[part]] - mat_b[cols[part]]
        out[part] = np.sqrt((diff * diff).sum(1))
    return out


def _limit(apart: np.ndarray, take: int) -> np.ndarray:
    """Per row, a value that at least ``take`` elements and few more don't exceed.

    The smallest elements of ``take`` or more stretches of a row are as many elements of it.
    """
    stretch = max(1, apart.shape[1] // (8 * take))
    least = apart[:, :apart.shape[1] // stretch * stretch].reshape(len(apart), stretch, -1).min(1)
    return np.partition(least, take - 1, axis=1)[:, take - 1:take]


def _top_pairs(ids_a: np.ndarray, mat_a: np.ndarray, ids_b: np.ndarray, mat_b: np.ndarray,
               keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every row of A, its ``keep`` nearest other rows of B (exact distances, ties by id); ids ascend.

    Rows of A with equal vectors share one search. Of equal rows of B only the first can be in a list.
    """
    first, which, _ = _copies(mat_a)
    listed = _copies(mat_b)[2] <= keep
    ids_b, mat_b = ids_b[listed], mat_b[listed]
    asked = mat_a[first]
    take = min(keep + 1, len(ids_b))  # one more, as a row may meet itself
    square = (mat_b * mat_b).sum(1)
    margin = _SINGLE_ERROR * max(square.max(), (asked * asked).sum(1).max())
    single, square = np.ascontiguousarray(mat_b.T, dtype=np.float32), square.astype(np.float32)
    found = []
    for low in range(0, len(asked), _ROWS_AT_ONCE):
        # Squared distances without the part that is the same for a whole row.
        apart = square - 2 * (asked[low:low + _ROWS_AT_ONCE].astype(np.float32) @ single)
        limit = _limit(apart, take) + np.float32(margin)
        rows, cols = np.nonzero(apart <= limit)
        exact = _distances(asked[low:low + _ROWS_AT_ONCE], rows, mat_b, cols)
        order = np.lexsort((cols, np.round(exact, 9), rows))
        order = order[_place_in_run(rows[order]) < take]
        found.append((cols[order].reshape(-1, take), exact[order].reshape(-1, take)))
    cols, exact = (np.concatenate(part)[which] for part in zip(*found))
    source, target = np.repeat(ids_a, take), ids_b[cols.reshape(-1)]
    other = source != target
    return source[other], target[other], exact.reshape(-1)[other]


def _nearest(seed: np.ndarray, other: np.ndarray, apart: np.ndarray, keep: int) -> np.ndarray:
    """Places of the ``keep`` nearest pairs of every seed, ties to the smaller ``other``."""
    order = np.lexsort((other, np.round(apart, 9), seed))
    return order[_place_in_run(seed[order]) < keep]


def _with_copies(found: np.ndarray, which: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``most`` rows that have each vector in ``found``: place in ``found``, and row."""
    count = np.bincount(which)
    start, listed = np.cumsum(count) - count, np.minimum(count, most)[found]
    at = np.repeat(np.arange(len(found)), listed)
    place = np.arange(len(at)) - np.repeat(np.cumsum(listed) - listed, listed)
    return at, np.argsort(which, kind="stable")[start[found[at]] + place]


class _Side:
    """One of two blocks that meet: its films, their distinct vectors and how far each vector reaches."""

    def __init__(self, ids: np.ndarray, mat: np.ndarray, reach: np.ndarray):
        self.ids = ids
        self.first, self.which, _ = _copies(mat)
        self.mat = mat[self.first]
        self.square = (self.mat * self.mat).sum(1)
        self.reach = np.zeros(len(self.first))
        np.maximum.at(self.reach, self.which, reach)

    def nearest(self, other: _Side, mine: np.ndarray, its: np.ndarray, apart: np.ndarray, keep: int) -> list[np.ndarray]:
        """Of the measured pairs of vectors, those that can be among the ``keep`` nearest of one of mine."""
        near = np.flatnonzero(np.round(apart, 9) <= np.round(self.reach[mine], 9))
        near = near[_nearest(mine[near], other.first[its[near]], apart[near], keep)]
        return [mine[near], its[near], apart[near]]

    def films(self, other: _Side, mine: np.ndarray, its: np.ndarray, apart: np.ndarray, keep: int) -> tuple[np.ndarray, ...]:
        """The same pairs between films: ids of mine and of the other block, and their distance."""
        at, rows = _with_copies(its, other.which, keep)
        best = _nearest(mine[at], rows, apart[at], keep)
        at, rows = at[best], rows[best]
        every, own = _with_copies(mine[at], self.which, len(self.which))
        return self.ids[own], other.ids[rows[every]], apart[at[every]]


def _pairs_in_reach(a: _Side, b: _Side, keep: int) -> list[tuple[np.ndarray, ...]]:
    """For every film of two blocks, its ``keep`` nearest films of the other block within its reach."""
    margin = _SINGLE_ERROR * max(a.square.max(), b.square.max())
    # One product gives minus half of the squared distance.
    left = np.column_stack([a.mat, -a.square / 2, np.ones(len(a.mat))]).astype(np.float32)
    right = np.ascontiguousarray(np.column_stack([b.mat, np.ones(len(b.mat)), -b.square / 2]).T, dtype=np.float32)
    least_a, least_b = ((-side.reach ** 2 / 2 - margin).astype(np.float32) for side in (a, b))
    none = [np.array([], t) for t in (np.int64, np.int64, float)]
    of_a, of_b = [none], [none]
    for low in range(0, len(left), _ROWS_AT_ONCE):
        close = left[low:low + _ROWS_AT_ONCE] @ right
        wanted = close >= least_a[low:low + _ROWS_AT_ONCE, None]
        wanted |= close >= least_b
        rows, cols = np.divmod(np.flatnonzero(wanted), len(b.mat))
        rows += low
        apart = _distances(a.mat, rows, b.mat, cols)
        of_a.append(a.nearest(b, rows, cols, apart, keep))
        of_b.append([cols, rows, apart])
        if sum(len(part[0]) for part in of_b) > 4 * keep * len(b.mat):
            of_b = [b.nearest(a, *map(np.concatenate, zip(*of_b)), keep)]
    return [a.films(b, *map(np.concatenate, zip(*of_a)), keep),
            b.films(a, *b.nearest(a, *map(np.concatenate, zip(*of_b)), keep), keep)]


def _block_kernel(key: str, group_cols: Sequence[str], keep: int):
    def kernel(films: pa.Table) -> pa.Table:
        films = films.sort_by(key).combine_chunks()
        ids, block = films[key].to_numpy(), films["_b"].to_numpy()
        index, value = (films[c].combine_chunks() for c in ("_index", "_value"))
        mat = _dense(index, value, max(index.flatten().to_numpy(), default=0) + 1)
        low, high = (block == films[side][0].as_py() for side in ("_lo", "_hi"))
        if (low == high).all():
            parts = [_top_pairs(ids, mat, ids, mat, keep)]
        elif low.any() and high.any():
            reach = films["_reach"].to_numpy()
            parts = _pairs_in_reach(*(_Side(ids[side], mat[side], reach[side]) for side in (low, high)), keep)
        else:
            parts = []
        pairs = [np.concatenate(part) for part in zip(*parts)] or [np.array([], t) for t in (np.int64, np.int64, float)]
        groups = [pa.array([films[c][0].as_py()] * len(pairs[0]), films[c].type) for c in group_cols]
        return pa.table([*groups, *map(pa.array, pairs)], names=[*group_cols, key, "neighbour_id", "distance"])
    return kernel


def _rank(pairs: DataFrame, k: int, key: str, group_cols: Sequence[str]) -> DataFrame:
    order = Window.partitionBy(*group_cols, key).orderBy(tie_key(F.col("distance")), F.col("neighbour_id"))
    return (pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(*group_cols, key, F.col("rank").cast("int"), "neighbour_id", "distance"))


def _pairs_within(blocks: DataFrame, k: int, key: str, group_cols: Sequence[str]) -> DataFrame:
    """Exact top lists of every film against each block it shares a group with."""
    schema = _pair_schema(group_cols, blocks, key)
    kernel = _block_kernel(key, group_cols, k + _EXTRA)
    return blocks.groupBy(*group_cols, "_lo", "_hi").applyInArrow(kernel, schema)


def _nonzero(vectors: pa.Array) -> pa.Array:
    """Places and values of the non-zero elements of each vector."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    starts = np.append(0, np.cumsum(sizes))
    filled = np.flatnonzero(flat)
    rows = np.searchsorted(starts, filled, side="right") - 1
    ends = pa.array(np.searchsorted(filled, starts), pa.int32())
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(ends, pa.array(filled - starts[rows], pa.int32())),
         pa.ListArray.from_arrays(ends, pa.array(flat[filled]))], ["index", "value"])


def _elements(vectors: DataFrame, *cols: str) -> DataFrame:
    """``cols`` with the places and values of the non-zero elements of ``vector``."""
    nonzero = F.arrow_udf(_nonzero, "index array<int>, value array<double>")
    return vectors.select(*cols, nonzero("vector").alias("_e")).select(
        *cols, F.col("_e.index").alias("_index"), F.col("_e.value").alias("_value"))


def exact_knn(vectors: DataFrame, k: int = N_NEIGHBORS - 1, key: str = "id",
              group_cols: Sequence[str] = (), block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Exact ``k`` nearest other films of every film (within its group)."""
    largest = vectors.groupBy(*group_cols).count().agg(F.max("count")).first()[0] or 0
    n_blocks = max(1, math.ceil(largest / block_rows))
    blocks = _elements(vectors, *group_cols, key).withColumn(
        "_b", F.pmod(F.xxhash64(F.col(key)), F.lit(n_blocks)).cast("int"))
    own = _rank(_pairs_within(blocks.withColumn("_lo", F.col("_b")).withColumn("_hi", F.col("_b")), k, key, group_cols),
                k, key, group_cols)
    if n_blocks == 1:
        return own
    own = checkpointed(own)
    # A film whose list is full can do without any film farther away than the last one listed.
    full = own.where(F.col("rank") == k).select(*group_cols, key, F.col("distance").alias("_reach"))
    paired = (blocks.join(full, [*group_cols, key], "left").fillna(math.inf, ["_reach"])
              .withColumn("_o", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).where("_o <> _b")
              .withColumn("_lo", F.least("_b", "_o")).withColumn("_hi", F.greatest("_b", "_o"))
              .drop("_o"))
    pairs = _pairs_within(paired, k, key, group_cols).unionByName(own.drop("rank"))
    return _rank(pairs, k, key, group_cols)


def _hyperplanes(dim: int, n_planes: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((n_planes, dim))


def _codes_udf(normals: np.ndarray):
    """Arrow-batched projection: one integer code per hyperplane set, from the signs."""
    tables, planes, _dim = normals.shape
    flat = normals.reshape(tables * planes, -1).T
    weights = (1 << np.arange(planes - 1, -1, -1)).astype(np.int64)

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def codes(vectors: pd.Series) -> pd.Series:
        if len(vectors) == 0:
            return pd.Series([], dtype=object)
        mat = np.array(vectors.tolist(), dtype=float).reshape(len(vectors), -1)
        bits = (mat @ flat >= 0).reshape(len(vectors), tables, planes)
        return pd.Series(list((bits * weights).sum(-1)))
    return codes


def _norm(vector: str):
    return F.sqrt(F.aggregate(F.col(vector), F.lit(0.0), lambda s, x: s + x * x))


def _zero_vector_pairs(vectors: DataFrame, k: int, key: str) -> DataFrame:
    """Exact candidate pairs of the zero vector, which at most one row of ``vectors`` has."""
    normed = vectors.select(key, _norm("vector").alias("_n"))
    zero = normed.where(F.col("_n") == 0).select(F.col(key).alias("_zero"))
    others = normed.where(F.col("_n") > 0)
    shortest = others.orderBy(tie_key(F.col("_n")), key).limit(k)
    return others.join(F.broadcast(zero)).select(key, F.col("_zero").alias("neighbour_id"), F.col("_n").alias("distance")).union(
        shortest.join(F.broadcast(zero)).select("_zero", key, "_n"))


def _window_pairs(vectors: DataFrame, k: int, key: str, tables: int, planes: int, window: int, seed: int,
                  rows_per_range: int) -> DataFrame:
    """Best pairs among films that share a window of the order by some hyperplane code."""
    dim, n = vectors.select(F.size("vector")).first()[0], vectors.count()
    ranges = max(1, math.ceil(n / rows_per_range))
    normals = np.stack([_hyperplanes(dim, planes, seed * 1000 + t) for t in range(tables)])
    base = checkpointed(_elements(vectors.withColumn("_codes", _codes_udf(normals)(F.col("vector"))), key, "_codes"))
    blocks = None
    for t in range(tables):
        ordered = (base.withColumn("_code", F.col("_codes")[t]).withColumn("_tie", F.xxhash64(F.col(key), F.lit(t)))
                   .repartitionByRange(ranges, "_code", "_tie", key)
                   .sortWithinPartitions("_code", "_tie", key))
        part = F.spark_partition_id()
        local = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
        tagged = ordered.select(key, "_index", "_value", part.alias("_part"), local.alias("_local"))
        for shift in (0, window // 2):
            w = F.floor((F.col("_local") + shift) / window).cast("long")
            group = tagged.select(key, "_index", "_value", F.concat_ws(":", F.lit(t), F.lit(shift), F.col("_part"), w).alias("_w"))
            blocks = group if blocks is None else blocks.unionByName(group)
    blocks = blocks.withColumn("_b", F.lit(0)).withColumn("_lo", F.lit(0)).withColumn("_hi", F.lit(0))
    return _pairs_within(blocks, k, key, ["_w"]).drop("_w")


def approximate_knn(vectors: DataFrame, k: int = N_NEIGHBORS - 1, key: str = "id",
                    tables: int = 2, planes: int = 12, window: int = 64, seed: int = 42,
                    rows_per_range: int = 50_000) -> DataFrame:
    """Approximate ``k`` nearest other films: windows of similar codes, refined through neighbours' neighbours.

    An empty table gives an empty result.
    """
    digest = [F.xxhash64("vector").alias("_h1"), F.xxhash64(F.lit(1), "vector").alias("_h2")]
    films = checkpointed(vectors.select(F.col(key).alias("id"), "vector", *digest))
    same = Window.partitionBy("_h1", "_h2").orderBy("id")
    # Of equal vectors, only the k + 1 lowest ids can be anyone's neighbours; the lowest stands for all.
    lowest = checkpointed(films.select("id", "_h1", "_h2", F.row_number().over(same).alias("_m")).where(F.col("_m") <= k + 1))
    first = lowest.where("_m = 1").select(F.col("id").alias("first"), "_h1", "_h2")
    distinct = checkpointed(films.join(first, films["id"] == first["first"], "left_semi").select("id", "vector"))
    nonzero = distinct.where(_norm("vector") > 0)
    near = _zero_vector_pairs(distinct, k, "id")
    if not nonzero.isEmpty():
        start = _window_pairs(nonzero, k, "id", tables, planes, window, seed, rows_per_range)
        near = near.unionByName(refined(nonzero, start, k))
    near = near.union(distinct.select("id", "id", F.lit(0.0)))
    members = lowest.join(first, ["_h1", "_h2"]).select(F.col("first").alias("neighbour_id"), F.col("id").alias("member"))
    best = Window.partitionBy("id").orderBy(tie_key(F.col("distance")), "member")
    listed = near.join(members, "neighbour_id").withColumn("_r", F.row_number().over(best)).where(F.col("_r") <= k + 1).select(
        F.col("id").alias("first"), F.col("member").alias("neighbour_id"), "distance")
    pairs = films.select("id", "_h1", "_h2").join(first, ["_h1", "_h2"]).join(checkpointed(listed), "first").where(
        F.col("id") != F.col("neighbour_id"))
    return _rank(pairs.select(F.col("id").alias(key), "neighbour_id", "distance").dropDuplicates([key, "neighbour_id"]),
                 k, key, [])
