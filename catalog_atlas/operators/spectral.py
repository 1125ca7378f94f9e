"""Start positions from a neighbour graph: the leading eigenvectors of its scaled matrix.

With weights ``w`` and degrees ``d``, the matrix ``w(i, j) / sqrt(d(i) d(j))`` has its
eigenvalues in [-1, 1]. The largest belongs to ``sqrt(d)``, which tells nothing; the two
after it are the smoothest positions over the graph.

A small block of columns is multiplied by the matrix ``DEGREE`` times, as Chebyshev
polynomials, which stay well apart. Each product is a join of the links with the block and
a sum per film. The best combinations of all these columns follow from their inner
products, a matrix whose size doesn't depend on the catalog; they start the next cycle, until
the eigenvalues settle. No column is longer than 1, so neither is any of these sums: they are
taken in whole steps of 2^-60, which is exact, and the result does not depend on how Spark
partitions the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_atlas.session import checkpointed, ship_with_tasks

#: Columns multiplied together; two are wanted, the others speed up their separation.
BLOCK = 4
#: Long cycles settle in fewer products: what a cycle gains grows with the square of its length.
DEGREE = 16
#: The two eigenvalues may still change by this much in the last cycle.
SETTLED = 1e-5
_EXACT = "decimal(38,20)"  # for degrees, which have no bound
_STEPS = 2.0 ** 60


def _sum(value: Column) -> Column:
    return F.sum(value.cast(_EXACT)).cast("double")


def _product(links: DataFrame, block: DataFrame) -> DataFrame:
    """The scaled matrix times each column of ``block`` (``id, v``)."""
    parts = [F.sum((F.col("w") * F.col("v")[c] * _STEPS).cast("long")) / _STEPS for c in range(BLOCK)]
    met = links.join(block.hint("shuffle_hash"), F.col("dst") == F.col("id"))
    return met.groupBy("src").agg(F.array(*parts).alias("p")).withColumnRenamed("src", "id")


def _chebyshev(links: DataFrame, first: DataFrame) -> DataFrame:
    """``id, basis``: the columns of ``first`` under the polynomials of degree 0 to ``DEGREE``."""
    steps, state = [first], first.withColumn("before", F.lit(None).cast("array<double>"))
    for _ in range(DEGREE):
        times = state.join(_product(links, state.select("id", "v")), "id", "left")
        new = F.array(*[F.coalesce(F.col("p")[c], F.lit(0.0)) * F.when(F.col("before").isNull(), 1.0).otherwise(2.0)
                        - F.coalesce(F.col("before")[c], F.lit(0.0)) for c in range(BLOCK)])
        state = checkpointed(times.select("id", new.alias("v"), F.col("v").alias("before")))
        steps.append(state.select("id", "v"))
    tagged = [s.select("id", F.struct(F.lit(i).alias("i"), "v").alias("s")) for i, s in enumerate(steps)]
    by_film = reduce(DataFrame.union, tagged).groupBy("id").agg(F.sort_array(F.collect_list("s")).alias("s"))
    return by_film.select("id", F.flatten("s.v").alias("basis"))


def _inner_products(columns: DataFrame, size: int) -> np.ndarray:
    """Inner products of all pairs of the ``size`` columns in the array ``basis``."""
    ship_with_tasks(__name__)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size), np.int64)
        for batch in batches:
            basis = batch.column(0).flatten().to_numpy().reshape(-1, size).T.copy()
            for i in range(size):
                sums[i, i:] += np.rint(basis[i:] * (basis[i] * _STEPS)).astype(np.int64).sum(1)
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(sums[i, j])], ["i", "j", "s"])

    out = np.zeros((size, size))
    for i, j, total in columns.select("basis").mapInArrow(products, "i long, j long, s long").groupBy("i", "j").agg(F.sum("s")).collect():
        out[i, j] = out[j, i] = total / _STEPS
    return out


def _best(products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and coefficients of the best combinations, orthogonal to column 0.

    Column 0 is the known eigenvector of length 1; the others are blocks of rising degree.
    """
    known, gram = products[0, 1:], products[1:, 1:]
    used = BLOCK * DEGREE
    up = gram[:used, BLOCK:used + BLOCK]
    down = np.hstack([gram[:used, BLOCK:2 * BLOCK], gram[:used, :used - BLOCK]])
    matrix = (up + down) / 2 - np.outer(known[:used], known[:used])
    gram = gram[:used, :used] - np.outer(known[:used], known[:used])
    size, axes = np.linalg.eigh((gram + gram.T) / 2)
    solid = size > 1e-10 * size[-1]
    white = axes[:, solid] / np.sqrt(size[solid])
    values, mixed = np.linalg.eigh(white.T @ (matrix + matrix.T) / 2 @ white)
    mix = white @ mixed[:, ::-1][:, :BLOCK]
    mix = np.vstack([-known[:used] @ mix, mix])
    mix *= np.where(mix[np.abs(mix).argmax(0), np.arange(mix.shape[1])] < 0, -1.0, 1.0)
    return values[::-1], np.hstack([mix, np.zeros((len(mix), BLOCK - mix.shape[1]))])


def spectral_layout(films: DataFrame, graph: DataFrame, seed: int = 42) -> DataFrame:
    """``id, x, y`` of every film: two columns of length 1, orthogonal to each other and to ``sqrt(degree)``.

    ``graph`` has one row ``src, dst, weight`` per linked pair. Fewer than three films lie at 0.
    """
    films = checkpointed(films.select("id"))
    if films.count() < 3:
        return films.select("id", F.lit(0.0).alias("x"), F.lit(0.0).alias("y"))
    both = checkpointed(graph.select("src", "dst", "weight").union(graph.select("dst", "src", "weight")).where("weight > 0"))
    degrees = checkpointed(both.groupBy("src").agg(_sum(F.col("weight")).alias("d")))
    links = checkpointed(both.join(degrees, "src").join(degrees.select(F.col("src").alias("dst"), F.col("d").alias("e")), "dst").select(
        "src", "dst", (F.col("weight") / F.sqrt(F.col("d") * F.col("e"))).alias("w")))
    total = degrees.agg(_sum(F.col("d"))).first()[0] or 1.0
    known = checkpointed(films.join(degrees, films["id"] == degrees["src"], "left").select(
        "id", F.sqrt(F.coalesce("d", F.lit(0.0)) / total).alias("known")))

    length = films.count() ** 0.5
    draws = [(F.xxhash64("id", F.lit(seed + c)) / 2.0 ** 63 / length) for c in range(BLOCK)]
    block, before = films.select("id", F.array(*draws).alias("v")), None
    while True:
        basis = checkpointed(_chebyshev(links, block).join(known, "id").select(
            "id", F.concat(F.array("known"), "basis").alias("basis")))
        values, mix = _best(_inner_products(basis, 1 + BLOCK * (DEGREE + 1)))
        combined = [reduce(Column.__add__, [F.col("basis")[i] * float(m) for i, m in enumerate(mix[:, c])]) for c in range(BLOCK)]
        block = checkpointed(basis.select("id", F.array(*combined).alias("v")))
        now = values[:2].sum()
        if before is not None and now - before < SETTLED:
            return block.select("id", F.col("v")[0].alias("x"), F.col("v")[1].alias("y"))
        before = now
