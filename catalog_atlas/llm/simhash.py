"""SimHash near duplicates: fingerprints, links of few differing bits, connected groups.

Equal fingerprints are merged first, so a group of exact copies is one fingerprint from
then on. Fingerprints are split into blocks; two that differ in at most ``d`` bits agree
on all but ``d`` of the blocks, so each fingerprint joins the others on every choice of
that many blocks, and the joined pairs are verified by their Hamming distance.

Where many different fingerprints agree on the same blocks, their pairs are not listed.
Each of these fingerprints names the points within half the distance instead, and two of
them that are close meet in a point between them. Linking every fingerprint that names a
point to the smallest one that does keeps all groups connected with few links.

A NULL or empty text has the fingerprint 0 and links like any other. Rows that share an
id keep their own fingerprints; a group is named by its smallest id. An empty table gives
an empty result.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_atlas.llm.components import connected_components
from catalog_atlas.session import checkpointed, ship_with_tasks

BITS = 64
#: Fingerprints that may agree on blocks before they meet in points rather than in pairs.
CROWD = 32
#: Shingles hashed at a time, so that memory doesn't grow with the text.
AT_ONCE = 65_536


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a text over its lower-cased word shingles."""
    import xxhash

    words = (text or "").encode().lower().split()  # bytes: only ASCII letters and white space count
    if not words:
        return 0
    shingles = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, shingles, AT_ONCE):
        columns = [words[start + k:start + k + AT_ONCE] for k in range(shingle_words)]
        joined = map(b" ".join, zip(*columns)) if len(words) > shingle_words else [b" ".join(words)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in joined), np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > shingles, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    ship_with_tasks(__name__)

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return hashed(text)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _block_masks(distance: int) -> list[int]:
    """Masks of the bits on which close fingerprints may agree: all choices of 3 from ``distance + 3`` blocks."""
    edges = [round(i * BITS / (distance + 3)) for i in range(distance + 4)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(blocks, 3)]


def _flips(most: int) -> list[int]:
    """All masks with at most ``most`` bits set."""
    return [_signed(sum(1 << b for b in bits)) for n in range(most + 1) for bits in combinations(range(BITS), n)]


def close_pairs(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` between the distinct values of column ``fingerprint``.

    Every link joins two fingerprints at most ``distance`` bits apart, and any two such
    fingerprints are connected by links.
    """
    masks = F.array(*[F.lit(m) for m in _block_masks(distance)])
    members = fingerprints.select("fingerprint", F.posexplode(masks).alias("choice", "mask")).select(
        "fingerprint", "choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared"))
    sizes = members.groupBy("choice", "shared").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = checkpointed(members.join(sizes, ["choice", "shared"]))

    few = met.where(F.col("n") <= CROWD).drop("n")
    far = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = few.withColumnRenamed("fingerprint", "a").join(
        few.withColumnRenamed("fingerprint", "b"), ["choice", "shared"]).where(F.col("a") < F.col("b"))

    near, wide = distance // 2, distance - distance // 2
    crowded = met.where(F.col("n") > CROWD).select("fingerprint").distinct()
    flips = F.array(*[F.lit(m) for m in _flips(wide)])
    inner = sum(comb(BITS, n) for n in range(near + 1))  # the first flips are those of the near points
    points = crowded.select("fingerprint", F.posexplode(flips).alias("i", "flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"), (F.col("i") < inner).alias("near"))
    hubs = points.groupBy("point").agg(
        F.min(F.when(F.col("near"), F.col("fingerprint"))).alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    spokes = points.join(hubs, "point").select("a", F.col("fingerprint").alias("b")).where(F.col("a") != F.col("b"))
    return pairs.select("a", "b").union(spokes).where(far <= distance).distinct()


def near_duplicates(docs: DataFrame, doc_id: Column, text: Column, shingle_words: int = 3,
                    distance: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row: the smallest id among all it links to, itself included."""
    marked = checkpointed(docs.select(doc_id.alias("doc_id"), fingerprint(text, shingle_words).alias("fingerprint")))
    distinct = checkpointed(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(close_pairs(distinct, distance), "a", "b")
    grouped = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, doc_id: str, text: str, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Ids name rows here: of rows that share an id and a group, all stay or all go.
    """
    found = near_duplicates(docs, F.col(doc_id), F.col(text), shingle_words, distance)
    first = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(first, docs[doc_id].eqNullSafe(first["_kept"]), "left_semi")
