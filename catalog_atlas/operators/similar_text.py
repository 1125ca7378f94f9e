"""Films with the most similar synopses, exactly, without comparing every film.

Similarity is the inner product of two TF-IDF vectors. Weights are never negative, so a film
cannot be more similar than its group allows: the product with the largest weight that any
film of the group has for each term. Candidates with the same main term form such groups, and
a group is skipped where its limit is below what is already found.

Asking films and candidates are dealt into blocks of bounded size, and every pair of blocks is
one task's work. Vectors travel as their non-zero weights. Similarities are compared after
rounding to 9 decimals; equal ones go to the candidate first in order.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_atlas.session import checkpointed, ship_with_tasks

BLOCK_ROWS, GROUP_ROWS = 4096, 128
DECIMALS = 9


def sparse_vectors(weights: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``id, terms, weights``: the non-zero weights of each film with the numbers of their terms."""
    terms = F.broadcast(vocabulary.select("term", "index"))  # at most the size of the vocabulary
    listed = F.sort_array(F.collect_list(F.struct("index", "weight")))
    return weights.join(terms, "term").groupBy("id").agg(listed.alias("_w")).select(
        "id", F.col("_w.index").alias("terms"), F.col("_w.weight").alias("weights"))


def _matrix(rows: pd.DataFrame, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width))
    sizes = rows["terms"].map(len).to_numpy(np.int64)
    if sizes.sum():
        out[np.repeat(np.arange(len(rows)), sizes), np.concatenate(rows["terms"].tolist())] = np.concatenate(rows["weights"].tolist())
    return out


def _compare(asking: pd.DataFrame, candidates: pd.DataFrame, width: int, k: int) -> pd.DataFrame:
    """The best candidates of each asking film within two blocks, and how many exceed its ``least``."""
    films, others = _matrix(asking, width), _matrix(candidates, width)
    order = np.lexsort((candidates["c_order"], others.argmax(1)))
    others, candidates = others[order], candidates.iloc[order]
    labels = pd.factorize(pd.concat([asking["s_title"], candidates["c_title"]]))[0]  # -1 for a missing title
    s_title, c_title = labels[:len(asking)], labels[len(asking):]
    s_key, c_key, c_order = asking["s_key"].to_numpy(), candidates["c_key"].to_numpy(), candidates["c_order"].to_numpy()
    least = asking["least"].to_numpy(float)
    counted = ~np.isnan(least)
    starts = np.arange(0, len(others), GROUP_ROWS)
    limits = films @ np.maximum.reduceat(others, starts, axis=0).T + 10.0 ** -DECIMALS
    best, place = np.zeros((len(films), k)), np.full((len(films), k), -1)
    above = np.zeros(len(films), np.int64)
    for group in np.argsort(-limits.sum(0), kind="stable"):
        # What a film must reach to matter: its own least value, or the worst of its best so far.
        needed = np.where(counted, least, best[:, -1])
        rows = np.flatnonzero(limits[:, group] >= needed)
        if not len(rows):
            continue
        members = np.arange(starts[group], min(starts[group] + GROUP_ROWS, len(others)))
        found = films[rows] @ others[members].T
        reached = found.max(1) + 10.0 ** -DECIMALS >= needed[rows]
        rows, found = rows[reached], np.round(found[reached], DECIMALS)
        same = (s_key[rows, None] == c_key[members]) | (s_title[rows, None] == c_title[members]) & (s_title[rows, None] >= 0)
        found[same] = -1
        above[rows] += (found > least[rows, None]).sum(1)
        top = found.max(1)
        better = (top > 0) & (top >= best[rows, -1])  # the other lists stay as they are
        rows, found = rows[better], found[better]
        values = np.concatenate([best[rows], found], axis=1)
        places = np.concatenate([place[rows], np.broadcast_to(members, found.shape)], axis=1)
        kept = np.lexsort((np.where(places < 0, np.iinfo(np.int64).max, c_order[places]), -values), axis=1)[:, :k]
        best[rows], place[rows] = np.take_along_axis(values, kept, 1), np.take_along_axis(places, kept, 1)
    row, column = np.nonzero(best > 0)
    pairs = pd.DataFrame({"s_key": s_key[row], "c_key": c_key[place[row, column]], "c_order": c_order[place[row, column]],
                          "similarity": best[row, column], "above": 0})
    counts = pd.DataFrame({"s_key": s_key[above > 0], "above": above[above > 0]})
    return pd.concat([pairs, counts]).astype({"c_key": "Int64", "c_order": "Int64"})[
        ["s_key", "c_key", "c_order", "similarity", "above"]]


def most_similar(asking: DataFrame, candidates: DataFrame, width: int, k: int) -> DataFrame:
    """Per asking film ``s_key, matches, above``.

    ``asking`` has ``s_key, s_title, terms, weights, least`` and ``candidates`` has ``c_key,
    c_title, c_order, terms, weights``; ``width`` is the size of the vocabulary. A film is never
    compared with itself or with a film of the same title. ``matches`` lists the ``k`` most
    similar candidates (``rank, c_key, similarity``) that share a term. ``above`` counts the
    candidates with a similarity above ``least``, which must be NULL or the similarity of one
    of the candidates; with it, only candidates from that similarity on are listed for sure.
    Films without either have no row.
    """
    ship_with_tasks(__name__)
    asking, candidates = checkpointed(asking), checkpointed(candidates)
    parts = [max(1, math.ceil(side.count() / BLOCK_ROWS)) for side in (asking, candidates)]

    def dealt(side: DataFrame, key: str, own: int, name: str, other_name: str) -> DataFrame:
        block = F.pmod(F.xxhash64(key), F.lit(parts[own])).cast("int")
        return side.select("*", block.alias(name), F.explode(F.sequence(F.lit(0), F.lit(parts[1 - own] - 1))).alias(other_name))

    cells = dealt(asking, "s_key", 0, "_s", "_c").groupBy("_s", "_c").cogroup(
        dealt(candidates, "c_key", 1, "_c", "_s").groupBy("_s", "_c"))

    def compare(films: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if films.empty or others.empty:
            return pd.DataFrame(columns=["s_key", "c_key", "c_order", "similarity", "above"])
        return _compare(films.sort_values("s_key"), others, width, k)

    found = checkpointed(cells.applyInPandas(compare, "s_key long, c_key long, c_order long, similarity double, above long"))
    best = Window.partitionBy("s_key").orderBy(F.col("similarity").desc_nulls_last(), "c_order")
    ranked = found.withColumn("rank", F.row_number().over(best))
    match = F.when(F.col("c_key").isNotNull() & (F.col("rank") <= k), F.struct("rank", "c_key", "similarity"))
    return ranked.groupBy("s_key").agg(F.sort_array(F.collect_list(match)).alias("matches"), F.sum("above").alias("above"))
