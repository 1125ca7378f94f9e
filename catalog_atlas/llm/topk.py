"""Exact top-k inner products by branch and bound over columns.

Query vectors and candidate vectors are dealt into a grid of blocks, and each cell of the
grid is searched on its own: every query block meets every candidate block once. In a
cell the candidates lie column by column. Scores grow by a block of dimensions at a time;
after each, a candidate stays only if its score so far plus the most that the remaining
dimensions can add (the product of the remaining lengths) reaches the k-th best score
already found. The best of all cells are merged per query.

Vectors that are NULL, empty or hold a NULL or non-finite component take no part.
Vectors of different lengths are never compared. Scores beyond a long are cut off at its
ends. Repeated ids are separate candidates; a row is never a candidate for its own id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_atlas.session import checkpointed, ship_with_tasks

#: Dimensions added between two cuts, and rows of one block of the grid.
DIMENSIONS_AT_ONCE = 8
QUERY_BLOCK, CANDIDATE_BLOCK = 1_024, 16_384
_EXACT = 2.0 ** 53
_LONG = 2 ** 63


def scaled(vector: Column, scale: float) -> Column:
    """``floor(scale * x)`` of every component; NULL if the vector takes no part."""
    sound = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def search_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> list[tuple]:
    """``(query id, candidate id, score)`` of each query's k best rows, ties to the smaller id."""
    width = rows.shape[1]
    if float(np.abs(queries).max()) * float(np.abs(rows).max()) * width >= _EXACT:
        whole = [[int(x) for x in row] for row in rows]  # beyond exact floating point: Python integers
        found = []
        for query_id, query in zip(query_ids, queries):
            q = [int(x) for x in query]
            scores = sorted((-max(-_LONG, min(_LONG - 1, sum(a * b for a, b in zip(q, r)))), int(i))
                            for r, i in zip(whole, ids) if i != query_id)
            found += [(int(query_id), i, -s) for s, i in scores[:k]]
        return found
    order = np.argsort(-np.square(rows).sum(1), kind="stable")  # long vectors first, so that bounds rise early
    ids, columns = ids[order], np.ascontiguousarray(rows[order].T)
    cuts = list(range(0, width, DIMENSIONS_AT_ONCE)) + [width]
    rest = [np.sqrt(np.square(columns[c:]).sum(0)) for c in cuts[1:]]
    found = []
    for query_id, query in zip(query_ids, queries):
        first = min(len(ids), 4 * k + 1)
        seen = query[:] @ columns[:, :first]
        seen = seen[ids[:first] != query_id]
        bound = np.partition(seen, -k)[-k] if len(seen) >= k else -np.inf
        alive, score = None, np.zeros(len(ids))
        for i, (start, end) in enumerate(zip(cuts, cuts[1:])):
            block = columns[start:end] if alive is None else columns[start:end, alive]
            score = score + query[start:end] @ block
            most = score + np.sqrt(np.square(query[end:]).sum()) * (rest[i] if alive is None else rest[i][alive])
            stay = most >= bound - 1e-3 - 1e-9 * abs(bound)  # room for rounding of the bound; scores are exact
            if not stay.all():
                alive = np.flatnonzero(stay) if alive is None else alive[stay]
                score = score[stay]
        left = ids if alive is None else ids[alive]
        other = left != query_id
        left, score = left[other], score[other]
        best = np.lexsort((left, -score))[:k]
        found += [(int(query_id), int(left[b]), int(score[b])) for b in best]
    return found


def top_k(vectors: DataFrame, vec_id: str, embedding: str, is_query: Column, k: int = 10, scale: float = 1024.0) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query row its k best other rows."""
    sound = checkpointed(vectors.select(
        F.col(vec_id).cast("long").alias("id"), scaled(F.col(embedding), scale).alias("vector"),
        is_query.alias("query")).where(F.col("vector").isNotNull() & F.col("id").isNotNull()))
    n_queries, n_rows = sound.agg(F.count_if("query"), F.count(F.lit(1))).first()
    across, down = max(1, -(-n_queries // QUERY_BLOCK)), max(1, -(-n_rows // CANDIDATE_BLOCK))

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Each row in one block of its own kind, copied to every block of the other kind."""
        return rows.select("id", "vector", F.size("vector").alias("width"),
                           F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    cell = ["across", "down", "width"]
    queries = dealt(sound.where("query"), "across", across, "down", down).groupBy(*cell)
    rows = dealt(sound, "down", down, "across", across).groupBy(*cell)
    ship_with_tasks(__name__)

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = search_block(np.stack(left["vector"]), left["id"].to_numpy(), np.stack(right["vector"]),
                             right["id"].to_numpy(), k) if len(left) and len(right) else []
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    best = queries.cogroup(rows).applyInPandas(search, "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
