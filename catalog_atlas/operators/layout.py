"""Two-dimensional map of the catalog: PCA start, then a UMAP-style layout.

PCA uses MLlib's distributed covariance; only the d × 2 component matrix (d is the
vocabulary size, at most 500) reaches the driver, to fix each axis's sign.

The layout follows the UMAP paper's optimisation (attraction along graph edges
sampled in proportion to their weight, repulsion from random points, a learning
rate falling linearly to 0, gradients clipped to ±4). Work is split into blocks of
films by a hash of the id. In each round every block receives its films' edges with
the current positions of both ends and a fixed-size random sample of all positions
for repulsion, runs that round's epochs in numpy inside ``applyInPandas`` while
films of other blocks stay still, and returns new positions. Positions are
checkpointed after every round. Blocks, epochs and rounds follow one rule at every
size; a catalog that fits one block needs one round, as nothing in it stands still.

Films that start at the same point, as those with equal vectors do, are one point
throughout: they stay each other's nearest films. A point moves by the mean of the
pulls on it, not by their sum, so that the films every other film links to don't
overshoot. Start positions and weights are rounded first, which removes the traces
that the order of floating-point sums leaves in them. Rows are sorted inside each block and all random
draws are seeded from (seed, round, block), so the result does not depend on how
Spark partitions the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_atlas.session import checkpointed, ship_with_tasks

ship_with_tasks(__name__)

BLOCK_ROWS = 5_000
EPOCHS = 500
START_DECIMALS, WEIGHT_DECIMALS = 6, 9
NEGATIVE_SAMPLE = 4_096
NEGATIVE_RATE = 5
ROUNDS = 10
SCALE = 10.0


def scale_to_range(df: DataFrame, cols: list[str], top: float = SCALE) -> DataFrame:
    """Scale each column linearly so that its minimum is 0 and its maximum ``top``."""
    bounds = df.agg(*[F.min(c).alias(f"lo_{c}") for c in cols],
                    *[F.max(c).alias(f"hi_{c}") for c in cols]).first()
    out = df
    for c in cols:
        lo, hi = bounds[f"lo_{c}"], bounds[f"hi_{c}"]
        if lo is None or hi is None or hi == lo:
            out = out.withColumn(c, F.lit(0.0))
        else:
            out = out.withColumn(c, (F.col(c) - F.lit(lo)) / F.lit(hi - lo) * F.lit(top))
    return out


def pca_layout(vectors: DataFrame, key: str = "id") -> DataFrame:
    """First two principal components of the vectors, each scaled to [0, 10].

    Each axis's sign makes its element of largest absolute value positive (ties to
    the lower index). Centring only shifts a projection, which the scaling removes.
    """
    feats = vectors.select(key, array_to_vector("vector").alias("_f"))
    model = PCA(k=2, inputCol="_f", outputCol="_p").fit(feats)
    pc = model.pc.toArray()
    signs = []
    for j in range(2):
        col = pc[:, j]
        top = int(np.argmax(np.abs(col)))
        signs.append(-1.0 if col[top] < 0 else 1.0)
    projected = model.transform(feats).select(key, vector_to_array("_p").alias("_a"))
    raw = projected.select(key, (F.col("_a")[0] * signs[0]).alias("x"),
                           (F.col("_a")[1] * signs[1]).alias("y"))
    return scale_to_range(raw, ["x", "y"])


def pca_layout_by_group(vectors: DataFrame, group_cols: Sequence[str], key: str = "id") -> DataFrame:
    """``pca_layout`` computed separately inside every group.

    For groups whose size is bounded by construction, such as one fetch run's
    catalog (a few pages of results): each group's vectors fit one numpy SVD.
    """
    g = list(group_cols)
    schema = T.StructType([vectors.schema[c] for c in g] + [
        T.StructField(key, T.LongType()), T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType())])

    def project(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(key)
        mat = np.array(pdf["vector"].tolist(), dtype=float).reshape(len(pdf), -1)
        xy = np.zeros((len(pdf), 2))
        if mat.shape[1] and len(pdf) > 1:
            centred = mat - mat.mean(0)
            _, _, vt = np.linalg.svd(centred, full_matrices=False)
            for j in range(min(2, vt.shape[0])):
                axis = vt[j] * (-1.0 if vt[j][np.argmax(np.abs(vt[j]))] < 0 else 1.0)
                col = centred @ axis
                span = col.max() - col.min()
                xy[:, j] = (col - col.min()) / span * SCALE if span > 0 else 0.0
        out = pd.DataFrame({key: pdf[key].to_numpy(np.int64), "x": xy[:, 0], "y": xy[:, 1]})
        for c in reversed(g):
            out.insert(0, c, pdf[c].iloc[0])
        return out

    return vectors.select(*g, key, "vector").groupBy(*g).applyInPandas(project, schema)


def fit_ab(min_dist: float = 0.1, spread: float = 1.0) -> tuple[float, float]:
    """Fit ``1 / (1 + a d^(2b))`` to the target curve of ``min_dist`` by Gauss-Newton."""
    d = np.linspace(0, spread * 3, 300)
    target = np.where(d < min_dist, 1.0, np.exp(-(d - min_dist) / spread))
    a, b = 1.0, 1.0
    dd = np.maximum(d, 1e-12)
    for _ in range(200):
        p = dd ** (2 * b)
        f = 1.0 / (1.0 + a * p)
        r = f - target
        ga = -p * f * f
        gb = -a * p * 2.0 * np.log(dd) * f * f
        jac = np.stack([ga, gb], axis=1)
        step, *_ = np.linalg.lstsq(jac, -r, rcond=None)
        a, b = a + step[0], b + step[1]
        if np.abs(step).max() < 1e-12:
            break
    return float(a), float(b)


def _block_epochs(a: float, b: float, n_epochs: int, seed: int, negative_rate: int,
                  group_cols: Sequence[str] = ()):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        e0, e1 = int(pdf["_e0"].iloc[0]), int(pdf["_e1"].iloc[0])
        block, rnd = int(pdf["_blk"].iloc[0]), int(pdf["_round"].iloc[0])
        edges = pdf[pdf["_kind"] == 0].sort_values(["head", "tail"])
        sample = pdf[pdf["_kind"] == 1].sort_values("head")
        nodes = np.unique(np.concatenate([edges["head"].to_numpy(), edges["tail"].to_numpy()]))
        pos = np.zeros((len(nodes), 2))
        heads = np.searchsorted(nodes, edges["head"].to_numpy())
        tails = np.searchsorted(nodes, edges["tail"].to_numpy())
        for idx, xs, ys in ((heads, "hx", "hy"), (tails, "tx", "ty")):
            pos[idx, 0] = edges[xs].to_numpy()
            pos[idx, 1] = edges[ys].to_numpy()
        tail_moves = edges["tail_in_block"].to_numpy(bool)
        eps = edges["eps"].to_numpy(float)
        own = np.unique(edges["head"].to_numpy())
        own_idx = np.searchsorted(nodes, own)
        # Repulsion draws uniformly over all films: this block's films at their live
        # positions, other blocks' films through the fixed sample of their positions.
        outside = sample[~sample["head"].isin(own)][["hx", "hy"]].to_numpy(float)
        n_total = max(int(pdf["_n"].iloc[0]), len(own))
        share_own = len(own) / n_total if len(outside) else 1.0
        group_seed = [int(pdf[c].iloc[0]) for c in group_cols]
        rng = np.random.default_rng([seed, rnd, block, *group_seed])
        n_nodes = len(nodes)
        px, py = pos[:, 0].copy(), pos[:, 1].copy()
        # An edge's k-th sample falls at epoch k * eps; start at the first one of this round.
        next_at = eps * np.maximum(1.0, np.ceil(e0 / eps))
        n_out = len(outside)

        for epoch in range(e0, e1):
            alpha = 1.0 - epoch / n_epochs
            due = np.flatnonzero(next_at <= epoch)
            if len(due) == 0:
                continue
            next_at[due] += eps[due]
            h, t = heads[due], tails[due]
            dx, dy = px[h] - px[t], py[h] - py[t]
            d2 = dx * dx + dy * dy
            safe = np.maximum(d2, 1e-300)
            pb = np.exp(b * np.log(safe))
            coef = np.where(d2 > 0, -2.0 * a * b * pb / safe / (a * pb + 1.0), 0.0)
            gx = np.clip(coef * dx, -4.0, 4.0) * alpha
            gy = np.clip(coef * dy, -4.0, 4.0) * alpha
            moving = tail_moves[due]
            mx = (np.bincount(h, weights=gx, minlength=n_nodes)
                  - np.bincount(t[moving], weights=gx[moving], minlength=n_nodes))
            my = (np.bincount(h, weights=gy, minlength=n_nodes)
                  - np.bincount(t[moving], weights=gy[moving], minlength=n_nodes))
            pulls = np.bincount(h, minlength=n_nodes) + np.bincount(t[moving], minlength=n_nodes)
            if len(own_idx):
                rep_h = np.repeat(h, negative_rate)
                m = len(rep_h)
                from_own = rng.random(m) < share_own if n_out else np.ones(m, dtype=bool)
                pick = own_idx[rng.integers(0, len(own_idx), m)]
                ox, oy = px[pick], py[pick]
                if n_out:
                    far = ~from_own
                    chosen = rng.integers(0, n_out, int(far.sum()))
                    ox[far], oy[far] = outside[chosen, 0], outside[chosen, 1]
                dx, dy = px[rep_h] - ox, py[rep_h] - oy
                d2 = dx * dx + dy * dy
                coef = 2.0 * b / ((0.001 + d2) * (a * np.exp(b * np.log(np.maximum(d2, 1e-300))) + 1.0))
                gx = np.where(d2 > 0, np.clip(coef * dx, -4.0, 4.0), 4.0) * alpha
                gy = np.where(d2 > 0, np.clip(coef * dy, -4.0, 4.0), 4.0) * alpha
                itself = from_own & (pick == rep_h)
                gx[itself] = 0.0
                gy[itself] = 0.0
                mx += np.bincount(rep_h, weights=gx, minlength=n_nodes)
                my += np.bincount(rep_h, weights=gy, minlength=n_nodes)
            px += mx / np.maximum(pulls, 1)
            py += my / np.maximum(pulls, 1)
        pos = np.stack([px, py], axis=1)
        out = pd.DataFrame({"id": own.astype(np.int64), "x": pos[own_idx, 0], "y": pos[own_idx, 1]})
        for c in reversed(list(group_cols)):
            out.insert(0, c, pdf[c].iloc[0])
        return out
    return run


def umap_layout(init: DataFrame, graph: DataFrame, n_epochs: int = EPOCHS,
                min_dist: float = 0.1, spread: float = 1.0, seed: int = 42,
                negative_rate: int = NEGATIVE_RATE, block_rows: int = BLOCK_ROWS,
                rounds: int = ROUNDS, sample_size: int = NEGATIVE_SAMPLE,
                group_cols: Sequence[str] = ()) -> DataFrame:
    """Optimise positions ``init (id, x, y)`` for the weighted graph ``(src, dst, weight)``.

    With ``group_cols`` every group (for example a fetch run) is laid out on its own:
    its edges, repulsion sample and statistics never mix with another group's.
    """
    g = list(group_cols)
    a, b = fit_ab(min_dist, spread)
    start = init.select(*g, "id", *[F.round(c, START_DECIMALS).alias(c) for c in ("x", "y")])
    leads = start.groupBy(*g, "x", "y").agg(F.min("id").alias("_lead"))
    films = checkpointed(start.join(leads, [*g, "x", "y"]))
    positions = checkpointed(films.where(F.col("id") == F.col("_lead")).select(*g, "id", "x", "y"))
    graph = _between_points(graph, films, g)
    sizes = positions.groupBy(*g).agg(F.count(F.lit(1)).alias("_n"))
    largest = sizes.agg(F.max("_n")).first()[0] or 0
    n_blocks = max(1, math.ceil(largest / block_rows))
    rounds = 1 if n_blocks == 1 else max(1, min(rounds, n_epochs))
    weights = graph.groupBy(*g).agg(F.max("weight").alias("_maxw"))
    if g:
        stats = checkpointed(sizes.join(weights, g, "inner"))
        if stats.isEmpty():
            return films.select(*g, "id", "x", "y")
    else:
        max_w = weights.first()["_maxw"]
        if not max_w:
            return films.select(*g, "id", "x", "y")
        stats = positions.sparkSession.createDataFrame([(largest, float(max_w))], "_n long, _maxw double")
    block_of = lambda c: F.pmod(F.xxhash64(*[F.col(x) for x in g], c, F.lit(seed)),
                                F.lit(n_blocks)).cast("int")
    kept = _with_stats(graph, stats, g).where(F.col("weight") >= F.col("_maxw") / F.lit(n_epochs))
    both = kept.select(*g, F.col("src").alias("head"), F.col("dst").alias("tail"), "weight", "_maxw").unionByName(
        kept.select(*g, F.col("dst").alias("head"), F.col("src").alias("tail"), "weight", "_maxw"))
    edges = checkpointed(both.select(*g, "head", "tail", (F.col("_maxw") / F.col("weight")).alias("eps"),
                                     block_of(F.col("head")).alias("_blk"),
                                     block_of(F.col("tail")).alias("_tblk")))
    schema = T.StructType([positions.schema[c] for c in g] + [
        T.StructField("id", T.LongType()), T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType())])
    kernel = _block_epochs(a, b, n_epochs, seed, negative_rate, g)
    for rnd in range(rounds):
        e0, e1 = rnd * n_epochs // rounds, (rnd + 1) * n_epochs // rounds
        p = positions
        with_pos = (edges.join(p.select(*g, F.col("id").alias("head"), F.col("x").alias("hx"), F.col("y").alias("hy")), [*g, "head"])
                    .join(p.select(*g, F.col("id").alias("tail"), F.col("x").alias("tx"), F.col("y").alias("ty")), [*g, "tail"])
                    .select(*g, "head", "tail", "eps", "hx", "hy", "tx", "ty", "_blk",
                            F.lit(True).alias("head_in_block"),
                            (F.col("_tblk") == F.col("_blk")).alias("tail_in_block"),
                            F.lit(0).alias("_kind")))
        # A fixed-size repulsion sample per group; every block of the group gets a copy.
        share = F.least(F.lit(1.0), F.lit(float(sample_size)) / F.col("_n"))
        pick = (F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(rnd)), F.lit(1 << 30)).cast("double")
                < share * float(1 << 30))
        every_block = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("_blk")
        sample = (_with_stats(p, stats, g).where(pick).select("*", every_block)
                  .select(*g, F.col("id").alias("head"), F.col("id").alias("tail"), F.lit(1.0).alias("eps"),
                          F.col("x").alias("hx"), F.col("y").alias("hy"), F.col("x").alias("tx"),
                          F.col("y").alias("ty"), "_blk", F.lit(False).alias("head_in_block"),
                          F.lit(False).alias("tail_in_block"), F.lit(1).alias("_kind")))
        batch = _with_stats(with_pos.unionByName(sample), stats.select(*g, "_n"), g).withColumn(
            "_e0", F.lit(e0)).withColumn("_e1", F.lit(e1)).withColumn("_round", F.lit(rnd))
        moved = batch.groupBy(*g, "_blk").applyInPandas(kernel, schema)
        positions = checkpointed(
            p.join(moved.select(*g, "id", F.col("x").alias("_nx"), F.col("y").alias("_ny")), [*g, "id"], "left")
            .select(*g, "id", F.coalesce("_nx", "x").alias("x"), F.coalesce("_ny", "y").alias("y")))
    return films.select(*g, "id", "_lead").join(positions.withColumnRenamed("id", "_lead"), [*g, "_lead"]).select(
        *g, "id", "x", "y")


def _between_points(graph: DataFrame, films: DataFrame, group_cols: list[str]) -> DataFrame:
    """The graph between the points that films start at: the largest weight between any of their films."""
    lead = films.select(*group_cols, "id", "_lead")
    ends = (graph.join(lead.select(*group_cols, F.col("id").alias("src"), F.col("_lead").alias("_s")), [*group_cols, "src"])
            .join(lead.select(*group_cols, F.col("id").alias("dst"), F.col("_lead").alias("_t")), [*group_cols, "dst"]))
    merged = ends.where(F.col("_s") != F.col("_t")).groupBy(
        *group_cols, F.least("_s", "_t").alias("src"), F.greatest("_s", "_t").alias("dst")).agg(
        F.round(F.max("weight"), WEIGHT_DECIMALS).alias("weight"))
    return checkpointed(merged.where("weight > 0"))


def _with_stats(df: DataFrame, stats: DataFrame, group_cols: list[str]) -> DataFrame:
    """Attach per-group statistics; without groups the single row becomes literals."""
    if group_cols:
        return df.join(stats, group_cols)
    row = stats.first()
    return df.select("*", *[F.lit(row[c]).alias(c) for c in stats.columns])
