"""TF-IDF over film synopses, as long tables.

Weights live in a long table ``(id, term, weight)`` holding only non-zero entries.
The vocabulary keeps the terms with the largest total count (occurrences, not
films), ties to the term first in code-point order, and numbers them in code-point
order. ``idf = ln((1 + n) / (1 + df)) + 1`` with ``n`` every film of the catalog,
including those without any token. Each film's weights are L2-normalised over its
vocabulary terms; a film without one has no rows and a zero vector.

Every operator takes ``group_cols``: with ``("run_id",)`` each fetch run gets its own
independent vocabulary and statistics in the same jobs. Without groups the vocabulary
is at most ``max_features`` rows and is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_atlas.functions.text import drop_words, tokenize
from catalog_atlas.session import checkpointed, ship_with_tasks

MAX_FEATURES = 500
# Above this many words a linear in-plan lookup per token gets slow; an anti-join takes over.
MAX_LISTED_STOP_WORDS = 1_000


def overview_tokens(films: DataFrame, stop_words: DataFrame, key: str = "id",
                    text: str = "overview", group_cols: Sequence[str] = ()) -> DataFrame:
    """Token array per film in text order, stop words removed, repeats kept."""
    keep = [*group_cols, key]
    n_words = stop_words.count()
    if n_words <= MAX_LISTED_STOP_WORDS:
        # A bounded word list travels inside the plan and filters in place.
        words = [r[0] for r in stop_words.select("word").collect()]
        return films.select(*keep, drop_words(tokenize(F.col(text)), words).alias("tokens"))
    exploded = films.select(*keep, F.posexplode(tokenize(F.col(text))).alias("_i", "term"))
    kept = exploded.join(stop_words.select(F.col("word").alias("term")), "term", "left_anti")
    arrays = kept.groupBy(*keep).agg(F.sort_array(F.collect_list(F.struct("_i", "term"))).alias("_t"))
    return films.select(*keep).join(arrays, keep, "left").select(
        *keep, F.coalesce(F.col("_t.term"), F.array().cast("array<string>")).alias("tokens"))


def term_counts(tokens: DataFrame, key: str = "id", group_cols: Sequence[str] = ()) -> DataFrame:
    """Occurrences of every term in every film; partial counts are combined map-side."""
    keep = [*group_cols, key]
    return (tokens.select(*keep, F.explode("tokens").alias("term"))
            .groupBy(*keep, "term").agg(F.count(F.lit(1)).alias("count")))


def document_count(films: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """``n``: films per group (one row when there are no groups)."""
    return films.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"))


def _join_small(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Attach per-group values; without groups the single value becomes a literal."""
    if on:
        return left.join(right, list(on))
    row = right.first()
    values = row.asDict() if row is not None else {c: None for c in right.columns}
    return left.select("*", *[F.lit(v).alias(c) for c, v in values.items()])


def term_idf(counts: DataFrame, n_docs: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Document frequency and smoothed idf of every term."""
    df = counts.groupBy(*group_cols, "term").agg(F.count(F.lit(1)).alias("df"))
    with_n = _join_small(df, n_docs, group_cols)
    idf = F.log((F.lit(1.0) + F.col("n")) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    return with_n.select(*group_cols, "term", "df", idf.alias("idf"))


def vocabulary(counts: DataFrame, idf: DataFrame, max_features: int = MAX_FEATURES,
               group_cols: Sequence[str] = ()) -> DataFrame:
    """The ``max_features`` most frequent terms with their alphabetical index, df and idf."""
    totals = counts.groupBy(*group_cols, "term").agg(F.sum("count").alias("total"))
    order = [F.col("total").desc(), F.col("term").asc()]
    if group_cols:
        top = totals.withColumn("_r", F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order))).where(F.col("_r") <= max_features).drop("_r")
        by_term = Window.partitionBy(*group_cols).orderBy("term")
    else:
        top = totals.orderBy(*order).limit(max_features)
        # At most max_features rows remain: one ordered window over them is cheap.
        by_term = Window.orderBy("term")
    indexed = top.withColumn("index", (F.row_number().over(by_term) - 1).cast("int"))
    return indexed.join(idf, [*group_cols, "term"]).select(
        *group_cols, "term", "index", "total", "df", "idf")


def tfidf_weights(counts: DataFrame, vocab: DataFrame, key: str = "id",
                  group_cols: Sequence[str] = ()) -> DataFrame:
    """L2-normalised count × idf of every vocabulary term of every film."""
    terms = vocab.select(*group_cols, "term", "idf")
    if not group_cols:
        terms = F.broadcast(terms)
    raw = counts.join(terms, [*group_cols, "term"]).withColumn("_raw", F.col("count") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy(*group_cols, key)))
    return raw.select(*group_cols, key, "term", (F.col("_raw") / norm).alias("weight"))


def filled_vectors(index: pa.Array, weight: pa.Array, width: pa.Array) -> pa.Array:
    """Vectors of the given widths with each weight at its index, 0.0 elsewhere; a missing list has no weights."""
    ends = np.append(0, np.cumsum(width.to_numpy(zero_copy_only=False)))
    rows = np.repeat(np.arange(len(index)), index.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    values = np.zeros(ends[-1])
    values[ends[rows] + index.flatten().to_numpy(zero_copy_only=False)] = weight.flatten().to_numpy(zero_copy_only=False)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def dense_vectors(films: DataFrame, weights: DataFrame, vocab: DataFrame, key: str = "id",
                  group_cols: Sequence[str] = ()) -> DataFrame:
    """One vector per film over its vocabulary's indices, 0.0 where a term is absent."""
    ship_with_tasks(__name__)
    keep = [*group_cols, key]
    indexed = weights.join(vocab.select(*group_cols, "term", "index") if group_cols
                           else F.broadcast(vocab.select("term", "index")), [*group_cols, "term"])
    sparse = indexed.groupBy(*keep).agg(F.collect_list(F.struct("index", "weight")).alias("_w"))
    sizes = vocab.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_v"))
    rows = films.select(*keep).join(sparse, keep, "left")
    # A group without any vocabulary keeps its films, with vectors of width 0.
    rows = rows.join(sizes, list(group_cols), "left") if group_cols else _join_small(rows, sizes, group_cols)
    vector = F.arrow_udf(filled_vectors, "array<double>")("_w.index", "_w.weight", F.coalesce("_v", F.lit(0)))
    return rows.select(*keep, vector.alias("vector"))


def empty_vector_films(films: DataFrame, tokens: DataFrame, weights: DataFrame,
                       key: str = "id", text: str = "overview") -> DataFrame:
    """Films whose vector is all zeros, with the reason."""
    missing = films.select(key, text).join(weights.select(key).distinct(), key, "left_anti")
    with_tokens = missing.join(tokens.select(key, "tokens"), key, "left")
    reason = (F.when(F.col(text) == "", F.lit("empty_overview"))
              .when(F.coalesce(F.size("tokens"), F.lit(0)) == 0, F.lit("no_tokens"))
              .otherwise(F.lit("no_vocabulary_term")))
    return with_tokens.select(key, reason.alias("reason"))


def tfidf(films: DataFrame, stop_words: DataFrame, max_features: int = MAX_FEATURES,
          key: str = "id", text: str = "overview", group_cols: Sequence[str] = ()
          ) -> dict[str, DataFrame]:
    """Every TF-IDF table of a catalog: tokens, counts, idf, vocabulary and weights.

    Counts and vocabulary are written once, as all that follows reads them several times.
    """
    tokens = overview_tokens(films, stop_words, key, text, group_cols)
    counts = checkpointed(term_counts(tokens, key, group_cols))
    idf = term_idf(counts, document_count(films, group_cols), group_cols)
    vocab = checkpointed(vocabulary(counts, idf, max_features, group_cols))
    weights = tfidf_weights(counts, vocab, key, group_cols)
    return {"tokens": tokens, "counts": counts, "idf": idf, "vocabulary": vocab, "weights": weights}
