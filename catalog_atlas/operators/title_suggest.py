"""Catalog films for mistyped titles: those with a title at most two edits away.

No title is compared with all others. Of two titles within two edits, either the first or the
second halves are within one edit, and then both halves give the same text after one letter is
left out of each. Titles meet on these shortened halves and are then compared letter by
letter. A title has about three times as many shortened halves as letters.

Requests and titles are reduced to distinct texts first, and of films with the same title only
as many take part as can be suggested, so that neither a popular request nor a title shared by
many films makes work that grows with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_atlas.operators.title_match import folded
from catalog_atlas.session import checkpointed

MAX_EDITS, SUGGESTIONS = 2, 5


def _first(rows: DataFrame, per: str, order: list[Column], n: int) -> DataFrame:
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy(per).orderBy(*order)))
    return ranked.where(F.col("rank") <= n)


def _shortened_halves(title: Column) -> Column:
    """Hashes of both halves without one letter each.

    Titles of different length must be cut alike: each is cut as if it were the longer one of
    a pair by 0, 1 or 2 letters.
    """
    def without_one(size: Column, first: bool) -> Column:
        half = F.floor(size / 2).cast("int")
        length = half if first else size - half
        part = F.left(title, length) if first else F.right(title, length)
        return F.when(length > 0, F.transform(F.sequence(F.lit(1), length), lambda i: F.xxhash64(
            size, F.lit(first), F.concat(F.left(part, i - 1), F.substring(part, i + 1, length))))).otherwise(F.array())

    return F.array_distinct(F.flatten(F.array(*[
        without_one(F.greatest(F.length(title) - longer, F.lit(0)), first)
        for longer in range(MAX_EDITS + 1) for first in (True, False)])))


def near_titles(asked: DataFrame, known: DataFrame) -> DataFrame:
    """``asked, known, edits`` for all pairs of texts with at most two edits.

    Both tables have one column ``key`` with distinct texts. A pair also needs fewer edits than
    half the letters of the asked text.
    """
    def met(side: DataFrame, name: str) -> DataFrame:
        return side.select(F.col("key").alias(name), F.explode(_shortened_halves(F.col("key"))).alias("_half"))

    pairs = met(asked, "asked").join(met(known, "known"), "_half").select("asked", "known").distinct()
    edits = F.levenshtein("asked", "known", MAX_EDITS)  # -1 beyond
    return pairs.withColumn("edits", edits).where((F.col("edits") >= 0) & (2 * F.col("edits") < F.length("asked")))


def suggest_titles(titles: DataFrame, known: DataFrame, catalog: DataFrame) -> DataFrame:
    """``input_title, rank, id, title, edits``: up to five catalog films for each row of ``titles``.

    ``titles`` has distinct ``input_title``, ``known`` comes from ``known_titles``. A film counts
    with its nearest title; fewer edits come first, then catalog order. Titles are compared
    without differences of case, white space and Unicode form. A title without any film near
    it has no rows.
    """
    asked = checkpointed(titles.select("input_title", folded(F.col("input_title")).alias("key")).where("key <> ''"))
    known = checkpointed(known)
    pairs = near_titles(asked.select("key").distinct(), known.select("key").distinct())
    films = _first(known, "key", [F.col("pos")], SUGGESTIONS).select(F.col("key").alias("known"), "id", "pos")
    nearest = pairs.join(films, "known").groupBy("asked", "id", "pos").agg(F.min("edits").alias("edits"))
    best = _first(nearest, "asked", [F.col("edits"), F.col("pos")], SUGGESTIONS)
    return (asked.withColumnRenamed("key", "asked").join(best, "asked").join(catalog.select("id", "title"), "id")
            .select("input_title", F.col("rank").cast("int"), "id", "title", F.col("edits").cast("int")))
