"""Catalog films meant by titles that no catalog title equals exactly.

Two titles agree if they differ only in case, white space or Unicode form. A film is
known by its titles in every language and by its original titles. Accents and
punctuation count. A title without visible characters agrees with nothing.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_atlas.session import ship_with_tasks

#: The characters with the Unicode property White_Space.
_WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def folded_title(title: str | None) -> str | None:
    """A title without differences of case, white space and Unicode form."""
    if title is None:
        return None
    return _WHITE_SPACE.sub(" ", unicodedata.normalize("NFC", title.lower().upper())).strip(" ")


def folded(title: Column) -> Column:
    """``folded_title`` of a column. Spark has no function for Unicode forms."""
    ship_with_tasks(__name__)

    @F.pandas_udf("string")
    def fold(titles: pd.Series) -> pd.Series:
        return pd.Series([folded_title(t) for t in titles], dtype=object)

    return fold(title)


def known_titles(catalog: DataFrame, state: DataFrame) -> DataFrame:
    """``id, pos, key``: every folded title by which a catalog film is known; ``state`` has all languages."""
    names = state.select("id", F.explode(F.array("title", "original_title")).alias("name")).where(
        "name IS NOT NULL").distinct()
    known = names.join(catalog.select("id", "pos"), "id").select("id", "pos", folded(F.col("name")).alias("key"))
    return known.where("key <> ''").distinct()


def recover_titles(unmatched: DataFrame, catalog: DataFrame, state: DataFrame) -> DataFrame:
    """``input_title, n_requests, n_films, seed_id`` for every row of ``unmatched``.

    ``state`` holds the film state in all languages. ``n_films`` counts the catalog films
    known by the title; ``seed_id`` is the first of them in catalog order.
    """
    films = known_titles(catalog, state).groupBy(F.col("key").alias("_key")).agg(
        F.count(F.lit(1)).alias("n_films"), F.min_by("id", "pos").alias("seed_id"))
    return unmatched.withColumn("_key", folded(F.col("input_title"))).join(films, "_key", "left").select(
        "input_title", "n_requests", F.coalesce("n_films", F.lit(0)).cast("long").alias("n_films"), "seed_id")
