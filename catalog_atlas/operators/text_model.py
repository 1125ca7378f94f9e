"""The vocabulary and its idf kept up to date by changes, day by day.

The text model of a day is the number of films in the catalog, and for each term its number of
occurrences and of films. A film changes it on days when it enters or leaves the catalog or
gets another synopsis: the old synopsis is counted off, the new one is added. Only those
synopses are tokenised. The model after the last finished day is stored with the films it
stands for, and the next days continue from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_atlas.functions.cleaning import canonical_locale, fill_overview, in_year, parse_release_date
from catalog_atlas.operators import text
from catalog_atlas.operators.catalog import DEFAULT_LOCALE, MIN_VOTE_COUNT

FILMS = "id long, version struct<published_at: timestamp, version_id: long, text: string>"
TERMS = "term string, total long, df long"
#: The day that stands for everything before the days looked at.
_BEFORE = "0001-01-01"


def landed_day(versions: DataFrame) -> Column:
    """The UTC day on which a version landed."""
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), versions["landed_at"]))


def film_days(films: DataFrame, versions: DataFrame, year: int | None, language: str = DEFAULT_LOCALE,
              min_vote_count: int = MIN_VOTE_COUNT) -> DataFrame:
    """``id, day, version, before``: each film's version in force after every day it got one, and the one before.

    ``films`` holds the versions in force before the first day. A version's ``text`` is its
    synopsis if it puts the film into the catalog, else NULL.
    """
    listed = F.coalesce(F.col("vote_count") >= min_vote_count, F.lit(False)) | F.coalesce(
        in_year(parse_release_date(F.col("release_date")), F.lit(year)), F.lit(False))
    version = F.struct("published_at", "version_id", F.when(listed, fill_overview(F.col("overview"))).alias("text"))
    daily = (versions.where(canonical_locale(F.col("language")) == language)
             .groupBy("id", landed_day(versions).alias("day")).agg(F.max(version).alias("version")))
    known = films.select("id", F.lit(_BEFORE).cast("date").alias("day"), "version")
    film = Window.partitionBy("id").orderBy("day")
    in_force = known.unionByName(daily).withColumn("version", F.max("version").over(film))
    return in_force.withColumn("before", F.lag("version").over(film))


def synopsis_changes(days: DataFrame) -> DataFrame:
    """``id, day, sign, text``: synopses counted off (-1) and added (1)."""
    new = days.where((F.col("day") > F.lit(_BEFORE).cast("date")) & ~F.col("version.text").eqNullSafe(F.col("before.text")))
    both = F.explode(F.array(F.struct(F.lit(-1).alias("sign"), F.col("before.text").alias("text")),
                             F.struct(F.lit(1).alias("sign"), F.col("version.text").alias("text"))))
    return new.select("id", "day", both.alias("_c")).select("id", "day", "_c.*").where("text IS NOT NULL")


def term_changes(changes: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``day, term, total, df``: by how much each term's numbers change on a day."""
    groups = ("day", "sign")
    counts = text.term_counts(text.overview_tokens(changes, stop_words, text="text", group_cols=groups), group_cols=groups)
    return counts.groupBy("day", "term").agg(
        F.sum(F.col("sign") * F.col("count")).alias("total"), F.sum("sign").cast("long").alias("df"))


def terms_after(terms: DataFrame, changes: DataFrame) -> DataFrame:
    """The terms of the model after all ``changes``; terms that no film has any more are gone."""
    both = terms.select("term", "total", "df").unionByName(changes.select("term", "total", "df"))
    return both.groupBy("term").agg(F.sum("total").alias("total"), F.sum("df").alias("df")).where("total > 0")


def vocabulary_by_day(terms: DataFrame, changes: DataFrame, sizes: DataFrame,
                      max_features: int = text.MAX_FEATURES) -> DataFrame:
    """``day, term, index, total, df, idf`` after each day, at most ``max_features`` terms a day.

    ``terms`` is the model before the first day, ``changes`` come from ``term_changes``, and
    ``sizes`` (``day, n``) lists the days with the number of films in the catalog after each. A
    term's numbers hold until the day of its next change.
    """
    start = terms.select(F.lit(_BEFORE).cast("date").alias("day"), "term", "total", "df")
    term = Window.partitionBy("term").orderBy("day")
    first, last = sizes.agg(F.min("day"), F.max("day")).first()
    held = start.unionByName(changes).select(
        "term", F.greatest("day", F.lit(first)).alias("_from"),
        F.coalesce(F.date_sub(F.lead("day").over(term), 1), F.lit(last)).alias("_to"),
        F.sum("total").over(term).alias("total"), F.sum("df").over(term).alias("df"))
    daily = held.where((F.col("total") > 0) & (F.col("_from") <= F.col("_to"))).select(
        "term", "total", "df", F.explode(F.sequence("_from", "_to")).alias("day")).join(sizes, "day")
    most = Window.partitionBy("day").orderBy(F.col("total").desc(), "term")
    top = daily.withColumn("_rank", F.row_number().over(most)).where(F.col("_rank") <= max_features)
    index = F.row_number().over(Window.partitionBy("day").orderBy("term")) - 1
    idf = F.log((F.lit(1.0) + F.col("n")) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    return top.select("day", "term", index.cast("int").alias("index"), "total", "df", idf.alias("idf"))


def catalog_sizes(days: DataFrame, known: int, changes: DataFrame) -> DataFrame:
    """``day, n``: films in the catalog after each day, from ``known`` before the first one."""
    moves = changes.groupBy("day").agg(F.sum("sign").alias("_by"))
    so_far = F.sum(F.coalesce("_by", F.lit(0))).over(Window.orderBy("day"))  # one row a day
    return days.join(moves, "day", "left").select("day", (F.lit(known) + so_far).alias("n"))
