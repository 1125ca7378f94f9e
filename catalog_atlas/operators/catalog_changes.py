"""Films that enter or leave the catalog from one day to the next.

A day's catalog is built from the versions landed by the end of that UTC day. A film's
place in it depends on its newest version alone, so each film is followed by itself:
versions are reduced to the newest per film and day, and a running maximum over at most
one row per day gives the version in force. A film with very many versions is reduced
before the shuffle.

Late and repeated versions change nothing unless they are the newest at the end of their
day. Changes undone within a day are not seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_atlas.functions.cleaning import canonical_locale, in_year, parse_release_date
from catalog_atlas.operators.catalog import DEFAULT_LOCALE, MIN_VOTE_COUNT, POPULAR, RECENT

ENTER, LEAVE = "enter", "leave"
NEW_VERSION, VOTE_COUNT, RELEASE_YEAR = "new_version", "vote_count", "release_year"


def catalog_changes(versions: DataFrame, year: int | None, language: str = DEFAULT_LOCALE,
                    min_vote_count: int = MIN_VOTE_COUNT) -> DataFrame:
    """One row per day and film that is in only one of that day's and the previous day's catalogs.

    ``year`` is the release year of the recent feed on all days.
    """
    popular = F.col("vote_count") >= min_vote_count
    recent = in_year(parse_release_date(F.col("release_date")), F.lit(year))
    version = F.struct("published_at", "version_id",
                       F.when(popular, POPULAR).when(recent, RECENT).alias("category"))
    landed_utc = F.convert_timezone(None, F.lit("UTC"), F.col("landed_at"))
    daily = (versions.where(canonical_locale(F.col("language")) == language)
             .groupBy("id", F.to_date(landed_utc).alias("day")).agg(F.max(version).alias("_newest")))

    film = Window.partitionBy("id").orderBy("day")
    in_force = daily.select("id", "day", F.max("_newest").over(film).alias("_now"))
    steps = in_force.withColumn("_before", F.lag("_now").over(film))
    now, before = F.col("_now.category"), F.col("_before.category")
    category = F.coalesce(now, before)
    reason = (F.when(F.col("_before").isNull(), NEW_VERSION)
              .when(category == POPULAR, VOTE_COUNT).otherwise(RELEASE_YEAR))
    return steps.where(now.isNull() != before.isNull()).select(
        "day", "id", F.when(before.isNull(), ENTER).otherwise(LEAVE).alias("change"),
        reason.alias("reason"), category.alias("category"), F.col("_now.version_id").alias("version_id"))
