"""Feeds and the deduplicated catalog.

The top rated feed holds a locale's films with enough votes, best rated first; the
recent feed holds its films released in the current year, newest first. The
catalog is their union with popular films first; a film in both feeds counts as
popular, and every film appears once. Catalog order is carried by ``pos``, which
later steps use to break ties exactly as a first-match scan would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_atlas.functions.cleaning import fill_overview, in_year, parse_release_date
from catalog_atlas.operators.ordering import dense_position

POPULAR = "popular"
RECENT = "recent"
CATALOG_COLUMNS = ["pos", "id", "title", "overview", "release_date", "vote_average", "category"]
FEED_COLUMNS = ["pos", "id", "title", "overview", "release_date", "vote_average"]
DEFAULT_LOCALE = "fr-FR"
MIN_VOTE_COUNT = 1000
PAGE_SIZE = 20
PAGES = 5


def extract_features(films: DataFrame) -> DataFrame:
    """The catalog fields of each row: synopsis without NULLs and a parsed release date."""
    return films.select(
        "*",
        fill_overview(F.col("overview")).alias("_overview"),
        parse_release_date(F.col("release_date")).alias("_release_date"),
    ).drop("overview", "release_date").withColumnRenamed(
        "_overview", "overview").withColumnRenamed("_release_date", "release_date")


def data_year(versions: DataFrame) -> int | None:
    """The data's current year: the UTC year of its latest publication.

    A single partial-aggregated scan of one column; the catalog then uses it as a
    literal, which lets the date filter reach the scan.
    """
    latest_utc = F.convert_timezone(None, F.lit("UTC"), F.max("published_at"))
    return versions.agg(F.year(latest_utc)).first()[0]


def _year_col(year: int | None) -> Column:
    return F.lit(year) if year is not None else F.year(F.current_date())


def _feed(rows: DataFrame, order: list[Column], pages: int | None, page_size: int) -> DataFrame:
    if pages is None:
        return dense_position(rows, order).select(*FEED_COLUMNS)
    top = rows.orderBy(*order).limit(pages * page_size)
    # At most pages * page_size rows remain, so one ordered window over them is cheap.
    return top.withColumn("pos", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int")
                          ).select(*FEED_COLUMNS)


def top_rated_feed(state: DataFrame, language: str = DEFAULT_LOCALE,
                   min_vote_count: int = MIN_VOTE_COUNT, pages: int | None = PAGES,
                   page_size: int = PAGE_SIZE) -> DataFrame:
    """Best rated films of a locale with at least ``min_vote_count`` votes, first pages only."""
    rows = extract_features(
        state.where((F.col("language") == language) & (F.col("vote_count") >= min_vote_count))
    )
    order = [F.col("vote_average").desc_nulls_last(), F.col("id").asc()]
    return _feed(rows, order, pages, page_size)


def recent_feed(state: DataFrame, language: str = DEFAULT_LOCALE, year: int | None = None,
                pages: int | None = PAGES, page_size: int = PAGE_SIZE) -> DataFrame:
    """Films of a locale released in ``year`` (default: the current year), newest first."""
    rows = extract_features(state.where(F.col("language") == language))
    rows = rows.where(in_year(F.col("release_date"), _year_col(year)))
    order = [F.col("release_date").desc_nulls_last(), F.col("id").asc()]
    return _feed(rows, order, pages, page_size)


def tag_category(films: DataFrame, popular: Column, recent: Column) -> DataFrame:
    """Keep films in either feed and name their feed; a film in both is popular."""
    return films.where(popular | recent).withColumn(
        "category", F.when(popular, F.lit(POPULAR)).otherwise(F.lit(RECENT))
    )


def catalog_order() -> list[Column]:
    """Popular films by rating then id, followed by recent films by date then id."""
    is_recent = F.col("category") == RECENT
    return [
        is_recent.asc(),
        F.when(~is_recent, F.col("vote_average")).desc_nulls_last(),
        F.when(is_recent, F.col("release_date")).desc_nulls_last(),
        F.col("id").asc(),
    ]


def catalog_from_state(state: DataFrame, language: str | None = DEFAULT_LOCALE,
                       year: int | None = None, min_vote_count: int = MIN_VOTE_COUNT) -> DataFrame:
    """Uncapped catalog of one locale, or of every locale when ``language`` is None.

    Each state row is already one film in one locale, so no dedup shuffle is needed:
    a film lands in the catalog once, tagged with the first feed that holds it.
    """
    rows = state if language is None else state.where(F.col("language") == language)
    rows = extract_features(rows)
    year_col = _year_col(year)
    popular = F.coalesce(F.col("vote_count") >= min_vote_count, F.lit(False))
    recent = F.coalesce(in_year(F.col("release_date"), year_col), F.lit(False))
    tagged = tag_category(rows, popular, recent)
    group = [] if language is not None else ["language"]
    keep = ["id", "title", "overview", "release_date", "vote_average", "category"] + group
    placed = dense_position(tagged.select(*keep), catalog_order(), group_cols=group)
    return placed.select(*CATALOG_COLUMNS, *group)


def dedup_keep_first(records: DataFrame, key: str, order: list[Column],
                     group_cols: tuple[str, ...] = ()) -> DataFrame:
    """First row per key in ``order``; a rank-1 window keeps a partial limit on both shuffle sides."""
    window = Window.partitionBy(*group_cols, key).orderBy(*order)
    return records.withColumn("_rank", F.row_number().over(window)).where("_rank = 1").drop("_rank")
