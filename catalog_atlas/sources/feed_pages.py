"""Landed API response pages: classification, choice of one fetch per page, records.

A fetch is usable when its HTTP status is 200 and its body is a JSON object whose
``results`` is an array. For every ``(run_id, endpoint, page)`` the usable fetch
requested last (ties to the larger ``fetch_id``) is the one kept; retries and
repeated rows therefore never duplicate records. Bodies are parsed once, against a
fixed record schema, by the JVM JSON reader: unknown keys are ignored, an absent key
or JSON null gives NULL, and numbers take the column type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_atlas.functions.cleaning import fill_overview, parse_release_date
from catalog_atlas.operators.catalog import dedup_keep_first

POPULAR_ENDPOINT = "discover/movie"
RECENT_ENDPOINT = "movie/popular"
PAGE_KEY = ["run_id", "endpoint", "page"]
OK = "ok"
HTTP_ERROR = "http_error"
BAD_JSON = "bad_json"
NO_RESULTS = "no_results"

RECORD_FIELDS = [
    ("id", "BIGINT"), ("title", "STRING"), ("original_title", "STRING"),
    ("original_language", "STRING"), ("overview", "STRING"), ("release_date", "STRING"),
    ("vote_average", "DOUBLE"), ("vote_count", "BIGINT"), ("popularity", "DOUBLE"),
    ("genre_ids", "ARRAY<INT>"),
]
# Whole numbers may be sent as 1000.0, so they are read as decimals and cast afterwards.
_READ_AS = {"BIGINT": "DECIMAL(38,9)", "ARRAY<INT>": "ARRAY<DECIMAL(38,9)>"}
RECORD_SCHEMA = "ARRAY<STRUCT<" + ", ".join(f"{n}: {_READ_AS.get(t, t)}" for n, t in RECORD_FIELDS) + ">>"
STRICT = {"allowSingleQuotes": "false", "allowUnquotedFieldNames": "false", "allowNonNumericNumbers": "false"}
QUARANTINE_COLUMNS = ["fetch_id", "run_id", "endpoint", "page", "requested_at", "status", "reason",
                      "recovered", "body"]
RECORD_COLUMNS = ["fetch_id", "run_id", "endpoint", "language", "page", "position"] + [
    n for n, _ in RECORD_FIELDS]


def results_text(body: Column) -> Column:
    """Raw JSON text of the body's ``results`` value (NULL if absent or null)."""
    return F.from_json(body, "results STRING")["results"]


def _results(body: Column) -> Column:
    """The elements of the body's ``results`` array, as text; NULL if it is anything else."""
    return F.from_json(body, "results ARRAY<STRING>", STRICT)["results"]


def fetch_outcome(status: Column, body: Column) -> Column:
    """``http_error``, ``bad_json``, ``no_results`` or ``ok`` for one landed fetch."""
    # The reader stops at the end of a value. As the only element of an array, the body
    # must be one whole object, without anything before or after it.
    alone = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "ARRAY<MAP<STRING, STRING>>", STRICT)
    is_object = (F.size(alone) == 1) & F.get(alone, F.lit(0)).isNotNull()
    return (F.when(status != 200, F.lit(HTTP_ERROR))
            .when(~F.coalesce(is_object, F.lit(False)), F.lit(BAD_JSON))
            .when(_results(body).isNull(), F.lit(NO_RESULTS))
            .otherwise(F.lit(OK)))


def classify(pages: DataFrame) -> DataFrame:
    """Every landed row with ``outcome``, ``n_results`` and the raw ``results`` text."""
    judged = pages.withColumn("outcome", fetch_outcome(F.col("status"), F.col("body")))
    usable = F.col("outcome") == OK
    return judged.select(
        "fetch_id", "run_id", "endpoint", "language", "page", "status", "requested_at", "outcome",
        F.when(usable, F.size(_results(F.col("body")))).alias("n_results"),
        F.when(usable, results_text(F.col("body"))).alias("results"),
    )


def chosen_fetches(classified: DataFrame) -> DataFrame:
    """The kept usable fetch of every page, with its raw results.

    An aggregate with a partial step: each task keeps only its latest candidate per
    page before the shuffle, so retries and repeated rows never travel twice.
    """
    latest = F.max_by(F.struct("fetch_id", "language", "results"),
                      F.struct("requested_at", "fetch_id"))
    return (classified.where(F.col("outcome") == OK).groupBy(*PAGE_KEY).agg(latest.alias("_c"))
            .select(*PAGE_KEY, "_c.fetch_id", "_c.language", "_c.results"))


def validate(pages: DataFrame) -> DataFrame:
    """One row per distinct fetch with its outcome and whether it is the fetch kept."""
    classified = classify(pages)
    fetches = classified.drop("results").dropDuplicates(["fetch_id"])
    kept = (fetches.where(F.col("outcome") == OK).groupBy(*PAGE_KEY).agg(
        F.max(F.struct("requested_at", "fetch_id")).alias("_last"))
        .select("_last.fetch_id", F.lit(True).alias("_kept")))
    return fetches.join(kept, "fetch_id", "left").select(
        "fetch_id", "run_id", "endpoint", "page", "status", "outcome",
        F.col("n_results").cast("int").alias("n_results"),
        F.coalesce(F.col("_kept"), F.lit(False)).alias("chosen"))


def quarantine(pages: DataFrame) -> DataFrame:
    """Unusable fetches as they landed, with the reason they were set aside.

    ``recovered`` tells whether a later fetch of the same page was usable.
    """
    judged = pages.withColumn("reason", fetch_outcome(F.col("status"), F.col("body")))
    at = F.struct("requested_at", "fetch_id")
    usable = judged.where(F.col("reason") == OK).groupBy(*PAGE_KEY).agg(F.max(at).alias("_usable"))
    return (judged.where(F.col("reason") != OK).dropDuplicates(["fetch_id"]).join(usable, PAGE_KEY, "left")
            .withColumn("recovered", F.coalesce(F.col("_usable") > at, F.lit(False))).select(*QUARANTINE_COLUMNS))


def page_records(chosen: DataFrame) -> DataFrame:
    """One typed row per element of each kept page's ``results``, with its position."""
    parsed = chosen.select("fetch_id", "run_id", "endpoint", "language", "page",
                           F.from_json("results", RECORD_SCHEMA).alias("_records"))
    return parsed.select(
        "fetch_id", "run_id", "endpoint", "language", "page",
        F.posexplode("_records").alias("position", "_r"),
    ).select("fetch_id", "run_id", "endpoint", "language", "page",
             F.col("position").cast("int").alias("position"),
             *[F.col(f"_r.{n}").cast(t).alias(n) for n, t in RECORD_FIELDS])


def ingest(pages: DataFrame) -> DataFrame:
    """Records of the kept fetch of every page."""
    return page_records(chosen_fetches(classify(pages))).select(*RECORD_COLUMNS)


def catalog_from_records(records: DataFrame, pages: int = 5) -> DataFrame:
    """Per run, the first ``pages`` pages of both feeds cleaned, tagged and deduplicated.

    Records are ordered popular feed first, then page, then position; the first
    record of each film wins, so a film in both feeds is popular. A run's catalog is
    bounded by its page count, so the run is the unit of partitioning.
    """
    src = F.when(F.col("endpoint") == POPULAR_ENDPOINT, 0).otherwise(1)
    rows = (records.where(F.col("page").between(1, pages) & F.col("id").isNotNull()
                          & F.col("endpoint").isin(POPULAR_ENDPOINT, RECENT_ENDPOINT))
            .withColumn("_src", src).repartition("run_id"))
    order = [F.col("_src"), F.col("page"), F.col("position")]
    first = dedup_keep_first(rows, "id", order, group_cols=("run_id",))
    placed = first.withColumn("pos", (F.row_number().over(
        Window.partitionBy("run_id").orderBy(*order)) - 1).cast("int"))
    return placed.select(
        "pos", "id", "title", fill_overview(F.col("overview")).alias("overview"),
        parse_release_date(F.col("release_date")).alias("release_date"), "vote_average",
        F.when(F.col("_src") == 0, F.lit("popular")).otherwise(F.lit("recent")).alias("category"),
        "run_id")


def run_summary(pages: DataFrame, records: DataFrame, max_page: int = 5) -> DataFrame:
    """Per run: kept pages and distinct films of each feed, their overlap and catalog size."""
    runs = pages.groupBy("run_id").agg(F.min("language").alias("language"))
    in_pages = F.col("page").between(1, max_page)
    kept = (chosen_fetches(classify(pages.where(in_pages))).groupBy("run_id").agg(
        F.count(F.when(F.col("endpoint") == POPULAR_ENDPOINT, 1)).cast("int").alias("popular_pages"),
        F.count(F.when(F.col("endpoint") == RECENT_ENDPOINT, 1)).cast("int").alias("recent_pages")))
    per_film = (records.where(in_pages & F.col("id").isNotNull()).groupBy("run_id", "id").agg(
        F.max(F.col("endpoint") == POPULAR_ENDPOINT).alias("_p"),
        F.max(F.col("endpoint") == RECENT_ENDPOINT).alias("_r")))
    films = per_film.groupBy("run_id").agg(
        F.count(F.when(F.col("_p"), 1)).alias("popular_ids"),
        F.count(F.when(F.col("_r"), 1)).alias("recent_ids"),
        F.count(F.when(F.col("_p") & F.col("_r"), 1)).alias("overlap"),
        F.count(F.when(F.col("_p") | F.col("_r"), 1)).alias("catalog_rows"))
    out = runs.join(kept, "run_id", "left").join(films, "run_id", "left")
    zero_int = ["popular_pages", "recent_pages"]
    zero_long = ["popular_ids", "recent_ids", "overlap", "catalog_rows"]
    return out.select(
        "run_id", "language",
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in zero_int],
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in zero_long])
