"""The stored text model: finished days are read back, later ones continue from the last of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_atlas.operators import text_model as tm
from catalog_atlas.operators.catalog import data_year
from catalog_atlas.session import checkpointed, job_dir
from catalog_atlas.sources import table_store, tables

VOCABULARY = "day date, term string, index int, total long, df long, idf double"


def follow_vocabulary(spark: SparkSession, versions: DataFrame, stop_words: DataFrame, out: str) -> DataFrame:
    """The vocabulary after every day on which versions landed.

    The newest day may still get rows, so it is worked out anew each time and the model is
    stored as of the day before. Each stored step has the films and terms after its last day and
    the vocabulary of its days, which is written last and marks the step as whole.
    """
    steps = table_store.committed_versions(spark, f"{out}/vocabulary")
    done = steps[-1] if steps else 0  # a day as its number since 1970

    def stored(name: str, schema: str) -> DataFrame:
        path = table_store.version_path(f"{out}/{name}", done)
        return spark.read.schema(schema).parquet(path) if done else spark.createDataFrame([], schema)

    day_number = F.unix_date(tm.landed_day(versions))
    new = versions.where(day_number > done)
    days = checkpointed(new.select(tm.landed_day(new).alias("day")).distinct())
    newest = days.agg(F.max("day")).first()[0]
    if newest is not None:
        films, terms = stored("films", tm.FILMS), stored("terms", tm.TERMS)
        film_days = checkpointed(tm.film_days(films, new, data_year(versions)))
        synopses = tm.synopsis_changes(film_days)
        changes = checkpointed(tm.term_changes(synopses, stop_words))
        sizes = tm.catalog_sizes(days, films.where("version.text IS NOT NULL").count(), synopses)
        found = checkpointed(tm.vocabulary_by_day(terms, changes, sizes))
        finished = F.col("day") < F.lit(newest)
        step = days.where(finished).agg(F.max(F.unix_date("day"))).first()[0]
        if step is not None:
            latest = film_days.where(finished).groupBy("id").agg(F.max("version").alias("version"))
            table_store.write_version(latest, f"{out}/films", step)
            table_store.write_version(tm.terms_after(terms, changes.where(finished)), f"{out}/terms", step)
            table_store.write_version(found.where(finished), f"{out}/vocabulary", step)
            steps.append(step)
        last = found.where(~finished)
    else:
        last = spark.createDataFrame([], VOCABULARY)
    if not steps:
        return last
    return spark.read.schema(VOCABULARY).parquet(
        *[table_store.version_path(f"{out}/vocabulary", step) for step in steps]).unionByName(last)


def vocabulary_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return follow_vocabulary(spark, tables.film_versions(spark, tables_dir), tables.stop_words(spark, tables_dir),
                             job_dir(spark, tables_dir, "text_model"))
