"""The vocabulary followed by changes equals one built anew for every day."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from catalog_atlas.operators import text, text_model
from catalog_atlas.operators.catalog import catalog_from_state, data_year
from catalog_atlas.operators.film_state import CATALOG_VALUES, current_state
from catalog_atlas.plans.text_model import follow_vocabulary
from catalog_atlas.session import checkpointed
from catalog_atlas.sources import tables


def rows_by_day(found) -> dict:
    out: dict = {}
    for r in found.collect():
        out.setdefault(r.day, []).append((r.term, r["index"], r.total, r.df, round(r.idf, 9)))
    return {day: sorted(rows) for day, rows in out.items()}


def built_anew(spark, versions, stop_words, day) -> list[tuple]:
    landed = versions.where(text_model.landed_day(versions) <= F.lit(day))
    films = catalog_from_state(current_state(landed, CATALOG_VALUES), year=data_year(landed))
    return sorted((r.term, r["index"], r.total, r.df, round(r.idf, 9)) for r in text.tfidf(films, stop_words)["vocabulary"].collect())


@pytest.mark.parametrize("source", ["small", "odd"])
def test_every_day_equals_a_model_built_anew(spark, sf_small, odd_dir, source, tmp_path):
    tables_dir = sf_small if source == "small" else odd_dir
    versions, stop_words = checkpointed(tables.film_versions(spark, tables_dir)), tables.stop_words(spark, tables_dir)
    days = sorted(r.day for r in versions.select(text_model.landed_day(versions).alias("day")).distinct().collect())
    part_day = F.hour("landed_at") < 12
    out = str(tmp_path / "model")
    # The first run ends in the middle of a day, the second continues from the day before.
    cut = F.lit(days[len(days) // 2])
    first = versions.where((text_model.landed_day(versions) < cut) | (text_model.landed_day(versions) == cut) & part_day)
    follow_vocabulary(spark, first, stop_words, out)
    found = rows_by_day(follow_vocabulary(spark, versions, stop_words, out))
    assert rows_by_day(follow_vocabulary(spark, versions, stop_words, out)) == found
    for day in [*days[::max(1, len(days) // 5)], days[len(days) // 2], days[-1]]:
        assert found.get(day, []) == built_anew(spark, versions, stop_words, day), day


def test_no_versions(spark, sf_small, tmp_path):
    versions = tables.film_versions(spark, sf_small).limit(0)
    assert follow_vocabulary(spark, versions, tables.stop_words(spark, sf_small), str(tmp_path / "model")).count() == 0
