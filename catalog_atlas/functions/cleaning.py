"""Cleaning of published film fields: locale codes, synopsis and release dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def canonical_locale(language: Column) -> Column:
    """``fr-fr`` and ``FR-fr`` become ``fr-FR``: lower-case language, upper-case region.

    Text before the first hyphen is the language, the rest the region; a code
    without a hyphen is only lower-cased. NULL stays NULL.
    """
    head = F.substring_index(language, "-", 1)
    rest = F.substring(language, F.length(head) + 2, 1 << 20)
    return F.when(
        F.instr(language, "-") > 0, F.concat(F.lower(head), F.lit("-"), F.upper(rest))
    ).otherwise(F.lower(language))


def fill_overview(overview: Column) -> Column:
    """A missing synopsis becomes the empty string; any other text is kept as is."""
    return F.coalesce(overview, F.lit(""))


def parse_release_date(text: Column) -> Column:
    """Strict ``yyyy-MM-dd`` calendar date; NULL, empty or impossible dates give NULL."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def in_year(date: Column, year: Column | int) -> Column:
    """Date lies in the calendar year ``year``, as a range so parquet stats can prune."""
    year_col = year if isinstance(year, Column) else F.lit(year)
    start = F.make_date(year_col, F.lit(1), F.lit(1))
    end = F.make_date(year_col + 1, F.lit(1), F.lit(1))
    return (date >= start) & (date < end)
