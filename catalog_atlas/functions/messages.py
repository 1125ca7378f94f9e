"""The sentences a lookup prints, as columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOUND = "found"
NOT_FOUND = "not_found"
NO_CANDIDATE = "no_candidate"


def _text(col: Column) -> Column:
    return F.coalesce(col.cast("string"), F.lit(""))


def distance_text(distance: Column) -> Column:
    """Distance with exactly three decimals, exact halves rounded to even (0.0625 -> 0.062)."""
    return F.format_string("%.3f", F.bround(distance, 3))


def describe_match(status: Column, input_title: Column, title: Column, cluster: Column,
                   distance: Column) -> Column:
    """French sentence for a match or a missing title; NULL when no candidate exists."""
    found = F.concat(
        F.lit("Le film le plus proche de '"), _text(input_title),
        F.lit("' est '"), _text(title),
        F.lit("' dans le cluster "), _text(cluster),
        F.lit(" à une distance de "), F.coalesce(distance_text(distance), F.lit("")),
    )
    missing = F.concat(
        F.lit("Le film '"), _text(input_title), F.lit("' n'a pas été trouvé dans le dataset.")
    )
    return F.when(status == FOUND, found).when(status == NOT_FOUND, missing)
