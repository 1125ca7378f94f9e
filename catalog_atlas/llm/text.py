"""Column expressions shared by the corpus operators.

A word is a run of characters other than the six ASCII white-space characters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def spaced(text: Column) -> Column:
    """The text with every ASCII white-space character turned into a space."""
    for other in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(other), F.lit(" "))
    return text


def words(text: Column) -> Column:
    """The words of a text in order; none for a NULL text."""
    return F.array_remove(F.split(spaced(F.coalesce(text, F.lit(""))), " "), "")


def word_count(text: Column) -> Column:
    """How many words a text has; 0 for a NULL text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.element_at(F.transform(F.array(value), use), 1)
