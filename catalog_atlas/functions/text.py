"""Tokens of a synopsis, computed with JVM regular expressions.

A token is a maximal run of Unicode letters, Unicode numbers and underscore, at
least two code points long, taken from the lower-cased text. Lower-casing is the
full locale-independent Unicode mapping (a final sigma becomes ``ς``). Accents are
kept and nothing is normalised, so ``l'été`` gives ``été`` and ``peut-être`` gives
``peut`` and ``être``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def tokenize(text: Column) -> Column:
    """Array of tokens in text order, repeats kept; NULL text gives an empty array."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def drop_words(tokens: Column, words: list[str]) -> Column:
    """Remove every token equal to one of ``words``, keeping repeats of the others."""
    if not words:
        return tokens
    listed = F.array(*[F.lit(w) for w in sorted(set(words))])
    return F.filter(tokens, lambda t: ~F.array_contains(listed, t))
