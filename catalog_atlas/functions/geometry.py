"""Distances on the two-dimensional map."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIE_DECIMALS = 9


def euclidean_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    dx = x1 - x2
    dy = y1 - y2
    return F.sqrt(dx * dx + dy * dy)


def tie_key(distance: Column) -> Column:
    """Distance rounded to 9 decimals: values equal here count as a tie."""
    return F.round(distance, TIE_DECIMALS)
