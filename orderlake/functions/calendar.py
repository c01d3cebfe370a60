"""Weekday names and their display order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names, Monday first, as the dashboard shows them.
WEEKDAYS_MONDAY_FIRST = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def weekday_name(c) -> Column:
    """Full English weekday name of a date."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_format(col, "EEEE")


def weekday_rank(c) -> Column:
    """1 for Monday through 7 for Sunday; NULL (or any other text) sorts after them."""
    col = F.col(c) if isinstance(c, str) else c
    pos = F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS_MONDAY_FIRST]), col)
    return F.when(pos > 0, pos).otherwise(F.lit(8))
