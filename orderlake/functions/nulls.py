"""Null-strict expressions.

Spark's `greatest` skips NULLs; the warehouse dialect the marts were written for returns NULL when
any input is NULL.  A changed-at time built from an order and its item must be NULL when either is
unknown, so an item without an order never passes an incremental mark.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def greatest_strict(*cols) -> Column:
    """GREATEST that is NULL if any argument is NULL."""
    cs = [_col(c) for c in cols]
    all_present = reduce(lambda a, b: a & b, [c.isNotNull() for c in cs])
    return F.when(all_present, F.greatest(*cs))


def ratio(numerator, denominator) -> Column:
    """Division that gives NULL for a zero divisor instead of failing."""
    return F.try_divide(_col(numerator), _col(denominator))
