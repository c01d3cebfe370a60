"""Repeatable pseudo-random draws that do not depend on partitioning.

`rand(seed)` depends on how rows are split into partitions.  Here every draw is a pure function
of (seed, purpose, row id): the first thirteen hex digits of an MD5 digest, read as an
unsigned 52-bit integer and scaled to [0, 1).  The same inputs give the same draw on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(2**52)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digest(seed: int, purpose: str, row_id) -> Column:
    """Hex MD5 of 'seed:purpose:row_id'."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), _col(row_id).cast("string")))


def uniform(seed: int, purpose: str, row_id) -> Column:
    """A double in [0, 1), uniform over 2**52 steps."""
    head = F.substring(digest(seed, purpose, row_id), 1, 13)
    return F.conv(head, 16, 10).cast("bigint").cast("double") / F.lit(_SCALE)


def uniform_int(seed: int, purpose: str, row_id, low, high) -> Column:
    """An integer uniform on [low, high], both inclusive.  Bounds may be columns."""
    lo = low if isinstance(low, Column) else F.lit(low)
    hi = high if isinstance(high, Column) else F.lit(high)
    span = (hi - lo + F.lit(1)).cast("double")
    return (lo + F.floor(uniform(seed, purpose, row_id) * span)).cast("bigint")


def hex_id(seed: int, purpose: str, row_id) -> Column:
    """A 32-character lower-case hex id."""
    return digest(seed, purpose, row_id)


def weighted_choice(seed: int, purpose: str, row_id, values: list, weights: list) -> Column:
    """One of `values`, drawn with the given relative weights."""
    total = float(sum(weights))
    u = uniform(seed, purpose, row_id) * F.lit(total)
    expr = None
    acc = 0.0
    for v, w in zip(values, weights):
        acc += w
        cond = u < F.lit(acc)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr.otherwise(F.lit(values[-1]))
