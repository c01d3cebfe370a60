"""Money conversions from the wire's doubles to exact decimals.

Casting a double to a decimal rounds its shortest decimal form half up (away from zero), so float
noise such as 20.580000000000002 lands on the intended cent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(10,2)"
SALES_SUM = "decimal(20,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_cents(c, strict: bool = True) -> Column:
    """Double -> decimal(10,2), rounded half up.  Overflow fails unless strict is False."""
    return _col(c).cast(CENTS) if strict else _col(c).try_cast(CENTS)


def to_units(c, scale: int = 0, strict: bool = True) -> Column:
    """Double -> decimal(38, scale).

    Scale 0 reproduces an unscaled NUMERIC: each value is rounded half away from zero to a
    whole unit before any sum (10.50 -> 11, 10.49 -> 10).  Scale 2 keeps cents.
    """
    t = f"decimal(38,{scale})"
    return _col(c).cast(t) if strict else _col(c).try_cast(t)
