"""Typing of wire values into staging columns, by staging kind (see `orderlake.schemas`)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.money import to_cents, to_units
from orderlake.functions.times import iso_to_ntz, micros_to_ntz


def typed(c, kind: str, strict: bool = True, payment_scale: int = 0) -> Column:
    """Convert one wire column to its staging type."""
    col = F.col(c) if isinstance(c, str) else c
    if kind == "text":
        return col.cast("string")
    if kind == "int":
        return col.cast("int")
    if kind == "bool":
        return col.cast("boolean")
    if kind == "double":
        return col.cast("double")
    if kind == "iso":
        return iso_to_ntz(col, strict=strict)
    if kind == "micros":
        return micros_to_ntz(col)
    if kind == "cents":
        return to_cents(col, strict=strict)
    if kind == "whole":
        return to_units(col, scale=payment_scale, strict=strict)
    raise ValueError(f"unknown staging kind {kind!r}")
