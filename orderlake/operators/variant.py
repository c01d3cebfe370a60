"""Semi-structured raw rows: pack a row into one variant column, and project typed fields out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.typing import typed
from orderlake.schemas import WIRE_OF_KIND, WIRE_TYPES


def read_field(variant: Column, name: str, wire: str, strict: bool = True) -> Column:
    """A field of a semi-structured value in its wire type.  A number read as an integer is rounded, half
    away from zero."""
    getter = F.variant_get if strict else F.try_variant_get
    path = "$['" + name.replace("'", "\\'") + "']"
    if wire in ("int", "bigint"):
        number = getter(variant, path, "decimal(38,0)")
        return number.cast(wire) if strict else number.try_cast(wire)
    return getter(variant, path, WIRE_TYPES[wire].simpleString())


def pack(df: DataFrame, fields: Sequence[str] | None = None, keep: Sequence[str] = ("_offset",)) -> DataFrame:
    """One variant `v` holding the named fields (all but `keep` by default), plus `keep`."""
    names = list(fields) if fields is not None else [c for c in df.columns if c not in keep]
    return df.select(F.to_variant_object(F.struct(*[F.col(c) for c in names])).alias("v"), *keep)


def project(raw: DataFrame, fields: Sequence[tuple[str, str]], keep: Sequence[str] = ("_offset",),
            strict: bool = True) -> DataFrame:
    """Extract `(name, staging kind)` fields from `v` and type them.

    Paths are case-sensitive.  A missing field is NULL and fields not asked for are ignored.  A
    value that does not fit fails the job when `strict`, else it becomes NULL.
    """
    cols = []
    for name, kind in fields:
        cols.append(typed(read_field(F.col("v"), name, WIRE_OF_KIND[kind], strict), kind, strict=strict).alias(name))
    return raw.select(*cols, *keep)
