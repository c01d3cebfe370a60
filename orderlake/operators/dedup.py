"""Keeping the newest row per key, and removing exact repeats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_first(cursor: str, nulls_first: bool = True) -> Column:
    """Descending order on a cursor.  With `nulls_first`, a NULL cursor ranks above every value,
    as a descending sort does in the warehouse dialect the staging models were written for."""
    c = F.col(cursor)
    return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under `order` (e.g. newest cursor, then highest offset).

    Written as `row_number() == 1`, which the optimizer turns into a group limit applied on both
    sides of the shuffle: each map task keeps only its best row per key before exchanging, so a
    key holding a third of all rows still ships one row per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact repeats removed (after projecting to `cols`).  Partial aggregation removes repeats
    map-side before the shuffle."""
    return (df.select(*cols) if cols else df).distinct()
