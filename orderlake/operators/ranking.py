"""Percent rank over a whole table without moving every row to one partition.

`percent_rank() OVER (ORDER BY v)` has no partition, so Spark sorts all rows in one task.  The
rank of a value only depends on how many rows hold smaller values, so it is computed from the
count of rows per distinct value: a running sum over that much smaller table gives the rows below
each value, and the result is joined back on the value (broadcast by adaptive execution when the
distinct values are few).  The result equals `percent_rank` exactly: `(rank - 1) / (n - 1)`, and
0 when `n = 1`; equal values share a rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def percent_rank_by_value(df: DataFrame, value: str, out: str = "pct_rank") -> DataFrame:
    """`df` with a column `out` holding the percent rank of `value` (NULL values are ranked
    by the caller's choice: filter them out first)."""
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("__n_at"))
    below_w = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    all_w = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranks = counts.select(
        F.col(value),
        F.coalesce(F.sum("__n_at").over(below_w), F.lit(0)).alias("__below"),
        F.sum("__n_at").over(all_w).alias("__total"),
    ).select(
        F.col(value),
        F.when(F.col("__total") > 1, F.col("__below").cast("double") / (F.col("__total") - 1).cast("double"))
        .otherwise(F.lit(0.0))
        .alias(out),
    )
    return df.join(ranks, on=value, how="inner")
