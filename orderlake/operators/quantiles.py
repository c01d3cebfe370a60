"""Box-plot figures per group: quartiles, whiskers within 1.5 IQR, and outlier counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def box_plot(df: DataFrame, group: str, value: str, approx_accuracy: int | None = None) -> DataFrame:
    """One row per group: days (row count), q1, median, q3, low, high and outliers.

    Quartiles are exact percentiles with linear interpolation (`percentile`), or approximate ones
    from `percentile_approx` when `approx_accuracy` is given.  `low` is the smallest value at or
    above q1 - 1.5 IQR, `high` the largest at or below q3 + 1.5 IQR, and `outliers` counts values
    outside those fences.  The per-group figures (one row per group) are joined back to the values
    by broadcast when the groups are few enough, so a big group never moves to one task for the
    join.  Exact quartiles hold each group's values in one task; use `approx_accuracy` for groups
    of unbounded size.
    """
    v = F.col(value).cast("double")
    if approx_accuracy is None:
        qs = F.percentile(v, [0.25, 0.5, 0.75])
    else:
        qs = F.percentile_approx(v, [0.25, 0.5, 0.75], approx_accuracy)
    stats = df.groupBy(group).agg(F.count(F.lit(1)).alias("days"), qs.alias("__q")).select(
        group,
        "days",
        F.col("__q")[0].cast("double").alias("q1"),
        F.col("__q")[1].cast("double").alias("median"),
        F.col("__q")[2].cast("double").alias("q3"),
    )
    fenced = stats.withColumn("__lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "__hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    joined = df.select(F.col(group), v.alias("__v")).join(fenced, on=group, how="inner")
    whiskers = joined.groupBy(group).agg(
        F.min(F.when(F.col("__v") >= F.col("__lo"), F.col("__v"))).alias("low"),
        F.max(F.when(F.col("__v") <= F.col("__hi"), F.col("__v"))).alias("high"),
        F.count_if((F.col("__v") < F.col("__lo")) | (F.col("__v") > F.col("__hi"))).cast("bigint").alias("outliers"),
    )
    return stats.join(whiskers, on=group, how="inner").select(
        group, "days", "q1", "median", "q3", "low", "high", "outliers"
    )
