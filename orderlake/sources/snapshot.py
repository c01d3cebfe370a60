"""First snapshot of an operational table over JDBC, read in parallel splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.schemas import SOURCE_TABLES

# Tables a snapshot may read: the nine source tables, in the `public` schema.
ALLOWED_TABLES = tuple(f"public.{t.name}" for t in SOURCE_TABLES)


def snapshot_scan(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    splits: int = 1,
    properties: dict | None = None,
    allowed: tuple[str, ...] = ALLOWED_TABLES,
) -> DataFrame:
    """Read the current rows of an allow-listed table.

    With a numeric `split_column` and bounds, the read is split into `splits` range queries that
    run as parallel tasks (bounds only decide the split points; no row is filtered out).  Without
    one, a single task reads the table.
    """
    if table not in allowed:
        raise ValueError(f"table {table!r} is not allow-listed for snapshots")
    props = dict(properties or {})
    if split_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower is None or upper is None:
        raise ValueError("a split column needs lower and upper bounds")
    return spark.read.jdbc(
        url, table, column=split_column, lowerBound=lower, upperBound=upper, numPartitions=splits, properties=props
    )
