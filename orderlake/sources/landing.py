"""The landing area: Parquet per source table under load-date partitions.

Rows land under `<root>/<table>/date=YYYY-MM-DD/`, at most `max_rows` rows a file.  The
partition column is the load date, so readers prune by date and a day's load can be reconciled
from folder listings alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.schemas import BY_NAME, SOURCE_TABLES, SourceTable
from orderlake.session import run_folder
from orderlake.sources.landed import read_landed
from orderlake.sources.tables import path_exists

# Rows per landed file.  Small files keep each landing cheap to ship; raise it for large loads.
MAX_ROWS_PER_FILE = 1000


def landing_schema(table: SourceTable) -> T.StructType:
    """Schema of a landed folder: wire fields, `_offset` (when the table has it), then `date`."""
    fields = list(table.wire_schema(with_landing_columns=False).fields)
    if table.landing_columns:
        fields.append(T.StructField("_offset", T.LongType(), True))
    fields.append(T.StructField("date", T.DateType(), True))
    return T.StructType(fields)


def landing_sink(
    df: DataFrame,
    root: str,
    table: str,
    date_col: str = "load_date",
    max_rows: int = MAX_ROWS_PER_FILE,
    load_date: dt.date | None = None,
    tasks: int | None = None,
) -> bool:
    """Append `df` to the landing area of `table`, partitioned by load date.

    The date comes from `date_col`, or from `load_date` when the rows carry none.  Rows are
    range-partitioned by (date, offset) into `tasks` writers (default: enough writers for
    `max_rows` rows each, at most the session's shuffle partitions): each writer covers a
    contiguous run of dates, so a date gets about one file per `max_rows` rows instead of one per
    input task, and a date holding most of the batch is split over several writers rather than
    landing on one.  An empty batch writes nothing.  Returns whether anything was written.
    """
    rows = df.count()
    if rows == 0:
        return False
    if date_col in df.columns:
        out = df.withColumnRenamed(date_col, "date")
    else:
        out = df.withColumn("date", F.lit(load_date or dt.date.today()))
    cap = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = tasks or max(1, min(cap, -(-rows // max_rows)))
    order = ["date"] + (["_offset"] if "_offset" in out.columns else [])
    (
        out.repartitionByRange(n, *order)
        .write.mode("append")
        .partitionBy("date")
        .option("maxRecordsPerFile", max_rows)
        .parquet(f"{root.rstrip('/')}/{table}")
    )
    return True


def read_landing(spark: SparkSession, root: str, table: SourceTable | str) -> DataFrame:
    """Landed rows of one table, with `load_date` from the partition folder; none if nothing has
    landed yet."""
    t = BY_NAME[table] if isinstance(table, str) else table
    path = f"{root.rstrip('/')}/{t.name}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], landing_schema(t)).withColumnRenamed("date", "load_date")
    return spark.read.schema(landing_schema(t)).parquet(path).withColumnRenamed("date", "load_date")


def landing_summary(spark: SparkSession, root: str, table: SourceTable | str) -> DataFrame:
    """One row per load date of a landed table: load_date, rows and files.

    Only file paths and row counts are read, never column data.
    """
    t = BY_NAME[table] if isinstance(table, str) else table
    path = f"{root.rstrip('/')}/{t.name}"
    df = spark.read.schema(landing_schema(t)).parquet(path)
    return (
        df.select(F.col("date").alias("load_date"), F.col("_metadata.file_path").alias("__file"))
        .groupBy("load_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("__file").alias("files"))
        .select("load_date", F.col("rows").cast("bigint"), F.col("files").cast("bigint"))
    )


def landing_inventory(spark: SparkSession, root: str, tables: Iterable[str] | None = None) -> DataFrame:
    """Every table and load date in the landing area: source_table, load_date, files, rows."""
    names = list(tables) if tables is not None else [t.name for t in SOURCE_TABLES]
    parts = [
        landing_summary(spark, root, n).select(F.lit(n).alias("source_table"), "load_date", "files", "rows")
        for n in names
        if path_exists(spark, f"{root.rstrip('/')}/{n}")
    ]
    if not parts:
        return spark.createDataFrame([], "source_table string, load_date date, files bigint, rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def land_order_items_job(spark: SparkSession, land_dir: str) -> DataFrame:
    """Land the landed order items again through the landing sink into a new folder and report
    rows and files per load date, as read back from the written folder."""
    root = run_folder(spark, "landing_sink")
    landing_sink(read_landed(spark, land_dir, "order_items"), root, "order_items")
    return landing_summary(spark, root, "order_items")
