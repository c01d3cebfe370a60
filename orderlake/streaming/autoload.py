"""Auto-load landed files into the raw layer, one streaming loader per source table.

Each loader watches one table's landing folder, packs every newly arrived row into a single
semi-structured column `v` (all fields by name, with their types) next to its `_offset`, and
appends to the raw table through a file sink.  The loader's checkpoint records which files it has
loaded, so a rerun appends nothing and files that arrive later are loaded exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.variant import pack
from orderlake.schemas import BY_NAME, SOURCE_TABLES
from orderlake.sources.landing import landing_schema
from orderlake.sources.tables import path_exists


def raw_rows(landed_stream: DataFrame, table, keep: tuple[str, ...] = ("_offset",)) -> DataFrame:
    """Landed rows packed for the raw table: `v` and the `keep` columns.

    Tables whose landed rows carry no log offset get the landed file's modification time in
    microseconds, which rises with arrival."""
    if "_offset" not in landed_stream.columns:
        landed_stream = landed_stream.withColumn("_offset", F.unix_micros(F.col("_metadata.file_modification_time")))
    return pack(landed_stream, fields=table.field_names, keep=keep)


def start_autoload(spark: SparkSession, landing_root: str, table: str, raw_root: str, checkpoint: str, available_now: bool = True):
    """Start the loader of one table (see the module docstring)."""
    t = BY_NAME[table]
    stream = spark.readStream.schema(landing_schema(t)).option("basePath", f"{landing_root}/{t.name}").parquet(
        f"{landing_root.rstrip('/')}/{t.name}"
    )
    writer = (
        raw_rows(stream, t)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start(f"{raw_root.rstrip('/')}/{t.name}")


def autoload_all(spark: SparkSession, landing_root: str, raw_root: str, checkpoint_root: str, tables=None) -> None:
    """Run every table's loader until the files available now are loaded."""
    names = list(tables) if tables is not None else [t.name for t in SOURCE_TABLES]
    queries = [
        start_autoload(spark, landing_root, n, raw_root, f"{checkpoint_root.rstrip('/')}/{n}")
        for n in names
        if path_exists(spark, f"{landing_root.rstrip('/')}/{n}")
    ]
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def raw_counts(spark: SparkSession, raw_root: str, tables=None) -> DataFrame:
    """source_table and rows of each raw table."""
    names = list(tables) if tables is not None else [t.name for t in SOURCE_TABLES]
    parts = [
        spark.read.parquet(f"{raw_root.rstrip('/')}/{n}")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(n).alias("source_table"), F.col("rows").cast("bigint"))
        for n in names
        if path_exists(spark, f"{raw_root.rstrip('/')}/{n}")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_load(spark: SparkSession, landing_root: str, table: str, raw_root: str) -> DataFrame:
    """Batch form of the loader: pack every landed row of `table` and append it to its raw table.

    For backfills of the raw layer; keep batch and streaming loads of one raw table apart, since
    files a batch job adds to a streaming sink's folder are not seen by readers of that sink.
    Returns the rows appended.
    """
    t = BY_NAME[table]
    landed = spark.read.schema(landing_schema(t)).parquet(f"{landing_root.rstrip('/')}/{t.name}")
    packed = raw_rows(landed, t)
    packed.write.mode("append").parquet(f"{raw_root.rstrip('/')}/{t.name}")
    return packed
