"""The raw tables: every landed row of a source table once, as one semi-structured value.

Rows reach a source table over two logs: files of landed rows, and rows that the change stream has put
into its landing area.  Each log has a loader of its own, which remembers the files it has loaded.
Staging reads both as one table, in which streamed rows rank above landed ones, whatever their offsets.

Beside the value a raw row keeps when it landed and when it last changed, so that a daily load skips
old rows in the scan.  A time that can't be read is unknown and stops nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.staging import cursor_of, wire_from_raw
from orderlake.schemas import BY_NAME, SOURCE_TABLES, SourceTable
from orderlake.sources.landed import landed_path
from orderlake.sources.landing import landing_schema
from orderlake.sources.tables import CODEC, path_exists
from orderlake.streaming.autoload import raw_rows
from orderlake.streaming.feed import watch_path

LOGS = ("landed", "streamed")  # in rising rank
RAW_SCHEMA = "v variant, _offset bigint, load_date date, changed_at timestamp_ntz"


def _arrivals(spark: SparkSession, table: SourceTable, log: str, folder: str) -> DataFrame | None:
    """A stream of one log's rows, or None if it has no files yet."""
    if log == "landed":
        schema = table.wire_schema(with_landing_columns=table.landing_columns)
        return spark.readStream.schema(schema).parquet(watch_path(spark, landed_path(folder, table)))
    path = f"{folder.rstrip('/')}/{table.name}"
    if not path_exists(spark, path):
        return None
    return spark.readStream.schema(landing_schema(table)).option("basePath", path).parquet(path).withColumnRenamed("date", "load_date")


def load_raw(spark: SparkSession, raw_root: str, land_dir: str, landing_root: str | None = None) -> None:
    """Load what has arrived since the last call: files of landed rows in `land_dir`, and what a change
    stream has landed under `landing_root`.  New rows are to come as new files."""
    queries = []
    for table in SOURCE_TABLES:
        for log, folder in zip(LOGS, (land_dir, landing_root)):
            stream = _arrivals(spark, table, log, folder) if folder else None
            if stream is None:
                continue
            changed = cursor_of(table) if table.cursor else F.lit(None).cast("timestamp_ntz")
            landed = F.col("load_date") if "load_date" in stream.columns else F.lit(None).cast("date")
            rows = raw_rows(stream.withColumns({"changed_at": changed, "load_date": landed}), table, keep=("_offset", "load_date", "changed_at"))
            writer = rows.writeStream.format("parquet").option("compression", CODEC).option("checkpointLocation", f"{raw_root}/_checkpoints/{table.name}/{log}")
            queries.append(writer.trigger(availableNow=True).start(f"{raw_root}/{table.name}/{log}"))
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))


def read_raw(spark: SparkSession, raw_root: str, table: SourceTable | str) -> DataFrame:
    """A raw table's rows in their wire types, with `_offset` as the place in both logs."""
    t = BY_NAME[table] if isinstance(table, str) else table
    logs = []
    for rank, log in enumerate(LOGS):
        path = f"{raw_root}/{t.name}/{log}"
        if path_exists(spark, path):
            place = F.struct(F.lit(rank).alias("log"), F.col("_offset").alias("offset"))
            logs.append(spark.read.schema(RAW_SCHEMA).parquet(path).withColumn("_offset", place))
    rows = wire_from_raw(t, reduce(DataFrame.unionByName, logs))
    return rows if t.landing_columns else rows.drop("load_date")


def read_all_raw(spark: SparkSession, raw_root: str) -> dict[str, DataFrame]:
    return {t.name: read_raw(spark, raw_root, t) for t in SOURCE_TABLES}
