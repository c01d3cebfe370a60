"""Land the change stream as Parquet per source table and load date.

Each micro-batch is decoded once and cached; then every allowed table's rows are projected to
the table's declared wire schema and written under
`<root>/<table>/date=<load date>/batch=<stream>-<id>/`,
and malformed messages go to `<root>/_quarantine/`.  Writes replace only their own batch's
partitions, so a batch that is retried after a failure rewrites exactly its own files: together
with the checkpoint (progress is recorded after each batch's writes), a restart neither loses nor
repeats rows.  The load date is the message time's date, so re-running a stream gives the same
layout.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import cdc
from orderlake.schemas import SOURCE_TABLES, BY_NAME
from orderlake.sources.landing import MAX_ROWS_PER_FILE, read_landing
from orderlake.sources.tables import run_concurrently

QUARANTINE = "_quarantine"


def landed_rows(decoded: DataFrame, table) -> DataFrame:
    """Rows of one table from decoded messages, in the declared wire schema plus landing columns."""
    rows = decoded.filter((F.col("source_table") == table.name) & cdc.has_image(F.col("after")))
    cols = cdc.image_columns(table)
    if table.landing_columns:
        cols.append(F.col("kafka_offset").alias("_offset"))
    return rows.select(*cols, F.to_date("msg_time").alias("date"))


def _write_batch_part(df: DataFrame, path: str, batch_id: int | str, max_rows: int) -> None:
    (
        df.withColumn("batch", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_rows)
        .partitionBy("date", "batch")
        .parquet(path)
    )


def batch_name(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """Names a micro-batch by its stream too, since every new checkpoint counts from 0 again.  A
    stream's id is in its checkpoint's metadata and outlives restarts."""
    metadata = spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0]
    return f"{json.loads(metadata)['id']}-{batch_id}"


def land_batch(batch: DataFrame, batch_id: int | str, root: str, tables=None, max_rows: int = MAX_ROWS_PER_FILE) -> None:
    """Land one micro-batch of change messages (see the module docstring)."""
    names = list(tables) if tables is not None else [t.name for t in SOURCE_TABLES]
    decoded = cdc.decode(batch).persist()
    try:
        bad = decoded.filter(F.col("value").isNotNull() & ~F.col("valid_json")).select(
            "kafka_offset", "topic", "kafka_partition", "msg_key", "value", "msg_time", F.to_date("msg_time").alias("date")
        )
        writes = {QUARANTINE: lambda: _write_batch_part(bad, f"{root}/{QUARANTINE}", batch_id, max_rows)}
        for name in names:
            rows = landed_rows(decoded, BY_NAME[name])
            writes[name] = lambda rows=rows, name=name: _write_batch_part(rows, f"{root}/{name}", batch_id, max_rows)
        run_concurrently(writes)
    finally:
        decoded.unpersist()


def start_landing(
    stream: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    tables=None,
    max_rows: int = MAX_ROWS_PER_FILE,
):
    """Start landing a change stream.  With `available_now`, the query drains every available
    message (partial batches included) and then stops; otherwise it keeps running."""
    root = root.rstrip("/")
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: land_batch(df, batch_name(df.sparkSession, checkpoint, bid), root, tables, max_rows))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def drain(stream: DataFrame, root: str, checkpoint: str, tables=None, max_rows: int = MAX_ROWS_PER_FILE) -> None:
    """Land everything available now, then stop."""
    q = start_landing(stream, root, checkpoint, True, tables, max_rows)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def landed_counts(spark: SparkSession, root: str, tables=None) -> DataFrame:
    """source_table and rows for every table with landed rows."""
    names = list(tables) if tables is not None else [t.name for t in SOURCE_TABLES]
    parts = [
        read_landing(spark, root, n).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(n).alias("source_table"), F.col("rows").cast("bigint")
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("rows") > 0)
