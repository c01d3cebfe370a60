"""Keep staged orders current from the change stream.

Each micro-batch decodes the orders images, types them as staging does, keeps the newest image
per order within the batch, and adds these rows to the table as a run folder of their own, so a
batch writes as much as it brings.  Readers pick, per order, the row with the greatest cursor
(updated_at, else created_at), ties to the highest log offset.  After `MERGE_AFTER` batches the
rows are merged into one run folder, from which readers then start.

A run folder's name ends in the stream's id and the batch id; a batch that comes again finds its
rows there, and the checkpoint records progress after the write, so a restart neither loses nor
repeats an update, and a stream with a new checkpoint adds to what is there.  Deletes and other
tables have no effect.  A time that can't be read is NULL, and an image without any ranks last.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import cdc
from orderlake.operators.dedup import latest_by_key
from orderlake.plans.changes import CHANGE_IMAGES_SQL
from orderlake.plans import staging as S
from orderlake.schemas import ORDERS
from orderlake.sources.tables import completed_runs
from orderlake.streaming.landing import batch_name

VERSION_DIGITS = 12
MERGE_AFTER = 50  # batches
MERGED = "merged"


def order_rows(batch: DataFrame) -> DataFrame:
    """Typed orders rows of a batch of change messages, with `_offset` = log offset."""
    images = cdc.images(batch).filter(F.col("source_table") == ORDERS.name)
    wire = images.select(*cdc.image_columns(ORDERS), F.col("kafka_offset").alias("_offset"))
    return S.typed_rows(ORDERS, wire, strict=False)


def newest(rows: DataFrame) -> DataFrame:
    order = [S.newest_first("updated_at", nulls_first=False), F.col("_offset").desc()]
    return latest_by_key(rows, ["order_id"], order)


def live_runs(runs: list[str]) -> list[str]:
    """Of a table's completed run folders, the last merged one and those after it."""
    merged = [i for i, run in enumerate(runs) if run.endswith(MERGED)]
    return runs[merged[-1] :] if merged else runs


def upsert_batch(batch: DataFrame, name: str, table_path: str) -> None:
    """Add one micro-batch to the staged orders table (see the module docstring)."""
    spark = batch.sparkSession
    runs = completed_runs(spark, table_path)
    if any(run.endswith(f"-{name}") for run in runs):
        return
    number = int(runs[-1].rpartition("run=")[2].partition("-")[0]) + 1 if runs else 0

    def write(rows: DataFrame, number: int, name: str) -> None:
        # The attempt has an id of its own: what a failed one left behind is never completed.
        rows.write.parquet(f"{table_path}/run={number:0{VERSION_DIGITS}d}-{uuid.uuid4().hex}-{name}")

    live = live_runs(runs)
    if len(live) > MERGE_AFTER:
        write(newest(spark.read.parquet(*live)), number, MERGED)
        number += 1
    write(newest(order_rows(batch)), number, name)


def start_orders_upsert(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(lambda df, bid: upsert_batch(df, batch_name(df.sparkSession, checkpoint, bid), table_path)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def staged_orders(spark: SparkSession, table_path: str) -> DataFrame:
    """The current staged orders kept by the stream, in the columns of stg_orders."""
    runs = live_runs(completed_runs(spark, table_path))
    if not runs:
        return spark.createDataFrame([], S.typed_rows(ORDERS, spark.createDataFrame([], ORDERS.wire_schema())).schema).select(
            *ORDERS.field_names
        )
    return newest(spark.read.parquet(*runs)).select(*ORDERS.field_names)


def _duck_order_field(name: str, wire: str) -> str:
    if wire == "bigint":
        return f"TRY_CAST(json_extract(after, '$.{name}') AS BIGINT)"
    return f"json_extract_string(after, '$.{name}')"


# Reference SQL (DuckDB) over change_feed: per order, the image with the greatest cursor (ties to
# the highest log offset), typed as stg_orders.
STREAM_STAGED_ORDERS_SQL = (
    "WITH images AS ("
    + CHANGE_IMAGES_SQL
    + "),\nwire AS (SELECT kafka_offset AS _offset, "
    + ", ".join(f"{_duck_order_field(c.name, c.wire)} AS {c.name}" for c in ORDERS.columns)
    + " FROM images WHERE source_table = 'orders'),\ntyped AS (SELECT "
    + S._duck_typed_select(ORDERS)
    + ", _offset FROM wire)\nSELECT "
    + ", ".join(ORDERS.field_names)
    + " FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _offset DESC) AS rn"
    + " FROM typed) WHERE rn = 1"
)
