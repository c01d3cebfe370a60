"""Hourly orders and sales kept current from the change stream.

An item counts in the hour in which its order was bought, but order and items arrive apart, in any
order and any time.  So each order has a state: its newest image, the newest image of each item, and
their totals.  Whenever they change, the order leaves the hour it counted in and enters the new one.

These changes, summed per hour, are what a batch adds to the table, so a batch writes a few rows and a
reader sums few.  State and table commit by batch: a batch that comes again after a failure writes the
same changes under its own name, and readers take them once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from orderlake.functions.money import SALES_SUM
from orderlake.functions.times import micros_to_ntz
from orderlake.operators import cdc
from orderlake.plans.changes import CHANGE_IMAGES_SQL
from orderlake.schemas import ORDER_ITEMS, ORDERS
from orderlake.sources.tables import completed_runs
from orderlake.streaming.landing import batch_name

HOUR = 3_600_000_000  # microseconds
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGES = "hour long, orders long, items long, cents long"


def order_parts(feed: DataFrame) -> DataFrame:
    """Images of orders and their items in one shape: order_id, item (null for an order's own),
    kafka_offset, hour of purchase (counted from 1970) and price in cents."""
    images = cdc.images(feed)
    field = {c.name: column for table in (ORDERS, ORDER_ITEMS) for c, column in zip(table.columns, cdc.image_columns(table))}
    own = F.col("source_table") == ORDERS.name
    price = F.coalesce(field["price"].try_cast(SALES_SUM), F.lit(0))
    parts = images.where(own | (F.col("source_table") == ORDER_ITEMS.name)).select(
        field["order_id"],
        F.when(~own, field["order_item_id"]).alias("item"),
        "kafka_offset",
        F.when(own, F.floor(field["order_purchase_timestamp"] / HOUR)).alias("hour"),
        F.when(~own, (price * 100).cast("long")).alias("cents"),
        own.alias("own"),
    )
    return parts.where("order_id is not null and (own or item is not null)").drop("own")


class OrderHours(StatefulProcessor):
    """Per order, how the totals of hours change with its new images."""

    def init(self, handle) -> None:
        self.order = handle.getValueState("order", "kafka_offset long, hour long")
        self.total = handle.getValueState("total", "items long, cents long")
        self.items = handle.getMapState("items", "item int", "kafka_offset long, cents long")

    def handleInputRows(self, key, rows, timerValues):
        offset, hour = self.order.get() or (-1, None)
        items, cents = self.total.get() or (0, 0)
        before = (hour, items, cents)
        for row in rows:
            if row.item is None:
                if row.kafka_offset > offset:
                    offset, hour = row.kafka_offset, row.hour
                continue
            known = self.items.getValue((row.item,))
            if known is None or row.kafka_offset > known[0]:
                items += known is None
                cents += row.cents - (known[1] if known else 0)
                self.items.updateValue((row.item,), (row.kafka_offset, row.cents))
        self.order.update((offset, hour))
        self.total.update((items, cents))
        if before != (hour, items, cents):
            for sign, (at, n, price) in ((-1, before), (1, (hour, items, cents))):
                if at is not None and n:
                    yield Row(hour=at, orders=sign, items=sign * n, cents=sign * price)

    def close(self) -> None:
        pass


def start_hourly_sales(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Keep the table at `table_path` current from a change stream.  A table belongs to one checkpoint."""

    def add(batch: DataFrame, batch_id: int) -> None:
        # The attempt has an id of its own: what a failed one left behind is never completed.
        name = batch_name(batch.sparkSession, checkpoint, batch_id)
        summed = batch.groupBy("hour").agg(*[F.sum(c).alias(c) for c in ("orders", "items", "cents")])
        summed.write.parquet(f"{table_path}/run={uuid.uuid4().hex}-{name}")

    changes = order_parts(stream).groupBy("order_id").transformWithState(OrderHours(), CHANGES, "Update", "None")
    writer = changes.writeStream.foreachBatch(add).outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    conf = stream.sparkSession.conf
    store = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)  # the store that keeps several states; a query takes it over at its start
    try:
        return writer.start()
    finally:
        conf.set(STATE_STORE, store)


def hourly_sales(spark: SparkSession, table_path: str) -> DataFrame:
    """The current totals: hour_start, orders, items and total_sales of each hour with items."""
    batches = {path.rpartition("/")[2].partition("-")[2]: path for path in completed_runs(spark, table_path)}
    changes = spark.read.parquet(*batches.values()) if batches else spark.createDataFrame([], CHANGES)
    totals = changes.groupBy("hour").agg(*[F.sum(c).alias(c) for c in ("orders", "items", "cents")]).where("items > 0")
    sales = (F.col("cents").cast("decimal(20,0)") / 100).cast(SALES_SUM)
    return totals.select(micros_to_ntz(F.col("hour") * HOUR).alias("hour_start"), "orders", "items", sales.alias("total_sales"))


# Reference SQL (DuckDB) over change_feed: the newest image of each order and item counts.
LIVE_HOURLY_SALES_SQL = f"""
WITH images AS ({CHANGE_IMAGES_SQL}),
bought AS (SELECT json_extract_string(after, '$.order_id') AS order_id, TRY_CAST(json_extract(after, '$.order_purchase_timestamp') AS BIGINT) AS micros
           FROM images WHERE source_table = 'orders' QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY kafka_offset DESC) = 1),
items AS (SELECT json_extract_string(after, '$.order_id') AS order_id, TRY_CAST(json_extract(after, '$.order_item_id') AS INTEGER) AS item,
                 CAST(coalesce(TRY_CAST(json_extract(after, '$.price') AS DOUBLE), 0) AS DECIMAL(20,2)) AS price
          FROM images WHERE source_table = 'order_items' QUALIFY row_number() OVER (PARTITION BY order_id, item ORDER BY kafka_offset DESC) = 1)
SELECT date_trunc('hour', make_timestamp(micros)) AS hour_start, count(DISTINCT order_id) AS orders, count(*) AS items, CAST(sum(price) AS DECIMAL(20,2)) AS total_sales
FROM bought JOIN items USING (order_id) WHERE micros IS NOT NULL AND item IS NOT NULL GROUP BY 1"""
