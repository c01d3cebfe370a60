"""Batch jobs over the change log and the raw semi-structured layer.

Decoding, routing and encoding of change events are narrow per-row transforms: nothing here
shuffles, so they scale with the number of input files or Kafka partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.times import MICROS_THRESHOLD, coerce_epoch
from orderlake.operators import cdc
from orderlake.operators.variant import pack, project
from orderlake.schemas import ORDERS, PRODUCTS
from orderlake.sources.landed import read_change_feed, read_landed

# Integer time columns of landed orders and the names of their coerced companions.
ORDER_TIME_COMPANIONS = (
    ("order_purchase_timestamp", "purchase_ts"),
    ("order_approved_at", "approved_ts"),
    ("order_delivered_carrier_date", "carrier_ts"),
    ("order_delivered_customer_date", "delivered_ts"),
    ("order_estimated_delivery_date", "estimate_ts"),
    ("updated_at", "updated_ts"),
)

# Fields the product projection reads from raw rows; product_color is a field no row carries.
PRODUCT_PROJECTION = (
    ("product_id", "text"),
    ("product_weight_g", "int"),
    ("is_active", "bool"),
    ("updated_at", "iso"),
    ("product_color", "text"),
)


def epoch_coerce(
    df: DataFrame, columns=ORDER_TIME_COMPANIONS, keep=("_offset", "order_id"), threshold: int = MICROS_THRESHOLD
) -> DataFrame:
    """Timestamp companions of integer columns, for feeds without a schema.

    Each companion is the UTC time of the value read as microseconds when its magnitude exceeds
    9.46e14, else NULL.  Times before about 1999-12-24 are therefore missed, which is why typed
    staging converts by declared type instead.
    """
    return df.select(*keep, *[coerce_epoch(F.col(src), threshold).alias(dst) for src, dst in columns])


def cdc_unwrap_job(spark: SparkSession, land_dir: str) -> DataFrame:
    """Row images of the change feed: kafka_offset, topic, op and the image as JSON."""
    return cdc.unwrap(read_change_feed(spark, land_dir))


def cdc_route_job(spark: SparkSession, land_dir: str) -> DataFrame:
    """The source table of each change message that carries a row of an allowed table."""
    routed = cdc.route(cdc.images(read_change_feed(spark, land_dir)))
    return routed.select("kafka_offset", "source_table")


def cdc_encode_job(spark: SparkSession, land_dir: str) -> DataFrame:
    """Landed orders published as change events on the orders topic."""
    orders = read_landed(spark, land_dir, ORDERS)
    return cdc.encode(orders, ORDERS)


def epoch_coerce_job(spark: SparkSession, land_dir: str) -> DataFrame:
    """Timestamp companions of the integer time columns of landed orders."""
    return epoch_coerce(read_landed(spark, land_dir, ORDERS))


def raw_products(spark: SparkSession, land_dir: str) -> DataFrame:
    """Landed products packed into the raw layer's semi-structured column `v`, with `_offset`."""
    landed = read_landed(spark, land_dir, PRODUCTS)
    return pack(landed, fields=PRODUCTS.field_names, keep=("_offset",))


def variant_project_job(spark: SparkSession, land_dir: str) -> DataFrame:
    """Typed product fields read back out of raw semi-structured rows."""
    return project(raw_products(spark, land_dir), PRODUCT_PROJECTION, keep=("_offset",))


# Reference SQL (DuckDB) over land_orders.
EPOCH_COERCE_SQL = "SELECT _offset, order_id, " + ", ".join(
    f"CASE WHEN abs({src}) > 946000000000000 THEN make_timestamp({src}) END AS {dst}" for src, dst in ORDER_TIME_COMPANIONS
) + " FROM land_orders"


# Reference SQL (DuckDB) over change_feed: the messages that carry a non-empty row image, with
# their event (payload when it is an object, else the value itself) and source table.
CHANGE_IMAGES_SQL = """
WITH parsed AS (
  SELECT kafka_offset, topic, msg_time, value FROM change_feed WHERE value IS NOT NULL AND json_valid(value)),
events AS (
  SELECT kafka_offset, topic, msg_time,
         CASE WHEN json_type(value, '$.payload') = 'OBJECT' THEN json_extract(value, '$.payload') ELSE CAST(value AS JSON) END AS ev
  FROM parsed)
SELECT kafka_offset, topic, msg_time, regexp_extract(topic, '[^.]*$') AS source_table,
       json_extract_string(ev, '$.op') AS op, json_extract(ev, '$.after') AS after
FROM events
WHERE json_type(ev, '$.after') = 'OBJECT' AND json_extract(ev, '$.after') <> CAST('{}' AS JSON)"""

ALLOWED_TABLES_SQL = ", ".join(f"'{t}'" for t in cdc.ALLOWED_TABLES)

CDC_ROUTE_SQL = (
    "WITH images AS (" + CHANGE_IMAGES_SQL + ") SELECT kafka_offset, source_table FROM images "
    f"WHERE source_table IN ({ALLOWED_TABLES_SQL})"
)

LANDED_COUNTS_SQL = (
    "WITH images AS (" + CHANGE_IMAGES_SQL + ") SELECT source_table, CAST(count(*) AS BIGINT) AS rows FROM images "
    f"WHERE source_table IN ({ALLOWED_TABLES_SQL}) GROUP BY source_table"
)

# Reference SQL (DuckDB): the projected product fields equal the landed ones.
VARIANT_PROJECT_SQL = (
    "SELECT product_id, CAST(product_weight_g AS INTEGER) AS product_weight_g, is_active, "
    "CAST(strptime(updated_at, '%Y-%m-%dT%H:%M:%S.%fZ') AS TIMESTAMP) AS updated_at, "
    "CAST(NULL AS VARCHAR) AS product_color, _offset FROM land_products"
)
