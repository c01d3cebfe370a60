"""Streaming jobs over a folder holding the change log as a Parquet table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans import refresh
from orderlake.plans import staging as S
from orderlake.plans.changes import CHANGE_IMAGES_SQL, LANDED_COUNTS_SQL
from orderlake.plans.marts import duck_fact_sales_two_runs
from orderlake.schemas import ORDER_ITEMS, ORDERS
from orderlake.session import run_folder
from orderlake.sources.tables import Warehouse
from orderlake.streaming import hourly_sales, landing, orders_upsert
from orderlake.streaming.feed import file_change_stream
from orderlake.streaming.raw_tables import load_raw, read_all_raw

FILES_PER_BATCH = 64  # of the change log, so that a long backlog comes in parts


def change_stream_landing(spark: SparkSession, land_dir: str) -> DataFrame:
    """Stream the change log from its start, land each row image per table and load date, and
    return the rows landed per source table."""
    root = run_folder(spark, "change_stream_landing")
    stream = file_change_stream(spark, f"{land_dir.rstrip('/')}/change_feed.parquet", FILES_PER_BATCH)
    landing.drain(stream, f"{root}/landing", f"{root}/_checkpoint")
    return landing.landed_counts(spark, f"{root}/landing")


def stream_staging_upsert(spark: SparkSession, land_dir: str) -> DataFrame:
    """Stream the change log into staged orders, each order's newest row image winning."""
    root = run_folder(spark, "stream_staging_upsert")
    stream = file_change_stream(spark, f"{land_dir.rstrip('/')}/change_feed.parquet", FILES_PER_BATCH)
    q = orders_upsert.start_orders_upsert(stream, f"{root}/stg_orders", f"{root}/_checkpoint")
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return orders_upsert.staged_orders(spark, f"{root}/stg_orders")


def live_hourly_sales(spark: SparkSession, land_dir: str) -> DataFrame:
    """Stream the change log into hourly orders and sales."""
    root = run_folder(spark, "live_hourly_sales")
    stream = file_change_stream(spark, f"{land_dir.rstrip('/')}/change_feed.parquet", FILES_PER_BATCH)
    query = hourly_sales.start_hourly_sales(stream, f"{root}/hours", f"{root}/_checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return hourly_sales.hourly_sales(spark, f"{root}/hours")


def streamed_daily_refresh(spark: SparkSession, land_dir: str, first_through: dt.date = S.FIRST_RUN_THROUGH) -> DataFrame:
    """Two daily runs around a stream: the first sees rows landed through `first_through`; then the
    change log lands, and the second carries all rows from the raw tables into the marts.  Returns
    fact_sales after it."""
    root = run_folder(spark, "streamed_daily_refresh")
    warehouse, raw = Warehouse(spark, f"{root}/warehouse"), f"{root}/raw"
    load_raw(spark, raw, land_dir)
    refresh.daily_run(spark, warehouse, refresh.landed_through(read_all_raw(spark, raw), first_through), strict=False)
    landing.drain(file_change_stream(spark, f"{land_dir.rstrip('/')}/change_feed.parquet", FILES_PER_BATCH), f"{root}/landing", f"{root}/_checkpoint")
    load_raw(spark, raw, land_dir, f"{root}/landing")
    return refresh.daily_run(spark, warehouse, read_all_raw(spark, raw), strict=False)["fact_sales"]


def _landed_and_streamed(table) -> str:
    """Typed rows of both logs, streamed ones at offsets above all landed ones."""
    value = lambda c: f"json_extract_string(after, '$.{c.name}')" if c.wire == "string" else f"TRY_CAST(json_extract(after, '$.{c.name}') AS {c.wire})"
    names = ", ".join(table.field_names)
    streamed = ", ".join(f"{value(c)} AS {c.name}" for c in table.columns)
    return (
        f"SELECT {S._duck_typed_select(table)}, _offset, load_date FROM (SELECT {names}, _offset, load_date FROM {table.landed}\n"
        f"UNION ALL SELECT {streamed}, kafka_offset + {10**15}, CAST(msg_time AS DATE) FROM ({CHANGE_IMAGES_SQL}) WHERE source_table = '{table.name}')"
    )


# Reference SQL (DuckDB): the sales fact after two daily loads, the second over both logs.
STREAMED_DAILY_REFRESH_SQL = (
    "WITH "
    + ",\n".join(S.duck_two_loads_ctes(t, prefix=p, typed_sql=_landed_and_streamed(t)) for t, p in ((ORDER_ITEMS, "i_"), (ORDERS, "o_")))
    + duck_fact_sales_two_runs("i_run1", "o_run1", "i_run2", "o_run2")
)

# Reference SQL (DuckDB) for the streamed landing: rows landed per source table.
CHANGE_STREAM_LANDING_SQL = LANDED_COUNTS_SQL
