"""Streaming jobs: drain, stop, resume on the same checkpoint, and auto-load reruns.

Messages are made up for the tests and written to a new folder under the shared root.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from orderlake.schemas import CHANGE_FEED_SCHEMA
from orderlake.session import run_folder
from orderlake.sources.landing import landing_sink, landing_summary
from orderlake.sources.tables import completed_runs
from orderlake.streaming import autoload, hourly_sales, landing, orders_upsert
from orderlake.streaming.feed import file_change_stream


def _msg(offset, table, after, op="c"):
    value = None if after is None else json.dumps({"schema": None, "payload": {"op": op, "before": None, "after": after}})
    return (offset, f"storefront.public.{table}", 0, None, value, dt.datetime(2018, 10, 18, 12, 0, offset % 60))


def _batch(start, n):
    out = []
    for i in range(start, start + n):
        oid = f"o{i % 7}"
        out.append(
            _msg(i, "orders", {"order_id": oid, "customer_id": "c", "order_status": f"s{i}", "order_purchase_timestamp": 1539864000000000,
                               "created_at": "2018-10-18T12:00:00.000000Z", "updated_at": 1539864000000000 + i})
        )
        out.append(_msg(1000 + i, "order_items", {"order_id": oid, "order_item_id": 1, "price": 1.5}))
    out.append((5000 + start, "storefront.public.orders", 0, None, "{broken", dt.datetime(2018, 10, 18, 13)))
    out.append(_msg(6000 + start, "orders", None, op="d"))
    return out


def test_drain_stop_resume_lands_every_message_once(spark):
    base = run_folder(spark, "test_drain_resume")
    source = f"{base}/feed"
    spark.createDataFrame(_batch(0, 10), CHANGE_FEED_SCHEMA).write.parquet(source)
    landing.drain(file_change_stream(spark, source), f"{base}/landing", f"{base}/ckpt")
    first = {r[0]: r[1] for r in landing.landed_counts(spark, f"{base}/landing").collect()}
    assert first == {"orders": 10, "order_items": 10}
    # Restart with nothing new: nothing lands twice.
    landing.drain(file_change_stream(spark, source), f"{base}/landing", f"{base}/ckpt")
    spark.createDataFrame(_batch(10, 5), CHANGE_FEED_SCHEMA).write.mode("append").parquet(source)
    landing.drain(file_change_stream(spark, source), f"{base}/landing", f"{base}/ckpt")
    after = {r[0]: r[1] for r in landing.landed_counts(spark, f"{base}/landing").collect()}
    assert after == {"orders": 15, "order_items": 15}
    bad = spark.read.parquet(f"{base}/landing/_quarantine").count()
    assert bad == 2


@pytest.mark.parametrize("merge_after", [1, 50])
def test_stream_upsert_keeps_newest_image_per_order(spark, monkeypatch, merge_after):
    monkeypatch.setattr(orders_upsert, "MERGE_AFTER", merge_after)
    base = run_folder(spark, "test_stream_upsert")
    source = f"{base}/feed"
    spark.createDataFrame(_batch(0, 10), CHANGE_FEED_SCHEMA).coalesce(1).write.parquet(source)
    spark.createDataFrame(_batch(10, 10), CHANGE_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    # a stale image of o1 (older cursor) arriving in a later batch must not replace the newer row
    stale = [_msg(900, "orders", {"order_id": "o1", "customer_id": "c", "order_status": "stale",
                                  "order_purchase_timestamp": 1539864000000000,
                                  "created_at": "2018-10-18T12:00:00.000000Z", "updated_at": 1539864000000000})]
    spark.createDataFrame(stale, CHANGE_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    stream = file_change_stream(spark, source, max_files_per_trigger=1)
    q = orders_upsert.start_orders_upsert(stream, f"{base}/stg", f"{base}/ckpt")
    q.awaitTermination()
    assert len([p for p in q.recentProgress if p["numInputRows"] > 0]) == 3
    got = {r["order_id"]: r["order_status"] for r in orders_upsert.staged_orders(spark, f"{base}/stg").collect()}
    # order o{k} last appears at the highest i with i % 7 == k below 20
    assert got == {f"o{k}": f"s{max(i for i in range(20) if i % 7 == k)}" for k in range(7)}


def test_autoload_rerun_adds_nothing_and_new_files_load_once(spark, odd_dir):
    from orderlake.sources.landed import read_landed

    base = run_folder(spark, "test_autoload")
    items = read_landed(spark, odd_dir, "order_items")
    dates = sorted(r[0] for r in items.select("load_date").distinct().collect())
    cut = dates[len(dates) // 2]
    landing_sink(items.filter(F.col("load_date") <= F.lit(cut)), f"{base}/landing", "order_items")
    autoload.autoload_all(spark, f"{base}/landing", f"{base}/raw", f"{base}/ckpt", ["order_items"])
    autoload.autoload_all(spark, f"{base}/landing", f"{base}/raw", f"{base}/ckpt", ["order_items"])
    assert autoload.raw_counts(spark, f"{base}/raw", ["order_items"]).first()["rows"] == items.filter(F.col("load_date") <= F.lit(cut)).count()
    landing_sink(items.filter(F.col("load_date") > F.lit(cut)), f"{base}/landing", "order_items")
    autoload.autoload_all(spark, f"{base}/landing", f"{base}/raw", f"{base}/ckpt", ["order_items"])
    assert autoload.raw_counts(spark, f"{base}/raw", ["order_items"]).first()["rows"] == items.count()


def test_landing_sink_caps_rows_per_file_and_round_trips(spark, odd_dir):
    from orderlake.sources.landed import read_landed
    from orderlake.sources.landing import read_landing

    base = run_folder(spark, "test_landing_sink")
    items = read_landed(spark, odd_dir, "order_items")
    assert landing_sink(items, base, "order_items", max_rows=50)
    assert not landing_sink(items.limit(0), base, "empty")
    summary = landing_summary(spark, base, "order_items")
    assert summary.filter(F.col("files") < F.ceil(F.col("rows") / 50)).count() == 0
    back = read_landing(spark, base, "order_items").select(*items.columns)
    assert back.exceptAll(items).count() == 0 and items.exceptAll(back).count() == 0


def test_batch_raw_load_feeds_staging(spark, odd_dir):
    from orderlake.plans import staging
    from orderlake.sources.landed import read_landed

    base = run_folder(spark, "test_raw_load")
    landed = read_landed(spark, odd_dir, "orders")
    landing_sink(landed, f"{base}/landing", "orders")
    autoload.raw_load(spark, f"{base}/landing", "orders", f"{base}/raw")
    raw = spark.read.parquet(f"{base}/raw/orders")
    a = staging.build_from_raw("orders", raw)
    b = staging.build("orders", landed)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_new_checkpoint_keeps_what_earlier_streams_wrote(spark):
    base = run_folder(spark, "test_two_streams")
    for n, start in enumerate((0, 100)):  # made-up messages; the second stream reads its own feed
        rows = [(*row[:4], row[4] and row[4].replace('"order_id": "o', f'"order_id": "s{n}o'), row[5]) for row in _batch(start, 10)]
        unreadable = _msg(start + 50, "orders", {"order_id": "bad", "created_at": "not a time"})
        spark.createDataFrame([*rows, unreadable], CHANGE_FEED_SCHEMA).write.parquet(f"{base}/feed{n}")
        landing.drain(file_change_stream(spark, f"{base}/feed{n}"), f"{base}/landed", f"{base}/landing-checkpoint{n}")
        query = orders_upsert.start_orders_upsert(file_change_stream(spark, f"{base}/feed{n}"), f"{base}/orders", f"{base}/orders-checkpoint{n}")
        query.awaitTermination()
    assert {r.source_table: r.rows for r in landing.landed_counts(spark, f"{base}/landed").collect()} == {"orders": 22, "order_items": 20}
    staged = {row.order_id for row in orders_upsert.staged_orders(spark, f"{base}/orders").collect()}
    assert staged == {f"s{n}o{i}" for n in (0, 1) for i in range(7)} | {"bad"}


HOUR = 3_600_000_000


def _order(offset, order, hour):
    return _msg(offset, "orders", {"order_id": order, "order_purchase_timestamp": hour and hour * HOUR + 5})


def _item(offset, order, item, price):
    return _msg(offset, "order_items", {"order_id": order, "order_item_id": item, "price": price})


@pytest.mark.parametrize("cut", [1, 4, 100])
def test_hourly_sales_are_the_same_however_the_feed_is_cut(spark, cut):
    feed = [
        _item(1, "early", 1, 10.005), _item(2, "moves", 1, 1.0), _order(3, "moves", 2), _item(4, "moves", 2, None),
        _order(5, "late items", 3), _order(6, "moves", 3), _item(7, "moves", 1, 4.0), _order(8, "early", 2),
        _item(9, "late items", 1, 7.25), _item(10, "no order", 1, 100.0), _order(11, "no items", 2), _item(12, "gone", 1, 9.0),
        _order(13, "gone", 2), _order(14, "gone", None), _msg(15, "orders", None, op="d"), _item(16, None, 1, 5.0), _item(17, "early", None, 5.0),
        _order(3, "moves", 2), _item(2, "moves", 1, 1.0),  # old images that come late change nothing
    ]
    base = run_folder(spark, "test_hourly_sales")
    for part in range(0, len(feed), cut):
        spark.createDataFrame(feed[part : part + cut], CHANGE_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/feed")
        if part in (0, 8):  # stops and starts again on the same checkpoint
            hourly_sales.start_hourly_sales(file_change_stream(spark, f"{base}/feed", 1), f"{base}/hours", f"{base}/checkpoint").awaitTermination()
    hourly_sales.start_hourly_sales(file_change_stream(spark, f"{base}/feed", 1), f"{base}/hours", f"{base}/checkpoint").awaitTermination()
    repeated = completed_runs(spark, f"{base}/hours")[0]  # as if a batch had come again after a failure
    spark.read.parquet(repeated).write.parquet(f"{base}/hours/run=0-" + repeated.rpartition("/")[2].partition("-")[2])
    found = {(r.hour_start.hour, r.orders, r.items, float(r.total_sales)) for r in hourly_sales.hourly_sales(spark, f"{base}/hours").collect()}
    assert found == {(2, 1, 1, 10.01), (3, 2, 3, 11.25)}
