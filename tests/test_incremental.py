"""Incremental loads: the one-pass backfill equals one load per date, and the load laws hold.

The order rows below are made up for the tests; they include late images, a re-delivery, equal
cursors and an order whose first image lands late.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from orderlake.plans import refresh, staging
from orderlake.schemas import BY_NAME, ORDERS
from orderlake.sources.landed import read_landed
from orderlake.sources.tables import Warehouse, new_run_id
from orderlake.session import run_folder

D = dt.date
US = 1_000_000


def _order(oid, status, created_s, updated_s, offset, load):
    created = dt.datetime(2018, 1, 1) + dt.timedelta(seconds=created_s)
    return (
        oid, "c-" + oid, status, 1514764800 * US, None, None, None, 1517443200 * US,
        created.strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
        None if updated_s is None else (1514764800 + updated_s) * US,
        offset, load,
    )


ROWS = [
    _order("a", "processing", 100, None, 1, D(2018, 1, 1)),
    _order("b", "processing", 200, None, 2, D(2018, 1, 1)),
    _order("a", "shipped", 100, 5000, 3, D(2018, 1, 2)),
    _order("b", "processing", 200, None, 2, D(2018, 1, 2)),  # re-delivery, same offset
    _order("c", "processing", 6000, None, 4, D(2018, 1, 2)),
    _order("b", "canceled", 200, 300, 5, D(2018, 1, 3)),  # late: stamped below the mark
    _order("d", "processing", 150, None, 6, D(2018, 1, 4)),  # first image lands late
    _order("c", "delivered", 6000, 9000, 7, D(2018, 1, 4)),
    _order("c", "returned", 6000, 9000, 8, D(2018, 1, 5)),  # equal cursor, landed a day later
    _order("e", "processing", 9500, None, 9, D(2018, 1, 5)),
]


def landed_orders(spark):
    return spark.createDataFrame(ROWS, ORDERS.wire_schema())


def test_one_pass_backfill_equals_one_load_per_date(spark):
    landed = landed_orders(spark)
    fast = refresh.backfill_orders(landed)
    slow = refresh.backfill_orders_one_by_one(landed)
    assert fast.exceptAll(slow).count() == 0 and slow.exceptAll(fast).count() == 0
    got = {r["order_id"]: r["order_status"] for r in fast.collect()}
    # c's last image has a cursor equal to the mark its previous image left, so it never passes.
    assert got == {"a": "shipped", "b": "processing", "c": "delivered", "e": "processing"}


def _order_null_cursor(oid, status, offset, load):
    row = list(_order(oid, status, 0, None, offset, load))
    row[8] = None  # no created_at and no updated_at: a NULL cursor
    return tuple(row)


NULL_CURSOR_ROWS = [
    _order_null_cursor("n", "processing", 1, D(2018, 1, 1)),  # the first build's only order has no cursor
    _order("n", "shipped", 100, 400, 2, D(2018, 1, 2)),  # hidden behind the NULL winner at first
    _order("m", "processing", 50, None, 3, D(2018, 1, 2)),
    _order_null_cursor("m", "late", 4, D(2018, 1, 3)),  # a NULL cursor never passes a mark
    _order("k", "processing", 10, None, 5, D(2018, 1, 3)),  # below the mark: lost
    _order("n", "delivered", 100, 900, 6, D(2018, 1, 4)),
    _order("z", "processing", 1000, None, 7, D(2018, 1, 4)),
]


def test_one_pass_backfill_with_null_cursors_equals_one_load_per_date(spark):
    for rows in (NULL_CURSOR_ROWS, NULL_CURSOR_ROWS[:1], [r for r in NULL_CURSOR_ROWS if r[8] is None]):
        landed = spark.createDataFrame(rows, ORDERS.wire_schema())
        fast = refresh.backfill_orders(landed)
        slow = refresh.backfill_orders_one_by_one(landed)
        assert fast.exceptAll(slow).count() == 0 and slow.exceptAll(fast).count() == 0


def test_one_pass_backfill_on_odd_tables(spark, odd_dir):
    landed = read_landed(spark, odd_dir, ORDERS)
    # Load whole quarters at a time: about ten loads over every odd row (NULL cursors, late
    # images and re-deliveries included) keep the literal loop short.
    quarterly = landed.withColumn("load_date", F.trunc("load_date", "quarter"))
    fast = refresh.backfill_orders(quarterly)
    slow = refresh.backfill_orders_one_by_one(quarterly)
    assert fast.exceptAll(slow).count() == 0 and slow.exceptAll(fast).count() == 0


def _two_loads(spark, source, landed, cut):
    wh = Warehouse(spark, run_folder(spark, "test_" + source))
    table = staging.BY_NAME[source]
    staging.refresh_into(wh, table, landed.filter(F.col("load_date") <= F.lit(cut)), new_run_id())
    second = staging.refresh_into(wh, table, landed, new_run_id())
    return wh, table, second


def test_replaying_a_load_changes_nothing(spark, odd_dir):
    for source in ("customers", "orders", "order_items", "order_payments"):
        landed = read_landed(spark, odd_dir, source)
        wh, table, second = _two_loads(spark, source, landed, D(2018, 6, 30))
        before = second.collect()
        third = staging.refresh_into(wh, table, landed, new_run_id())
        assert sorted(map(tuple, third.collect()), key=str) == sorted(map(tuple, before), key=str), source


def test_clean_history_loaded_in_order_equals_full_build(spark):
    clean = landed_orders(spark).filter(~F.col("_offset").isin(4, 5, 6, 7, 8, 9, 2))
    _, _, second = _two_loads(spark, "orders", clean, D(2018, 1, 1))
    full = staging.build(ORDERS, clean)
    assert second.exceptAll(full).count() == 0 and full.exceptAll(second).count() == 0


def test_late_rows_below_the_mark_are_lost_and_reported(spark):
    landed = landed_orders(spark)
    _, _, second = _two_loads(spark, "orders", landed, D(2018, 1, 2))
    got = {r["order_id"]: r["order_status"] for r in second.collect()}
    # b's cancellation is stamped below the mark left by the first load, so it never lands.
    assert got["b"] == "processing"
    assert staging.build(ORDERS, landed).filter(F.col("order_id") == "b").first()["order_status"] == "canceled"


def test_payment_values_round_half_away_from_zero(spark):
    rows = [("o", 1, "voucher", 1, v, "2018-01-01T00:00:00.000000Z", i, D(2018, 1, 1)) for i, v in enumerate([10.5, 10.49, -10.5, 0.0])]
    landed = spark.createDataFrame(rows, staging.ORDER_PAYMENTS.wire_schema())
    vals = sorted(float(r["payment_value"]) for r in staging.stg_order_payments(landed).collect())
    assert vals == [-11.0, 0.0, 10.0, 11.0]


def test_a_rerun_without_new_rows_changes_no_table(spark, odd_dir):
    from orderlake.sources.landed import read_all_landed

    wh = Warehouse(spark, run_folder(spark, "test_daily_rerun"))
    landed = read_all_landed(spark, odd_dir)
    refresh.daily_run(spark, wh, refresh.landed_through(landed, D(2018, 6, 30)))
    second = {k: sorted(map(tuple, v.collect()), key=str) for k, v in refresh.daily_run(spark, wh, landed).items()}
    third = {k: sorted(map(tuple, v.collect()), key=str) for k, v in refresh.daily_run(spark, wh, landed).items()}
    assert len(second) == 16
    assert second == third


def test_fixed_pass_backfill_for_other_upsert_tables(spark, odd_dir):
    for name in ("customers", "products"):
        landed = read_landed(spark, odd_dir, name).withColumn("load_date", F.trunc("load_date", "quarter"))
        fast = refresh.backfill_by_date(name, landed)
        slow = refresh.backfill_one_by_one(name, landed)
        assert fast.exceptAll(slow).count() == 0 and slow.exceptAll(fast).count() == 0, name


def test_command_line_daily_run_into_one_warehouse(spark, odd_dir):
    from orderlake.__main__ import daily_run

    folder = run_folder(spark, "test_cli_daily_run")
    first = {r[0]: r[1] for r in daily_run(spark, odd_dir, folder).collect()}
    second = {r[0]: r[1] for r in daily_run(spark, odd_dir, folder).collect()}
    assert len(first) == 16 and first == second


@pytest.mark.parametrize("zone", ["America/Sao_Paulo", "Asia/Tokyo"])
def test_marks_do_not_depend_on_the_session_time_zone(spark, sf_small, zone):
    loads = [staging.incremental_stg_order_items, staging.incremental_stg_order_payments, refresh.incremental_fact_sales]
    expected = [{tuple(row) for row in load(spark, sf_small).collect()} for load in loads]
    counts = [load(spark, sf_small).count() for load in loads]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = [load(spark, sf_small) for load in loads]
        assert [df.count() for df in found] == counts
        assert [{tuple(row) for row in df.collect()} for df in found] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_an_append_table_without_a_mark_adds_no_row_twice(spark):
    items = BY_NAME["order_items"]
    row = {name: None for name in items.wire_schema().fieldNames()}
    landed = spark.createDataFrame([{**row, "order_id": "a"}, {**row, "order_id": "b"}], items.wire_schema())
    warehouse = Warehouse(spark, run_folder(spark, "test_no_mark"))
    for run in ("1", "2"):
        assert staging.refresh_into(warehouse, items, landed, run).count() == 2


def test_daily_run_loads_what_the_change_stream_landed(spark, odd_dir):
    from orderlake.__main__ import daily_run
    from orderlake.schemas import CHANGE_FEED_SCHEMA
    from orderlake.streaming import landing
    from orderlake.streaming.feed import file_change_stream

    folder = run_folder(spark, "test_streamed_daily_run")
    daily_run(spark, odd_dir, f"{folder}/warehouse", f"{folder}/landing").collect()  # nothing has landed yet
    # an order and its item, made up for the test
    order = {"order_id": "streamed", "customer_id": "c", "order_status": "created", "order_purchase_timestamp": 4102444800 * US, "created_at": "2100-01-01T00:00:00.000000Z"}
    item = {"order_id": "streamed", "order_item_id": 1, "product_id": "p", "seller_id": "s", "price": 12.5, "freight_value": 1.0, "created_at": "2100-01-01T00:00:00.000000Z"}
    rows = [
        (n, f"storefront.public.{table}", 0, None, json.dumps({"op": "c", "before": None, "after": after}), dt.datetime(2100, 1, 1))
        for n, (table, after) in enumerate([("orders", order), ("order_items", item)], 10**9)
    ]
    spark.createDataFrame(rows, CHANGE_FEED_SCHEMA).write.parquet(f"{folder}/feed")
    landing.drain(file_change_stream(spark, f"{folder}/feed"), f"{folder}/landing", f"{folder}/checkpoint")
    for _ in range(2):  # a second run adds nothing
        daily_run(spark, odd_dir, f"{folder}/warehouse", f"{folder}/landing").collect()
        sales = Warehouse(spark, f"{folder}/warehouse").current("fact_sales")
        assert sales.where("order_id = 'streamed'").count() == 1


@pytest.mark.parametrize("source", ["customers", "sellers", "products", "orders", "order_items", "order_payments", "order_reviews"])
def test_daily_loads_skip_old_rows_in_the_scan(spark, sf_small, source):
    table = BY_NAME[source]
    landed = read_landed(spark, sf_small, source)
    cursors = sorted(row[0] for row in staging.build(table, landed).select(table.cursor).dropna().collect())
    mark = cursors[len(cursors) // 2]
    past = F.col(table.cursor) > F.lit(str(mark)).cast("timestamp_ntz")
    content, _ = staging.refresh(table, staging.build(table, landed).where(~past), landed)
    scans = content._jdf.queryExecution().executedPlan().toString().split("PushedFilters: [")[1:]
    assert any("GreaterThan" in scan.split("]")[0] for scan in scans)
    exact, quick = (staging.typed_rows(table, x).where(past) for x in (landed, landed.where(staging.maybe_past(table, mark))))
    assert exact.count() and exact.exceptAll(quick).count() == 0


def test_streaming_the_same_feed_again_changes_nothing_and_bad_times_stop_nothing(spark, odd_dir):
    from orderlake.schemas import CHANGE_FEED_SCHEMA
    from orderlake.sources.landed import read_change_feed
    from orderlake.streaming import landing, orders_upsert
    from orderlake.streaming.feed import file_change_stream
    from orderlake.streaming.raw_tables import load_raw, read_all_raw

    folder = run_folder(spark, "test_streams_again")
    warehouse = Warehouse(spark, f"{folder}/warehouse")
    tables = ["orders", "order_items"]

    def run(landing_root=None, through=None):
        load_raw(spark, f"{folder}/raw", odd_dir, landing_root)
        rows = refresh.landed_through(read_all_raw(spark, f"{folder}/raw"), through)
        return refresh.daily_run(spark, warehouse, rows, tables=tables, marts=("fact_sales",), strict=False)

    run(through=staging.FIRST_RUN_THROUGH)
    once = run()["fact_sales"]  # without a stream, like any second daily load
    expected = refresh.incremental_fact_sales(spark, odd_dir)
    assert once.exceptAll(expected).count() == expected.exceptAll(once).count() == 0

    # an order with an unreadable time, made up for the test, beside the feed
    order = {"order_id": "bad time", "order_status": "created", "created_at": "garbage", "updated_at": 4102444800 * US}
    bad = (10**9, "storefront.public.orders", 0, None, json.dumps({"op": "u", "before": None, "after": order}), dt.datetime(2018, 11, 1))
    feed = read_change_feed(spark, odd_dir).unionByName(spark.createDataFrame([bad], CHANGE_FEED_SCHEMA))
    feed.write.parquet(f"{folder}/feed")
    seen = []
    for stream in ("first", "second"):
        landing.drain(file_change_stream(spark, f"{folder}/feed"), f"{folder}/landing", f"{folder}/{stream}")
        after = run(f"{folder}/landing")
        seen.append([sorted(map(str, after[name].collect())) for name in ("stg_orders", "stg_order_items", "fact_sales")])
    assert seen[0] == seen[1] and any("bad time" in row for row in seen[0][0])
    orders_upsert.start_orders_upsert(file_change_stream(spark, f"{folder}/feed"), f"{folder}/orders", f"{folder}/orders-checkpoint").awaitTermination()
    assert orders_upsert.staged_orders(spark, f"{folder}/orders").where("order_id = 'bad time'").count() == 1
