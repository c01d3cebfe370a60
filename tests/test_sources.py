"""Seed loading, defaults, landing inventory and retried landing batches.

The CSV lines and rows below are made up for the tests.
"""

import datetime as dt
import os

from pyspark.sql import functions as F

from orderlake.plans.quality import apply_defaults
from orderlake.schemas import CHANGE_FEED_SCHEMA
from orderlake.session import run_folder
from orderlake.sources.landed import read_landed
from orderlake.sources.landing import landing_inventory, landing_sink
from orderlake.sources.seed import load_seed
from orderlake.sources.tables import write_table
from orderlake.streaming import landing


def test_seed_with_crlf_endings_keeps_accents_and_drops_header(spark):
    folder = run_folder(spark, "test_seed")
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(local, exist_ok=True)
    with open(os.path.join(local, "states.csv"), "w", encoding="utf-8", newline="") as f:
        f.write("State_abbreviated,State,Region\r\nAA,São Tomé,Nordeste\r\nBB,\"Rio, Grande\",Sul\r\n")
    rows = sorted(tuple(r) for r in load_seed(spark, os.path.join(local, "states.csv")).collect())
    assert rows == [("AA", "São Tomé", "Nordeste"), ("BB", "Rio, Grande", "Sul")]


def test_defaults_fill_only_absent_columns(spark):
    present = spark.createDataFrame(
        [("s1", "01234", "city", "XA", None, None, "2018-01-01T00:00:00.000000Z", 1)],
        "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string, "
        "is_active boolean, created_at string, updated_at string, _offset long",
    )
    load = dt.datetime(2026, 1, 1)
    r = apply_defaults(present, "sellers", load).first()
    assert r["is_active"] is None and r["created_at"] is None
    assert r["updated_at"] == dt.datetime(2018, 1, 1)
    r = apply_defaults(present.drop("is_active", "created_at"), "sellers", load).first()
    assert r["is_active"] is True and r["created_at"] == load


def test_inventory_reconciles_with_landed_rows(spark, odd_dir):
    root = run_folder(spark, "test_inventory")
    for name in ("orders", "order_payments"):
        landing_sink(read_landed(spark, odd_dir, name), root, name)
    inv = landing_inventory(spark, root, ["orders", "order_payments", "sellers"])
    for name in ("orders", "order_payments"):
        landed = read_landed(spark, odd_dir, name).groupBy("load_date").count()
        got = inv.filter(F.col("source_table") == name).select("load_date", F.col("rows").alias("count"))
        assert got.exceptAll(landed).count() == 0 and landed.exceptAll(got).count() == 0
    assert inv.filter(F.col("files") < 1).count() == 0
    assert inv.filter(F.col("source_table") == "sellers").count() == 0


def test_a_retried_batch_rewrites_only_its_own_files(spark):
    root = run_folder(spark, "test_retry")
    msgs = [
        (i, "storefront.public.order_items", 0, None,
         '{"payload": {"op": "c", "after": {"order_id": "o%d", "order_item_id": 1, "price": 2.5}}}' % i,
         dt.datetime(2018, 10, 18 + i % 3, 9))
        for i in range(12)
    ]
    batch = spark.createDataFrame(msgs, CHANGE_FEED_SCHEMA)
    landing.land_batch(batch.filter(F.col("kafka_offset") < 6), 0, root)
    landing.land_batch(batch.filter(F.col("kafka_offset") >= 6), 1, root)
    landing.land_batch(batch.filter(F.col("kafka_offset") >= 6), 1, root)
    counts = {r[0]: r[1] for r in landing.landed_counts(spark, root).collect()}
    assert counts == {"order_items": 12}


def _bytes(folder):
    return sum(os.path.getsize(os.path.join(top, f)) for top, _, files in os.walk(folder.removeprefix("file:")) for f in files if f.endswith(".parquet"))


def test_tables_take_half_the_space_of_hexadecimal_ids(spark):
    path = f"{run_folder(spark, 'test_tables')}/ids"
    write_table(spark.range(0, 20_000, 1, 1).selectExpr("md5(cast(id as string)) as id"), path)
    assert _bytes(path) < 0.7 * 32 * 20_000
