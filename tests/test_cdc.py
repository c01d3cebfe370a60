"""Change-event decoding, routing, encoding and variant projection on messages built here.

All messages below are made up for the tests.
"""

import json

from pyspark.sql import functions as F

from orderlake.operators import cdc
from orderlake.operators.variant import pack, project
from orderlake.schemas import ORDERS
from orderlake.sources.landed import read_landed

MESSAGES = [
    (1, "storefront.public.orders", json.dumps({"schema": None, "payload": {"op": "c", "before": None, "after": {"order_id": "o1", "x": 1}}})),
    (2, "storefront.public.orders", json.dumps({"op": "u", "before": None, "after": {"order_id": "o2"}})),
    (3, "storefront.public.orders", json.dumps({"payload": {"op": "d", "before": {"order_id": "o1"}, "after": None}})),
    (4, "storefront.public.orders", None),
    (5, "storefront.public.orders", json.dumps({"payload": {"op": "c", "after": {}}})),
    (6, "storefront.public.orders", "{not json"),
    (7, "storefront.public.customers", json.dumps({"payload": {"op": "r", "after": {"customer_id": "c1"}}})),
    (8, "storefront.public.Customers", json.dumps({"payload": {"op": "r", "after": {"customer_id": "c2"}}})),
    (9, "storefront.public.audit_log", json.dumps({"payload": {"op": "r", "after": {"id": 1}}})),
    (10, "storefront.public.orders", json.dumps({"payload": None, "op": "c", "after": {"order_id": "o3"}})),
    (11, "storefront.public.orders", json.dumps({"payload": {"op": "c"}})),
]


def feed(spark):
    return spark.createDataFrame(MESSAGES, "kafka_offset long, topic string, value string")


def test_unwrap_keeps_only_non_empty_images(spark):
    out = {r["kafka_offset"]: (r["op"], json.loads(r["after"])) for r in cdc.unwrap(feed(spark)).collect()}
    assert sorted(out) == [1, 2, 7, 8, 9, 10]
    assert out[1] == ("c", {"order_id": "o1", "x": 1})
    assert out[2] == ("u", {"order_id": "o2"})
    assert out[10] == ("c", {"order_id": "o3"})


def test_route_keeps_allowed_tables_case_sensitively(spark):
    routed = cdc.route(cdc.images(feed(spark))).select("kafka_offset", "source_table").collect()
    assert sorted((r[0], r[1]) for r in routed) == [(1, "orders"), (2, "orders"), (7, "customers"), (10, "orders")]


def test_encode_then_decode_round_trips_landed_orders(spark, odd_dir):
    landed = read_landed(spark, odd_dir, ORDERS).drop("_offset", "load_date")
    encoded = cdc.encode(landed, ORDERS).withColumn("kafka_offset", F.monotonically_increasing_id())
    assert encoded.filter(~F.col("topic").eqNullSafe(F.lit("storefront.public.orders"))).count() == 0
    decoded = cdc.images(encoded).select(*cdc.image_columns(ORDERS))
    assert decoded.exceptAll(landed).count() == 0 and landed.exceptAll(decoded).count() == 0


def test_encode_keeps_nulls_and_key(spark):
    df = spark.createDataFrame([("o1", None, 5)], "order_id string, customer_id string, order_purchase_timestamp long")
    r = cdc.encode(df, ORDERS).first()
    value = json.loads(r["value"])
    assert json.loads(r["msg_key"]) == {"order_id": "o1"}
    assert value["payload"]["op"] == "r" and value["payload"]["before"] is None
    assert value["payload"]["after"] == {"order_id": "o1", "customer_id": None, "order_purchase_timestamp": 5}


def test_variant_projection_missing_field_is_null(spark, odd_dir):
    raw = pack(read_landed(spark, odd_dir, "products"), keep=("_offset",))
    out = project(raw, [("product_id", "text"), ("product_weight_g", "int"), ("product_color", "text")])
    assert out.filter(F.col("product_color").isNotNull()).count() == 0
    landed = read_landed(spark, odd_dir, "products").select("product_id", "product_weight_g", "_offset")
    assert out.drop("product_color").exceptAll(landed).count() == 0


def test_staging_from_raw_equals_staging_from_landed(spark, odd_dir):
    from orderlake.plans import staging
    from orderlake.schemas import SOURCE_TABLES
    from orderlake.streaming.autoload import raw_rows

    for t in SOURCE_TABLES:
        landed = read_landed(spark, odd_dir, t)
        raw = raw_rows(landed, t)
        a = staging.build_from_raw(t, raw)
        b = staging.build(t, landed)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, t.name


def test_encoding_staged_rows_then_staging_them_again_round_trips(spark, odd_dir):
    from orderlake.plans import staging
    from orderlake.schemas import BY_NAME

    for name in ("customers", "orders", "order_items"):
        t = BY_NAME[name]
        staged = staging.build(t, read_landed(spark, odd_dir, t))
        events = cdc.encode(staged, t).withColumn("kafka_offset", F.monotonically_increasing_id())
        wire = cdc.images(events).select(*cdc.image_columns(t), F.col("kafka_offset").alias("_offset"))
        again = staging.build(t, wire)
        assert again.exceptAll(staged).count() == 0 and staged.exceptAll(again).count() == 0, name


def test_numbers_read_as_integers_are_rounded(spark):
    from orderlake.operators.variant import read_field

    values = ["2.5", "-2.5", "7", '"8.5"', "null", '"x"', "99999999999"]
    v = spark.createDataFrame([(f'{{"n": {value}}}',) for value in values], "j string").select(F.parse_json("j").alias("v"))
    assert [row[0] for row in v.select(read_field(F.col("v"), "n", "int", strict=False)).collect()] == [3, -3, 7, 9, None, None, None]
