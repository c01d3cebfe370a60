"""Deleted keys that are still served, on events and rows made up for the tests."""

import datetime as dt
import json

from orderlake.plans.deletes import KEYED, deleted_keys, source_delete_audit
from orderlake.schemas import CHANGE_FEED_SCHEMA


def test_last_event_per_key_decides(spark):
    events = [
        ("customers", "d", {"customer_id": "gone"}), ("customers", "d", {"customer_id": "back"}), ("customers", "c", {"customer_id": "back"}),
        ("customers", "d", {"customer_id": "Gone"}), ("customers", "d", {"customer_id": None}), ("customers", None, {"customer_id": "gone"}),
        ("order_items", "d", {"order_id": "o1", "order_item_id": 2}), ("order_items", "d", {"order_id": "o1"}), ("orders", "d", {"order_id": "o1"}),
        ("orders", "u", {"order_id": "o2"}), ("geolocations", "d", {"geolocation_zip_code_prefix": "1"}),
    ]
    time = dt.datetime(2018, 10, 18)
    rows = [
        (n, f"shop.{table}", 0, None, json.dumps({"op": op, "before": key if op == "d" else None, "after": None if op == "d" else key}), time + dt.timedelta(hours=n))
        for n, (table, op, key) in enumerate(events)
    ]
    rows += [(90, "shop.customers", 0, None, None, time), (91, "shop.customers", 0, None, "{broken", time)]
    deleted = deleted_keys(spark.createDataFrame(rows, CHANGE_FEED_SCHEMA))
    assert {(r.source_table, *r.key) for r in deleted.collect()} == {("customers", "gone"), ("customers", "Gone"), ("order_items", "o1", "2"), ("orders", "o1")}

    staged = {t.name: spark.createDataFrame([], t.wire_schema()) for t in KEYED}
    staged["customers"] = spark.createDataFrame([("gone",), ("back",)], "customer_id string")
    staged["orders"] = spark.createDataFrame([("o1", "gone"), ("o2", "gone"), ("o3", None)], "order_id string, customer_id string")
    items = [("o1", 1), ("o1", 2), ("o1", 2), ("o2", 2)]
    staged["order_items"] = spark.createDataFrame([(*i, "p", "s") for i in items], "order_id string, order_item_id int, product_id string, seller_id string")
    found = {tuple(row) for row in source_delete_audit(deleted, staged).collect()}
    assert found == {("customers", "gone", time, 2), ("orders", "o1", time + dt.timedelta(hours=8), 3), ("order_items", "o1|2", time + dt.timedelta(hours=6), 0)}
