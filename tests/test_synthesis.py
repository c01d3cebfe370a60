"""Generated orders follow their profiles and do not depend on partitioning."""

from pyspark.sql import functions as F

from orderlake.plans import synthesis as Y
from orderlake.plans.staging import staged
from orderlake.schemas import ORDER_ITEMS


def test_generated_tables_follow_profiles(spark, sf_small):
    customers = staged(spark, sf_small, "customers")
    items = staged(spark, sf_small, "order_items")
    gen = Y.synthesize(spark, customers, items)
    orders, gen_items, payments = gen["orders"], gen["order_items"], gen["order_payments"]
    # every product is in its seller's catalog and every amount within its product's range
    pairs = Y.seller_products(items)
    assert gen_items.join(pairs, ["seller_id", "product_id"], "left_anti").count() == 0
    ranged = gen_items.join(Y.product_price_ranges(items), "product_id")
    bad = ranged.filter(
        (F.col("price") < F.col("min_price")) | (F.col("price") > F.col("max_price"))
        | (F.col("freight_value") < F.col("min_freight")) | (F.col("freight_value") > F.col("max_freight"))
    )
    assert bad.count() == 0
    # each payment equals its items' total; one payment per order with items
    totals = gen_items.groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("t"))
    assert payments.join(totals, "order_id").filter(F.col("payment_value") != F.col("t")).count() == 0
    assert payments.count() == totals.count() == orders.count()
    # draws stay within their ranges
    o = orders.select(
        F.min("order_purchase_timestamp"), F.max("order_purchase_timestamp"),
        F.max(F.timestamp_diff("SECOND", "order_purchase_timestamp", "order_approved_at")),
        F.min(F.timestamp_diff("SECOND", "order_approved_at", "order_estimated_delivery_date")),
        F.max(F.timestamp_diff("SECOND", "order_approved_at", "order_estimated_delivery_date")),
    ).first()
    assert o[0].year == 2025 and o[1] <= Y.PURCHASE_TO and o[2] <= 7200 and o[3] >= 6 * 86400 and o[4] <= 16 * 86400
    assert set(r[0] for r in payments.select("payment_installments").distinct().collect()) <= set(range(1, 7))


def test_generation_is_independent_of_partitioning(spark, sf_small):
    customers = staged(spark, sf_small, "customers")
    items = staged(spark, sf_small, "order_items")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(Y.synthesize(spark, customers, items)["order_payments"].collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(Y.synthesize(spark, customers.repartition(5), items.repartition(11))["order_payments"].collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b


def test_written_tables_are_valid(spark, sf_small):
    rows = {row.table_name: row for row in Y.order_synthesis(spark, sf_small).collect()}
    assert set(rows) == {"orders", "order_items", "order_payments"}
    assert all(row.rows > 0 and row.valid for row in rows.values())


def test_violations_are_counted(spark):
    # rows made up for the test: a repeated key, an order and a seller that don't exist, a missing price, a price too high
    ids = {name: name * 32 for name in "abcd"}
    rows = [("a", 1, "a", 1.0), ("a", 1, "a", 1.0), ("b", 1, "a", 1.0), ("a", 2, "c", 1.0), ("a", 3, "a", None), ("a", 4, "a", 1e6)]
    items = spark.createDataFrame([(ids[o], n, ids[s], price) for o, n, s, price in rows], "order_id string, order_item_id int, seller_id string, price double")
    parent = spark.createDataFrame([(ids["a"],)], "id string")
    count = lambda df: Y._violations(df, ORDER_ITEMS, ["order_id", "order_item_id"], [("order_id", parent, "id"), ("seller_id", parent, "id")]).first()[0]
    assert count(items) == 5 and count(items.limit(1)) == 0
