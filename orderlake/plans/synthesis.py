"""Profiles of the real order data, and set-based generation of new orders from them.

The profiles are the key pools (customers, and sellers that have sold), the price and freight
range of every product, and each seller's catalog.  Generation draws every random choice from a
hash of (seed, purpose, row id) (see `orderlake.functions.draws`), so a seed gives the same rows
on any cluster layout, and picks pool members by joining a drawn index to an indexed pool rather
than by shipping the pool to the driver.  Pools are indexed by hash bucket: a count per bucket, a
running sum over that small table, and a row number inside each bucket, so no step sorts a whole
pool in one task and a seller with a huge catalog is spread over many buckets.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.draws import hex_id, uniform, uniform_int, weighted_choice
from orderlake.functions.money import CENTS
from orderlake.functions.times import ntz_literal
from orderlake.plans.quality import bound_violation
from orderlake.plans.staging import staged
from orderlake.plans.staging import staging_ctes as _ctes
from orderlake.schemas import ORDER_ITEMS, ORDER_PAYMENTS, ORDERS
from orderlake.session import run_folder
from orderlake.sources.tables import run_concurrently, write_table

SEED = 42
# Purchase times are drawn uniformly from this range, to the second (both ends inclusive).
PURCHASE_FROM = dt.datetime(2025, 1, 1, 0, 0, 0)
PURCHASE_TO = dt.datetime(2025, 12, 1, 23, 59, 59)
STATUSES = ("processing", "invoiced")
APPROVAL_MAX_SECONDS = 7200
ESTIMATE_DAYS = (6, 16)
SHIPPING_LIMIT_DAYS = (4, 6)
ITEMS_PER_ORDER = (1, 2)
# Instalment counts 1 to 6 and their relative weights (out of 105).
INSTALLMENTS = (1, 2, 3, 4, 5, 6)
INSTALLMENT_WEIGHTS = (62, 14, 11, 8, 6, 4)
POOL_BUCKETS = 1024
DAY = 86400


# ---------------------------------------------------------------------------------------------
# Profiles.


def customer_key_pool(customers: DataFrame) -> DataFrame:
    """Distinct customer ids that synthetic orders may draw from."""
    return customers.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()


def seller_key_pool(items: DataFrame) -> DataFrame:
    """Distinct ids of sellers that have sold something (whether or not the seller table has them)."""
    return items.select("seller_id").filter(F.col("seller_id").isNotNull()).distinct()


def product_price_ranges(items: DataFrame) -> DataFrame:
    """Lowest and highest price and freight ever charged per product."""
    return items.groupBy("product_id").agg(
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min("freight_value").alias("min_freight"),
        F.max("freight_value").alias("max_freight"),
    )


def seller_products(items: DataFrame) -> DataFrame:
    """Distinct (seller_id, product_id) pairs that occur in sales."""
    return (
        items.select("seller_id", "product_id")
        .filter(F.col("seller_id").isNotNull() & F.col("product_id").isNotNull())
        .distinct()
    )


def seller_catalog(items: DataFrame) -> DataFrame:
    """The distinct products each seller has sold, sorted by code point.

    Pairs are made distinct first (partial aggregation), so each list is built from distinct
    values only; a list is as long as the seller's catalog.
    """
    return seller_products(items).groupBy("seller_id").agg(F.sort_array(F.collect_list("product_id")).alias("product_ids"))


def indexed_pool(pool: DataFrame, key: str, group: str | None = None, buckets: int = POOL_BUCKETS) -> DataFrame:
    """Number pool members 0..n-1 (within `group` when given), deterministically.

    Returns the pool with `__idx` and, per group, `__size`.
    """
    grp = [group] if group else []
    b = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).alias("__bucket")
    with_bucket = pool.select(*grp, key, b)
    counts = with_bucket.groupBy(*grp, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    w_before = Window.partitionBy(*grp).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*grp)
    offsets = counts.select(
        *grp,
        "__bucket",
        F.coalesce(F.sum("__n").over(w_before), F.lit(0)).alias("__start"),
        F.sum("__n").over(w_all).alias("__size"),
    )
    inside = Window.partitionBy(*grp, "__bucket").orderBy(key)
    numbered = with_bucket.withColumn("__pos", F.row_number().over(inside) - 1)
    return numbered.join(offsets, on=[*grp, "__bucket"], how="inner").select(
        *grp, key, (F.col("__start") + F.col("__pos")).alias("__idx"), "__size"
    )


# ---------------------------------------------------------------------------------------------
# Generation.


def _seconds_after(ts, seconds) -> F.Column:
    return F.timestamp_add("SECOND", seconds, ts)


def synth_orders(
    customers_pool: DataFrame,
    n: int,
    seed: int = SEED,
    start: dt.datetime = PURCHASE_FROM,
    end: dt.datetime = PURCHASE_TO,
) -> DataFrame:
    """`n` new orders: a uniform customer from the pool, status processing or invoiced, a uniform
    purchase second in [start, end], approval 0-7,200 s later, an estimate 6-16 days after
    approval, and no delivery times."""
    spark = customers_pool.sparkSession
    pool = indexed_pool(customers_pool, "customer_id")
    span = int((end - start).total_seconds())
    rid = F.col("id")
    base = spark.range(n).select(
        rid,
        hex_id(seed, "order", rid).alias("order_id"),
        F.when(uniform(seed, "status", rid) < 0.5, F.lit(STATUSES[0])).otherwise(F.lit(STATUSES[1])).alias("order_status"),
        _seconds_after(ntz_literal(start), uniform_int(seed, "purchase", rid, 0, span)).alias(
            "order_purchase_timestamp"
        ),
        uniform_int(seed, "approval", rid, 0, APPROVAL_MAX_SECONDS).alias("__approve_s"),
        uniform_int(seed, "estimate", rid, ESTIMATE_DAYS[0] * DAY, ESTIMATE_DAYS[1] * DAY).alias("__estimate_s"),
        uniform(seed, "customer", rid).alias("__u_customer"),
    )
    size = pool.select("__size").limit(1)
    drawn = base.crossJoin(F.broadcast(size)).withColumn(
        "__idx", F.floor(F.col("__u_customer") * F.col("__size")).cast("bigint")
    )
    joined = drawn.join(pool.select("customer_id", "__idx"), on="__idx", how="inner")
    approved = _seconds_after(F.col("order_purchase_timestamp"), F.col("__approve_s"))
    return joined.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        approved.alias("order_approved_at"),
        F.lit(None).cast("timestamp_ntz").alias("order_delivered_carrier_date"),
        F.lit(None).cast("timestamp_ntz").alias("order_delivered_customer_date"),
        _seconds_after(approved, F.col("__estimate_s")).alias("order_estimated_delivery_date"),
    )


def _within(low, high, u) -> F.Column:
    """A two-decimal amount uniform in [low, high], rounded half up to the cent."""
    value = low.cast("double") + (high.cast("double") - low.cast("double")) * u
    return F.least(F.greatest(F.round(value, 2).cast(CENTS), low), high)


def synth_order_items(
    orders: DataFrame,
    sellers_pool: DataFrame,
    pairs: DataFrame,
    ranges: DataFrame,
    seed: int = SEED,
) -> DataFrame:
    """One or two items per order: a uniform seller from the pool, a uniform product from that
    seller's catalog, price and freight uniform within the product's range, and a shipping limit
    4-6 days after approval.  Orders whose items total 0 are dropped with their items.

    `pairs` holds the catalog as (seller_id, product_id) rows; sellers without a product in it
    cannot be drawn.
    """
    catalog = indexed_pool(pairs, "product_id", group="seller_id")
    sellers = indexed_pool(sellers_pool.join(pairs.select("seller_id").distinct(), "seller_id", "left_semi"), "seller_id")
    lo, hi = ITEMS_PER_ORDER
    per_order = orders.select(
        "order_id",
        "order_approved_at",
        uniform_int(seed, "item_count", F.col("order_id"), lo, hi).alias("__n"),
    )
    items = per_order.select(
        "order_id", "order_approved_at", F.explode(F.sequence(F.lit(1), F.col("__n").cast("int"))).alias("order_item_id")
    )
    rid = F.concat_ws("#", F.col("order_id"), F.col("order_item_id").cast("string"))
    size = sellers.select("__size").limit(1)
    drawn = items.withColumn("__rid", rid).crossJoin(F.broadcast(size)).withColumn(
        "__idx", F.floor(uniform(seed, "seller", F.col("__rid")) * F.col("__size")).cast("bigint")
    ).drop("__size")
    with_seller = drawn.join(sellers.select("seller_id", "__idx"), on="__idx", how="inner").drop("__idx")
    sizes = catalog.select("seller_id", "__size").distinct()
    with_size = with_seller.join(sizes, on="seller_id", how="inner").withColumn(
        "__idx", F.floor(uniform(seed, "product", F.col("__rid")) * F.col("__size")).cast("bigint")
    )
    with_product = with_size.join(catalog.select("seller_id", "product_id", "__idx"), on=["seller_id", "__idx"], how="inner")
    priced = with_product.join(ranges, on="product_id", how="inner").select(
        "order_id",
        F.col("order_item_id").cast("int").alias("order_item_id"),
        "product_id",
        "seller_id",
        _seconds_after(
            F.col("order_approved_at"),
            uniform_int(seed, "shipping", F.col("__rid"), SHIPPING_LIMIT_DAYS[0] * DAY, SHIPPING_LIMIT_DAYS[1] * DAY),
        ).alias("shipping_limit_date"),
        _within(F.col("min_price"), F.col("max_price"), uniform(seed, "price", F.col("__rid"))).alias("price"),
        _within(F.col("min_freight"), F.col("max_freight"), uniform(seed, "freight", F.col("__rid"))).alias("freight_value"),
    )
    zero = (
        priced.groupBy("order_id")
        .agg(F.sum(F.col("price") + F.col("freight_value")).alias("__total"))
        .filter(F.col("__total") == 0)
        .select("order_id")
    )
    return priced.join(zero, on="order_id", how="left_anti")


def synth_payments(items: DataFrame, seed: int = SEED) -> DataFrame:
    """One credit-card payment per order with items, worth its items' price plus freight, with
    1-6 instalments drawn with weights 62, 14, 11, 8, 6 and 4."""
    totals = items.groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("__total"))
    return totals.select(
        "order_id",
        F.lit(1).alias("payment_sequential"),
        F.lit("credit_card").alias("payment_type"),
        weighted_choice(seed, "installments", F.col("order_id"), list(INSTALLMENTS), list(INSTALLMENT_WEIGHTS))
        .cast("int")
        .alias("payment_installments"),
        F.col("__total").cast(CENTS).alias("payment_value"),
    )


# ---------------------------------------------------------------------------------------------
# Validation of generated tables against the source constraints.


def _violations(df: DataFrame, table, key, parents) -> F.Column:
    """A one-row DataFrame with the number of constraint violations of a generated table."""
    cols = [c for c in table.columns if c.name in df.columns]
    checks = []
    keyed = df.groupBy(*key).agg(F.count(F.lit(1)).alias("__c")).filter(F.col("__c") > 1).agg(
        F.count(F.lit(1)).alias("v")
    )
    checks.append(keyed)
    for col, parent, pcol in parents:
        missing = df.select(col).distinct().join(parent.select(F.col(pcol).alias(col)).distinct(), col, "left_anti")
        checks.append(missing.agg(F.count(F.lit(1)).alias("v")))
    row_checks = []
    for c in cols:
        if c.required:
            row_checks.append(F.count_if(F.col(c.name).isNull()))
        if c.money or c.exact_len is not None or c.max_len is not None:
            row_checks.append(F.count_if(F.coalesce(bound_violation(c.name, c), F.lit(False))))
    checks.append(df.agg(reduce(lambda a, b: a + b, row_checks).alias("v")))
    return reduce(lambda a, b: a.unionByName(b), checks).agg(F.sum("v").alias("v"))


def synthesize(spark: SparkSession, customers: DataFrame, items: DataFrame, seed: int = SEED) -> dict[str, DataFrame]:
    """Profiles, then orders, items and payments; orders whose items total 0 are left out of all three."""
    cpool = customer_key_pool(customers)
    n = cpool.count()
    orders = synth_orders(cpool, n, seed)
    gen_items = synth_order_items(orders, seller_key_pool(items), seller_products(items), product_price_ranges(items), seed)
    kept_orders = orders.join(gen_items.select("order_id").distinct(), on="order_id", how="left_semi")
    return {"orders": kept_orders, "order_items": gen_items, "order_payments": synth_payments(gen_items, seed)}


def written_profiles(spark: SparkSession, land_dir: str, out: str) -> dict[str, DataFrame]:
    """What synthetic orders are drawn from, each written once: customers, catalog (products per
    seller) and ranges (of prices)."""
    items = staged(spark, land_dir, "order_items")
    profiles = {"customers": customer_key_pool(staged(spark, land_dir, "customers")), "catalog": seller_products(items), "ranges": product_price_ranges(items)}
    return run_concurrently({name: (lambda df=df, name=name: write_table(df, f"{out}/profiles/{name}")) for name, df in profiles.items()})


def order_synthesis(spark: SparkSession, land_dir: str, seed: int = SEED) -> DataFrame:
    """Grow the order data set from its profiles, write the three synthetic tables, and report
    table_name, rows, and whether each table passes the source constraints.

    The profiles are written first, then the items; the kept orders and the payments are derived
    from the written items, so no step runs twice.
    """
    out = run_folder(spark, "order_synthesis")
    profiles = written_profiles(spark, land_dir, out)
    pool, catalog = profiles["customers"], profiles["catalog"]
    orders = synth_orders(pool, pool.count(), seed)
    gen_items = write_table(
        synth_order_items(orders, seller_key_pool(catalog), catalog, profiles["ranges"], seed),
        f"{out}/order_items",
    )
    written = run_concurrently(
        {
            "orders": lambda: write_table(
                orders.join(gen_items.select("order_id").distinct(), on="order_id", how="left_semi"), f"{out}/orders"
            ),
            "order_payments": lambda: write_table(synth_payments(gen_items, seed), f"{out}/order_payments"),
        }
    )
    written["order_items"] = gen_items
    orders_w, payments = written["orders"], written["order_payments"]
    item_totals = gen_items.groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("__t"))
    mismatch = payments.join(item_totals, "order_id", "full_outer").agg(
        F.count_if(~F.col("payment_value").eqNullSafe(F.col("__t").cast(CENTS))).alias("v")
    )
    checks = {
        "orders": _violations(orders_w, ORDERS, ["order_id"], [("customer_id", pool, "customer_id")]),
        "order_items": _violations(
            gen_items,
            ORDER_ITEMS,
            ["order_id", "order_item_id"],
            [("order_id", orders_w, "order_id"), ("seller_id", catalog, "seller_id"), ("product_id", catalog, "product_id")],
        ),
        "order_payments": _violations(payments, ORDER_PAYMENTS, ["order_id", "payment_sequential"], [("order_id", orders_w, "order_id")])
        .unionByName(mismatch)
        .agg(F.sum("v").alias("v")),
    }
    parts = [
        written[name].agg(F.count(F.lit(1)).alias("rows")).crossJoin(checks[name]).select(
            F.lit(name).alias("table_name"), "rows", (F.col("v") == 0).alias("valid")
        )
        for name in ("orders", "order_items", "order_payments")
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of landed tables.


def customer_key_pool_job(spark: SparkSession, land_dir: str) -> DataFrame:
    """Distinct staged customer ids."""
    return customer_key_pool(staged(spark, land_dir, "customers"))


def seller_key_pool_job(spark: SparkSession, land_dir: str) -> DataFrame:
    """Distinct sellers occurring in staged items."""
    return seller_key_pool(staged(spark, land_dir, "order_items"))


def product_price_ranges_job(spark: SparkSession, land_dir: str) -> DataFrame:
    """Price and freight range per product of the staged items."""
    return product_price_ranges(staged(spark, land_dir, "order_items"))


def seller_catalog_job(spark: SparkSession, land_dir: str) -> DataFrame:
    """Sorted list of distinct products per seller of the staged items."""
    return seller_catalog(staged(spark, land_dir, "order_items"))


def synth_orders_job(spark: SparkSession, land_dir: str, seed: int = SEED) -> DataFrame:
    """As many synthetic orders as there are staged customers."""
    pool = customer_key_pool(staged(spark, land_dir, "customers"))
    return synth_orders(pool, pool.count(), seed)


def synth_order_items_job(spark: SparkSession, land_dir: str, seed: int = SEED) -> DataFrame:
    """Items of the synthetic orders."""
    profiles = written_profiles(spark, land_dir, run_folder(spark, "synth_order_items"))
    orders = synth_orders(profiles["customers"], profiles["customers"].count(), seed)
    return synth_order_items(orders, seller_key_pool(profiles["catalog"]), profiles["catalog"], profiles["ranges"], seed)


def synth_payments_job(spark: SparkSession, land_dir: str, seed: int = SEED) -> DataFrame:
    """Payments of the synthetic orders."""
    return synth_payments(synth_order_items_job(spark, land_dir, seed), seed)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the profiles, over the landed tables through staging.


CUSTOMER_KEY_POOL_SQL = _ctes("customers") + " SELECT DISTINCT customer_id FROM stg_customers WHERE customer_id IS NOT NULL"
SELLER_KEY_POOL_SQL = _ctes("order_items") + " SELECT DISTINCT seller_id FROM stg_order_items WHERE seller_id IS NOT NULL"
PRODUCT_PRICE_RANGES_SQL = _ctes("order_items") + """
SELECT product_id, min(price) AS min_price, max(price) AS max_price,
       min(freight_value) AS min_freight, max(freight_value) AS max_freight
FROM stg_order_items GROUP BY product_id"""
SELLER_CATALOG_SQL = _ctes("order_items") + """
SELECT seller_id, list_sort(list(DISTINCT product_id)) AS product_ids
FROM stg_order_items WHERE seller_id IS NOT NULL AND product_id IS NOT NULL GROUP BY seller_id"""
