"""Products that customers buy together in one order."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import run_folder
from orderlake.sources.landed import read_landed
from orderlake.sources.tables import write_table

MIN_BASKETS = 3
TREE_BASKETS = 20_000  # for each task, so that its tree doesn't grow with the number of orders


def bought_together(items: DataFrame, min_baskets: int = MIN_BASKETS) -> DataFrame:
    """Sets of two or more products that at least `min_baskets` orders contain.

    A basket is an order's distinct products; repeated and later rows of an item count once, and rows
    without an order or product don't count.  `lift` is how many times as often the set is bought as it
    would be if its products had nothing to do with each other.

    Sets come from trees of common beginnings, grown apart for groups of products, so no basket is
    spread out into its pairs, and a product in most baskets costs no more than another.
    """
    spark = items.sparkSession
    bought = write_table(items.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct(), f"{run_folder(spark, 'bought_together')}/bought")
    total = bought.agg(F.count_distinct("order_id")).first()[0]
    shares = bought.groupBy("product_id").agg((F.count(F.lit(1)) / total).alias("share"), F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_baskets)
    # Products that are too rare are in no set, and a basket needs two others.
    baskets = bought.join(shares, "product_id", "left_semi").groupBy("order_id").agg(F.collect_list("product_id").alias("items")).where("size(items) > 1")
    baskets = write_table(baskets, f"{run_folder(spark, 'bought_together')}/baskets")
    n = baskets.count()
    if n < min_baskets:
        return spark.createDataFrame([], "products array<string>, baskets bigint, lift double")
    # as many groups of products, and so trees, as partitions
    baskets = baskets.repartition(max(spark.sparkContext.defaultParallelism, -(-n // TREE_BASKETS)))
    sets = FPGrowth(itemsCol="items", minSupport=(min_baskets - 0.5) / n, minConfidence=1.0).fit(baskets).freqItemsets
    sets = sets.where("size(items) > 1").select(F.array_sort("items").alias("products"), F.col("freq").alias("baskets"))
    return (
        sets.select("products", "baskets", F.explode("products").alias("product_id"))
        .join(shares, "product_id")
        .groupBy("products", "baskets")
        .agg((F.first("baskets") / total / F.product("share")).alias("lift"))
    )


def bought_together_job(spark: SparkSession, land_dir: str) -> DataFrame:
    return bought_together(read_landed(spark, land_dir, "order_items"))
