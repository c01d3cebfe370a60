"""Past states of customers, and sales by where a customer lived at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.money import SALES_SUM
from orderlake.plans import marts as M
from orderlake.plans import staging as S
from orderlake.schemas import CUSTOMERS
from orderlake.session import run_folder
from orderlake.sources.landed import read_landed
from orderlake.sources.tables import write_table

STATE = ["customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]


def customer_history(landed: DataFrame) -> DataFrame:
    """Every state the customer dimension has shown, with the load dates from which it did.

    On each load date a customer's newest row landed so far counts, as in staging: the greatest
    `updated_at`, NULL above all, ties to the highest `_offset`.  Neighbouring dates with the same
    state form one stretch, so a row that doesn't win opens none, and a state that comes back opens a
    new one.

    Rows are reduced to the best per customer and day before the shuffle, so a customer brings no more
    rows to a task than there are load dates.
    """
    rows = S.typed_rows(CUSTOMERS, landed, keep=("_offset", "load_date"))
    rank = F.struct(F.col("updated_at").isNull().alias("open"), "updated_at", "_offset", F.struct(*STATE).alias("state"))
    daily = rows.groupBy("customer_id", "load_date").agg(F.max(rank).alias("best"))
    days = Window.partitionBy("customer_id").orderBy("load_date")
    shown = daily.withColumn("state", F.max("best").over(days)["state"])
    return (
        shown.withColumn("before", F.lag("state").over(days))
        .where(~F.col("state").eqNullSafe(F.col("before")))
        .withColumn("valid_to", F.lead("load_date").over(days))
        .select("customer_id", "state.*", F.col("load_date").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))
    )


def sales_by_state_at_purchase(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Sales per state in which the customer lived when buying.

    `moved_sales` is the part that today's customer dimension reports under another state.  Purchases
    before a customer's first stretch take the first state, those without a date the current one, and
    those of unknown customers NULL.

    Sales are summed per customer and day, put in one order with the stretches, and take the last state
    before them, so no sale is compared with more than one stretch.
    """
    bought = sales.groupBy("customer_id", F.col("order_purchase_date").alias("day")).agg(
        F.count(F.lit(1)).alias("items"), F.coalesce(F.sum("price"), F.lit(0)).cast(SALES_SUM).alias("price")
    )
    states = history.where("customer_id is not null").select("customer_id", F.col("valid_from").alias("day"), F.struct("customer_state").alias("state"))
    order = Window.partitionBy("customer_id").orderBy(F.col("day").asc_nulls_last(), F.col("state").isNull())
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    state = lambda pick, window: pick("state", ignorenulls=True).over(window)
    placed = bought.unionByName(states, allowMissingColumns=True).select(
        "items",
        "price",
        F.coalesce(state(F.last, order.rowsBetween(Window.unboundedPreceding, 0)), state(F.first, whole))["customer_state"].alias("customer_state"),
        state(F.last, whole)["customer_state"].alias("current_state"),
    )
    moved = F.when(~F.col("customer_state").eqNullSafe(F.col("current_state")), F.col("price")).otherwise(0)
    return (
        placed.where("items is not null")
        .groupBy("customer_state")
        .agg(F.sum("items").alias("items"), F.sum("price").cast(SALES_SUM).alias("total_sales"), F.sum(moved).cast(SALES_SUM).alias("moved_sales"))
    )


def build_customer_history(spark: SparkSession, land_dir: str) -> DataFrame:
    """Write the customer history from the landed rows; return the written table."""
    return write_table(customer_history(read_landed(spark, land_dir, CUSTOMERS)), f"{run_folder(spark, 'customer_history')}/customer_history")


def sales_by_state_at_purchase_job(spark: SparkSession, land_dir: str) -> DataFrame:
    sales = M.fact_sales(*(S.staged(spark, land_dir, name) for name in ("order_items", "orders")))
    return sales_by_state_at_purchase(sales, customer_history(read_landed(spark, land_dir, CUSTOMERS)))


# Reference SQL (DuckDB) over the landed tables.

CUSTOMER_HISTORY_SQL = f"""
WITH typed AS ({S._duck_typed_with_landing(CUSTOMERS)}),
days AS (SELECT DISTINCT customer_id, load_date AS day FROM typed),
shown AS (SELECT d.day, t.* FROM days d JOIN typed t ON t.customer_id = d.customer_id AND t.load_date <= d.day
          QUALIFY row_number() OVER (PARTITION BY d.customer_id, d.day ORDER BY t.updated_at DESC NULLS FIRST, t._offset DESC) = 1),
marked AS (SELECT *, ({", ".join(STATE)}) AS state, lag(({", ".join(STATE)})) OVER (PARTITION BY customer_id ORDER BY day) AS before,
                  row_number() OVER (PARTITION BY customer_id ORDER BY day) AS n FROM shown)
SELECT customer_id, {", ".join(STATE)}, day AS valid_from, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS valid_to,
       lead(day) OVER (PARTITION BY customer_id ORDER BY day) IS NULL AS is_current
FROM marked WHERE n = 1 OR state IS DISTINCT FROM before"""

SALES_BY_STATE_AT_PURCHASE_SQL = f"""
WITH history AS ({CUSTOMER_HISTORY_SQL}),
sales AS ({M.FACT_SALES_SQL}),
firsts AS (SELECT customer_id, min(valid_from) AS first FROM history GROUP BY customer_id),
placed AS (
  SELECT s.price, h.customer_state, now.customer_state AS current_state
  FROM sales s LEFT JOIN firsts f USING (customer_id)
  LEFT JOIN history h ON h.customer_id = s.customer_id AND CASE WHEN s.order_purchase_date IS NULL THEN h.is_current
    ELSE h.valid_from <= greatest(s.order_purchase_date, f.first) AND (h.valid_to IS NULL OR h.valid_to > greatest(s.order_purchase_date, f.first)) END
  LEFT JOIN history now ON now.customer_id = s.customer_id AND now.is_current)
SELECT customer_state, count(*) AS items, CAST(coalesce(sum(price), 0) AS DECIMAL(20,2)) AS total_sales,
       CAST(coalesce(sum(price) FILTER (customer_state IS DISTINCT FROM current_state), 0) AS DECIMAL(20,2)) AS moved_sales
FROM placed GROUP BY customer_state"""
