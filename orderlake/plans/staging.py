"""Staging: typed, de-duplicated copies of the nine source tables.

Each landed row is typed by its table's description: text stays exactly as landed, microsecond
integers and ISO strings become `timestamp_ntz` in UTC, and money becomes exact decimals.  Then

* upsert tables (customers, sellers, products, orders) keep the newest version of each key:
  greatest cursor first, a NULL cursor ranking above every value, ties to the highest `_offset`;
* append tables (items, payments, reviews) and rebuilt tables (geolocations, translations)
  remove exact repeats only, so re-delivered and replayed rows collapse.

Incremental refreshes read the high-water mark from the existing target, keep source rows strictly
past it, and then upsert by key or append.  Late rows stamped at or below the mark are lost, as
in a daily warehouse load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.times import iso_to_ntz, micros_to_ntz
from orderlake.functions.typing import typed
from orderlake.operators.dedup import distinct_rows, latest_by_key, newest_first
from orderlake.operators.incremental import high_water_filter, high_water_mark, upsert
from orderlake.operators.variant import read_field
from orderlake.schemas import (
    BY_NAME,
    CATEGORY_TRANSLATION,
    CUSTOMERS,
    GEOLOCATIONS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    STAGING_NAME,
    SourceTable,
)
from orderlake.session import run_folder
from orderlake.sources.landed import read_landed
from orderlake.sources.tables import Warehouse, new_run_id, write_table

# First daily run of the two-run incremental jobs: rows landed on or before this day.
FIRST_RUN_THROUGH = dt.date(2018, 6, 30)


def staged_columns(table: SourceTable) -> list[str]:
    return table.field_names


def cursor_of(table: SourceTable, strict: bool = False) -> Column:
    """When a landed row last changed.  An order's is updated_at when an update image has it, else
    created_at."""
    if table is ORDERS:
        return F.coalesce(micros_to_ntz(F.col("updated_at")), iso_to_ntz(F.col("created_at"), strict))
    return iso_to_ntz(F.col(table.cursor), strict)


def typed_rows(
    table: SourceTable,
    landed: DataFrame,
    strict: bool = True,
    payment_scale: int = 0,
    keep: tuple[str, ...] = ("_offset",),
) -> DataFrame:
    """Landed rows typed for staging, plus the `keep` columns the landed rows have."""
    cols = []
    for c in table.columns:
        if table is ORDERS and c.name == "updated_at":
            cols.append(cursor_of(table, strict).alias("updated_at"))
        else:
            cols.append(typed(F.col(c.name), c.kind, strict=strict, payment_scale=payment_scale).alias(c.name))
    cols += [F.col(k) for k in keep if k in landed.columns]
    return landed.select(*cols)


def newest_per_key(table: SourceTable, rows: DataFrame) -> DataFrame:
    """The newest typed row per key of an upsert table, without `_offset`."""
    order = [newest_first(table.cursor, nulls_first=True)]
    if "_offset" in rows.columns:
        order.append(F.col("_offset").desc())
    return latest_by_key(rows, table.key, order).select(*staged_columns(table))


def build(table: SourceTable | str, landed: DataFrame, strict: bool = True, payment_scale: int = 0) -> DataFrame:
    """First (full) build of one staging table from all its landed rows."""
    t = BY_NAME[table] if isinstance(table, str) else table
    rows = typed_rows(t, landed, strict=strict, payment_scale=payment_scale)
    if t.mode == "upsert":
        return newest_per_key(t, rows)
    return distinct_rows(rows, staged_columns(t))


def maybe_past(table: SourceTable, mark: dt.datetime) -> Column:
    """A test of landed rows that lets all rows past `mark` through, and few others.

    Staged cursors are computed, so a filter on them can't skip anything in the files.  This one
    compares the landed fields themselves: ISO text sorts by time down to the second.
    """
    second = F.lit(mark.isoformat(timespec="seconds"))
    if table is not ORDERS:
        return F.col(table.cursor) >= second
    micros = (mark - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    return (F.col("updated_at") > micros) | (F.col("updated_at").isNull() & (F.col("created_at") >= second))


def rows_past(table: SourceTable, landed: DataFrame, mark: dt.datetime, strict: bool = True, payment_scale: int = 0) -> DataFrame:
    """Typed landed rows that changed after `mark`; old rows are skipped in the scan where they can be."""
    if "changed_at" in landed.columns:
        landed = high_water_filter(landed, "changed_at", mark)
    elif strict:  # other spellings of a time, which don't sort as text, are only read without it
        landed = landed.filter(maybe_past(table, mark))
    return high_water_filter(typed_rows(table, landed, strict, payment_scale), table.cursor, mark)


def refresh(
    table: SourceTable | str,
    target: DataFrame | None,
    landed: DataFrame,
    strict: bool = True,
    payment_scale: int = 0,
) -> tuple[DataFrame, DataFrame | None]:
    """One incremental load.  Returns (new table content, rows to append or None).

    The second element is set for append tables past their first run: those rows are all that
    needs writing.  Otherwise the first element is a complete new version of the table.
    """
    t = BY_NAME[table] if isinstance(table, str) else table
    if t.mode == "rebuild":
        return build(t, landed, strict, payment_scale), None
    mark = high_water_mark(target, t.cursor)
    if mark is None:
        return build(t, landed, strict, payment_scale), None
    rows = rows_past(t, landed, mark, strict, payment_scale)
    if t.mode == "upsert":
        return upsert(target, newest_per_key(t, rows), t.key), None
    new_rows = distinct_rows(rows, staged_columns(t))
    return target.unionByName(new_rows), new_rows


# ---------------------------------------------------------------------------------------------
# Staging models as DataFrame functions.


def stg_customers(landed: DataFrame) -> DataFrame:
    return build(CUSTOMERS, landed)


def stg_sellers(landed: DataFrame) -> DataFrame:
    return build(SELLERS, landed)


def stg_products(landed: DataFrame) -> DataFrame:
    return build(PRODUCTS, landed)


def stg_orders(landed: DataFrame) -> DataFrame:
    return build(ORDERS, landed)


def stg_order_items(landed: DataFrame) -> DataFrame:
    return build(ORDER_ITEMS, landed)


def stg_order_payments(landed: DataFrame, scale: int = 0) -> DataFrame:
    return build(ORDER_PAYMENTS, landed, payment_scale=scale)


def stg_order_reviews(landed: DataFrame) -> DataFrame:
    return build(ORDER_REVIEWS, landed)


def stg_geolocations(landed: DataFrame) -> DataFrame:
    return build(GEOLOCATIONS, landed)


def stg_category_translation(landed: DataFrame) -> DataFrame:
    return build(CATEGORY_TRANSLATION, landed)


def staged(spark: SparkSession, land_dir: str, name: str) -> DataFrame:
    """A staging table built in full from the landed tables in `land_dir` (not written)."""
    return build(BY_NAME[name], read_landed(spark, land_dir, name))


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of landed tables.


def _write_staging_job(spark: SparkSession, land_dir: str, source: str) -> DataFrame:
    out = run_folder(spark, STAGING_NAME[source])
    return write_table(staged(spark, land_dir, source), f"{out}/{STAGING_NAME[source]}")


def build_stg_customers(spark: SparkSession, land_dir: str) -> DataFrame:
    """Write stg_customers built in full from `land_dir`; return the written table."""
    return _write_staging_job(spark, land_dir, "customers")


def build_stg_sellers(spark: SparkSession, land_dir: str) -> DataFrame:
    """Write stg_sellers built in full from `land_dir`; return the written table."""
    return _write_staging_job(spark, land_dir, "sellers")


def build_stg_products(spark: SparkSession, land_dir: str) -> DataFrame:
    """Write stg_products built in full from `land_dir`; return the written table."""
    return _write_staging_job(spark, land_dir, "products")


def build_stg_orders(spark: SparkSession, land_dir: str) -> DataFrame:
    """Write stg_orders built in full from `land_dir`; return the written table."""
    return _write_staging_job(spark, land_dir, "orders")


def build_stg_order_items(spark: SparkSession, land_dir: str) -> DataFrame:
    """Write stg_order_items built in full from `land_dir`; return the written table."""
    return _write_staging_job(spark, land_dir, "order_items")


def build_stg_order_payments(spark: SparkSession, land_dir: str) -> DataFrame:
    """Write stg_order_payments built in full from `land_dir`; return the written table."""
    return _write_staging_job(spark, land_dir, "order_payments")


def build_stg_order_reviews(spark: SparkSession, land_dir: str) -> DataFrame:
    """Write stg_order_reviews built in full from `land_dir`; return the written table."""
    return _write_staging_job(spark, land_dir, "order_reviews")


def build_stg_geolocations(spark: SparkSession, land_dir: str) -> DataFrame:
    """Write stg_geolocations built in full from `land_dir`; return the written table."""
    return _write_staging_job(spark, land_dir, "geolocations")


def build_stg_category_translation(spark: SparkSession, land_dir: str) -> DataFrame:
    """Write stg_category_translation built in full from `land_dir`; return the written table."""
    return _write_staging_job(spark, land_dir, "product_category_name_translation")


def refresh_into(
    warehouse: Warehouse, table: SourceTable, landed: DataFrame, run_id: str, payment_scale: int = 0, strict: bool = True
) -> DataFrame:
    """One daily staging load of `table` into `warehouse`; returns the table after the load.

    The mark is read from the table's current content in the warehouse.  Append tables get a new
    run folder holding only the new rows; other tables get a complete new version.
    """
    name = STAGING_NAME[table.name]
    append_table = table.mode == "append"
    target = warehouse.read(name, append=append_table)
    content, new_rows = refresh(table, target, landed, strict, payment_scale)
    if new_rows is not None:
        warehouse.append_run(new_rows, name, run_id)
        return warehouse.read(name, append=True)
    if append_table:
        # Without a mark the build is complete: of an existing table's rows, none is added again.
        warehouse.append_run(content if target is None else content.subtract(target), name, run_id)
        return warehouse.read(name, append=True)
    return warehouse.write_version(content, name, run_id)


def two_daily_loads(spark: SparkSession, land_dir: str, source: str, through: dt.date = FIRST_RUN_THROUGH) -> DataFrame:
    """Run the daily load of one staging table twice into a new warehouse and return the result.

    Run 1 starts from an empty target with the rows landed on or before `through`; run 2 sees
    every landed row and loads what passes the mark left by run 1.
    """
    table = BY_NAME[source]
    warehouse = Warehouse(spark, run_folder(spark, f"{STAGING_NAME[source]}_incremental"))
    landed = read_landed(spark, land_dir, table)
    refresh_into(warehouse, table, landed.filter(F.col("load_date") <= F.lit(through)), new_run_id())
    return refresh_into(warehouse, table, landed, new_run_id())


def incremental_stg_customers(spark: SparkSession, land_dir: str) -> DataFrame:
    """stg_customers after a first daily load through 2018-06-30 and a second over all rows."""
    return two_daily_loads(spark, land_dir, "customers")


def incremental_stg_sellers(spark: SparkSession, land_dir: str) -> DataFrame:
    """stg_sellers after a first daily load through 2018-06-30 and a second over all rows."""
    return two_daily_loads(spark, land_dir, "sellers")


def incremental_stg_products(spark: SparkSession, land_dir: str) -> DataFrame:
    """stg_products after a first daily load through 2018-06-30 and a second over all rows."""
    return two_daily_loads(spark, land_dir, "products")


def incremental_stg_orders(spark: SparkSession, land_dir: str) -> DataFrame:
    """stg_orders after a first daily load through 2018-06-30 and a second over all rows."""
    return two_daily_loads(spark, land_dir, "orders")


def incremental_stg_order_items(spark: SparkSession, land_dir: str) -> DataFrame:
    """stg_order_items after a first daily load through 2018-06-30 and a second over all rows."""
    return two_daily_loads(spark, land_dir, "order_items")


def incremental_stg_order_payments(spark: SparkSession, land_dir: str) -> DataFrame:
    """stg_order_payments after a first daily load through 2018-06-30 and a second over all rows."""
    return two_daily_loads(spark, land_dir, "order_payments")


def incremental_stg_order_reviews(spark: SparkSession, land_dir: str) -> DataFrame:
    """stg_order_reviews after a first daily load through 2018-06-30 and a second over all rows."""
    return two_daily_loads(spark, land_dir, "order_reviews")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the full builds, over the landed tables as views under their names.

_DUCK_TYPE = {
    "text": "{c}",
    "int": "CAST({c} AS INTEGER)",
    "bool": "CAST({c} AS BOOLEAN)",
    "double": "CAST({c} AS DOUBLE)",
    "iso": "CAST(strptime({c}, '%Y-%m-%dT%H:%M:%S.%fZ') AS TIMESTAMP)",
    "micros": "make_timestamp({c})",
    "cents": "CAST({c} AS DECIMAL(10,2))",
    "whole": "CAST({c} AS DECIMAL(38,0))",
}


def _duck_typed_select(table: SourceTable) -> str:
    cols = []
    for c in table.columns:
        if table is ORDERS and c.name == "updated_at":
            cols.append(
                "coalesce(make_timestamp(updated_at), "
                "CAST(strptime(created_at, '%Y-%m-%dT%H:%M:%S.%fZ') AS TIMESTAMP)) AS updated_at"
            )
        else:
            cols.append(_DUCK_TYPE[c.kind].format(c=c.name) + f" AS {c.name}")
    return ", ".join(cols)


def _duck_staging_sql(table: SourceTable) -> str:
    names = ", ".join(table.field_names)
    typed_sql = f"SELECT {_duck_typed_select(table)}{', _offset' if table.landing_columns else ''} FROM {table.landed}"
    if table.mode == "upsert":
        keys = ", ".join(table.key)
        return (
            f"SELECT {names} FROM (SELECT *, row_number() OVER (PARTITION BY {keys} "
            f"ORDER BY {table.cursor} DESC NULLS FIRST, _offset DESC) AS rn FROM ({typed_sql})) WHERE rn = 1"
        )
    return f"SELECT DISTINCT {names} FROM ({typed_sql})"


STG_CUSTOMERS_SQL = _duck_staging_sql(CUSTOMERS)
STG_SELLERS_SQL = _duck_staging_sql(SELLERS)
STG_PRODUCTS_SQL = _duck_staging_sql(PRODUCTS)
STG_ORDERS_SQL = _duck_staging_sql(ORDERS)
STG_ORDER_ITEMS_SQL = _duck_staging_sql(ORDER_ITEMS)
STG_ORDER_PAYMENTS_SQL = _duck_staging_sql(ORDER_PAYMENTS)
STG_ORDER_REVIEWS_SQL = _duck_staging_sql(ORDER_REVIEWS)
STG_GEOLOCATIONS_SQL = _duck_staging_sql(GEOLOCATIONS)
STG_CATEGORY_TRANSLATION_SQL = _duck_staging_sql(CATEGORY_TRANSLATION)


def staging_ctes(*sources: str) -> str:
    """A WITH list defining the named staging tables from their reference SQL."""
    sql = {
        "customers": STG_CUSTOMERS_SQL,
        "sellers": STG_SELLERS_SQL,
        "products": STG_PRODUCTS_SQL,
        "orders": STG_ORDERS_SQL,
        "order_items": STG_ORDER_ITEMS_SQL,
        "order_payments": STG_ORDER_PAYMENTS_SQL,
        "order_reviews": STG_ORDER_REVIEWS_SQL,
        "geolocations": STG_GEOLOCATIONS_SQL,
        "product_category_name_translation": STG_CATEGORY_TRANSLATION_SQL,
    }
    return "WITH " + ",\n".join(f"{STAGING_NAME[s]} AS ({sql[s]})" for s in sources)


# Reference SQL (DuckDB) for two daily loads: the first over rows landed on or before the cut
# date, the second over all rows, past the mark the first left.


def _duck_typed_with_landing(table: SourceTable) -> str:
    return f"SELECT {_duck_typed_select(table)}, _offset, load_date FROM {table.landed}"


def _duck_newest(table: SourceTable, source: str) -> str:
    keys = ", ".join(table.key)
    names = ", ".join(table.field_names)
    return (
        f"SELECT {names} FROM (SELECT *, row_number() OVER (PARTITION BY {keys} "
        f"ORDER BY {table.cursor} DESC NULLS FIRST, _offset DESC) AS rn FROM {source}) WHERE rn = 1"
    )


def duck_two_loads_ctes(table: SourceTable, cut: dt.date = FIRST_RUN_THROUGH, prefix: str = "", typed_sql: str = "") -> str:
    """CTEs `{prefix}run1` and `{prefix}run2`: the table after the first and the second load.
    `typed_sql` gives the typed rows if they are more than the landed ones."""
    p = prefix
    names = ", ".join(table.field_names)
    typed_sql = typed_sql or _duck_typed_with_landing(table)
    first = f"(SELECT * FROM {p}typed WHERE load_date <= DATE '{cut.isoformat()}')"
    passed = f"(SELECT t.* FROM {p}typed t, {p}mark WHERE {p}mark.m IS NULL OR t.{table.cursor} > {p}mark.m)"
    if table.mode == "upsert":
        keys_match = " AND ".join(f"c.{k} = r.{k}" for k in table.key)
        return (
            f"{p}typed AS ({typed_sql}),\n"
            f"{p}run1 AS ({_duck_newest(table, first)}),\n"
            f"{p}mark AS (SELECT max({table.cursor}) AS m FROM {p}run1),\n"
            f"{p}changes AS ({_duck_newest(table, passed)}),\n"
            f"{p}run2 AS (SELECT * FROM {p}run1 r WHERE NOT EXISTS (SELECT 1 FROM {p}changes c WHERE {keys_match}) "
            f"UNION ALL SELECT * FROM {p}changes)"
        )
    return (
        f"{p}typed AS ({typed_sql}),\n"
        f"{p}run1 AS (SELECT DISTINCT {names} FROM {first}),\n"
        f"{p}mark AS (SELECT max({table.cursor}) AS m FROM {p}run1),\n"
        f"{p}new_rows AS (SELECT DISTINCT {names} FROM {passed}),\n"
        f"{p}run2 AS (SELECT * FROM {p}run1 UNION ALL SELECT * FROM {p}new_rows)"
    )


def _duck_two_loads_sql(table: SourceTable) -> str:
    return "WITH " + duck_two_loads_ctes(table) + f"\nSELECT {', '.join(table.field_names)} FROM run2"


STG_CUSTOMERS_INCREMENTAL_SQL = _duck_two_loads_sql(CUSTOMERS)
STG_SELLERS_INCREMENTAL_SQL = _duck_two_loads_sql(SELLERS)
STG_PRODUCTS_INCREMENTAL_SQL = _duck_two_loads_sql(PRODUCTS)
STG_ORDERS_INCREMENTAL_SQL = _duck_two_loads_sql(ORDERS)
STG_ORDER_ITEMS_INCREMENTAL_SQL = _duck_two_loads_sql(ORDER_ITEMS)
STG_ORDER_PAYMENTS_INCREMENTAL_SQL = _duck_two_loads_sql(ORDER_PAYMENTS)
STG_ORDER_REVIEWS_INCREMENTAL_SQL = _duck_two_loads_sql(ORDER_REVIEWS)


# ---------------------------------------------------------------------------------------------
# Staging from the raw layer, where each landed row is one semi-structured value `v`.


def wire_from_raw(table: SourceTable | str, raw: DataFrame, strict: bool = True) -> DataFrame:
    """The table's wire fields read out of raw rows (`v`, `_offset`).

    Field paths are case-sensitive; an absent field is NULL and fields the table does not declare
    are ignored.  A value that does not fit its wire type fails the job when `strict`, else it
    becomes NULL.
    """
    t = BY_NAME[table] if isinstance(table, str) else table
    cols = [read_field(F.col("v"), c.name, c.wire, strict).alias(c.name) for c in t.columns]
    return raw.select(*cols, *[c for c in ("_offset", "load_date", "changed_at") if c in raw.columns])


def build_from_raw(table: SourceTable | str, raw: DataFrame, strict: bool = True, payment_scale: int = 0) -> DataFrame:
    """First build of a staging table from its raw semi-structured rows."""
    return build(table, wire_from_raw(table, raw, strict), strict=strict, payment_scale=payment_scale)
