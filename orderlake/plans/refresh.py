"""The warehouse jobs: full builds, the daily refresh, backfills and their audits.

A daily run loads all nine staging tables first (each independently), then rebuilds the five
dimensions and refreshes the two facts from the staged tables.  Every table a run writes goes
into the warehouse as a new run folder (see `orderlake.sources.tables`), so a run never
overwrites what it reads and a failed run leaves the previous state intact.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.times import ntz_literal
from orderlake.operators.dedup import latest_by_key, newest_first
from orderlake.operators.incremental import high_water_mark
from orderlake.plans import marts as M
from orderlake.plans import staging as S
from orderlake.schemas import BY_NAME, ORDERS, SOURCE_TABLES, STAGING_NAME
from orderlake.session import ensure_checkpoint_dir, run_folder
from orderlake.sources.landed import read_all_landed, read_landed
from orderlake.sources.tables import Warehouse, new_run_id, run_concurrently, write_table
from orderlake.sources.versioned import VersionedTable

DIMENSIONS = ("dim_customers", "dim_sellers", "dim_dates", "dim_orders", "dim_products")
FACTS = ("fact_sales", "fact_payments")
MARTS = DIMENSIONS + FACTS


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name and rows for each table, as one DataFrame (counted by Spark, not the driver)."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def build_staging(spark: SparkSession, landed: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The nine staging tables built in full (plans, not yet written)."""
    return {STAGING_NAME[t.name]: S.build(t, landed[t.name]) for t in SOURCE_TABLES}


def build_marts(spark: SparkSession, stg: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven marts built in full from staged tables (plans, not yet written)."""
    return {
        "dim_customers": M.dim_customers(stg["stg_customers"]),
        "dim_sellers": M.dim_sellers(stg["stg_sellers"]),
        "dim_dates": M.dim_dates(spark),
        "dim_orders": M.dim_orders(stg["stg_orders"], stg["stg_order_payments"], stg["stg_order_reviews"]),
        "dim_products": M.dim_products(stg["stg_products"], stg["stg_category_translation"]),
        "fact_sales": M.fact_sales(stg["stg_order_items"], stg["stg_orders"]),
        "fact_payments": M.fact_payments(stg["stg_order_payments"], stg["stg_orders"]),
    }


def write_all(tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write each table under `root/<name>` (independent tables side by side) and return the
    written tables."""
    return run_concurrently({name: (lambda df=df, name=name: write_table(df, f"{root}/{name}")) for name, df in tables.items()})


def staging_full_build(spark: SparkSession, land_dir: str) -> DataFrame:
    """First build of all nine staging tables, written to a new folder; returns their row counts."""
    root = run_folder(spark, "staging_full_build")
    written = write_all(build_staging(spark, read_all_landed(spark, land_dir)), root)
    return row_counts(written)


def marts_full_build(spark: SparkSession, land_dir: str) -> DataFrame:
    """Write staging in full, then (only after all of it is written) the seven marts.

    Returns the row count of each mart.
    """
    root = run_folder(spark, "marts_full_build")
    staged = write_all(build_staging(spark, read_all_landed(spark, land_dir)), f"{root}/staging")
    written = write_all(build_marts(spark, staged), f"{root}/marts")
    return row_counts(written)


def _mart_job(spark: SparkSession, land_dir: str, name: str) -> DataFrame:
    needs = {
        "dim_customers": ["customers"],
        "dim_sellers": ["sellers"],
        "dim_dates": [],
        "dim_orders": ["orders", "order_payments", "order_reviews"],
        "dim_products": ["products", "product_category_name_translation"],
        "fact_sales": ["order_items", "orders"],
        "fact_payments": ["order_payments", "orders"],
    }[name]
    stg = {STAGING_NAME[s]: S.staged(spark, land_dir, s) for s in needs}
    marts = {
        "dim_customers": lambda: M.dim_customers(stg["stg_customers"]),
        "dim_sellers": lambda: M.dim_sellers(stg["stg_sellers"]),
        "dim_dates": lambda: M.dim_dates(spark),
        "dim_orders": lambda: M.dim_orders(stg["stg_orders"], stg["stg_order_payments"], stg["stg_order_reviews"]),
        "dim_products": lambda: M.dim_products(stg["stg_products"], stg["stg_category_translation"]),
        "fact_sales": lambda: M.fact_sales(stg["stg_order_items"], stg["stg_orders"]),
        "fact_payments": lambda: M.fact_payments(stg["stg_order_payments"], stg["stg_orders"]),
    }
    return write_table(marts[name](), f"{run_folder(spark, name)}/{name}")


def build_dim_customers(spark: SparkSession, land_dir: str) -> DataFrame:
    """Write dim_customers from staged customers; return the written table."""
    return _mart_job(spark, land_dir, "dim_customers")


def build_dim_sellers(spark: SparkSession, land_dir: str) -> DataFrame:
    """Write dim_sellers from staged sellers; return the written table."""
    return _mart_job(spark, land_dir, "dim_sellers")


def build_dim_dates(spark: SparkSession, land_dir: str) -> DataFrame:
    """Write the calendar dimension; return the written table."""
    return _mart_job(spark, land_dir, "dim_dates")


def build_dim_orders(spark: SparkSession, land_dir: str) -> DataFrame:
    """Write dim_orders from staged orders, payments and reviews; return the written table."""
    return _mart_job(spark, land_dir, "dim_orders")


def build_dim_products(spark: SparkSession, land_dir: str) -> DataFrame:
    """Write dim_products from staged products and translations; return the written table."""
    return _mart_job(spark, land_dir, "dim_products")


def build_fact_sales(spark: SparkSession, land_dir: str) -> DataFrame:
    """Write fact_sales from staged items and orders; return the written table."""
    return _mart_job(spark, land_dir, "fact_sales")


def build_fact_payments(spark: SparkSession, land_dir: str) -> DataFrame:
    """Write fact_payments from staged payments and orders; return the written table."""
    return _mart_job(spark, land_dir, "fact_payments")


# ---------------------------------------------------------------------------------------------
# Daily runs.


def daily_run(
    spark: SparkSession,
    warehouse: Warehouse,
    landed: dict[str, DataFrame],
    run_id: str | None = None,
    tables=None,
    marts=MARTS,
    strict: bool = True,
) -> dict[str, DataFrame]:
    """One daily run: incremental staging of the given source tables, then the given marts.

    Unless `strict`, values that can't be read become NULL and stop nothing.
    Dimensions are rebuilt; facts are refreshed against their current content.  Returns every
    table of the warehouse as it stands after the run.
    """
    run_id = run_id or new_run_id()
    chosen = [t for t in SOURCE_TABLES if tables is None or t.name in tables]
    stg = run_concurrently(
        {STAGING_NAME[t.name]: (lambda t=t: S.refresh_into(warehouse, t, landed[t.name], run_id, strict=strict)) for t in chosen}
    )

    def mart(name: str) -> DataFrame:
        if name == "fact_sales":
            df = M.fact_sales_incremental(stg["stg_order_items"], stg["stg_orders"], warehouse.current(name))
        elif name == "fact_payments":
            df = M.fact_payments_incremental(stg["stg_order_payments"], stg["stg_orders"], warehouse.current(name))
        elif name == "dim_dates":
            df = M.dim_dates(spark)
        else:
            df = build_marts_one(spark, name, stg)
        return warehouse.write_version(df, name, run_id)

    out = dict(stg)
    out.update(run_concurrently({name: (lambda name=name: mart(name)) for name in marts}))
    return out


def build_marts_one(spark: SparkSession, name: str, stg: dict[str, DataFrame]) -> DataFrame:
    if name == "dim_customers":
        return M.dim_customers(stg["stg_customers"])
    if name == "dim_sellers":
        return M.dim_sellers(stg["stg_sellers"])
    if name == "dim_orders":
        return M.dim_orders(stg["stg_orders"], stg["stg_order_payments"], stg["stg_order_reviews"])
    if name == "dim_products":
        return M.dim_products(stg["stg_products"], stg["stg_category_translation"])
    raise ValueError(name)


def landed_through(landed: dict[str, DataFrame], through: dt.date | None) -> dict[str, DataFrame]:
    """The landed rows a daily run on `through` sees (all rows when None)."""
    if through is None:
        return landed
    out = {}
    for t in SOURCE_TABLES:
        df = landed[t.name]
        out[t.name] = df.filter(F.col("load_date") <= F.lit(through)) if "load_date" in df.columns else df
    return out


def daily_refresh(spark: SparkSession, land_dir: str, first_through: dt.date = S.FIRST_RUN_THROUGH) -> DataFrame:
    """Two daily runs into a new warehouse: the first sees rows landed through `first_through`,
    the second all rows.  Returns the row count of all sixteen tables after the second run."""
    warehouse = Warehouse(spark, run_folder(spark, "daily_refresh"))
    landed = read_all_landed(spark, land_dir)
    daily_run(spark, warehouse, landed_through(landed, first_through))
    after = daily_run(spark, warehouse, landed)
    return row_counts(after)


def _fact_two_runs(spark: SparkSession, land_dir: str, fact: str, sources: list[str]) -> DataFrame:
    warehouse = Warehouse(spark, run_folder(spark, f"{fact}_incremental"))
    landed = {s: read_landed(spark, land_dir, s) for s in sources}
    first = {s: df.filter(F.col("load_date") <= F.lit(S.FIRST_RUN_THROUGH)) for s, df in landed.items()}
    daily_run(spark, warehouse, first, tables=sources, marts=(fact,))
    return daily_run(spark, warehouse, landed, tables=sources, marts=(fact,))[fact]


def incremental_fact_sales(spark: SparkSession, land_dir: str) -> DataFrame:
    """fact_sales after a first daily run through 2018-06-30 and a second over all rows."""
    return _fact_two_runs(spark, land_dir, "fact_sales", ["orders", "order_items"])


def incremental_fact_payments(spark: SparkSession, land_dir: str) -> DataFrame:
    """fact_payments after a first daily run through 2018-06-30 and a second over all rows."""
    return _fact_two_runs(spark, land_dir, "fact_payments", ["orders", "order_payments"])


# ---------------------------------------------------------------------------------------------
# Backfill: one incremental orders load per load date, in order.


def backfill_orders(landed_orders: DataFrame) -> DataFrame:
    """stg_orders as daily incremental loads would leave it, one load per distinct load date."""
    return backfill_by_date(ORDERS, landed_orders)


def backfill_by_date(table, landed: DataFrame) -> DataFrame:
    """An upsert staging table as daily incremental loads would leave it, one load per distinct
    load date of its landed rows.

    Each run d sees the rows landed on or before d.  While the target holds no non-NULL cursor
    the run is a first build; otherwise it keeps the rows whose cursor is strictly above the
    target's greatest cursor and upserts the newest per order.  That sequence has a closed form,
    computed here in a fixed number of passes instead of one pass per date:

    * runs stay first builds up to d0, the first date whose build has an order with a non-NULL
      winning cursor, i.e. an order whose rows landed by then include no NULL cursor (a NULL
      cursor ranks first);
    * the run after d0 accepts every visible row above the mark m0 of that build (rows hidden
      behind a NULL winner included);
    * from then on the mark is the greatest cursor of all rows landed so far, so a later row is
      accepted exactly on its own load date, when its cursor exceeds the greatest cursor of all
      earlier dates;
    * each order ends with the newest row of the latest run that accepted one of its rows.

    The per-date marks form a table with one row per load date, and a running maximum over it is
    the only step without a partition key.  Three scalars (d0, m0 and the next date) are
    aggregated to the driver.
    """
    t = BY_NAME[table] if isinstance(table, str) else table
    if t.mode != "upsert":
        raise ValueError(f"{t.name} is not loaded by upsert")
    key, fields = list(t.key), t.field_names
    rows = S.typed_rows(t, landed, keep=("_offset", "load_date"))
    cursor, day = F.col(t.cursor), F.col("load_date")
    per_key = rows.groupBy(*key).agg(
        F.min(day).alias("first_seen"), F.min(F.when(cursor.isNull(), day)).alias("first_null")
    )
    d0 = (
        per_key.filter(F.col("first_null").isNull() | (F.col("first_null") > F.col("first_seen")))
        .agg(F.min("first_seen"))
        .first()[0]
    )
    newest_order = [newest_first(t.cursor), F.col("_offset").desc()]
    if d0 is None:
        # No run ever leaves a mark: every run is a first build, the last one over all rows.
        return latest_by_key(rows, key, newest_order).select(*fields)
    base = latest_by_key(rows.filter(day <= F.lit(d0)), key, newest_order)
    m0 = base.agg(F.max(cursor)).first()[0]
    after = rows.filter(day > F.lit(d0)).agg(F.min(day)).first()[0]
    accepted = base.withColumn("__run", F.lit(d0))
    if after is not None:
        next_run = rows.filter((day <= F.lit(after)) & (cursor > ntz_literal(m0))).withColumn("__run", F.lit(after))
        per_date = rows.groupBy("load_date").agg(F.max(cursor).alias("__day_max"))
        before = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
        marks = per_date.select("load_date", F.max("__day_max").over(before).alias("__mark"))
        later = (
            rows.filter(day > F.lit(after))
            .join(marks, on="load_date", how="inner")
            .filter(cursor > F.col("__mark"))
            .drop("__mark")
            .withColumn("__run", day)
        )
        accepted = accepted.unionByName(next_run).unionByName(later)
    newest = latest_by_key(accepted, key, [F.col("__run").desc(), *newest_order])
    return newest.select(*fields)


def backfill_one_by_one(table, landed: DataFrame) -> DataFrame:
    """The same backfill as literal daily loads: one incremental run per load date, in order.

    Each run's result is checkpointed to cut the lineage.  Use for short histories, or as the
    reference that the fixed-pass form is tested against.
    """
    t = BY_NAME[table] if isinstance(table, str) else table
    ensure_checkpoint_dir(landed.sparkSession)
    dates = [r["load_date"] for r in landed.select("load_date").distinct().orderBy("load_date").collect()]
    target = None
    for d in dates:
        target, _ = S.refresh(t, target, landed.filter(F.col("load_date") <= F.lit(d)))
        target = target.checkpoint(eager=True)
    if target is None:
        return S.build(t, landed)
    return target


def backfill_orders_one_by_one(landed_orders: DataFrame) -> DataFrame:
    """Literal daily loads of orders, one per load date (see `backfill_one_by_one`)."""
    return backfill_one_by_one(ORDERS, landed_orders)


def staging_backfill_by_date(spark: SparkSession, land_dir: str) -> DataFrame:
    """Backfill stg_orders from the landed order history, one daily load per load date."""
    out = run_folder(spark, "staging_backfill_by_date")
    return write_table(backfill_orders(read_landed(spark, land_dir, ORDERS)), f"{out}/stg_orders")


FIRST_VERSION_THROUGH = dt.date(2018, 9, 30)
KEPT_VERSIONS = 7


def refresh_orders(table: VersionedTable, landed: DataFrame, label: str) -> int:
    """One daily load of staged orders as a new version of `table`, past the mark of the one before."""
    # every change lies past the mark, so a row that it replaces never holds the greatest cursor
    mark = high_water_mark(table.stored(), ORDERS.cursor)
    changes = S.build(ORDERS, landed) if mark is None else S.newest_per_key(ORDERS, S.rows_past(ORDERS, landed, mark))
    return table.upsert(changes, label)


def version_changes(table: VersionedTable) -> DataFrame:
    """Per version of staged orders: its load date, inserted_orders, changed_orders, total_orders and
    delivered_orders.

    Only rewritten parts are read: an order's rows there, in order of version, show when it came and
    when it changed, and the totals add up from that."""
    row = F.struct(*ORDERS.field_names)
    by_order = Window.partitionBy("order_id").orderBy("version")
    delivered = F.coalesce((F.col("order_status") == "delivered").cast("int"), F.lit(0))
    steps = table.history().select(
        "version",
        F.row_number().over(by_order).alias("n"),
        (~row.eqNullSafe(F.lag(row).over(by_order))).cast("int").alias("differs"),
        (delivered - F.coalesce(F.lag(delivered).over(by_order), F.lit(0))).alias("delivered"),
    )
    new = (F.col("n") == 1).cast("int")
    summed = steps.groupBy("version").agg(F.sum(new).alias("inserted"), F.sum(F.col("differs") * (1 - new)).alias("changed"), F.sum("delivered").alias("delivered"))
    so_far = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, 0)  # one row per version
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    return table.labels().join(summed, "version", "left").select(
        "version",
        F.col("label").cast("date").alias("load_date"),
        count("inserted").alias("inserted_orders"),
        count("changed").alias("changed_orders"),
        F.sum(count("inserted")).over(so_far).alias("total_orders"),
        F.sum(count("delivered")).over(so_far).alias("delivered_orders"),
    )


def versioned_orders(spark: SparkSession, land_dir: str, first_through: dt.date = FIRST_VERSION_THROUGH) -> DataFrame:
    """Keep staged orders as a versioned table: a first load through `first_through`, then one per later
    load date.  Returns what each version changed; all but the last few versions are retired then."""
    root = run_folder(spark, "versioned_orders")
    landed = read_landed(spark, land_dir, ORDERS)
    schema = S.build(ORDERS, landed).schema
    table = VersionedTable(spark, f"{root}/stg_orders", schema, list(ORDERS.key))
    later = landed.select("load_date").where(F.col("load_date") > F.lit(first_through)).distinct().orderBy("load_date")
    for day in [first_through, *[row[0] for row in later.collect()]]:
        refresh_orders(table, landed.where(F.col("load_date") <= F.lit(day)), str(day))
    report = write_table(version_changes(table), f"{root}/changes")
    table.retire(table.versions()[:-KEPT_VERSIONS])
    return report


def late_update_drift(spark: SparkSession, land_dir: str) -> DataFrame:
    """Orders whose incrementally maintained staged row differs from a full rebuild.

    Exposes late-stamped updates that the high-water mark skipped.  One row per differing
    order_id, with status and updated_at from each side (NULL when absent there).
    """
    full = S.staged(spark, land_dir, "orders")
    inc = S.incremental_stg_orders(spark, land_dir)
    cols = [c for c in ORDERS.field_names if c != "order_id"]
    f = full.select("order_id", F.struct(*cols).alias("__f"))
    i = inc.select("order_id", F.struct(*cols).alias("__i"))
    joined = f.join(i, on="order_id", how="full_outer")
    differs = ~(F.col("__f").eqNullSafe(F.col("__i")))
    return joined.filter(differs).select(
        "order_id",
        F.col("__f.order_status").alias("full_status"),
        F.col("__f.updated_at").alias("full_updated_at"),
        F.col("__i.order_status").alias("incremental_status"),
        F.col("__i.updated_at").alias("incremental_updated_at"),
    )


def replay_report(once: dict[str, DataFrame], replayed: dict[str, DataFrame], tables=None) -> DataFrame:
    """Compare staging built from two versions of the landed tables.

    `replayed` holds the same landed rows with some of them delivered again.  For each source
    table: table_name (the staging name), rows_once, rows_replayed, and same, true when both
    builds hold exactly the same rows (as multisets).  Staging must absorb re-deliveries, so
    `same` is expected to be true everywhere.
    """
    names = list(tables) if tables is not None else [n for n in once if n in replayed]
    parts = []
    for n in names:
        a = S.build(n, once[n])
        b = S.build(n, replayed[n])
        diff = a.exceptAll(b).unionByName(b.exceptAll(a)).agg(F.count(F.lit(1)).alias("__d"))
        counts = a.agg(F.count(F.lit(1)).alias("rows_once")).crossJoin(b.agg(F.count(F.lit(1)).alias("rows_replayed")))
        parts.append(
            counts.crossJoin(diff).select(
                F.lit(STAGING_NAME[n]).alias("table_name"),
                "rows_once",
                "rows_replayed",
                (F.col("__d") == 0).alias("same"),
            )
        )
    return reduce(lambda x, y: x.unionByName(y), parts)


# Reference SQL (DuckDB): orders whose full build and two-load result differ.
LATE_UPDATE_DRIFT_SQL = (
    "WITH "
    + S.duck_two_loads_ctes(ORDERS)
    + ",\nfull_build AS ("
    + S.STG_ORDERS_SQL
    + ")\nSELECT coalesce(f.order_id, i.order_id) AS order_id, f.order_status AS full_status, f.updated_at AS full_updated_at,"
    " i.order_status AS incremental_status, i.updated_at AS incremental_updated_at\n"
    "FROM full_build f FULL OUTER JOIN run2 i ON f.order_id = i.order_id\nWHERE "
    + " OR ".join(f"f.{c} IS DISTINCT FROM i.{c}" for c in ORDERS.field_names)
)


# Reference SQL (DuckDB) for the row counts of the full builds and of two daily runs.


def _counts(ctes: str, relations: list[tuple[str, str]]) -> str:
    parts = [f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM ({rel})" for name, rel in relations]
    return ctes + "\n" + "\nUNION ALL\n".join(parts)


def _marts_over(stg) -> list[tuple[str, str]]:
    """The seven marts as SQL over staged relations named by `stg(source)`."""
    return [
        ("dim_customers", f"SELECT * FROM {stg('customers')}"),
        ("dim_sellers", f"SELECT * FROM {stg('sellers')}"),
        ("dim_dates", M.DIM_DATES_SQL),
        ("dim_orders", M.duck_dim_orders(stg("orders"), stg("order_payments"), stg("order_reviews"))),
        ("dim_products", M.duck_dim_products(stg("products"), stg("product_category_name_translation"))),
        ("fact_sales", M.duck_fact_sales(stg("order_items"), stg("orders"))),
        ("fact_payments", M.duck_fact_payments(stg("order_payments"), stg("orders"))),
    ]


_ALL_SOURCES = [t.name for t in SOURCE_TABLES]

STAGING_FULL_BUILD_SQL = _counts(
    S.staging_ctes(*_ALL_SOURCES), [(STAGING_NAME[s], f"SELECT * FROM {STAGING_NAME[s]}") for s in _ALL_SOURCES]
)

MARTS_FULL_BUILD_SQL = _counts(S.staging_ctes(*_ALL_SOURCES), _marts_over(lambda s: STAGING_NAME[s]))

_RUN_PREFIX = {
    "customers": "c_",
    "sellers": "s_",
    "products": "pr_",
    "orders": "o_",
    "order_items": "i_",
    "order_payments": "p_",
    "order_reviews": "r_",
}


def _daily_refresh_sql() -> str:
    ctes = "WITH " + ",\n".join(S.duck_two_loads_ctes(BY_NAME[s], prefix=p) for s, p in _RUN_PREFIX.items())
    ctes += (
        ",\nstg_geolocations AS (" + S.STG_GEOLOCATIONS_SQL + "),\n"
        "stg_category_translation AS (" + S.STG_CATEGORY_TRANSLATION_SQL + ")"
    )

    def after(s: str) -> str:
        return f"{_RUN_PREFIX[s]}run2" if s in _RUN_PREFIX else STAGING_NAME[s]

    relations = [(STAGING_NAME[s], f"SELECT * FROM {after(s)}") for s in _ALL_SOURCES]
    marts = dict(_marts_over(after))
    marts["fact_sales"] = M.duck_fact_sales_two_runs("i_run1", "o_run1", "i_run2", "o_run2")
    marts["fact_payments"] = M.duck_fact_payments_two_runs("p_run1", "o_run1", "p_run2", "o_run2")
    return _counts(ctes, relations + list(marts.items()))


DAILY_REFRESH_SQL = _daily_refresh_sql()


# Reference SQL (DuckDB) for the order backfill, in the closed form of `backfill_orders` (rows
# pass when their cursor is above the greatest cursor of all earlier load dates).
STAGING_BACKFILL_BY_DATE_SQL = (
    "WITH typed AS (SELECT "
    + S._duck_typed_select(ORDERS)
    + """, _offset, load_date FROM land_orders),
per_order AS (SELECT order_id, min(load_date) AS first_seen,
                     min(CASE WHEN updated_at IS NULL THEN load_date END) AS first_null
              FROM typed GROUP BY order_id),
d0 AS (SELECT min(first_seen) AS d FROM per_order WHERE first_null IS NULL OR first_null > first_seen),
base AS (SELECT * EXCLUDE (rn) FROM (
           SELECT t.*, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS FIRST, _offset DESC) AS rn
           FROM typed t, d0 WHERE t.load_date <= d0.d) WHERE rn = 1),
m0 AS (SELECT max(updated_at) AS m FROM base),
nxt AS (SELECT min(t.load_date) AS d FROM typed t, d0 WHERE t.load_date > d0.d),
per_date AS (SELECT load_date, max(updated_at) AS day_max FROM typed GROUP BY load_date),
marks AS (SELECT load_date, max(day_max) OVER (ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
          FROM per_date),
accepted AS (
  SELECT b.*, d0.d AS run FROM base b, d0
  UNION ALL
  SELECT t.*, nxt.d FROM typed t, nxt, m0 WHERE t.load_date <= nxt.d AND t.updated_at > m0.m
  UNION ALL
  SELECT t.*, t.load_date FROM typed t JOIN marks mk ON t.load_date = mk.load_date, nxt
  WHERE t.load_date > nxt.d AND t.updated_at > mk.mark
  UNION ALL
  SELECT t.*, CAST(NULL AS DATE) FROM typed t, d0 WHERE d0.d IS NULL)
SELECT """
    + ", ".join(ORDERS.field_names)
    + """ FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                  ORDER BY run DESC, updated_at DESC NULLS FIRST, _offset DESC) AS rn FROM accepted) WHERE rn = 1"""
)
