"""Rows that were deleted in the source while the warehouse still serves them.

Deletes reach the change log but never the landed rows, so staging keeps what is gone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import cdc
from orderlake.plans import staging as S
from orderlake.schemas import RELATIONSHIPS, SOURCE_TABLES, SourceTable
from orderlake.session import run_folder
from orderlake.sources.landed import read_change_feed
from orderlake.sources.tables import write_table

KEYED = [t for t in SOURCE_TABLES if t.key]


def _parts(columns: list[Column]) -> Column:
    """A key as its parts in text, NULL if one is missing."""
    text = [c.cast("string") for c in columns]
    return F.when(reduce(Column.__and__, [c.isNotNull() for c in text]), F.array(*text))


def deleted_keys(feed: DataFrame) -> DataFrame:
    """Keys whose last event in the change log is a delete: source_table, key (its parts as text) and
    deleted_at, the time of that message.

    A delete names its key in the image before it, any other event in the one after it.  Messages
    without an operation or a whole key don't count, and a later insert clears a delete.
    """
    events = cdc.decode(feed).where("op is not null").withColumn("image", F.expr("if(op = 'd', before, after)"))
    key = F.coalesce(*[F.when(F.col("source_table") == t.name, _parts(cdc.key_columns(t, "image"))) for t in KEYED])
    last = F.max(F.struct("kafka_offset", "op", "msg_time")).alias("last")
    keys = events.select("source_table", key.alias("key"), "kafka_offset", "op", "msg_time").where("key is not null")
    return keys.groupBy("source_table", "key").agg(last).where("last.op = 'd'").select("source_table", "key", F.col("last.msg_time").alias("deleted_at"))


def source_delete_audit(deleted: DataFrame, staged: dict[str, DataFrame]) -> DataFrame:
    """Deleted keys that still have a staged row, with the number of staged rows that refer to them.

    Staged rows are matched with the few deleted keys first and counted then.
    """

    def matches(table: str, rows: DataFrame, columns: tuple[str, ...], refers: int) -> DataFrame:
        of_table = deleted.where(F.col("source_table") == table)
        keys = rows.select(_parts([F.col(c) for c in columns]).alias("key"))
        return keys.join(of_table, "key").groupBy("source_table", "key", "deleted_at").agg(F.count(F.lit(1)).alias("rows")).withColumn("refers", F.lit(refers))

    own = [matches(t.name, staged[t.name], t.key, 0) for t in KEYED]
    children = [matches(parent, staged[child], (column,), 1) for _, child, column, parent, _ in RELATIONSHIPS]
    return (
        reduce(DataFrame.unionByName, own + children)
        .groupBy("source_table", "key", "deleted_at")
        .agg(F.sum(F.col("rows") * F.col("refers")).alias("referring_rows"), F.min("refers").alias("refers"))
        .where("refers = 0")
        .select("source_table", F.array_join("key", "|").alias("key_values"), "deleted_at", "referring_rows")
    )


def source_delete_audit_job(spark: SparkSession, land_dir: str) -> DataFrame:
    deleted = write_table(deleted_keys(read_change_feed(spark, land_dir)), f"{run_folder(spark, 'source_delete_audit')}/deleted_keys")
    return source_delete_audit(deleted, {t.name: S.staged(spark, land_dir, t.name) for t in KEYED})


def _duck_key(table: SourceTable, value: str) -> str:
    return "[" + ", ".join(f"CAST({value.format(k)} AS VARCHAR)" for k in table.key) + "]"


def _duck_event_key(table: SourceTable) -> str:
    return f"WHEN '{table.name}' THEN " + _duck_key(table, "json_extract_string(image, '$.{}')")


# Reference SQL (DuckDB) over the landed tables and change_feed.
SOURCE_DELETE_AUDIT_SQL = (
    S.staging_ctes(*[t.name for t in KEYED])
    + """,
events AS (SELECT kafka_offset, msg_time, regexp_extract(topic, '[^.]*$') AS source_table,
                  CASE WHEN json_type(value, '$.payload') = 'OBJECT' THEN json_extract(value, '$.payload') ELSE CAST(value AS JSON) END AS ev
           FROM (SELECT * FROM change_feed WHERE value IS NOT NULL AND json_valid(value))),
keyed AS (SELECT *, CASE source_table """
    + " ".join(map(_duck_event_key, KEYED))
    + """ END AS key
          FROM (SELECT *, json_extract_string(ev, '$.op') AS op,
                       CASE WHEN json_extract_string(ev, '$.op') = 'd' THEN json_extract(ev, '$.before') ELSE json_extract(ev, '$.after') END AS image
                FROM events) WHERE op IS NOT NULL),
deleted AS (SELECT * FROM (SELECT * FROM keyed WHERE key IS NOT NULL AND len(key) = list_count(key)
              QUALIFY row_number() OVER (PARTITION BY source_table, key ORDER BY kafka_offset DESC) = 1) WHERE op = 'd'),
own AS ("""
    + " UNION ALL ".join(f"SELECT '{t.name}' AS source_table, {_duck_key(t, '{}')} AS key FROM {S.STAGING_NAME[t.name]}" for t in KEYED)
    + """),
refs AS ("""
    + " UNION ALL ".join(f"SELECT '{parent}' AS source_table, [{column}] AS key FROM {S.STAGING_NAME[child]}" for _, child, column, parent, _ in RELATIONSHIPS)
    + """)
SELECT source_table, array_to_string(key, '|') AS key_values, msg_time AS deleted_at,
       (SELECT count(*) FROM refs r WHERE r.source_table = d.source_table AND r.key = d.key) AS referring_rows
FROM deleted d WHERE EXISTS (SELECT 1 FROM own o WHERE o.source_table = d.source_table AND o.key = d.key)"""
)
