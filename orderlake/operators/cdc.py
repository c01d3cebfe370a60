"""Change-event decoding, routing and encoding.

A change message's value is JSON.  Its event is `value.payload` when that is an object (the
converter wraps events with a schema envelope), else the value itself; the row image is
`event.after`.  Only messages whose value is valid JSON and whose image is a non-empty object
carry a row: deletes (`after` null), tombstones (NULL value), `{}` images and malformed JSON
yield nothing and never stop the job.  Decoding uses Spark's variant type, so each message is
parsed once and fields are read from the binary form without re-parsing text.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.times import ntz_to_iso, ntz_to_micros
from orderlake.schemas import SOURCE_TABLES, WIRE_TYPES, SourceTable

ALLOWED_TABLES = tuple(t.name for t in SOURCE_TABLES)

_EVENT = "struct<op string, before variant, after variant>"


def _field_path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def parsed_value(value: Column) -> Column:
    """The message value as a variant, NULL for a NULL or malformed value."""
    return F.try_parse_json(value)


def decode(feed: DataFrame, value: str = "value", topic: str = "topic") -> DataFrame:
    """Feed rows with `op`, `before` and `after` (variant images), `source_table` and `valid_json` added.

    Every input row is kept; use `images` to keep only rows that carry a row image.
    """
    v = parsed_value(F.col(value))
    wrapped = F.try_variant_get(v, "$.payload", _EVENT)
    bare = F.try_variant_get(v, "$", _EVENT)
    return (
        feed.withColumn("__v", v)
        .withColumn("__ev", F.coalesce(wrapped, bare))
        .withColumn("op", F.col("__ev.op"))
        .withColumn("before", F.col("__ev.before"))
        .withColumn("after", F.col("__ev.after"))
        .withColumn("valid_json", F.col("__v").isNotNull())
        .withColumn("source_table", F.substring_index(F.col(topic), ".", -1))
        .drop("__v", "__ev")
    )


def has_image(after: Column) -> Column:
    """True when the row image is a non-empty JSON object."""
    return F.coalesce(F.size(F.try_variant_get(after, "$", "map<string,variant>")) > 0, F.lit(False))


def images(feed: DataFrame, value: str = "value", topic: str = "topic") -> DataFrame:
    """Decoded messages that carry a row image."""
    return decode(feed, value, topic).filter(has_image(F.col("after")))


def unwrap(feed: DataFrame) -> DataFrame:
    """kafka_offset, topic, op and the row image as JSON text, one row per yielding message."""
    return images(feed).select(
        "kafka_offset", "topic", "op", F.to_json(F.col("after")).alias("after")
    )


def route(decoded: DataFrame, tables: Iterable[str] = ALLOWED_TABLES) -> DataFrame:
    """Keep messages of the allowed source tables (exact, case-sensitive names)."""
    return decoded.filter(F.col("source_table").isin(list(tables)))


def image_columns(table: SourceTable, after: str = "after") -> list[Column]:
    """The table's declared fields read from a variant image in their wire types.

    A field that does not fit its type reads as NULL, an absent field is NULL, and fields the
    table does not declare are ignored.
    """
    return [
        F.try_variant_get(F.col(after), _field_path(c.name), WIRE_TYPES[c.wire].simpleString()).alias(c.name)
        for c in table.columns
    ]


def key_columns(table: SourceTable, image: str = "after") -> list[Column]:
    """The table's key fields read from a variant image."""
    fields = dict(zip(table.field_names, image_columns(table, image)))
    return [fields[name] for name in table.key]


def _wire_value(c: Column, dtype: T.DataType, kind: str | None) -> Column:
    """A column in its wire encoding: ISO-typed times as ISO strings, other times as epoch
    microseconds, decimals as doubles; values already in wire form pass through."""
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        if kind == "iso":
            return ntz_to_iso(c.cast("timestamp_ntz"))
        return ntz_to_micros(c.cast("timestamp_ntz"))
    if isinstance(dtype, T.DecimalType):
        return c.cast("double")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c


def encode(
    df: DataFrame,
    table: SourceTable,
    op: str = "r",
    prefix: str = "storefront.public",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Publish rows as change events: topic, msg_key (JSON of the key) and value.

    The value is `{"payload": {"op": op, "before": null, "after": ROW}}` where ROW holds every
    column by name, NULLs included, in the wire encoding: decimals as doubles, times as epoch
    microseconds, or as ISO-8601 UTC strings for the audit times that travel that way.  Rows may
    be landed (already in wire form) or staged (typed).  No tombstones are produced.  One event
    per input row.
    """
    cols = list(columns) if columns is not None else [c for c in table.field_names if c in df.columns]
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    kinds = {col.name: col.kind for col in table.columns}
    row = F.struct(*[_wire_value(F.col(c), types[c], kinds.get(c)).alias(c) for c in cols])
    payload = F.struct(
        F.lit(op).alias("op"),
        F.lit(None).cast("string").alias("before"),
        row.alias("after"),
    )
    opts = {"ignoreNullFields": "false"}
    key_cols = [k for k in table.key if k in cols]
    msg_key = F.to_json(F.struct(*[F.col(k) for k in key_cols]), opts) if key_cols else F.lit(None).cast("string")
    return df.select(
        F.lit(f"{prefix}.{table.name}").alias("topic"),
        msg_key.alias("msg_key"),
        F.to_json(F.struct(payload.alias("payload")), opts).alias("value"),
    )
