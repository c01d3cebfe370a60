"""Reading landed source tables with their declared schemas.

Landed tables hold one row per change image in the wire encoding, followed by `_offset` and
`load_date`.  They are always read with the declared schema: types never drift between files, a
missing column reads as NULL, and Parquet column pruning and filter pushdown still apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.schemas import BY_NAME, CHANGE_FEED_SCHEMA, SOURCE_TABLES, STATE_REGIONS_SCHEMA, SourceTable


def table_of(table: SourceTable | str) -> SourceTable:
    return table if isinstance(table, SourceTable) else BY_NAME[table]


def landed_path(land_dir: str, table: SourceTable | str) -> str:
    return f"{land_dir.rstrip('/')}/{table_of(table).landed}.parquet"


def read_landed(spark: SparkSession, land_dir: str, table: SourceTable | str) -> DataFrame:
    """All landed rows of one source table, with the declared wire schema."""
    t = table_of(table)
    schema = t.wire_schema(with_landing_columns=t.landing_columns)
    return spark.read.schema(schema).parquet(landed_path(land_dir, t))


def read_all_landed(spark: SparkSession, land_dir: str, tables=None) -> dict[str, DataFrame]:
    chosen = tables or [t.name for t in SOURCE_TABLES]
    return {name: read_landed(spark, land_dir, name) for name in chosen}


def read_state_regions(spark: SparkSession, land_dir: str) -> DataFrame:
    return spark.read.schema(STATE_REGIONS_SCHEMA).parquet(f"{land_dir.rstrip('/')}/state_regions.parquet")


def read_change_feed(spark: SparkSession, land_dir: str) -> DataFrame:
    return spark.read.schema(CHANGE_FEED_SCHEMA).parquet(f"{land_dir.rstrip('/')}/change_feed.parquet")
