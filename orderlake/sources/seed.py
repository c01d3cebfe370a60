"""The state lookup seed: a headed UTF-8 CSV of state code, name and region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.schemas import STATE_REGIONS_SCHEMA


def load_seed(spark: SparkSession, path: str, schema=STATE_REGIONS_SCHEMA) -> DataFrame:
    """Read a headed UTF-8 CSV with a declared schema.

    The reader accepts LF and CRLF line endings alike, so no value keeps a carriage return, and
    the header row is never returned as data.  Column names come from `schema`, not the header.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .csv(path)
    )
