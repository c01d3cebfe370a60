"""The change log as a streaming DataFrame.

Two sources give the same shape (kafka_offset, topic, kafka_partition, msg_key, value,
msg_time): a Kafka subscription read from the earliest offset, or a folder of Parquet files of
messages (new files are new messages).  The Kafka reader needs the Kafka connector on the
classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.schemas import CHANGE_FEED_SCHEMA, SOURCE_TABLES
from orderlake.sources.tables import is_file

TOPIC_PREFIX = "storefront.public"


def kafka_change_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: list[str] | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to the nine table topics from the earliest offset."""
    names = topics or [f"{TOPIC_PREFIX}.{t.name}" for t in SOURCE_TABLES]
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(names))
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    raw = reader.load()
    return raw.select(
        F.col("offset").alias("kafka_offset"),
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").cast("timestamp_ntz").alias("msg_time"),
    )


def watch_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: folders as they are, a single file through a glob that
    matches only that file (file streams need a folder or a pattern)."""
    if is_file(spark, path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def file_change_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages from Parquet files under `path` (or the single file `path`), with the change-log
    schema."""
    path = watch_path(spark, path)
    reader = spark.readStream.schema(CHANGE_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
