"""Tables that a job writes once and reads again."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from orderlake.session import run_folder
from orderlake.sources.tables import _fs, write_table


def saved(df: DataFrame, name: str) -> DataFrame:
    """`df` written as Parquet under the cluster's shared folder and read back.

    This cuts the lineage, survives lost executors, and lets Spark plan later joins by the real
    size of the table."""
    return write_table(df, run_folder(df.sparkSession, f"llm/{name}"))


def saved_in_turns(turns: list[DataFrame], name: str) -> DataFrame:
    """The rows of all `turns`, written like `saved` one after another, so that only one turn's
    intermediate data is there at a time."""
    return reduce(DataFrame.union, [saved(turn, name) for turn in turns])


@contextmanager
def saved_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like `saved`, but the table is deleted when the block ends."""
    path = run_folder(df.sparkSession, f"llm/{name}")  # a new folder that no one else knows
    written = write_table(df, path)
    try:
        yield written
    finally:
        fs, folder, _ = _fs(df.sparkSession, path)
        fs.delete(folder, True)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
