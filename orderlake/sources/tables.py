"""Reading and writing warehouse tables as Parquet folders.

A table lives in a folder of run folders, `<root>/<table>/run=<run_id>/`, each written by one job
run and completed by its `_SUCCESS` marker.  Append tables add a run folder holding only the new
rows, and their content is the union of all completed run folders.  Tables that are rebuilt or
upserted write a complete new version each run, and their content is the newest completed run
folder.  Nothing is ever overwritten in place, so a reader never sees a half-written table and a
refresh never deletes the data it is reading.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


# Most of a table's bytes are ids in hexadecimal, which the default codec can't shrink and this one halves.
CODEC = "zstd"


def new_run_id() -> str:
    """Sortable, unique run id."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"-{time.time_ns() % 10**9:09d}-" + uuid.uuid4().hex[:8]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of `path` (empty if it does not exist)."""
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory())


def completed_runs(spark: SparkSession, table_path: str) -> list[str]:
    """Paths of the completed run folders of a table, oldest first."""
    runs = []
    for name in list_children(spark, table_path):
        if name.startswith("run="):
            p = f"{table_path}/{name}"
            if path_exists(spark, f"{p}/_SUCCESS"):
                runs.append(p)
    return runs


class Warehouse:
    """A root folder of tables kept as run folders (see the module docstring)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write_version(self, df: DataFrame, table: str, run_id: str) -> DataFrame:
        """Write a complete new version of `table`; it becomes the current one."""
        path = f"{self.table_path(table)}/run={run_id}"
        df.write.mode("errorifexists").parquet(path, compression=CODEC)
        return self.spark.read.parquet(path)

    def append_run(self, df: DataFrame, table: str, run_id: str) -> None:
        """Add the rows of `df` to an append table as a new run folder."""
        path = f"{self.table_path(table)}/run={run_id}"
        df.write.mode("errorifexists").parquet(path, compression=CODEC)

    def current(self, table: str) -> DataFrame | None:
        """Newest completed version of a versioned table, or None if there is none."""
        runs = completed_runs(self.spark, self.table_path(table))
        return self.spark.read.parquet(runs[-1]) if runs else None

    def all_runs(self, table: str) -> DataFrame | None:
        """Content of an append table: all completed run folders, or None if there is none."""
        runs = completed_runs(self.spark, self.table_path(table))
        return self.spark.read.parquet(*runs) if runs else None

    def read(self, table: str, append: bool) -> DataFrame | None:
        return self.all_runs(table) if append else self.current(table)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new Parquet table at `path` (which must not exist) and read it back."""
    df.write.mode("errorifexists").parquet(path, compression=CODEC)
    return df.sparkSession.read.parquet(path)


# Independent writes submitted together keep the cluster busy while each small job starts and
# commits; Spark schedules jobs from several driver threads side by side.
CONCURRENT_WRITES = 8


def run_concurrently(tasks: dict, workers: int = CONCURRENT_WRITES) -> dict:
    """Run independent Spark actions (name -> no-argument callable) from a pool of driver
    threads and return their results by name.  The first failure is raised."""
    if len(tasks) <= 1 or workers <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
