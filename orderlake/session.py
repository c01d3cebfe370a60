"""Where jobs keep what they write.

Jobs never invent a machine-local scratch folder.  They write under the shared folder that the
cluster names in `spark.checkpoint.dir`, each run in a fresh sub-folder of its own, so a job never
removes or overwrites anything it did not write itself.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints and job output"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of `job` under the shared root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/orderlake/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point `SparkContext.checkpoint` at the shared root so `DataFrame.checkpoint()` works."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/orderlake/_rdd_checkpoints")
    return root
