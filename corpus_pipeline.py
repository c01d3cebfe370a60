"""Prepares a training corpus: each stage works on all documents that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm.decontamination import without_benchmark
from orderlake.llm.mixing import mixed_sources
from orderlake.llm.quality import good_documents
from orderlake.llm.similar_texts import one_of_each
from orderlake.llm.store import saved, table

STAGES = [
    ("quality", good_documents),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmark),
    ("mixing", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of `sf_dir` after all stages, each written as Parquet and read by the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
