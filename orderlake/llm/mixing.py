"""Mixing the sources of a corpus to target weights by Poisson replication.

Each source has a mean repetition rate: its target share of the mix over its share of the corpus.
A document's hash is read as a probability, and the inverse of the Poisson distribution with that
mean turns it into a number of copies, so every run and every cluster layout repeats it.  Copies
are then shuffled over the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.store import saved, table

SMOOTHING = 0.5  # without given weights, a source's share is its size to this power


def _steps(rate: Column) -> Column:
    """The cumulative Poisson distribution around its mean: `least`, a number of copies that hardly any
    document stays below, and `steps`, the chances of at most so many copies, one more, and so on."""
    wide = 12 * F.sqrt(rate) + 20
    least = F.greatest(F.lit(0), F.floor(rate - wide)).cast("int")
    before = F.aggregate(F.slice(F.sequence(F.lit(0), least), 2, F.greatest(least, F.lit(1))), -rate, lambda log, k: log + F.log(rate / k))
    start = F.struct(before.alias("log"), F.array(F.exp(before)).alias("sums"))

    def more(done: Column, k: Column) -> Column:
        log = done["log"] + F.log(rate / k)
        return F.struct(log.alias("log"), F.concat(done["sums"], F.array(F.element_at(done["sums"], -1) + F.exp(log))).alias("sums"))

    steps = F.aggregate(F.sequence(least + 1, F.ceil(rate + wide).cast("int")), start, more, lambda done: done["sums"])
    return F.when(rate.isNotNull(), F.struct(least.alias("least"), steps.alias("steps")))


def repetition_rates(documents: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """source and copies (see `_steps`) for a mix as long as the corpus, measured in characters."""
    sizes = documents.groupBy("source").agg(F.sum(F.greatest(F.length("text"), F.lit(1))).cast("double").alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", F.lit(SMOOTHING)))
    else:
        given = documents.sparkSession.createDataFrame([(source, float(weight)) for source, weight in weights.items()], "source string, weight double")
        sizes = sizes.join(given, "source", "left").fillna(0.0, ["weight"])
    sizes = saved(sizes.fillna(1.0, ["size"]), "source-sizes")
    total = sizes.agg(F.sum("size").alias("all"), F.sum("weight").alias("weights"))
    rate = F.when(F.col("weight") > 0, F.col("weight") / F.col("weights") * F.col("all") / F.col("size"))
    return saved(sizes.crossJoin(total).select("source", _steps(rate).alias("copies")), "repetition-rates")


def mixed(documents: DataFrame, weights: dict[str, float] | None = None, seed: int = 1) -> DataFrame:
    """The rows of `documents` (doc_id, text, source and any more), each repeated to bring the
    sources to `weights` (source: share, in any unit), in random order.

    A column `copy` counts a row's copies from 1, in place of any column of that name.  Without
    `weights` each source weighs the square root of its size.  Rows without a source are a source
    of their own; a source that `weights` doesn't name gets no copies.  Rows that are equal in
    doc_id and text are repeated alike.
    """
    columns = [c for c in documents.columns if c != "copy"]
    rates = repetition_rates(documents, weights).select(F.col("source").alias("_source"), F.col("copies").alias("_rate"))
    draw = (F.xxhash64(F.lit(seed), "doc_id", "text").bitwiseAND((1 << 53) - 1) + 0.5) / float(1 << 53)
    copies = F.col("_rate.least") + F.size(F.filter("_rate.steps", lambda step: step < F.col("_draw")))
    return (
        documents.select(*columns, draw.alias("_draw"))
        .join(rates, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_copies", copies)
        .where("_copies > 0")
        .select(*columns, F.explode(F.sequence(F.lit(1), "_copies")).alias("copy"))
        .orderBy(F.xxhash64(F.lit(seed + 1), "doc_id", "copy"))
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with large sources damped and small ones repeated."""
    return mixed(table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixed(docs)
