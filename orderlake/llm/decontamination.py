"""Benchmark passages in training documents, found by winnowing.

Two texts that share `SPAN` words in a row share every `GRAM`-word hash in that span, and so also
the smallest one.  Each side therefore keeps, for every window of `SPAN` words, only its smallest
gram hash.  Documents test theirs against a bitmap of the benchmark's, whose size is fixed; the few
windows that pass are joined with the benchmark's windows, which settles them, and the joined
windows of a document are merged into stretches of hit words.  Benchmark items shorter than `SPAN`
words count as one window each and are looked up at their own length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.bitmap import bitmap, holds
from orderlake.llm.store import saved, table
from orderlake.llm.words import PLAIN, chunks, gram_hashes, hashed_words

SPAN = 10
GRAM = 5


def _text_ends(first: np.ndarray) -> np.ndarray:
    """For every word the index behind the last word of its text."""
    return np.repeat(first[1:], np.diff(first))


def _winnow(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each window of SPAN words within one text, and its smallest gram hash."""
    starts = np.flatnonzero(np.arange(len(words)) + SPAN <= _text_ends(first))
    grams = gram_hashes(words, GRAM)
    smallest = grams[starts] if len(starts) else np.zeros(0, np.uint64)
    for j in range(1, SPAN - GRAM + 1):
        smallest = np.minimum(smallest, grams[starts + j]) if len(starts) else smallest
    return starts, smallest


def _whole(words: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """Starts of the runs of `length` words within one text."""
    return np.flatnonzero(np.arange(len(words)) + length <= _text_ends(first))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """item_id, length, gram (hash of the window's words), mark (the hash documents test first)."""

    def cut(batches):
        for batch in chunks(batches, "text"):
            words, first = hashed_words(batch.column("text"), PLAIN)
            items = np.repeat(np.arange(len(first) - 1), np.diff(first))
            starts, marks = _winnow(words, first)
            found = [(items[starts], np.full(len(starts), SPAN), gram_hashes(words, SPAN)[starts], marks)]
            sizes = np.diff(first)
            for length in range(1, SPAN):
                short = np.flatnonzero(sizes == length)
                if len(short):
                    grams = gram_hashes(words, length)[first[short]]
                    found.append((short, np.full(len(short), length), grams, grams))
            item, length, gram, mark = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").take(pa.array(item)), pa.array(length.astype(np.int32)), pa.array(gram.view(np.int64)), pa.array(mark.view(np.int64))],
                ["item_id", "length", "gram", "mark"],
            )

    kind = benchmark.schema["item_id"].dataType.simpleString()
    return benchmark.select("item_id", "text").mapInArrow(cut, f"item_id {kind}, length int, gram long, mark long").distinct()


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per row of `documents` (doc_id, text), whose words may hold passages of `benchmark`
    (item_id, text).

    Returns doc_id, n_words, n_hit (words inside any benchmark window that occurs), n_items and
    items (the ids found, sorted as strings), contaminated (n_hit > 0).  A null or empty text has
    no words and no hits; an item without words is never found; repeated rows each get their own
    result row, and repeated item ids count once.  Other columns are ignored.
    """
    spark = documents.sparkSession
    windows = saved(benchmark_windows(benchmark), "benchmark-windows")
    bits = spark.sparkContext.broadcast(bitmap(windows, "mark"))
    short = [r.length for r in windows.where(F.col("length") < SPAN).select("length").distinct().collect()]  # nine at most

    def look(batches):
        for batch in chunks(batches, "text"):
            words, first = hashed_words(batch.column("text"), PLAIN)
            starts, marks = _winnow(words, first)
            starts = starts[holds(bits.value, marks)]
            found = [(starts, np.full(len(starts), SPAN), gram_hashes(words, SPAN)[starts])]
            for length in short:
                starts = _whole(words, first, length)
                grams = gram_hashes(words, length)[starts]
                keep = holds(bits.value, grams)
                found.append((starts[keep], np.full(keep.sum(), length), grams[keep]))
            start, length, gram = (np.concatenate(x) for x in zip(*found))
            doc = np.searchsorted(first, start, side="right") - 1
            n = len(batch)
            blank = lambda x: pa.concat_arrays([pa.nulls(n, pa.from_numpy_dtype(x.dtype)), pa.array(x)])
            at = pa.array(np.concatenate([np.arange(n), doc]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row").take(at),
                    batch.column("doc_id").take(at),
                    pa.array(np.diff(first)[at.to_numpy()].astype(np.int64)),
                    blank((start - first[doc]).astype(np.int64)),
                    blank(length.astype(np.int32)),
                    blank(gram.view(np.int64)),
                ],
                ["row", "doc_id", "n_words", "start", "length", "gram"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    seen = saved(
        documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
            look, f"row long, doc_id {kind}, n_words long, start long, length int, gram long"
        ),
        "document-windows",
    )
    hits = seen.where("start is not null").join(windows.drop("mark"), ["gram", "length"]).select("row", "start", "length", "item_id")
    before = Window.partitionBy("row").orderBy("start")
    end = F.col("start") + F.col("length")
    covered = (
        hits.groupBy("row", "start")
        .agg(F.max("length").alias("length"))
        .withColumn("done", F.coalesce(F.max(end).over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .groupBy("row")
        .agg(F.sum(F.greatest(F.lit(0), end - F.greatest("start", "done"))).alias("n_hit"))
    )
    items = (
        hits.select("row", F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"))
        .distinct()
        .groupBy("row")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    return (
        seen.where("start is null")
        .select("row", "doc_id", "n_words")
        .join(covered.join(items, "row"), "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    found = contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no passage of the benchmark, and all rows without doc_id, which can't be
    told apart."""
    found = contaminated(docs, table(spark, folder, "benchmark")).where("contaminated").select("doc_id")
    return docs.join(saved(found, "contaminated"), "doc_id", "left_anti").select(docs.columns)
