"""Nearest neighbours of vectors through a few random projections.

A Gaussian projection to `PROJECTED` dimensions turns a squared distance d into d times a
chi-square variable.  Rows are indexed in the projected space by a kd-tree.  A query verifies the
tree's leaves from the nearest on, with true distances, and stops when a vector as near as the k-th
one found would, by the chi-square distribution, have turned up already with high probability.

Rows are spread over blocks, each with a tree of its own, and every part of the queries visits
every block; the best of all blocks are the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.store import saved, table

PROJECTED = 6  # even, which gives the chi-square distribution a closed form
CONFIDENCE = 0.98
LEAF = 128
BLOCK_ROWS = 16_384
PART_QUERIES = 8_192


def chi_square(x: np.ndarray) -> np.ndarray:
    """Distribution function for PROJECTED degrees of freedom."""
    term = total = np.ones_like(x)
    for j in range(1, PROJECTED // 2):
        term = term * x / 2 / j
        total = total + term
    return 1 - np.exp(-x / 2) * total


def leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers in each leaf of a kd-tree that halves the widest side at its median."""
    todo, out = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF:
            out.append(rows)
            continue
        side = np.argmax(np.ptp(points[rows], axis=0))
        rows = rows[np.argpartition(points[rows, side], len(rows) // 2)]
        todo += [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
    return out


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """(query_id, vec_id, distance) of about the k nearest rows to each query, itself left out."""
    # the same directions everywhere, whatever the block
    directions = np.random.default_rng(5).standard_normal((vectors.shape[1], PROJECTED))
    near = vectors @ directions
    tree = leaves(near)
    low, high = (np.array([f(near[rows], axis=0) for rows in tree]) for f in (np.min, np.max))
    for query_id, query, at in zip(query_ids, queries, queries @ directions):
        gap = (np.maximum(np.maximum(low - at, at - high), 0) ** 2).sum(1)
        order = np.argsort(gap)
        best, names = np.zeros(0), np.zeros(0, np.int64)
        for leaf in order:
            if len(best) == k and (best[-1] == 0 and gap[leaf] > 0 or best[-1] > 0 and chi_square(gap[leaf] / best[-1]) >= CONFIDENCE):
                break
            rows = tree[leaf]
            rows = rows[ids[rows] != query_id]
            best = np.r_[best, ((vectors[rows] - query) ** 2).sum(1)]
            names = np.r_[names, ids[rows]]
            kept = np.lexsort((names, best))[:k]
            best, names = best[kept], names[kept]
        yield np.full(len(names), query_id), names, np.sqrt(best)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest rows of `vectors` (vec_id, embedding) to each of `queries` (the same columns)
    by Euclidean distance, without the query's own vec_id.

    Returns query_id, rank (from 1, ties to the smaller vec_id), vec_id and score (the distance).
    Vectors that are null, zero or hold a null or non-finite component take no part, and only
    vectors of the same length are compared.  Neither do rows without vec_id.  An id that repeats stands
    for all its vectors, with the distance of the nearest.  Other columns are ignored.
    """
    usable = F.expr("vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(embedding, x -> x != 0)")
    rows, asked = (df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(usable) for df in (vectors, queries))
    # of equal vectors only the k + 1 smallest ids can be among the nearest k of anything
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    rows = saved(rows.withColumn("n", F.row_number().over(equal)).where(F.col("n") <= k + 1).drop("n"), "distinct-vectors")
    asked = saved(asked, "query-vectors")
    blocks, parts = rows.count() // BLOCK_ROWS + 1, asked.count() // PART_QUERIES + 1
    spread = lambda df, n, name: df.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(n))).withColumn("length", F.size("embedding"))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    rows = spread(rows, blocks, "block").withColumn("part", each(parts))
    asked = spread(asked, parts, "part").withColumn("block", each(blocks))

    def look(block: pa.Table, part: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(block) and len(part):
            read = lambda t: (t.column("vec_id").to_numpy(), t.column("embedding").combine_chunks().flatten().to_numpy().reshape(len(t), -1))
            found += search(*read(block), *read(part), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), (np.concatenate(x) for x in zip(*found)))))

    keys = ["length", "block", "part"]
    found = rows.groupBy(keys).cogroup(asked.groupBy(keys)).applyInArrow(look, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
