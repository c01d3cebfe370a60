"""Exact similarity join of texts by the Jaccard measure of their word shingles.

1.  Texts with equal shingle sets are one class; only classes are compared.
2.  Shingles are ordered by hash.  Two linked sets share several of their first shingles, so each
    class offers a prefix of its set, and meets in a block (named after the smallest class that
    offers the same shingle) whatever it can be linked with.  A class that shares too few prefix
    shingles with anybody has no links and drops out here.
3.  Inside a block the sets form a prefix tree.  One walk compares a set with every set below a
    branch at once: their common beginning is counted once, and a branch ends where the shingles
    left can't reach the overlap any more.  Branches already known to be connected are skipped.
4.  The links found connect classes into components.

Blocks too large for a task are cut into parts, and every two parts meet in a cell of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.bitmap import bitmap, holds
from orderlake.llm.components import components
from orderlake.llm.store import saved, table
from orderlake.llm.words import SPACED, chunks, gram_hashes, hashed_words, mix

SHINGLE = 5
PART_SHINGLES = 1_000_000  # in one part of a block; two parts share a task


def _shingle_sets(column: pa.Array):
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    words, first = hashed_words(column, SPACED)
    grams = gram_hashes(words, SHINGLE)
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - begin >= SHINGLE:
            yield np.unique(grams[begin : end - SHINGLE + 1])
        else:
            yield gram_hashes(words[begin:end], end - begin) if end > begin else words[:0]


def _class_key(shingles: np.ndarray) -> int:
    """Equal for equal sets (64 bits of a sum that doesn't depend on order)."""
    return int(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).astype(np.int64))


def _needed(size):
    """Least overlap of a set of this size with any set it is linked to: 3/4 of it, rounded up."""
    return (3 * size + 3) // 4


def _classes(batches):
    for batch in chunks(batches, "text"):
        found = [(len(s), _class_key(s) if len(s) else None) for s in _shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([n for n, _ in found], pa.int64()), pa.array([k for _, k in found], pa.int64())],
            ["doc_id", "n_shingles", "class"],
        )


def _prefixes(batches):
    """The first shingles of each set.  Two linked sets of sizes m <= n have 1 + m // 8 of them in
    common, since each leaves out less than it needs for the overlap."""
    for batch in chunks(batches, "text"):
        grams, keys = [], {}
        for shingles in _shingle_sets(batch.column("text")):
            n = len(shingles)
            if n and (key := _class_key(shingles)) not in keys:
                grams.append(shingles[: n - _needed(n) + 1 + n // 8])
                keys[key] = len(grams[-1])
        if grams:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(grams).view(np.int64)), pa.array(np.repeat(np.array(list(keys), np.int64), list(keys.values())))],
                ["gram", "class"],
            )


class _Tree:
    """Prefix tree of sorted number tuples, with what a walk needs to end a branch early."""

    __slots__ = ("run", "children", "sets", "least", "rest", "member", "mixed")

    def __init__(self, run: tuple):
        self.run, self.children, self.sets = run, {}, []
        self.least, self.rest, self.member, self.mixed = 1 << 60, 0, None, False


class _Links:
    """Sets joined so far within one block."""

    def __init__(self, sizes: list[int]):
        self.sizes, self.up, self.found = sizes, list(range(len(sizes))), []

    def top(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = i = self.up[self.up[i]]
        return i

    def join(self, i: int, j: int) -> None:
        a, b = self.top(i), self.top(j)
        if a != b:
            self.up[max(a, b)] = min(a, b)
            self.found.append((i, j))


def _shared_run(a: tuple, b: tuple) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if a[low:mid] == b[low:mid] else (low, mid - 1)
    return low


def _add(root: _Tree, shingles: tuple, i: int, links: _Links) -> None:
    node, at, size = root, 0, links.sizes[i]
    while True:
        node.least, node.rest = min(node.least, size), max(node.rest, len(shingles) - at)
        if node.member is None:
            node.member = i
        elif not node.mixed:
            node.mixed = links.top(node.member) != links.top(i)
        if at == len(shingles):
            node.sets.append(i)
            return
        child = node.children.get(shingles[at])
        if child is None:
            child = node.children[shingles[at]] = _Tree(shingles[at:])
        else:
            n = _shared_run(child.run, shingles[at : at + len(child.run)])
            if n < len(child.run):  # the branch forks within its run
                fork = _Tree(child.run[:n])
                fork.least, fork.member, fork.mixed = child.least, child.member, child.mixed
                fork.rest = child.rest + len(child.run) - n
                child.run = child.run[n:]
                fork.children[child.run[0]] = child
                node.children[shingles[at]] = child = fork
        at += len(child.run)
        node = child


def _walk(root: _Tree, shingles: tuple, i: int, links: _Links) -> None:
    """Link set i with one set at least of every component that it is similar to."""
    own, size = set(shingles), links.sizes[i]
    todo = [(root, 0)]
    while todo:
        node, overlap = todo.pop()
        if node.member is None or not node.mixed and links.top(node.member) == links.top(i):
            continue
        overlap += len(own.intersection(node.run))
        if 7 * (overlap + min(node.rest, len(shingles) - overlap)) < 3 * (size + node.least):
            continue
        for j in node.sets:
            if 7 * overlap >= 3 * (size + links.sizes[j]):
                links.join(i, j)
        # branches that go on as this set does come first: they link it soonest
        todo += sorted(((x, overlap) for x in node.children.values()), key=lambda x: x[0].run[0] in own)


def linked_sets(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of sets with 100 * intersection >= 75 * union that connect all sets so linked."""
    alive = np.arange(len(sets))
    while True:  # a set whose shingles mostly occur nowhere else here has no links
        if len(alive) < 2:
            return []
        sizes = np.array([len(sets[i]) for i in alive])
        _, at, n = np.unique(np.concatenate([sets[i] for i in alive]), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(alive)), sizes)
        shared = np.bincount(owner[n[at] > 1], minlength=len(alive))
        if (keep := shared >= _needed(sizes)).all():
            break
        alive = alive[keep]
    place = np.empty(len(n), np.int64)
    place[np.argsort(-n, kind="stable")] = np.arange(len(n))  # the most common first: long common beginnings
    ends = np.cumsum(sizes)
    root, links = _Tree(()), _Links(sizes.tolist())
    for i, (begin, end) in enumerate(zip(ends - sizes, ends)):
        numbers = at[begin:end]
        shingles = tuple(np.sort(place[numbers[n[numbers] > 1]]).tolist())
        _walk(root, shingles, i, links)
        _add(root, shingles, i, links)
    return [(int(alive[i]), int(alive[j])) for i, j in links.found]


def _join_cell(group: pa.Table) -> pa.Table:
    group = group.combine_chunks()
    sets = [s for part in group.column("text").chunks for s in _shingle_sets(part)]
    pairs = linked_sets(sets)
    ids = group.column("doc_id")
    return pa.table({"a": ids.take(pa.array([i for i, _ in pairs], pa.int64())), "b": ids.take(pa.array([j for _, j in pairs], pa.int64()))})


def similar_texts(documents: DataFrame) -> DataFrame:
    """One row per row of `documents` (doc_id, text): doc_id, n_shingles (distinct shingles of five
    words) and component_id (the smallest doc_id that links reach, its own included).

    Two texts are linked if their sets' intersection is at least 0.75 of their union.  A text of
    one to four words is a single shingle; an empty or null text has none and no links, and a row
    without doc_id links nothing.  Repeated rows get a result row each.  Other columns are ignored.
    """
    documents = documents.select("doc_id", "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = saved(documents.mapInArrow(_classes, f"doc_id {kind}, n_shingles long, class long"), "text-classes")
    classes = texts.where("class is not null and doc_id is not null").groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))

    offered = documents.mapInArrow(_prefixes, "gram long, class long")
    same = Window.partitionBy("gram").orderBy("class")
    whole = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    meets = (
        offered.select(
            "class",
            F.first("class").over(whole).alias("block"),
            F.last("class").over(whole).alias("last"),
            F.lag("class").over(same).alias("before"),
        )
        .where("block < last and (before is null or before < class)")
        .groupBy("class", "block")
        .agg(F.count("*").alias("shared"))
    )
    meets = saved(meets, "blocks")
    # Linked classes have `common` prefix shingles in common, or more.  Each may stay away from the
    # blocks where it offers fewest, as long as that gives up less than half of these: the two
    # still meet in another block.
    few_first = Window.partitionBy("class").orderBy("shared", "block")
    blocks = (
        meets.join(classes.withColumn("common", F.expr("1 + ((3 * n + 3) div 4) div 8")), "class")
        .withColumn("upto", F.sum("shared").over(few_first))
        .withColumn("all", F.sum("shared").over(Window.partitionBy("class")))
        .where("all >= common and 2 * upto > common - 1")
        .select("class", "block", "doc_id", "n")
    )
    sizes = blocks.groupBy("block").agg(F.count("*").alias("members"), F.ceil(F.sum("n") / PART_SHINGLES).alias("parts")).where("members > 1")
    members = saved(blocks.join(sizes, "block").select("block", "parts", "doc_id", F.pmod(F.xxhash64("class"), "parts").alias("part")), "block-members")
    cells = members.select(
        "doc_id",
        "block",
        F.explode(F.expr("if(parts = 1, array(0L), filter(sequence(0L, parts - 1), x -> x != part))")).alias("other"),
        "part",
    ).select("doc_id", "block", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    # most texts aren't in any block: they are passed over before the join
    bits = documents.sparkSession.sparkContext.broadcast(bitmap(members.select(F.xxhash64("doc_id").alias("mark")), "mark"))

    def pick(batches):
        for batch in batches:
            yield batch.filter(pa.array(holds(bits.value, batch.column("mark").to_numpy()))).select(["doc_id", "text"])

    wanted = documents.withColumn("mark", F.xxhash64("doc_id")).mapInArrow(pick, documents.schema)
    links = (
        wanted.join(cells, "doc_id")
        .groupBy("block", "low", "high")
        .applyInArrow(_join_cell, f"a {kind}, b {kind}")
    )
    joined = components(links).select(F.col("node").alias("doc_id"), "component")
    named = classes.join(joined, "doc_id", "left").select("class", F.coalesce("component", "doc_id").alias("component_id"))
    linkable = F.expr("class is not null and doc_id is not null")
    return (
        texts.where(linkable)
        .join(named, "class")
        .select("doc_id", "n_shingles", "component_id")
        .union(texts.where(~linkable).select("doc_id", "n_shingles", "doc_id"))
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar texts that each document belongs to."""
    return similar_texts(table(spark, folder, "documents"))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without near copies: of each group, the one with the smallest doc_id stays.

    Rows that repeat a document (doc_id and text) stay once.  Rows without doc_id all stay.
    """
    groups = similar_texts(docs).where("doc_id is not null").groupBy("doc_id").agg(F.min("component_id").alias("first"), F.count("*").alias("rows"))
    found = saved(groups.where("first < doc_id or rows > 1"), "near-copies")
    repeated = saved(found.where("first = doc_id").select("doc_id"), "repeated-documents")
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(found, "doc_id", "left_anti").select(docs.columns).union(once.select(docs.columns))
