"""Language model scores from a probabilistic suffix tree.

The tree's states are the contexts of up to `DEPTH` words after which the next word is distributed
otherwise than after the shorter context.  A text is scored word by word, each time by the state
that matches the longest suffix of what was read.

The root is the smoothed distribution of single words.  Any context that occurs `CONTEXT_COUNT`
times is tested, and any successor that a context has twice gets a probability of its own; other
successors share what is left in proportion to the shorter context.  So the tree grows with the
corpus.  It is a table: each word sequence has one weight, and the score of a text is the sum of
the weights of all sequences in it.  Tasks hold the most common sequences; the others are joined.

Nearly every place in a text has sequences of its own, so they are many times the text.  They are
dealt by their hash into parts and travel packed, one row for each part of a batch of texts.  They
also go in turns, and what a turn has shuffled is gone before the next one starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.bitmap import bitmap, holds
from orderlake.llm.store import saved, saved_in_turns, saved_meanwhile, table
from orderlake.llm.words import SPACED, chunks, hashed_words, mix, text_bytes

DEPTH = 3
CONTEXT_COUNT = 20
DIVERGENCE = 0.02  # nats a context must differ by from the shorter one
SIGNIFICANCE = 20.0  # and those nats times its count, so that chance alone rarely makes a state
DISCOUNT = 0.5  # taken from each count in a state, for successors without an entry
HELD_SHARE = 5e-7  # sequences that make up this share of the corpus are held by every task
BITS = 1 << 27  # in the bitmaps of sequences
COUNTED = 4 << 20  # bytes of text counted at once: the more, the less is shuffled
PART_BYTES = 16 << 20  # of text for each part of the sequences, so that a part fits in a task
COUNT_TURNS = {2: 2, 3: 1, 4: 1}  # for sequences of so many words; each turn reads all texts and counts a share of them
SCORE_TURNS = 2  # each scores a share of the texts, and the tree is sent once for each
LOOKED_UP = 1 << 18  # sequences looked up at once
BATCH_BYTES = 8 << 20  # sent to a task's Python at once; texts can be long
END = np.uint64(0x2545F4914F6CDD1D)  # stands for the end of a text


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words with an end after each text, and the index of each text's first token."""
    words, first = hashed_words(column, SPACED)
    return np.insert(words, first[1:], END), first + np.arange(len(first))


def sequence(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Hash of a word sequence from those of the same without its last and without its first word."""
    return mix(context * np.uint64(0xD6E8FEB86659FD93) + suffix)


def _sequences(tokens: np.ndarray, first: np.ndarray):
    """For each length: the places where a sequence of the text ends, and for all places the hashes
    of the sequence without its last word, without its first, and whole."""
    inside = np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first))
    whole = tokens
    yield 1, inside >= 0, np.zeros(len(tokens), np.uint64), tokens, whole
    for length in range(2, DEPTH + 2):
        context, suffix = np.r_[whole[:1], whole[:-1]], whole
        whole = sequence(context, suffix)
        yield length, inside >= length - 1, context, suffix, whole


def _part(gram: np.ndarray, parts: int) -> np.ndarray:
    return (gram.view(np.uint64) >> np.uint64(32)) % np.uint64(parts)


def in_order(values: np.ndarray) -> np.ndarray:
    """`np.argsort` of unsigned 64-bit values, equal ones by place.  Sorting values is several times
    faster than sorting places, so the last bits of each value make room for its place."""
    places = np.uint64((1 << len(values).bit_length()) - 1)
    order = (np.sort((values & ~places) | np.arange(len(values), dtype=np.uint64)) & places).view(np.int64)
    found = values[order]
    if (found[1:] < found[:-1]).any():  # some differ in their last bits only
        order = order[np.argsort(found, kind="stable")]
    return order


def _packed(part: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each part, with its values as bytes; `part` is in order."""
    begins = _runs(part)
    ends = np.r_[begins, len(part)]
    binary = lambda x: pa.Array.from_buffers(
        pa.binary(), len(begins), [None, pa.py_buffer((ends * x.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(x))]
    )
    return pa.RecordBatch.from_arrays([pa.array(part[begins].astype(np.int32)), *map(binary, columns.values())], ["part", *columns])


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return text_bytes(column)[0].view(kind)


def _runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, np.int64)


def _counted(corpus: DataFrame, wanted: int, parts: int, able: Broadcast | None = None, turn: int = 0, turns: int = 1) -> DataFrame:
    """How often each sequence of `wanted` words occurs: context, suffix, gram, n.

    Single words are all counted.  Of longer sequences only those that matter are: they occur twice,
    and their context `CONTEXT_COUNT` times.  `able` has bitmaps of the contexts and suffixes that
    allow this, and what they rule out isn't shuffled.  Each of the `turns` counts some of the parts."""

    bits = np.uint64(parts.bit_length())  # of a part's number

    def tally(batches):
        for batch in chunks(batches, "text", COUNTED):
            for length, at, context, suffix, gram in _sequences(*_tokens(batch.column("text"))):
                if length == wanted:
                    break
            if wanted > 1:
                at = np.flatnonzero(at)
                at = at[holds(able.value[0], context[at])]
                at = at[holds(able.value[1], suffix[at])]
                at = at[_part(gram[at], parts) % np.uint64(turns) == turn]
                context, suffix, gram = context[at], suffix[at], gram[at]
            order = in_order(gram)
            new = _runs(gram[order])
            n = np.diff(np.r_[new, len(order)])
            context, suffix, part = context[order[new]], suffix[order[new]], _part(gram[order[new]], parts)
            # sequences with the same context stand together, which packs well
            order = in_order((part << (np.uint64(64) - bits)) | (context >> bits))
            yield _packed(part[order], context=context[order], suffix=suffix[order], n=n[order].astype(np.int32))

    def total(rows: pa.Table) -> pa.Table:
        context, suffix, n = (_unpacked(rows[c], kind) for c, kind in (("context", np.uint64), ("suffix", np.uint64), ("n", np.int32)))
        gram = sequence(context, suffix) if wanted > 1 else suffix
        order = in_order(gram)
        new = _runs(gram[order])
        n = np.add.reduceat(n[order], new, dtype=np.int64) if len(new) else n.astype(np.int64)
        if wanted > 1:
            new, n = new[n > 1], n[n > 1]
        first = order[new]
        return pa.table({"context": context[first].view(np.int64), "suffix": suffix[first].view(np.int64), "gram": gram[first].view(np.int64), "n": n})

    tallies = corpus.mapInArrow(tally, "part int, context binary, suffix binary, n binary")
    return tallies.groupBy("part").applyInArrow(total, "context long, suffix long, gram long, n long")


@contextmanager
def _repeated(corpus: DataFrame, length: int, below: DataFrame, parts: int) -> Iterator[DataFrame]:
    """Counts of the sequences of `length` words that matter, in tables that are deleted when the block
    ends.  `below` (gram, n) has the sequences one word shorter."""
    able = corpus.sparkSession.sparkContext.broadcast([bitmap(below.where(F.col("n") >= least), "gram", BITS) for least in (CONTEXT_COUNT, 2)])
    with ExitStack() as tables:
        of = COUNT_TURNS[length]
        turns = [_counted(corpus, length, parts, able, turn, of) for turn in range(of)]
        counts = reduce(DataFrame.union, [tables.enter_context(saved_meanwhile(turn, "counts")) for turn in turns])
        able.destroy()
        yield counts


@contextmanager
def _sparing(spark: SparkSession) -> Iterator[None]:
    """What is written meanwhile leaves no shuffle files, which else stay until the driver happens to
    collect its garbage, and hands texts to Python in small batches."""
    settings = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _tested(entries: DataFrame, seen: DataFrame) -> DataFrame:
    """For each context of `entries` (context, n, shorter) that is in `seen` (context, seen), the log10
    share `left` to successors without an entry; null if the context is no state."""
    n, shorter = F.col("n"), F.pow(F.lit(10.0), "shorter")
    sums = entries.groupBy("context").agg(
        F.sum("n").alias("listed"),
        F.count("*").alias("entries"),
        F.sum(n * (F.log(n) - F.log(shorter))).alias("gain"),
        F.sum(shorter).alias("before"),
    )
    # successors without an entry count as one symbol, which can only lower the divergence
    rest, rest_before = F.greatest(1 - F.col("listed") / F.col("seen"), F.lit(1e-12)), F.greatest(1 - F.col("before"), F.lit(1e-12))
    divergence = (F.col("gain") - F.col("listed") * F.log("seen")) / F.col("seen") + rest * F.log(rest / rest_before)
    left = F.log10(F.greatest(1 - (F.col("listed") - DISCOUNT * F.col("entries")) / F.col("seen"), F.lit(1e-12)))
    state = (divergence >= DIVERGENCE) & (divergence * F.col("seen") >= SIGNIFICANCE)
    return sums.join(seen, "context").select("context", "seen", F.when(state, left).alias("left"))


def grown(corpus: DataFrame, below: DataFrame, parts: int, length: int = 2) -> list[DataFrame]:
    """The weights of all sequences that are a successor in a state, of `length` words or more, and of
    those states: tables of gram, n, weight.

    `below` (gram, n, chance) has the sequences one word shorter, with the log10 probability of their
    last word after the others.  At first these are the words of `corpus`, the root.
    """
    seen = below.where(F.col("n") >= CONTEXT_COUNT).select(F.col("gram").alias("context"), F.col("n").alias("seen"))
    with ExitStack() as kept:
        with ExitStack() as entries:
            with _repeated(corpus, length, below, parts) as counts:
                own = counts.join(below.select(F.col("gram").alias("suffix"), F.col("chance").alias("shorter")), "suffix").drop("suffix")
                own = entries.enter_context(saved_meanwhile(own, "entries"))
            tested = saved(_tested(own, seen), "contexts")
            n, left, shorter = F.col("n"), F.col("left"), F.col("shorter")
            chance = F.log10((n - DISCOUNT) / F.col("seen") + F.pow(F.lit(10.0), left + shorter))
            longer = own.join(tested.hint("shuffle_hash"), "context").select("gram", "n", F.coalesce(chance, shorter).alias("chance"), (chance - shorter - left).alias("weight"))
            longer = kept.enter_context(saved_meanwhile(longer, "successors"))
        # whatever follows a state pays for what is left there, and an entry gets that back
        states = tested.where("left is not null").select(F.col("context").alias("gram"), F.col("seen").alias("n"), F.col("left").alias("weight"))
        weights = [states, saved(longer.where("weight is not null").select("gram", "n", "weight"), "weights")]
        return weights + (grown(corpus, longer, parts, length + 1) if length <= DEPTH else [])


def learnt_weights(corpus: DataFrame, parts: int) -> tuple[DataFrame, int, float]:
    """The tree of `corpus` (text) as a table, the number of its tokens, and the log10 probability
    of an unknown word.

    The table has gram, n, base (what the smoothed count of a single word adds to that of an unknown
    one, else 0) and weight (what the tree adds to that).  These are to be summed over the rows of a
    sequence: it can be a word, a state and a successor at once."""
    words = saved(_counted(corpus, 1, parts).select("gram", "n"), "words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    scale = total + 0.5 * (distinct + 1)
    unknown = float(np.log10(0.5 / scale))
    root = words.select("gram", "n", F.log10((F.col("n") + 0.5) / F.lit(scale)).alias("chance"))
    single = root.select("gram", "n", (F.col("chance") - unknown).alias("base"), F.lit(0.0).alias("weight"))
    tree = reduce(DataFrame.union, grown(corpus, root, parts))
    return single.union(tree.select("gram", "n", F.lit(0.0), "weight")), total, unknown


def _looked_up(texts: pa.Table, sequences: pa.Table) -> pa.Table:
    """Rows of texts as they are, and for each text the sums over its packed sequences in this part."""
    own = texts.drop_columns(["part", "rows", "grams"]).filter(pc.is_valid(texts["row"]))
    known, base, weight = (sequences[c].to_numpy() for c in ("gram", "base", "weight"))
    if not len(known):
        return own
    known = known.view(np.uint64)
    order = in_order(known)
    known = known[order]
    new = _runs(known)
    known, base, weight = known[new], np.add.reduceat(base[order], new), np.add.reduceat(weight[order], new)
    out = [own]
    all_rows, all_grams = (_unpacked(texts[c], kind) for c, kind in (("rows", np.int64), ("grams", np.uint64)))
    for i in range(0, len(all_rows), LOOKED_UP):
        rows, grams = all_rows[i : i + LOOKED_UP], all_grams[i : i + LOOKED_UP]
        order, place = in_order(grams), np.empty(len(grams), np.int64)
        place[order] = np.searchsorted(known, grams[order])  # faster in order
        place = np.minimum(place, len(known) - 1)
        found = known[place] == grams
        rows, place = rows[found], place[found]
        new = _runs(rows)
        if len(new):
            sums = [np.add.reduceat(x, new) for x in ((base[place] > 0).astype(np.int64), base[place], base[place] + weight[place])]
            none = [pa.nulls(len(new), own.schema.field(c).type) for c in ("doc_id", "learnt", "n_tokens")]
            out.append(pa.Table.from_arrays([pa.array(rows[new]), *none, *map(pa.array, sums)], schema=own.schema))
    return pa.concat_tables(out)


def _scores(documents: DataFrame, shared: Broadcast, rare: DataFrame, parts: int, unknown: float) -> DataFrame:
    """The sums of each text of `documents` (row, doc_id, text, learnt) over the sequences in it.  Tasks
    hold those in `shared` (gram, base, base and weight, two bitmaps of all); the others are joined
    from `rare` (part, gram, base, weight)."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    names = ["row", "doc_id", "learnt", "n_tokens", "n_known", "base_score", "score"]
    result = f"row long, doc_id {kind}, learnt boolean, n_tokens long, n_known long, base_score double, score double"

    bits = np.uint64(parts.bit_length())  # of a part's number

    def score(batches):
        grams, *values, low, high = shared.value
        for batch in chunks(batches, "text"):
            tokens, first = _tokens(batch.column("text"))
            sizes = np.diff(first)
            docs = np.repeat(np.arange(len(batch)), sizes)
            known, sums, rest = np.zeros(len(batch), np.int64), np.zeros((2, len(batch))), []
            for length, at, _, _, whole in _sequences(tokens, first):
                at = np.flatnonzero(at & holds(low, whole))
                at = at[holds(high, whole[at] >> np.uint64(32))]
                at = at[in_order(whole[at])]  # looked up faster in order
                doc, gram = docs[at], whole[at]
                place = np.minimum(np.searchsorted(grams, gram), max(len(grams) - 1, 0))
                found = grams[place] == gram if len(grams) else np.zeros(len(gram), bool)
                place = np.where(found, place, len(grams))
                sums[1] += np.bincount(doc, values[1][place], len(batch))
                if length == 1:  # only words have a base
                    base = values[0][place]
                    sums[0] += np.bincount(doc, base, len(batch))
                    known += np.bincount(doc[base > 0], minlength=len(batch))
                rest.append((doc[~found], gram[~found]))
            doc, gram = (np.concatenate(x) for x in zip(*rest))
            part = _part(gram, parts)
            left = np.uint64(64) - bits
            order = in_order((part << left) | (doc.astype(np.uint64) << (left - np.uint64(len(batch).bit_length()))))
            row = batch.column("row").to_numpy()
            packed = _packed(part[order], rows=row[doc[order]], grams=gram[order])
            own = [row, batch.column("doc_id"), batch.column("learnt"), sizes, known, *(sums + sizes * unknown)]
            # a text's own row needs no weight and can go to any part
            own = pa.table([*map(pa.array, own), pa.array((row % parts).astype(np.int32))], [*names, "part"])
            yield from pa.concat_tables([own, pa.Table.from_batches([packed])], promote_options="default").to_batches()

    texts = documents.mapInArrow(score, f"{result}, part int, rows binary, grams binary")
    return (
        texts.groupBy("part")
        .cogroup(rare.groupBy("part"))
        .applyInArrow(_looked_up, result)
        .groupBy("row")
        .agg(
            *(F.max(c).alias(c) for c in ("doc_id", "learnt", "n_tokens")),
            *(F.sum(c).alias(c) for c in ("n_known", "base_score", "score")),
        )
        .drop("row")
    )


def scored(documents: DataFrame, learn: str) -> DataFrame:
    """log10 probabilities of every text of `documents` (doc_id, text) under a suffix tree learnt
    from the rows for which the SQL condition `learn` holds.

    A text is its words (lower-cased, cut at ASCII white space) and one end.  Returns for every row
    doc_id, learnt, n_tokens, n_known (tokens that occur in the rows learnt from), train_tokens,
    base_score (each token by its smoothed count alone) and score (the tree's).  A null text is
    empty and has only its end; repeated rows are scored and counted each; with nothing to learn
    from, all tokens are unknown and equally likely.  Other columns are ignored.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text", F.coalesce(F.expr(learn), F.lit(False)).alias("learnt"))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = min(max(4 * spark.sparkContext.defaultParallelism, size // PART_BYTES), 1 << 20)  # some for every core
    with _sparing(spark):
        model, total, unknown = learnt_weights(documents.where("learnt").select("text"), parts)
        common = F.col("n") >= max(1.0, HELD_SHARE * total)
        sums = [F.sum(c).alias(c) for c in ("base", "weight")]
        held = model.where(common).groupBy("gram").agg(*sums).toArrow()  # at most 1 / HELD_SHARE for each length
        # two bitmaps by different bits of the hash let few sequences through that aren't in the tree
        bits = [bitmap(model.select(F.shiftright("gram", by).alias("gram")), "gram", BITS) for by in (0, 32)]
        grams, base, weight = (held.column(c).to_numpy() for c in held.column_names)
        grams = grams.view(np.uint64)
        order = in_order(grams)
        # one more entry serves sequences that aren't held
        columns = [np.r_[x[order], 0.0] for x in (base, base + weight)]
        shared = spark.sparkContext.broadcast((grams[order], *columns, *bits))
        del held, grams, base, weight, order, columns, bits
        rare = model.where(~common).select(F.expr(f"cast(shiftrightunsigned(gram, 32) % {parts} as int)").alias("part"), "gram", "base", "weight")
        # by the hash of its id, which is the same whenever the rows are read again
        turn = F.pmod(F.xxhash64("doc_id"), F.lit(SCORE_TURNS))
        turns = [documents.where(turn == i).withColumn("row", F.monotonically_increasing_id()) for i in range(SCORE_TURNS)]
        scores = saved_in_turns([_scores(texts, shared, rare, parts, unknown) for texts in turns], "scores")
        shared.destroy()
    return scores.select("doc_id", "learnt", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


HELD_OUT = "crc32(cast(cast(doc_id as string) as binary)) % 5 = 1"


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a suffix tree finds each document; a fifth of them, held out, isn't learnt from."""
    found = scored(table(spark, folder, "documents"), f"not coalesce({HELD_OUT}, false)")
    return found.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
