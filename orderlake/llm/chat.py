"""Chat transcripts repaired to legal turns and rendered for training.

A legal conversation may open with a system turn, then user and assistant alternate.  Where a
transcript departs from that, the cheapest mix of repairs is chosen: merging a turn into the one
before, relabelling a turn, or inserting an empty one.  This is a shortest path through the states
of a small automaton.

Long conversations are cut into stretches.  The cost of every stretch between any two states is
worked out on its own, those few numbers give the best states at the cuts, and then each stretch is
repaired between its two states, so no task needs a whole conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.store import saved, table

ROLES = ["system", "user", "assistant"]  # also the states, after the start
START = 3
NEXT = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
ALIASES = {"developer": "system", "human": "user", "prompter": "user", "bot": "assistant", "gpt": "assistant", "model": "assistant", "ai": "assistant"}
MERGE, INSERT, RELABEL = 1, 2, 3
STRETCH = 1000  # turns in one stretch
FAR = 1 << 40


def _moves(role: int) -> list[dict[int, tuple]]:
    """From each state, the cheapest way to take in a turn of this role (-1: unknown) for each next
    state: its cost and the empty turns inserted before, or None for a merge."""
    out = []
    for state in range(4):
        ways: dict[int, tuple] = {}

        def offer(to: int, cost: int, inserted: tuple | None) -> None:
            if to not in ways or cost < ways[to][0]:
                ways[to] = (cost, inserted)

        for to in range(3):
            label = RELABEL * (to != role)
            if to in NEXT[state]:
                offer(to, label, ())
            for between in NEXT[state]:
                if to in NEXT[between]:
                    offer(to, label + INSERT, (between,))
        if state != START:
            offer(state, MERGE + RELABEL * (state != role), None)
        out.append(ways)
    return out


MOVES = {role: _moves(role) for role in (-1, 0, 1, 2)}


def _role(name: str | None) -> int:
    name = (name or "").strip().lower()
    name = ALIASES.get(name, name)
    return ROLES.index(name) if name in ROLES else -1


def paths(roles: list[int], start: int) -> tuple[list[int], list[dict[int, int]]]:
    """Cost of reaching each state from `start` over these turns, and for each turn the state that
    the best way to each state comes from."""
    costs, back = [FAR] * 4, []
    costs[start] = 0
    for role in roles:
        after, came = [FAR] * 4, {}
        for state, ways in enumerate(MOVES[role]):
            for to, (cost, _) in ways.items() if costs[state] < FAR else ():
                if costs[state] + cost < after[to]:
                    after[to], came[to] = costs[state] + cost, state
        costs = after
        back.append(came)
    return costs, back


def repaired(turns: list[tuple[int, str]], start: int, end: int) -> tuple[str, int, int]:
    """The stretch of (role, text) between two states as text, its cost and number of turns.  A
    turn's end is written before the next turn begins, as a later stretch may still add to it."""
    _, back = paths([role for role, _ in turns], start)
    states = [end]
    for came in reversed(back):
        states.append(came[states[-1]])
    states.reverse()
    out, cost, n = [], 0, 0
    for (role, text), state, to in zip(turns, states, states[1:]):
        paid, inserted = MOVES[role][state][to]
        cost += paid
        text = text.replace("<|im_", "<|_im_")  # a text can't open or close a turn
        if inserted is None:
            out.append("\n" + text)
            continue
        for label in (*inserted, to):
            out.append(("" if state == START else "<|im_end|>\n") + f"<|im_start|>{ROLES[label]}\n")
            state, n = label, n + 1
        out.append(text)
    return "".join(out), cost, n


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Rows of a sorted partition by their first columns."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return ((key, list(own)) for key, own in groupby(rows, key=lambda row: row[:keys]))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(x) for x in row if isinstance(x, str))
        if size > 4 << 20:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x)) for x in held], schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x)) for x in held], schema)


def _stretches(turns: DataFrame, order: list[Column | str]) -> DataFrame:
    """Turns with their stretch: 0, or in a conversation of more than STRETCH turns a number that rises
    with their order and that no more than STRETCH of them share."""
    long = turns.groupBy("conv_id").count().where(F.col("count") > STRETCH)
    long = saved(long.select(F.col("conv_id").alias("_conv")), "long-conversations")
    own = F.col("conv_id").eqNullSafe(F.col("_conv"))
    sorted_turns = turns.join(long, own, "left_semi").repartitionByRange("conv_id", *order).sortWithinPartitions("conv_id", *order)
    cut = saved(sorted_turns.withColumn("stretch", F.floor(F.monotonically_increasing_id() / STRETCH) + 1), "long-turns")
    return turns.join(long, own, "left_anti").withColumn("stretch", F.lit(0).cast("long")).unionByName(cut)


def rendered(conversations: DataFrame) -> DataFrame:
    """Repaired transcripts of `conversations` (conv_id long, turn, role, text).

    Returns one row per conversation: conv_id, text, cost (0 for a legal one) and n_turns.  Turns count in
    order of turn (nulls last), then role and text; repeated turns are merged like any others.  A
    null text is empty, an unknown or null role is relabelled, and rows without conv_id form one
    conversation.  Other columns are ignored.
    """
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    order = [F.col("turn").asc_nulls_last(), "role", "text"]
    turns = _stretches(turns, order)
    sort = lambda df: df.repartition("conv_id", "stretch").sortWithinPartitions("conv_id", "stretch", *order)

    def cost(batches):
        costs = ((*key, [c for s in range(4) for c in paths([_role(r[2]) for r in own], s)[0]]) for key, own in _groups(batches, 2))
        return _batches(costs, pa.schema([("conv_id", pa.int64()), ("stretch", pa.int64()), ("costs", pa.list_(pa.int64()))]))

    def cut(batches):
        def states():
            for (conversation,), stretches in _groups(batches, 1):
                reach, back = [FAR, FAR, FAR, 0], []
                for _, _, costs in stretches:
                    ways = [min((reach[s] + costs[4 * s + to], s) for s in range(4)) for to in range(4)]
                    reach, back = [w[0] for w in ways], [*back, [w[1] for w in ways]]
                end = min(range(4), key=lambda s: (reach[s], s))
                last = True
                for (_, number, _), came in zip(reversed(stretches), reversed(back)):
                    yield conversation, number, came[end], end, last
                    end, last = came[end], False

        return _batches(states(), pa.schema([("conv_id", pa.int64()), ("stretch", pa.int64()), ("begin", pa.int64()), ("end", pa.int64()), ("last", pa.bool_())]))

    def render(batches):
        def texts():
            for (conversation, number, begin, end, last), own in _groups(batches, 5):
                text, cost, n = repaired([(_role(r[6]), r[7]) for r in own], begin, end)
                yield conversation, number, text + "<|im_end|>\n" * last, cost, n

        return _batches(texts(), pa.schema([("conv_id", pa.int64()), ("stretch", pa.int64()), ("text", pa.string()), ("cost", pa.int64()), ("n_turns", pa.int64())]))

    costs = sort(turns.withColumn("text", F.xxhash64("text"))).select("conv_id", "stretch", "role").mapInArrow(cost, "conv_id long, stretch long, costs array<long>")
    states = costs.repartition("conv_id").sortWithinPartitions("conv_id", "stretch").mapInArrow(cut, "conv_id long, stretch long, begin long, end long, last boolean")
    states = saved(states, "stretch-states").withColumnsRenamed({"conv_id": "_conv", "stretch": "_stretch"})
    placed = turns.join(states, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("stretch") == F.col("_stretch")))
    parts = sort(placed.select("conv_id", "stretch", "begin", "end", "last", "turn", "role", "text")).mapInArrow(
        render, "conv_id long, stretch long, text string, cost long, n_turns long"
    )
    own = F.sort_array(F.collect_list(F.struct("stretch", "text")))["text"]
    return parts.groupBy("conv_id").agg(F.array_join(own, "").alias("text"), F.sum("cost").alias("cost"), F.sum("n_turns").alias("n_turns"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as one training text."""
    return rendered(table(spark, folder, "conversations"))
