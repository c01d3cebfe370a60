"""Conversations whose broken turns are repaired by the cheapest edits, with an audit of them.

In a legal conversation user and assistant alternate, from the first user turn to the last answer,
perhaps after one system turn.  Turns are kept, given another role or deleted, and empty ones are
inserted, until that holds.

Only a turn's role and fault decide what its edits cost, so equal ones in a row form a run.  A turn is
a small table of costs from each state of the conversation to each other one; tables of a run are
multiplied (adding costs, taking the least) by squaring, and the squares are kept.  Long
conversations are cut into pieces: the pieces' tables are worked out apart, and a few numbers per piece
then tell where each begins and what follows it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import batched, chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.store import saved
from orderlake.llm.words import chunks

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED_COST = 5  # of a truncated turn that stays
FAULTS = ["none", "truncated", "blank", "duplicate"]  # turns with one of the last two are deleted
BLANKS = " \t\n\v\f\r"
PIECE_TURNS = 8192
FAR = 1 << 60

# States: nothing yet, after a system, a user and an assistant turn.
ROLES = "sua"
NEXT = {0: 2, 1: 2, 2: 3, 3: 2}  # what an inserted turn, or one with a new role, leads to
ENDS = [0, FAR, FAR, 0]
FITTING = {(0, 1), (1, 2), (2, 1)}  # roles of neighbours

Costs = tuple[tuple[int, ...], ...]


def _after(state: int, role: int) -> int | None:
    """The state after a turn that keeps its role (3: neither system, user nor assistant)."""
    if role == 0 and state == 0:
        return 1
    return role + 1 if role in (1, 2) and NEXT[state] == role + 1 else None


def _edits(state: int, kind: int) -> list[tuple[str, int, int]]:
    """Edits of a turn in a state, in order of their letters: edit, cost and next state."""
    role, fault = divmod(kind, 3)
    edits = [(DELETE, COST[DELETE], state)]
    if fault < 2:
        stays = TRUNCATED_COST * fault
        if (to := _after(state, role)) is not None:
            edits.append((KEEP, COST[KEEP] + stays, to))
        edits.append((REROLE, COST[REROLE] + stays, NEXT[state]))
    return edits


def _times(a: Costs, b: Costs) -> Costs:
    columns = list(zip(*b))
    return tuple(tuple(min(x + y for x, y in zip(row, column)) for column in columns) for row in a)


def _before(costs: Costs, after: list[int]) -> list[int]:
    return [min(x + y for x, y in zip(row, after)) for row in costs]


NOTHING: Costs = tuple(tuple(0 if i == j else FAR for j in range(4)) for i in range(4))


@cache
def _inserts() -> Costs:
    """Costs of inserting any number of turns."""
    one = tuple(tuple(0 if i == j else COST[INSERT] if j == NEXT[i] else FAR for j in range(4)) for i in range(4))
    return _times(_times(one, one), one)


@cache
def power(kind: int, k: int) -> Costs:
    """Costs of 2 ** k turns of a kind, with what is inserted before each."""
    if k:
        return _times(power(kind, k - 1), power(kind, k - 1))
    ways = [{to: cost for _, cost, to in reversed(_edits(state, kind))} for state in range(4)]
    return _times(_inserts(), tuple(tuple(own.get(to, FAR) for to in range(4)) for own in ways))


def _powers(kind: int, n: int) -> list[Costs]:
    return [power(kind, k) for k in range(n.bit_length()) if n >> k & 1]


def runs(kinds: list[int], copies: list[int]) -> list[tuple[int, int]]:
    """Kinds in a row with their number; the role of a turn to be deleted makes no difference."""
    turns = ((2 if kind % 3 == 2 else kind, n) for kind, n in zip(kinds, copies))
    return [(kind, sum(n for _, n in own)) for kind, own in groupby(turns, key=lambda turn: turn[0])]


def crossing(kinds: list[int], copies: list[int]) -> list[int]:
    """Costs from each state before these turns to each one after them, row by row."""
    total = NOTHING
    for kind, n in runs(kinds, copies):
        for costs in _powers(kind, n):
            total = _times(total, costs)
    return [min(cost, FAR) for row in total for cost in row]


def misfits(kinds: list[int], copies: list[int]) -> int:
    """Neighbours among these turns whose roles don't follow each other."""
    pairs = zip(kinds, kinds[1:])
    return sum(copies) - len(copies) + sum((a // 3, b // 3) not in FITTING for a, b in pairs)


def edited(kinds: list[int], copies: list[int], after: list[int], state: int, last: bool) -> tuple[list[str], int]:
    """The cheapest edits of these turns from a state on, of several the first in order of letters,
    and the state that they lead to.

    `after` holds the costs of all that follows.  Edits come as letters with the role that a turn gets;
    those of turns inserted at the end belong to the last turn."""
    ends = []  # costs of what follows each run
    for kind, n in reversed(runs(kinds, copies)):
        ends.append((kind, n, after))
        for costs in _powers(kind, n):
            after = _before(costs, after)
    out, turns = [], iter(copies)
    for kind, left, end in reversed(ends):
        while left:
            n = next(turns)
            if kind % 3 == 2:
                left -= n
                out.append(DELETE + "-")
                continue
            rest = end  # costs of what follows this turn
            for costs in _powers(kind, left - 1):
                rest = _before(costs, rest)
            here = _before(power(kind, 0), rest)
            letters = ""
            while True:
                ways = [*_edits(state, kind), (INSERT, COST[INSERT], NEXT[state])]
                for edit, cost, to in sorted(ways):
                    if cost + (here if edit == INSERT else rest)[to] == here[state]:
                        break
                state = to
                letters += edit + ("-" if edit == DELETE else ROLES[to - 1])
                if edit != INSERT:
                    break
            left -= 1
            out.append(letters)
    while last and ENDS[state]:
        state = NEXT[state]
        out[-1] += INSERT + ROLES[state - 1]
    return out, state


class Repair(NamedTuple):
    turns: DataFrame
    conversations: DataFrame


def _numbered(conversations: DataFrame) -> DataFrame:
    """Distinct turns in order, with their faults and a number that rises along the table."""
    own = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    said = F.sha2(F.concat_ws("\0", F.coalesce(F.col("conv_id").cast("string"), F.lit("\0")), "role", "text"), 256)
    once = own.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies")).withColumn("said", said)
    when = F.struct(F.col("turn").isNotNull().alias("known"), F.col("turn").alias("turn"))
    first = once.groupBy("said").agg(F.min(when).alias("first"))
    words = F.rtrim("text", F.lit(BLANKS))
    blank = words == ""
    fault = F.when(blank, "blank").when(when != F.col("first"), "duplicate").when(~F.substr(words, F.lit(-1)).isin(".", "!", "?"), "truncated").otherwise("none")
    # Of equal turns in one place the first may stay.
    parts = F.array(
        F.struct(F.lit(False).alias("again"), F.lit(1).cast("long").alias("copies"), fault.alias("fault")),
        F.struct(F.lit(True).alias("again"), (F.col("copies") - 1).alias("copies"), F.when(blank, "blank").otherwise("duplicate").alias("fault")),
    )
    turns = once.join(first, "said").select("conv_id", "turn", "role", "text", "said", F.inline(F.filter(parts, lambda part: part["copies"] > 0)))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "said", "again"]
    return turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()).drop("said", "again")


def repaired(conversations: DataFrame, piece_turns: int = PIECE_TURNS) -> Repair:
    """Repairs `conversations` (conv_id, turn, role, text) at least cost.

    Turns come in order of turn, nulls first, then of role; only a role's first letter counts (s, u or
    a; others need a new role).  The first of these faults is a turn's: blank (nothing but white
    space), duplicate (role and text said before) and truncated (its last word doesn't end in one of
    .!?).  Blank and duplicate turns are deleted.

    `turns` of the result holds the edits: conv_id, place and step (their order), turn, role and text
    after the edit (as they were if deleted), copies (equal turns deleted as one row), fault and edit (D,
    I, K or R).  `conversations` holds per conv_id: gaps (turn numbers missing between the first and the
    last), blank, duplicate and truncated (turns), illegal (neighbours whose roles don't fit) and cost.

    A null role or text is empty, rows without conv_id are one conversation, an empty table gives empty
    results, and other columns are ignored.
    """
    turns = saved(_numbered(conversations), "numbered-turns")
    role = F.array_position(F.array(*map(F.lit, ROLES)), F.substring("role", 1, 1)) - 1
    number = F.least(F.lit(2), F.array_position(F.array(*map(F.lit, FAULTS)), F.col("fault")) - 1)
    kind = (F.when(role < 0, 3).otherwise(role) * 3 + number).cast("int")
    pieces = (
        turns.groupBy("conv_id", F.floor(F.col("place") / piece_turns).alias("piece"))
        .agg(F.sort_array(F.collect_list(F.struct("place", kind.alias("kind"), "copies"))).alias("own"))
        .select("conv_id", F.col("own")[0]["place"].alias("first"), F.col("own.place").alias("places"), F.col("own.kind").alias("kinds"), F.col("own.copies").alias("copies"))
    )
    cross = F.udf(crossing, "array<long>", useArrow=True)
    pieces = saved(pieces.withColumns({"costs": cross("kinds", "copies"), "illegal": F.udf(misfits, "long", useArrow=True)("kinds", "copies")}), "turn-pieces")

    def follow(tables: list[list[int]]) -> list[list[int]]:
        """Costs of all that follows each piece, and of the whole at the end."""
        out = [_before(_inserts(), ENDS)]
        for costs in reversed(tables):
            out.append(_before(tuple(tuple(costs[4 * i : 4 * i + 4]) for i in range(4)), out[-1]))
        return out[-2::-1] + out[-1:]

    def outcomes(kinds: list[int], copies: list[int], after: list[int]) -> list[int]:
        """The state after a piece for each one before it."""
        return [edited(kinds, copies, after, state, False)[1] for state in range(4)]

    def begin(ends: list[list[int]]) -> list[int]:
        states = [0]
        for own in ends[:-1]:
            states.append(own[states[-1]])
        return states

    def letters_of(kinds: list[int], copies: list[int], after: list[int], state: int, last: bool) -> list[str]:
        return edited(kinds, copies, after, state, last)[0]

    def in_order(df: DataFrame, value: str) -> DataFrame:
        """One row per conversation: the few numbers of each of its pieces."""
        return df.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("first", value))).alias("own")).select("conv_id", F.col("own.first").alias("firsts"), F.col(f"own.{value}").alias("values"))

    whole = saved(in_order(pieces, "costs").withColumn("after", F.udf(follow, "array<array<long>>", useArrow=True)("values")), "turn-costs")
    each = whole.select(F.posexplode("firsts").alias("i", "first"), "after", F.size("firsts").alias("n")).select("first", F.get("after", F.col("i")).alias("after"), (F.col("i") == F.col("n") - 1).alias("last"))
    known = pieces.drop("costs").join(each, "first")
    ends = F.udf(outcomes, "array<int>", useArrow=True)("kinds", "copies", "after")
    begins = in_order(known.withColumn("ends", ends), "ends").select(F.inline(F.arrays_zip(F.col("firsts").alias("first"), F.udf(begin, "array<int>", useArrow=True)("values").alias("state"))))
    edits = F.udf(letters_of, "array<string>", useArrow=True)("kinds", "copies", "after", "state", "last")
    letters = known.join(begins, "first").select(F.inline(F.arrays_zip(F.col("places").alias("place"), edits.alias("edits"))))
    return Repair(_applied(turns, letters), _summary(turns, pieces, whole))


def _applied(turns: DataFrame, letters: DataFrame) -> DataFrame:
    steps = F.transform(F.sequence(F.lit(1), F.length("edits"), F.lit(2)), lambda i: F.substr("edits", i, F.lit(2)))
    edit, role = F.substring("_step", 1, 1), F.substring("_step", 2, 1)
    new, inserted = F.when(role == "u", "user").otherwise("assistant"), edit == INSERT
    return turns.join(letters, "place").select("*", F.posexplode(steps).alias("step", "_step")).select(
        "conv_id", "place", "step",
        F.when(~inserted, F.col("turn")).alias("turn"),
        F.when(edit.isin(INSERT, REROLE), new).otherwise(F.col("role")).alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
        F.when(inserted, 1).otherwise(F.col("copies")).alias("copies"),
        F.when(inserted, "none").otherwise(F.col("fault")).alias("fault"),
        edit.alias("edit"),
    )


def _summary(turns: DataFrame, pieces: DataFrame, whole: DataFrame) -> DataFrame:
    count = lambda fault: F.sum(F.when(F.col("fault") == fault, F.col("copies")).otherwise(0)).alias(fault)
    counted = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *map(count, ("blank", "duplicate", "truncated")),
    )
    # Neighbours in two pieces belong to the later one.
    role = lambda kind: F.floor(kind / 3)
    before = F.lag(role(F.element_at("kinds", -1))).over(Window.partitionBy("conv_id").orderBy("first"))
    fits = F.struct(before, role(F.col("kinds")[0])).isin(*[F.struct(F.lit(a).cast("long"), F.lit(b).cast("long")) for a, b in sorted(FITTING)])
    illegal = pieces.select("conv_id", (F.col("illegal") + F.when(before.isNotNull() & ~fits, 1).otherwise(0)).alias("illegal")).groupBy("conv_id").agg(F.sum("illegal").alias("illegal"))
    costs = whole.select("conv_id", F.element_at("after", -1)[0].alias("cost"))
    for other in (illegal, costs):
        counted = counted.join(other.withColumnRenamed("conv_id", "_conv"), F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")
    return counted


def audits(turns: DataFrame) -> DataFrame:
    """Per conversation of repaired turns: conv_id, audit (the letters of its edits) and
    repaired_sha256, the hash of its `role:text` lines.  Turns stream by in order; none are held."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        names, kind = ["conv_id", "audit", "repaired_sha256"], first.schema.field("conv_id").type
        turns = (turn for batch in chunks(chain([first], batches), "text") for turn in zip(*(column.to_pylist() for column in batch.columns)))

        def digests():
            for conversation, own in groupby(turns, key=lambda turn: turn[0]):
                letters, lines, between = [], hashlib.sha256(), ""
                for _, edit, copies, role, text in own:
                    letters.append(edit * copies)
                    if edit != DELETE:
                        lines.update(f"{between}{role}:{text}".encode())
                        between = "\n"
                yield conversation, "".join(letters), lines.hexdigest()

        for some in batched(digests(), 1000):
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*some), (kind, pa.string(), pa.string()))], names)

    text = F.when(F.col("edit") != DELETE, F.col("text")).alias("text")
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select("conv_id", "edit", "copies", "role", text)
    return ordered.mapInArrow(digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, audit string, repaired_sha256 string")
