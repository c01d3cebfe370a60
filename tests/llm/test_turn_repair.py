"""Repairs of conversations against a search through all edits, whole and cut into pieces."""

import functools
import hashlib
import random
import re

import pytest

from orderlake.llm.turn_repair import audits, repaired

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def _plain(rows):
    """Counts, cost, audit and hash of one conversation's rows (turn, role, text) in order."""
    faults, seen = [], set()
    for _, role, text in rows:
        shown = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "none")
        seen.add((role, text))

    @functools.cache
    def best(i, state, inserts=2):
        """Cost, letters and lines from turn i on, with so many inserts before it at most."""
        new = "assistant" if state == "u" else "user"
        ways = [(0, "", ())] if i == len(rows) and state in "-a" else []

        def edit(letter, cost, line, then):
            ways.append((cost + then[0], letter + then[1], line + then[2]))

        if inserts:
            edit("I", 5, (f"{new}:",), best(i, new[0], inserts - 1))
        if i < len(rows):
            _, role, text = rows[i]
            edit("D", 2, (), best(i + 1, state))
            if faults[i] not in ("blank", "duplicate"):
                stays = 5 * (faults[i] == "truncated")
                edit("R", stays + 1, (f"{new}:{text}",), best(i + 1, new[0]))
                if state + role[:1] in ("-s", "-u", "su", "ua", "au"):
                    edit("K", stays, (f"{role}:{text}",), best(i + 1, role[0]))
        return min(ways, default=(1 << 40, "", ()))

    cost, letters, lines = best(0, "-")
    turns = {t for t, _, _ in rows if t is not None}
    return {
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
        "cost": cost,
        "audit": letters,
        "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    }


def _made_up(seed):
    """Turns made up for the test: all roles and faults, gaps, and repeated rows."""
    draw = random.Random(seed)
    rows, turn = [], None if seed % 5 == 0 else draw.randrange(3)
    for _ in range(draw.randrange(1, 14)):
        role = draw.choice(["system", "user", "user", "assistant", "assistant", "tool", ""])
        row = (turn, role, draw.choice(["Yes.", "No!", "well", "", " \n", "So?  ", f"w{draw.random()}.", f"w{draw.random()}."]))
        rows += [row] * draw.choice([1, 1, 1, 2, 4])
        turn = (turn or 0) + draw.choice([1, 1, 1, 3])
    return rows


@pytest.mark.parametrize("piece_turns", [8192, 3])
def test_repairs_match_a_full_search(spark, piece_turns):
    conversations = {i: _made_up(i) for i in range(150)} | {None: _made_up(1), 1000: [(0, "user", "Hi.")] * 100 + [(1, "assistant", "Yes.")]}
    rows = [(i, *row, "noise") for i, own in conversations.items() for row in own]
    repair = repaired(spark.createDataFrame(rows, SCHEMA).repartition(5), piece_turns)
    found = {row.conv_id: row.asDict() for row in repair.conversations.collect()}
    for row in audits(repair.turns).collect():
        found[row.conv_id] |= row.asDict()
    assert found == {i: {"conv_id": i, **_plain(own)} for i, own in conversations.items()}


def test_long_runs_and_empty_tables(spark):
    rows = [(1, i, "user", f"Line {i}.", "") for i in range(3000)]  # as one run
    repair = repaired(spark.createDataFrame(rows, SCHEMA), 1000)
    assert repair.conversations.first().cost == 1500
    assert sorted(audits(repair.turns).first().audit) == ["K"] * 1500 + ["R"] * 1500
    empty = repaired(spark.createDataFrame([], SCHEMA))
    assert empty.turns.count() == empty.conversations.count() == audits(empty.turns).count() == 0
