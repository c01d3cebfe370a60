"""Staged orders in versions against daily loads played through in plain Python."""

import datetime as dt
import os

import pytest

from orderlake.plans import refresh, staging
from orderlake.schemas import ORDERS
from orderlake.sources.landed import read_landed


def _played(rows, first):
    """What each daily load changes, from typed rows (fields, _offset, load_date)."""
    cursor = ORDERS.field_names.index("updated_at")
    rank = lambda r: (r[cursor] is None, r[cursor] or dt.datetime.min, r[-2])
    days = [first, *sorted({r[-1] for r in rows if r[-1] > first})]
    table, out = {}, []
    for version, day in enumerate(days, 1):
        mark = max((r[cursor] for r in table.values() if r[cursor]), default=None)
        seen = [r for r in rows if r[-1] <= day and (mark is None or (r[cursor] and r[cursor] > mark))]
        before = dict(table)
        for r in sorted(seen, key=rank):
            table[r[0]] = r[:-2]
        new, changed = len(table) - len(before), sum(table[k] != r for k, r in before.items())
        out.append((version, day, new, changed, len(table), sum(r[2] == "delivered" for r in table.values())))
    return out


@pytest.mark.parametrize("data", ["sf_small", "odd_dir"])
def test_versions_match_daily_loads(spark, request, data):
    folder = request.getfixturevalue(data)
    rows = staging.typed_rows(ORDERS, read_landed(spark, folder, ORDERS), keep=("_offset", "load_date")).collect()
    found = refresh.versioned_orders(spark, folder).collect()
    assert sorted(map(tuple, found)) == _played([tuple(r) for r in rows], refresh.FIRST_VERSION_THROUGH)
