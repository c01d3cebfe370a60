"""Products bought together against a count of every subset."""

import random
from collections import Counter
from itertools import combinations

import pytest

from orderlake.plans import baskets
from orderlake.plans.baskets import bought_together
from orderlake.sources.landed import read_landed


def _counted(rows, least):
    baskets = {}
    for order, product in rows:
        if order is not None and product is not None:
            baskets.setdefault(order, set()).add(product)
    single = Counter(p for own in baskets.values() for p in own)
    sets = Counter(s for own in baskets.values() for n in range(2, len(own) + 1) for s in combinations(sorted(own), n))
    out = {}
    for products, count in sets.items():
        if count >= least:
            lift = count / len(baskets)
            for p in products:
                lift /= single[p] / len(baskets)
            out[products] = (count, pytest.approx(lift))
    return out


def _found(df):
    return {tuple(row.products): (row.baskets, row.lift) for row in df.collect()}


def test_sets_match_a_full_count(spark):
    draw = random.Random(1)
    rows = [(f"o{i}", draw.choice("abcdefgh") if draw.random() < 0.9 else None) for i in range(60) for _ in range(draw.randrange(1, 7))]
    rows += [(f"o{i}", "hot") for i in range(60)] + [(None, "a"), (None, "b"), ("only null", None), ("é", "A"), ("é", "a")]
    table = spark.createDataFrame(rows, "order_id string, product_id string")
    found = _found(bought_together(table))
    assert found == _counted(rows, 3) and max(map(len, found)) > 3
    assert found == _found(bought_together(table.unionByName(table)))
    assert _found(bought_together(table.limit(0))) == _found(bought_together(table.where("order_id = 'o1'"))) == {}


def test_more_orders_make_more_trees_and_not_larger_ones(spark, monkeypatch):
    groups = []
    fit = baskets.FPGrowth.fit
    monkeypatch.setattr(baskets.FPGrowth, "fit", lambda self, df: groups.append(df.rdd.getNumPartitions()) or fit(self, df))
    monkeypatch.setattr(baskets, "TREE_BASKETS", 5)
    rows = [(f"o{i}", p) for i in range(400) for p in (f"p{i % 7}", f"q{i % 5}")]
    found = _found(bought_together(spark.createDataFrame(rows, "order_id string, product_id string")))
    assert groups == [80] and found == _counted(rows, 3)


def test_landed_items(spark, sf_mid):
    items = read_landed(spark, sf_mid, "order_items")
    rows = [tuple(row) for row in items.select("order_id", "product_id").collect()]
    assert _found(bought_together(items)) == _counted(rows, 3)
