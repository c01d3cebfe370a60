"""Fingerprints of paragraphs: sums that don't depend on order, and how like two of them are."""

import re

from pyspark.sql import functions as F

from orderlake.llm.multiset_hash import LANES, MODULUS, as_text, combined, fingerprints, likeness, without
from tests.llm.made_up import documents, odd_texts, prose


def _texts(spark, texts, keys=("doc_id",)):
    return fingerprints(documents(spark, texts), list(keys))


def test_sums_match_a_plain_version(spark):
    texts = odd_texts() + ["a\nb\n\na\n", "One. Two! Three? four.five\nsix. ", "\n" * 70_000]
    pieces = [re.split(r"(?<=\n)|(?<=[.!?] )", text or "") for text in texts]
    seen = spark.createDataFrame([(p,) for p in {p for own in pieces for p in own}], "piece string")
    hashes = {r.piece: (r.a % 2**64, r.b % 2**64) for r in seen.select("piece", F.xxhash64("piece", F.lit(0)).alias("a"), F.xxhash64("piece", F.lit(1)).alias("b")).collect()}
    found = {row.doc_id: row.fingerprint for row in _texts(spark, texts).collect()}
    for i, own in enumerate(pieces):
        ones = [sum(hashes[p][word] >> bit & 1 for p in own) for word in (0, 1) for low in range(32) for bit in (low, low + 32)]
        assert found[i] == [(2 * one - len(own)) % MODULUS for one in ones]
    assert len(found) == len(texts) and {len(f) for f in found.values()} == {LANES}


def test_order_does_not_matter_and_parts_add_up(spark):
    lines = [prose(i, 8) + "\n" for i in range(20)]
    rows = _texts(spark, ["".join(lines), "".join(reversed(lines)), "".join(lines[:12]), "".join(lines[12:]), "".join(lines[:11])]).orderBy("doc_id").collect()
    whole, turned, first, rest, fewer = (F.array(*map(F.lit, row.fingerprint)) for row in rows)
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint
    # texts end in an empty piece, which the two parts hold twice
    both, empty = combined(first, rest), F.array(*map(F.lit, _texts(spark, [""]).first().fingerprint))
    same = spark.range(1).select(without(both, empty) == whole, without(combined(whole, empty), rest) == first, F.length(as_text(whole)) == 4 * LANES, likeness(whole, turned), likeness(first, fewer)).first()
    assert same[:4] == (True, True, True, 1.0) and 0.9 < same[4] < 1


def test_likeness_estimates_the_common_share(spark):
    lines = [prose(i, 8) + "\n" for i in range(200)]
    rows = [(share, "".join(lines[:100]), "".join(lines[100 - share : 200 - share])) for share in (0, 10, 50, 80, 95)]
    table = spark.createDataFrame(rows, "share int, one string, other string")
    pairs = fingerprints(table, ["share"], "one").join(fingerprints(table, ["share"], "other").withColumnRenamed("fingerprint", "other"), "share")
    for row in pairs.select("share", likeness(F.col("fingerprint"), F.col("other")).alias("likeness")).collect():
        assert abs(row.likeness - row.share / 100) < 0.25


def test_groups_nulls_and_repeated_rows(spark):
    table = spark.createDataFrame([(None, "a\n"), (None, "b\n"), (1, None), (1, ""), (2, "b\n"), (2, "a\n")], "source int, text string")
    found = {row.source: row.fingerprint for row in fingerprints(table, ["source"]).collect()}
    assert found[None] == found[2] != found[1]
    assert fingerprints(table.limit(0), ["source"]).count() == 0
