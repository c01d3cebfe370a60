"""Fingerprints of texts as sums over their paragraphs.

Every paragraph is hashed to a wide vector of ones and minus ones, and a fingerprint is the sum of
these vectors, each lane modulo a power of two.  So the order of paragraphs doesn't matter, equal
texts have equal fingerprints, and fingerprints of parts add up: a paragraph or a whole document is
put in or taken out without reading the rest again.  The squared distance of two fingerprints tells
how many paragraphs differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANES = 128
MODULUS = 1 << 16
PARAGRAPH = r"(?<=\n)|(?<=[.!?] )"  # where a paragraph ends; nothing is lost between two


def paragraphs(text: Column) -> Column:
    """A text's pieces that are hashed as one: its lines, a long line by its sentences."""
    return F.split(F.coalesce(text, F.lit("")), PARAGRAPH)


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """One fingerprint per value of `keys`: of all paragraphs in `text` of its rows.

    Returns the keys and fingerprint (LANES numbers below MODULUS).  Repeated rows count as often as
    they occur, a null text is an empty one, null keys form one group, and other columns are ignored.
    """
    # A long holds two lanes of 32 bits, wider than a text has paragraphs, so none runs into the next.
    words = LANES // 64
    pieces = texts.select(*keys, F.explode(paragraphs(F.col(text))).alias("_piece"))
    hashed = pieces.select(*keys, *[F.xxhash64("_piece", F.lit(w)).alias(f"_hash{w}") for w in range(words)])
    pair = F.lit((1 << 32) + 1)
    sums = [F.sum(F.shiftright(f"_hash{w}", i).bitwiseAND(pair)).alias(f"_sum{w}_{i}") for w in range(words) for i in range(32)]
    counted = hashed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *sums)
    ones = [half for w in range(words) for i in range(32) for half in (F.col(f"_sum{w}_{i}") % (1 << 32), F.shiftright(f"_sum{w}_{i}", 32))]
    return counted.select(*keys, F.transform(F.array(*ones), lambda one: F.pmod(2 * one - F.col("_n"), F.lit(MODULUS)).cast("int")).alias("fingerprint"))


def combined(one: Column, other: Column) -> Column:
    """The fingerprint of the paragraphs of both."""
    return F.zip_with(one, other, lambda a, b: (a + b) % MODULUS)


def without(whole: Column, part: Column) -> Column:
    """The fingerprint of what is left of `whole` once the paragraphs of `part` are taken out."""
    return F.zip_with(whole, part, lambda a, b: F.pmod(a - b, F.lit(MODULUS)))


def _length(fingerprint: Column) -> Column:
    """The squared length, which is about the number of paragraphs where none repeats."""
    signed = lambda lane: (F.when(lane < MODULUS // 2, lane).otherwise(lane - MODULUS)).cast("double")
    return F.aggregate(fingerprint, F.lit(0.0), lambda total, lane: total + signed(lane) * signed(lane))


def likeness(one: Column, other: Column) -> Column:
    """The estimated share of paragraphs that two fingerprints have in common: 1 for equal ones, near
    0 for those of texts without a common paragraph.  Repeated ones weigh by the square of their number."""
    both = _length(one) + _length(other)
    return F.when(both == 0, 1.0).otherwise(F.greatest(F.lit(0.0), 1 - _length(without(one, other)) / both))


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as hexadecimal digits, four a lane."""
    return F.array_join(F.transform(fingerprint, lambda lane: F.lower(F.lpad(F.hex(lane), 4, "0"))), "")
