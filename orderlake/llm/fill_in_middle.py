"""Texts rearranged so that a language model learns to fill in their middle.

A text is cut at two random places into prefix, middle and suffix, and the middle moves to the end
behind marks that tell the parts apart.  Cuts fall between lines or between characters.

Where a text is cut is known in one measure (lines end at bytes, characters are counted), but needed
in the other as well.  Both are the same in ASCII, so an index holds only the other characters: where
each begins and how many bytes beyond one it takes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.store import table
from orderlake.llm.words import chunks, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
LINES, CHARACTERS = "lines", "characters"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


class Multibyte:
    """The characters of UTF-8 bytes that take more than one byte."""

    def __init__(self, raw: np.ndarray):
        self.begins = np.flatnonzero(raw >= 0xC0)
        first = raw[self.begins]
        excess = 1 + (first >= 0xE0).astype(np.int64) + (first >= 0xF0)
        self.excess = np.concatenate([np.zeros(1, np.int64), np.cumsum(excess)])  # of all characters before
        self.places = self.begins - self.excess[:-1]  # counted in characters

    def characters(self, at: np.ndarray) -> np.ndarray:
        """How many characters lie before these bytes, each the first of a character."""
        return at - self.excess[np.searchsorted(self.begins, at)]

    def bytes(self, places: np.ndarray) -> np.ndarray:
        """The first byte of the characters at these places."""
        return places + self.excess[np.searchsorted(self.places, places)]


def _line_cuts(raw: np.ndarray, at: np.ndarray, draws: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Number of lines of each text, and for each draw the byte where its line begins."""
    ends = np.flatnonzero(raw == 10)
    first = np.searchsorted(ends, at)
    closed = np.diff(first)
    last = np.zeros(len(closed), bool)  # has the text a last line without an end?
    filled = np.diff(at) > 0
    last[filled] = raw[at[1:][filled] - 1] != 10
    n = closed + last
    ends = np.append(ends, 0)
    cuts = []
    for draw in draws:
        lines = draw % (n + 1)
        inside = ends[np.minimum(first[:-1] + np.maximum(lines, 1) - 1, len(ends) - 1)] + 1
        cuts.append(np.where(lines == 0, at[:-1], np.where(lines > closed, at[1:], inside)))
    return n, cuts


def _character_cuts(index: Multibyte, at: np.ndarray, draws: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    places = index.characters(at)
    n = np.diff(places)
    return n, [index.bytes(places[:-1] + draw % (n + 1)) for draw in draws]


def filled_in_middle(documents: DataFrame, unit: str = LINES, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """One training text per row of `documents` (doc_id, text).

    Of 100 texts about `rate` are rearranged, and of 100 of those about `suffix_first` begin with the
    suffix.  All draws come from a hash of `seed` and doc_id, so a rerun gives the same texts.

    Returns doc_id, n (lines or characters of the text), form, prefix_chars and middle_chars (null if
    plain) and output.  The form is plain, the text as it is, for empty texts and those that hold a
    mark themselves; a null text is empty.  Repeated rows give repeated results, rows without doc_id
    draw alike, and other columns are ignored.
    """
    if unit not in (LINES, CHARACTERS):
        raise ValueError(f"unknown unit {unit!r}")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(drawn, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]

    def rearrange(batches):
        p, s, m = marks
        for batch in chunks(batches, "text"):
            raw, at = text_bytes(batch.column("text"))
            index = Multibyte(raw)
            one, two, chosen, order = (batch.column(f"draw{i}").to_numpy() for i in range(4))
            n, cuts = _line_cuts(raw, at, [one, two]) if unit == LINES else _character_cuts(index, at, [one, two])
            low, high = np.minimum(*cuts), np.maximum(*cuts)
            chars = [index.characters(x) for x in (at[:-1], low, high)]
            forms, texts = [], []
            for begin, a, b, end, use, first in zip(at[:-1], low, high, at[1:], chosen % 100 < rate, order % 100 < suffix_first):
                text = raw[begin:end].tobytes()
                if not use or not text or any(mark in text for mark in marks):
                    forms.append(PLAIN)
                    texts.append(text)
                    continue
                prefix, middle, suffix = text[: a - begin], text[a - begin : b - begin], text[b - begin :]
                forms.append(SUFFIX_FIRST if first else PREFIX_FIRST)
                texts.append(b"".join([s, suffix, p, prefix, m, middle] if first else [p, prefix, s, suffix, m, middle]))
            plain = np.array([form == PLAIN for form in forms], bool)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(n.astype(np.int64)),
                    pa.array(forms, pa.string()),
                    pa.array((chars[1] - chars[0]).astype(np.int64), mask=plain),
                    pa.array((chars[2] - chars[1]).astype(np.int64), mask=plain),
                    pa.array(texts, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", *draws).mapInArrow(
        rearrange, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored(output: Column, form: Column) -> Column:
    """The text that a rearranged one was made from."""
    part = lambda text, mark, side: F.substring_index(text, mark, side)
    body, middle = F.substr(part(output, MIDDLE, 1), F.lit(len(PREFIX) + 1)), part(output, MIDDLE, -1)
    return (
        F.when(form == PREFIX_FIRST, F.concat(part(body, SUFFIX, 1), middle, part(body, SUFFIX, -1)))
        .when(form == SUFFIX_FIRST, F.concat(part(body, PREFIX, -1), middle, part(body, PREFIX, 1)))
        .otherwise(output)
    )


def line_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut between lines, with hashes of the training text and of the text rebuilt
    from it."""
    texts = filled_in_middle(table(spark, folder, "documents"))
    digest = lambda text: F.sha2(text, 256)
    return texts.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"), digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
