"""Words of whole texts as 64-bit hashes, computed for a batch of documents at once.

Inside a task the texts arrive as Arrow buffers; numpy finds the words and hashes them without a
Python object per word.  Two ways to cut words are known: `SPACED` words are runs of anything but
ASCII white space, `PLAIN` words are runs of letters and digits (every character beyond ASCII
counts as a letter).  Both fold A-Z to lower case.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACED, PLAIN = "spaced", "plain"
CHUNK_BYTES = 2 << 20  # text handled at once, so that a task's memory doesn't follow its input
_BLOCK = 1 << 18  # bytes hashed at once, which take some 20 times as much memory
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def _tables(kind: str) -> tuple[np.ndarray, np.ndarray]:
    """For each byte: is it part of a word, and its value in the hash."""
    byte = np.arange(256)
    lower = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
    if kind == SPACED:
        inside = ~((byte == 32) | ((byte >= 9) & (byte <= 13)))
    else:
        inside = ((lower >= 97) & (lower <= 122)) | ((byte >= 48) & (byte <= 57)) | (byte >= 128)
    return inside, (lower + 1).astype(np.uint64)


_TABLES = {kind: _tables(kind) for kind in (SPACED, PLAIN)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after another, and where each text begins and the last
    one ends.  A null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def chunks(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `max_bytes` of text; a longer text comes alone."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        sizes = np.cumsum(np.asarray(pc.binary_length(column).fill_null(0), dtype=np.int64))
        first = 0
        while first < len(sizes):
            done = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, done + max_bytes, side="right")))
            yield batch.slice(first, last - first)
            first = last


def word_spans(raw: np.ndarray, at: np.ndarray, kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last byte of every word, and the index of each text's first word (one more
    entry closes the last text)."""
    inside = _TABLES[kind][0][raw]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = at[(at > 0) & (at < len(raw))]  # a word never runs on into the next text
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    return begins, ends, np.searchsorted(begins, at)


@functools.cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, from 0 on."""
    steps = np.ones((2, length), np.uint64)
    steps[0, 1:], steps[1, 1:] = _BASE, _INVERSE
    return np.cumprod(steps[0]), np.cumprod(steps[1])


def hashed_words(column: pa.Array | pa.ChunkedArray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text in order, and the index of each text's first word."""
    raw, at = text_bytes(column)
    begins, ends, first = word_spans(raw, at, kind)
    out = np.empty(len(begins), np.uint64)
    value = _TABLES[kind][1]
    i = 0
    while i < len(begins):
        j = max(i + 1, int(np.searchsorted(begins, begins[i] + _BLOCK)))
        low, high = begins[i], ends[j - 1] + 1
        power, inverse = _powers(2 * _BLOCK) if high - low <= 2 * _BLOCK else _powers.__wrapped__(high - low)
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(value[raw[low:high]] * power[: high - low], out=total[1:])
        out[i:j] = (total[ends[i:j] + 1 - low] - total[begins[i:j] - low]) * inverse[begins[i:j] - low]
        i = j
    return mix(out), first


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of the k words from each position on; texts aren't told apart here."""
    if len(words) < k:
        return np.zeros(0, np.uint64)
    out = words[: len(words) - k + 1].copy()
    for j in range(1, k):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += words[j : len(words) - k + 1 + j]
    return mix(out)
