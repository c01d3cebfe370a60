"""A set of hashes as a bitmap of fixed size, to pass over most rows before a shuffle.

A full bitmap lets everything through, so it only ever saves time: what passes is still joined."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24  # 2 MB in every task, however many hashes there are; a power of two
_PART = 4096  # bytes in one of Spark's bitmaps


def bitmap(hashes: DataFrame, column: str, bits: int = BITS) -> np.ndarray:
    """One bit for each slot, set where a hash of `column` falls."""
    slot = F.col(column).bitwiseAND(bits - 1) + 1  # Spark numbers bits from 1
    parts = (
        hashes.select(F.bitmap_bucket_number(slot).alias("part"), F.bitmap_bit_position(slot).alias("bit"))
        .groupBy("part")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
        .collect()
    )
    out = np.zeros(bits // 8, np.uint8)
    for part, found in parts:
        out[(part - 1) * _PART : part * _PART] = np.frombuffer(found, np.uint8)
    return out


def holds(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the set; false for most of those that aren't."""
    slot = (hashes.view(np.uint64) & np.uint64(8 * len(bits) - 1)).astype(np.int64)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
