"""Bit maps of fixed size that tell tasks which 64-bit values may matter.

A sieve never misses a value that was put in. It lets some others pass, more of them the fuller
it is, so what follows has to be right without it. Its size doesn't depend on the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 23


def build_sieve(values: DataFrame, column: str) -> np.ndarray:
    """Packed bits of all values in a column of well-mixed 64-bit hashes."""
    bit = F.pmod(F.col(column), F.lit(BITS)) + 1
    maps = (
        values.where(F.col(column).isNotNull()).groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    )
    sieve = np.zeros((BITS // 32768, 4096), np.uint8)
    for bucket, bits in maps.toLocalIterator():
        sieve[bucket - 1] = np.frombuffer(bits, np.uint8)
    return sieve.ravel()


def passes(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash (uint64) may be one of the values."""
    bit = hashes & np.uint64(BITS - 1)
    return (sieve[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1
