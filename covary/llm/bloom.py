"""Blocked Bloom filters: a key sets four bits, all in one 64-bit block.

A filter is built by Spark, has a bounded size whatever the number of keys, and never denies a key it holds.
Callers remove its false positives with an exact join.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest filter: 8 MB. A fuller one only lets more through.
MOST_BLOCKS = 1 << 20
BITS_SET = 4
#: The block comes from the low bits of a key's hash, its bits from the high ones.
_FIRST_BIT = 40


def block_of(key_hash: Column, blocks: int) -> Column:
    return key_hash.bitwiseAND(blocks - 1).cast("int")


def bits_of(key_hash: Column) -> Column:
    one = F.lit(1).cast("long")
    places = [F.shiftrightunsigned(key_hash, _FIRST_BIT + 6 * k).bitwiseAND(63).cast("int") for k in range(BITS_SET)]
    return reduce(Column.bitwiseOR, [F.call_function("shiftleft", one, p) for p in places])


def build(keys: DataFrame) -> np.ndarray:
    """Filter of the 64-bit hashes in the only column of ``keys``; about one block for each."""
    key_hash = F.col(keys.columns[0])
    blocks = min(1 << max(keys.count() - 1, 1).bit_length(), MOST_BLOCKS)
    filled = keys.groupBy(block_of(key_hash, blocks).alias("block")).agg(F.bit_or(bits_of(key_hash)).alias("bits")).toArrow()
    words = np.zeros(blocks, np.int64)
    words[filled.column("block").to_numpy()] = filled.column("bits").to_numpy()
    return words


def may_hold(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each of the 64-bit ``hashes`` may be in the filter."""
    hashes = hashes.view(np.uint64)
    bits = np.zeros(len(hashes), np.uint64)
    for k in range(BITS_SET):
        bits |= np.uint64(1) << ((hashes >> np.uint64(_FIRST_BIT + 6 * k)) & np.uint64(63))
    return words.view(np.uint64)[hashes & np.uint64(len(words) - 1)] & bits == bits
