"""A set of 64-bit keys as a bit table that every task can hold.

The table answers "surely absent" or "perhaps present", so it may only thin
out rows ahead of an exact join. Its size depends on the number of keys up to
a fixed limit; past that limit it lets more rows through and stays right.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: At most 2**28 bits (32 MB), whatever the number of keys.
MAX_BITS_LOG2 = 28


def key_bitmap(keys: DataFrame, column: str) -> np.ndarray:
    """Bit table of the long column ``column``; at most 2**22 words of 64 bits reach the driver."""
    n = keys.count()
    log2 = int(min(MAX_BITS_LOG2, max(16, np.ceil(np.log2(32 * (n + 1))))))
    place = F.shiftrightunsigned(F.col(column), 64 - log2)
    words = (
        keys.select((place / 64).cast("long").alias("at"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, {64 - log2}) % 64 as int))").alias("bit"))
        .groupBy("at")
        .agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    table = np.zeros(1 << (log2 - 6), np.uint64)
    table[words["at"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


def maybe_in(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each uint64 key may be in the table."""
    log2 = len(table).bit_length() + 5
    place = keys >> np.uint64(64 - log2)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) > 0
