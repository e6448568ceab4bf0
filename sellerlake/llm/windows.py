"""Hashes of sliding windows, a content-defined choice among them, and filters of bounded size.

A window that occurs in two places has the same smallest part-hash in both, so it is enough
to look for repeats among those parts.  The parts found twice go to every task as a bit
table of fixed size: a hash outside it has no repeat, and one inside is checked exactly later.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.llm.text import mix

FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Low bits of a window's choice hold the part's position; the others order the parts.
PLACE_BITS = 30


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """The hash of ``length`` values (uint64) from each position on that has so many behind it.

    Hashes of windows of one length, put together, give those of twice the length.
    """
    n = len(values) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, done, power, size, factor = np.zeros(n, np.uint64), 0, values, 1, FACTOR
    while True:
        if length & size:
            out = out * factor + power[done:done + n]
            done += size
        if 2 * size > length:
            return mix(out)
        power = power[:-size] * factor + power[size:]
        size, factor = 2 * size, np.uint64(int(factor)**2 % 2**64)


def chosen_parts(parts: np.ndarray, count: int) -> np.ndarray:
    """Of each ``count`` neighbouring part-hashes, the position of the smallest, the first of equals."""
    n = len(parts) - count + 1
    if n <= 0:
        return np.empty(0, np.int64)
    low = np.uint64((1 << PLACE_BITS) - 1)
    least = (parts & ~low) | np.arange(len(parts), dtype=np.uint64)
    size = 1
    while 2 * size <= count:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    return (np.minimum(least[:n], least[count - size:count - size + n]) & low).astype(np.int64)


def inside(bounds: np.ndarray, length: int) -> np.ndarray:
    """Marks the positions whose window of ``length`` ends inside their own document."""
    n = max(0, int(bounds[-1]) - length + 1)
    marks = np.zeros(n + 1, np.int32)
    sizes = np.diff(bounds)
    long_ = np.flatnonzero(sizes >= length)
    np.add.at(marks, bounds[long_], 1)
    np.add.at(marks, bounds[long_ + 1] - length + 1, -1)
    return np.cumsum(marks[:n]) > 0


def hash_filter(hashes: DataFrame, bits: int = 27) -> np.ndarray:
    """A table of 2 ** bits bits, those of the bigint column ``hash`` set.

    Spark sets the bits of each word of the table; no more than 2 ** (bits - 6) words reach the driver.
    """
    place = F.shiftrightunsigned("hash", 64 - bits)
    words = (hashes.select(F.shiftright(place, 6).alias("word"),
                           F.expr("shiftleft(1L, cast(hash >>> {} & 63 as int))".format(64 - bits)).alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    table = np.zeros(1 << (bits - 6), np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for hashes (uint64) that were certainly not put into the filter."""
    place = hashes >> np.uint64(64 - (len(table).bit_length() + 5))
    return (table[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
