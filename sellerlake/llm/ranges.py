"""Hashed values that travel in bulk: a row for each slice of texts and range of hashes, not one for each value.

Rows of one range meet in one group, where numpy counts or looks up all their values at once.
The number of ranges follows the input, so that a range stays as small as it is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from sellerlake.llm.text import binary_array


def range_of(ranges: int) -> Column:
    """The range of the bigint column ``hash``, from 0 on."""
    return F.shiftrightunsigned(F.shiftrightunsigned("hash", 32) * F.lit(ranges).cast("bigint"), 32).cast("int")


def _begins(hashes: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """The range of each of the sorted ``hashes``, and where each range begins."""
    of = (hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    return of, np.flatnonzero(np.diff(of, prepend=~of[:1]))


def pack(hashes: np.ndarray, ranges: int, *columns: np.ndarray) -> list[pa.Array]:
    """The ranges that have some of the sorted ``hashes`` and, for each column, the bytes of every range's values."""
    of, begins = _begins(hashes, ranges)
    return [pa.array(of[begins].astype(np.int32)), *(pack_rows(np.append(begins, len(of)), c) for c in columns)]


def pack_rows(cuts: np.ndarray, values: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between consecutive ``cuts``, the last of which is the end."""
    size = values[:1].nbytes if len(values) else 0
    return binary_array(np.ascontiguousarray(values).reshape(-1).view(np.uint8), cuts * size).cast(pa.binary())


def unpack(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The values of all rows, one after the other."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def to_steps(hashes: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """The steps between sorted ``hashes`` of one range: their upper two bytes and their lower six.

    The upper bytes are nearly all zero, so compression leaves six bytes of a hash.
    """
    begins = _begins(hashes, ranges)[1]
    steps = np.diff(hashes, prepend=hashes[:1])
    steps[begins] = hashes[begins]
    parts = steps.view(np.uint16).reshape(-1, 4)
    return parts[:, 3], parts[:, :3]


def from_steps(upper: pa.ChunkedArray, lower: pa.ChunkedArray) -> np.ndarray:
    """The hashes of all rows of packed steps, one after the other."""
    sizes = pc.binary_length(upper).to_numpy() // 2
    parts = np.empty((sizes.sum(), 4), np.uint16)
    parts[:, 3], parts[:, :3] = unpack(upper, np.uint16), unpack(lower, np.uint16).reshape(-1, 3)
    steps = parts.view(np.uint64)[:, 0]
    total, begins = np.cumsum(steps), np.cumsum(sizes) - sizes
    return total - np.repeat(total[begins] - steps[begins], sizes)
