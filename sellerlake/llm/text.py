"""Texts as flat arrays: splitting Arrow string columns into words and segments without a Python loop.

Tasks receive documents as Arrow batches.  A batch's texts lie in one byte buffer, so
words are found for all of its documents at once with numpy, and per-document results
are sums between word positions.  Batches are cut into slices of bounded text size first.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Text bytes handled at once; a single longer document is a slice of its own.
SLICE_BYTES = 4 << 20

BATCH_ROWS = 1000

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
WORD_BREAKS = b" \t\n\x0b\x0c\r"


class Words(NamedTuple):
    """The words of a run of documents: document i has words first[i] to first[i + 1]."""

    first: np.ndarray
    values: pa.Array


def byte_set(chars: bytes) -> np.ndarray:
    """A 256-entry table that is true at the given bytes."""
    table = np.zeros(256, bool)
    table[np.frombuffer(chars, np.uint8)] = True
    return table


_BREAKS = byte_set(WORD_BREAKS)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (null: empty) and the offsets at which each text starts and the last ends."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Byte strings data[offsets[i]:offsets[i + 1]] as an Arrow array that shares the buffer."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(data)])


def split_words(data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray = _BREAKS) -> Words:
    """Words (runs of bytes other than ``breaks``, white space) of the documents that ``bounds`` marks in ``data``."""
    inside = ~breaks[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = bounds[:-1][bounds[:-1] < bounds[1:]]  # a document's first byte starts a word, whatever the last one ended with
    begins[edges] = inside[edges]
    ends[edges[1:] - 1] = inside[edges[1:] - 1]
    starts = np.flatnonzero(begins)
    offsets = np.concatenate([[0], np.cumsum(np.flatnonzero(ends) + 1 - starts)])
    return Words(np.searchsorted(starts, bounds), binary_array(data[inside], offsets))


def split_segments(data: np.ndarray, bounds: np.ndarray, spaces: np.ndarray) -> Words:
    """Segments of each document: a run of ``spaces`` bytes with the run of other bytes after it."""
    blank = spaces[data]
    begins = blank.copy()
    begins[1:] &= ~blank[:-1]
    begins[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    starts = np.flatnonzero(begins)
    return Words(np.searchsorted(starts, bounds), binary_array(data, np.append(starts, len(data))))


def encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A code per value, and the distinct values that the codes number."""
    found = values.dictionary_encode()
    return found.indices.to_numpy(zero_copy_only=False), found.dictionary


class DistinctTable:
    """What has been worked out for each distinct byte string that a task has met.

    ``make`` turns new byte strings into one or more Arrow columns of results, a row each.
    The table starts anew when it has ``limit`` rows, so its memory is bounded; a string
    met again later is then worked out again.
    """

    def __init__(self, make: Callable[[list[bytes]], list[pa.Array]], limit: int = 1_000_000):
        self.make, self.limit, self.values, self.columns = make, limit, None, []

    def codes(self, values: pa.Array) -> np.ndarray:
        """The table row of each value; rows are added for new ones."""
        local, distinct = encode(values)
        if self.values is not None:
            at = pc.index_in(distinct, value_set=self.values)
            new = distinct.filter(pc.is_null(at))
            if not len(new):
                return at.to_numpy(zero_copy_only=False)[local]
            if len(self.values) + len(new) <= self.limit:
                self.columns = [pa.concat_arrays(c) for c in zip(self.columns, self.make(new.to_pylist()))]
                self.values = pa.concat_arrays([self.values, new])
                return pc.index_in(distinct, value_set=self.values).to_numpy(zero_copy_only=False)[local]
        self.values, self.columns = distinct, self.make(distinct.to_pylist())
        return local


def hash_values(values: pa.Array, seed: int = 0) -> np.ndarray:
    """XXH64 of each byte string."""
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(v, seed) for v in values.to_pylist()), np.uint64, len(values))


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between consecutive positions of ``first``."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose ``column`` holds about ``limit`` text bytes each, in order."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def release_memory() -> None:
    """Give freed memory back to the system: Python workers outlive their tasks and would keep it from Spark."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def map_texts(docs: DataFrame, text_col: str, work: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch | None]],
              schema: T.StructType | str, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Run a function over the documents in slices of bounded text size.

    ``work`` is called once per task and returns the function for the task's slices, so
    that a tokenizer or a model is opened once.  The session's Arrow batches are limited to
    BATCH_ROWS documents, so that long texts don't fill the memory beside Spark's own.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = batch = part = out = None
        try:
            for batch in batches:
                for part in slices(batch, text_col, slice_bytes):
                    each = each or work()
                    out = each(part)
                    if out is not None:
                        yield out
        finally:
            each = batch = part = out = None
            release_memory()

    return docs.mapInArrow(task, schema)


def keep_fields(docs: DataFrame, fields: str) -> T.StructType:
    """The schema of ``docs`` with further fields behind its own."""
    return T.StructType([*docs.schema.fields, *T._parse_datatype_string(fields).fields])
