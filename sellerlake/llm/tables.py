"""Helpers for input tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerlake.llm.text import SLICE_BYTES, map_texts
from sellerlake.llm.windows import hash_filter, may_hold


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as make it no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_with_few(df: DataFrame, key: str, found: DataFrame, text_col: str, work: Callable, schema: T.StructType,
                 slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``map_texts`` over ``df`` with the array column of ``found`` (key, array) behind its columns.

    ``found`` covers a part of the rows; the array is null or empty for the others.  A filter
    of fixed size picks the rows that may be in it, and only they are shuffled.
    """
    name, values = found.columns
    match, hashed = free_name(df, "match"), free_name(df, "hashed")
    table = df.sparkSession.sparkContext.broadcast(hash_filter(found.select(F.xxhash64(name).alias("hash")), 24))

    def may_match(hashes: pa.Array) -> np.ndarray:
        return may_hold(table.value, hashes.to_numpy().view(np.uint64))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_match(batch.column(batch.num_columns - 1))))

    def rest():
        inner = work()

        def each(batch: pa.RecordBatch) -> pa.RecordBatch | None:
            tag = batch.num_columns - 2
            tested = batch.column(tag).is_valid().to_numpy(zero_copy_only=False)
            # Rows that were joined come without a hash; the others are left out here if they were.
            stay = ~tested
            stay[tested] = ~may_match(batch.column(tag).filter(pa.array(tested)))
            batch = batch.filter(pa.array(stay)).select([n for n in batch.schema.names if n != hashed])
            return inner(batch) if len(batch) else None
        return each

    tagged = df.withColumn(hashed, F.xxhash64(key))
    changed = (tagged.mapInArrow(choose, tagged.schema)
               .join(found.withColumnRenamed(name, match), F.col(key) == F.col(match), "left")
               .select(*df.columns, F.lit(None).cast("bigint").alias(hashed), values))
    same = tagged.withColumn(values, F.lit(None).cast(found.schema[values].dataType))
    return map_texts(changed.unionByName(same), text_col, rest, schema, slice_bytes)


def sample_rows(df: DataFrame, columns: list[str], rows: int) -> DataFrame:
    """At most ``rows`` rows that differ in ``columns``, the same ones in every run.

    A row's hash decides, so copies count once.  Only about eight times as many rows as asked
    for reach the sort, whatever the size of ``df``.
    """
    order = free_name(df, "order")
    share = min(1.0, 8 * rows / max(1, df.count()))
    return (df.withColumn(order, F.xxhash64(*columns)).where(F.pmod(order, F.lit(1 << 30)) < int(share * (1 << 30)))
            .dropDuplicates([order]).orderBy(order).limit(rows).drop(order))
