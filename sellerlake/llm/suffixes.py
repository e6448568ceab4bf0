"""Removal of byte strings that occur twice, with suffix arrays built by a difference cover.

Equal long strings have the same content-defined part inside, so text is dealt out by those
parts: all places around one part meet in one task, and text whose part occurs once is not
moved at all.  Each block of such places gets a suffix array: suffixes at two of every three
positions are sorted by triples, which are named and sorted again until all names differ,
and the remaining suffixes are merged in.  Strings that occur twice are then neighbours.

A part with too much different text around it for one task, such as the end of a passage that
thousands of texts share, has that text dealt out again by longer parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.llm.tables import free_name, map_with_few
from sellerlake.llm.text import binary_array, hash_values, keep_fields, map_texts, mix, sums, text_bytes
from sellerlake.llm.windows import chosen_parts, hash_filter, inside, may_hold, window_hashes
from sellerlake.session import work_root

#: A part with more different surroundings has them dealt out again by longer parts.
SURROUNDINGS = 1024
BLOCK_BYTES = 1 << 20
#: Every byte of a slice takes several 8-byte numbers.
SLICE = 1 << 20
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (positive integers below 2 ** 21) in sorted order."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    padded = np.concatenate([text.astype(np.int64), np.zeros(3, np.int64)])
    # The cover: positions 1 and 2 of every three.  One past the end closes the first half with a name of its own.
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    triples = padded[sample] << 42 | padded[sample + 1] << 21 | padded[sample + 2]
    distinct, names = np.unique(triples, return_inverse=True)
    if len(distinct) < len(sample):
        order = suffix_array(names + 1)
        names = np.empty(len(order), np.int64)
        names[order] = np.arange(len(order))
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = names + 1
    ones, twos, rest = ones[ones < n], twos, np.arange(0, n, 3)
    # A remaining suffix is one symbol and a ranked suffix; against position 2 it needs one symbol more.
    by_one = lambda i: padded[i] << 21 | rank[i + 1]
    by_two = lambda i: padded[i] << 42 | padded[i + 1] << 21 | rank[i + 2]
    rest = rest[np.argsort(by_one(rest), kind="stable")]
    ones, twos = ones[np.argsort(rank[ones])], twos[np.argsort(rank[twos])]
    before = np.searchsorted(by_one(ones), by_one(rest)) + np.searchsorted(by_two(twos), by_two(rest))
    sampled = np.concatenate([ones, twos])
    sampled = sampled[np.argsort(rank[sampled])]
    out = np.empty(n, np.int64)
    at = before + np.arange(len(rest))
    free = np.ones(n, bool)
    free[at] = False
    out[at], out[free] = rest, sampled
    return out


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text the starts of strings of ``length`` bytes that also start elsewhere in ``texts``."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = np.append(0, np.cumsum([len(t) for t in texts]))
    line = np.zeros(len(data) + len(texts), np.int64)  # a separator below all bytes behind each text
    place = np.arange(len(data)) + np.repeat(np.arange(len(texts)), np.diff(bounds))
    line[place] = data.astype(np.int64) + 2
    line[line == 0] = 1
    valid = inside(bounds + np.arange(len(bounds)), length + 1)
    order = suffix_array(line)
    order = order[order < len(valid)]
    order = order[valid[order]]
    strings = window_hashes(mix(line.astype(np.uint64)), length)[order]
    same = strings[1:] == strings[:-1]
    found = np.zeros(len(line), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    begin = bounds + np.arange(len(bounds))
    return [np.flatnonzero(found[a:b]) for a, b in zip(begin, begin[1:])]


def _surroundings(batch: pa.RecordBatch, length: int, size: int, known: np.ndarray | None):
    """Parts of ``size`` bytes in a slice's texts and the run of strings around each: part hash, text, first start, bytes."""
    data, bounds = bytes_of(batch.column(1))
    parts = window_hashes(_BYTES[data], size)
    starts = np.flatnonzero(inside(bounds, length))
    owner = chosen_parts(parts, length - size + 1)[starts]
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    last = np.append(first[1:], len(owner))[:len(first)] - 1
    names = mix(parts[owner[first]])  # chosen parts have small hashes, which would crowd into a corner of the filter
    if known is not None:
        stays = may_hold(known, names)
        first, last, names = first[stays], last[stays], names[stays]
    begin = starts[first]
    doc = np.searchsorted(bounds, begin, "right") - 1
    return names, doc, begin - bounds[doc], begin, starts[last] + length, data


def _runs(starts: np.ndarray) -> list[dict]:
    """Neighbouring starts as half-open runs."""
    cuts = np.flatnonzero(np.diff(starts) > 1) + 1
    return [{"a": int(r[0]), "b": int(r[-1]) + 1} for r in np.split(starts, cuts) if len(r)]


def repeated_strings(docs: DataFrame, length: int, part_size: int | None = None) -> DataFrame:
    """(key, runs): for each row of ``docs`` (key, text) the runs of starts whose string also starts elsewhere.

    Rows with one key have the same text.  ``part_size`` is the size of the parts that text is
    first dealt out by, half of ``length`` if it isn't given.
    """
    spark = docs.sparkSession
    part_size = part_size or (length + 1) // 2

    def count():
        def each(batch: pa.RecordBatch) -> pa.RecordBatch:
            found, n = np.unique(_surroundings(batch, length, part_size, None)[0], return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["hash", "n"])
        return each

    twice = (map_texts(docs, "text", count, "hash bigint, n bigint", SLICE).groupBy("hash").agg(F.sum("n").alias("n"))
             .where("n > 1").select("hash"))
    runs = "array<struct<a:int,b:int>>"

    def places(seen: DataFrame, crowded: DataFrame | None = None) -> DataFrame:
        """Surroundings of the parts in ``seen``: where they are and how long, or their bytes and if the part is ``crowded``."""
        known = spark.sparkContext.broadcast(hash_filter(seen))
        dense = None if crowded is None else spark.sparkContext.broadcast(hash_filter(crowded, 24))

        def work():
            def each(batch: pa.RecordBatch) -> pa.RecordBatch:
                parts, doc, at, begin, end, data = _surroundings(batch, length, part_size, known.value)
                raw = data.tobytes()
                around = pa.array([raw[a:b] for a, b in zip(begin.tolist(), end.tolist())], pa.binary())
                found = {"part": pa.array(parts.view(np.int64)), "around": pa.array(hash_values(around).view(np.int64))}
                if dense:
                    found |= {"dense": pa.array(may_hold(dense.value, parts)), "bytes": around}
                else:
                    found |= {"key": batch.column(0).take(pa.array(doc)), "at": pa.array(at.astype(np.int32)),
                              "size": pa.array((end - begin).astype(np.int32))}
                return pa.RecordBatch.from_arrays(list(found.values()), list(found))
            return each

        more = "dense boolean, bytes binary" if dense else "key bigint, at int, size int"
        return map_texts(docs, "text", work, f"part bigint, around bigint, {more}", SLICE)

    # Copies of a text have the same key and are one from here on, with their number.
    members = places(twice).groupBy("part", "around", "key", "at", "size").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    kinds = members.groupBy("part", "around").agg(F.sum("n").alias("n"), F.max("size").alias("size"))
    whole = F.array(F.struct(F.lit(0).alias("a"), (F.col("size") - length + 1).alias("b"))).cast(runs)
    copied = kinds.where("n > 1").select("part", "around", whole.alias("runs"))
    # Bytes are moved only for parts with different surroundings.
    mixed = kinds.groupBy("part").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").checkpoint()
    crowded = mixed.where(F.col("kinds") > SURROUNDINGS).select(F.col("part").alias("hash"))
    texts = (places(mixed.select(F.col("part").alias("hash")), crowded).groupBy("part", "around", "dense")
             .agg(F.first("bytes").alias("bytes")).checkpoint())

    def sort_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solve(rows: list[tuple]) -> pa.RecordBatch:
            found = [_runs(s) for s in repeated_starts([r[2] for r in rows], length)]
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                                               pa.array(found, pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())])))],
                                              ["part", "around", "runs"])
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > BLOCK_BYTES and row[0] != rows[-1][0]:  # a part's surroundings stay together
                    yield solve(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[2]) + 1
        if rows:
            yield solve(rows)

    blocks = texts.where("not dense").select("part", "around", "bytes").repartition("part").sortWithinPartitions("part")
    found = copied.unionByName(blocks.mapInArrow(sort_blocks, f"part bigint, around bigint, runs {runs}"))
    if not crowded.isEmpty():
        # Parts of the whole length have one surrounding each, so this ends.
        longer = length - (length - part_size) // 4
        dense = texts.where("dense")
        again = repeated_strings(dense.select(F.col("around").alias("key"), F.col("bytes").alias("text")), length, longer)
        found = found.unionByName(dense.select("part", "around").join(again.withColumnRenamed("key", "around"), "around"))
    return (members.join(found.where("size(runs) > 0"), ["part", "around"]).select("key", "at", F.inline("runs"))
            .groupBy("key").agg(F.collect_set(F.struct((F.col("at") + F.col("a")).alias("a"), (F.col("at") + F.col("b")).alias("b")))
                                .alias("runs")))


def bytes_of(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column (null: empty) and the offsets at which each row starts and the last ends."""
    values = pc.fill_null(values.cast(pa.large_binary()), b"")
    if not len(values) or values.buffers()[2] is None:
        return np.empty(0, np.uint8), np.zeros(len(values) + 1, np.int64)
    bounds = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    return np.frombuffer(values.buffers()[2], np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def drop_repeated_strings(docs: DataFrame, length: int = 400, text_col: str = "text", out_col: str = "left") -> DataFrame:
    """``docs`` with a struct ``out_col``: n_bytes, n_removed, n_spans, kept (the bytes left) and kept_sha256.

    A byte is removed if a string of ``length`` bytes that covers it also starts anywhere
    else, in the same text or another.  Strings are judged on the texts as they come in and
    never reach from one text into the next.  A null text is empty.  Repeated rows are copies
    of each other and lose all such strings.  ``out_col`` must be no column of ``docs``.
    """
    work_root(docs.sparkSession)  # names the checkpoint folder
    key, runs = free_name(docs, "key"), free_name(docs, "runs")
    keyed = docs.withColumn(key, F.xxhash64(text_col))  # equal texts lose the same bytes
    found = repeated_strings(keyed.select(F.col(key).alias("key"), F.col(text_col).alias("text")), length).checkpoint()
    fields = f"{out_col} struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary,kept_sha256:string>"

    def work():
        def each(batch: pa.RecordBatch) -> pa.RecordBatch:
            data, bounds = text_bytes(batch.column(batch.schema.get_field_index(text_col)))
            lists = batch.column(batch.num_columns - 1)
            begin = np.repeat(bounds[:-1], np.diff(lists.offsets.to_numpy()))
            values = lists.flatten()
            cover = np.zeros(len(data) + 1, np.int32)
            np.add.at(cover, begin + values.field(0).to_numpy(), 1)
            np.add.at(cover, begin + values.field(1).to_numpy() - 1 + length, -1)
            gone = np.cumsum(cover[:-1]) > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            edges = bounds[:-1][bounds[:-1] < bounds[1:]]
            opens[edges] = gone[edges]
            removed = sums(gone, bounds)
            kept = binary_array(data[~gone], bounds - np.append(0, np.cumsum(removed)))
            found = pa.StructArray.from_arrays(
                [pa.array(np.diff(bounds)), pa.array(removed.astype(np.int64)), pa.array(sums(opens, bounds).astype(np.int64)),
                 kept.cast(pa.binary()), pa.array([hashlib.sha256(k.as_buffer()).hexdigest() for k in kept], pa.string())],
                ["n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])
            return pa.RecordBatch.from_arrays([*batch.columns[:-2], found], [*batch.schema.names[:-2], out_col])
        return each

    return map_with_few(keyed, key, found.withColumnRenamed("runs", runs), text_col, work, keep_fields(docs, fields), SLICE)
