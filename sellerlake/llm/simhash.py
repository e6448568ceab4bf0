"""Near-duplicates by SimHash with covering locality-sensitive hashing.

Every pair of fingerprints within the bit distance agrees on the bits of at least one of a
fixed set of masks, so no near pair is missed.  Copies are one fingerprint before any
comparison, and only as many links as connect a group are written, never all its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from collections.abc import Iterator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.llm.components import connected_components
from sellerlake.llm.text import WORD_BREAKS, byte_set, map_texts, text_bytes
from sellerlake.session import work_root

BITS = 64
SEED = 42
#: Buckets with more fingerprints are split by a second set of masks over the bits that they may differ in.
BUCKET = 2048

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _majority(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each document the bits set in over half of its hashes, as one number."""
    out = np.zeros(len(first) - 1, np.uint64)
    some = np.flatnonzero(np.diff(first))
    if not len(some):
        return out
    # Bits are added up in bytes, in stretches too short to overflow them, and then by document.
    cuts = np.unique(np.concatenate([first[some], np.arange(0, len(hashes), 255)]))
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    counts = np.add.reduceat(bits, cuts, axis=0, dtype=np.uint8).astype(np.int64)
    counts = np.add.reduceat(counts, np.searchsorted(cuts, first[some]), axis=0)
    major = counts * 2 > np.diff(first)[some][:, None]
    out[some] = np.packbits(major, axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) of every row; a text without words has fingerprint zero.

    Shingles are runs of ``shingle_words`` words in lower case (A-Z) with one space between;
    a shorter text is one shingle.  A bit is set if over half of the shingles' XXH64 set it.
    """
    breaks = byte_set(WORD_BREAKS)

    def work():
        def each(batch: pa.RecordBatch) -> pa.RecordBatch:
            data, bounds = text_bytes(batch.column(1))
            # Each text's words with one break behind each: the first byte of every run of white space stays.
            blank = breaks[data]
            stays = ~blank
            stays[1:] |= ~blank[:-1]
            edges = bounds[:-1][bounds[:-1] < bounds[1:]]
            stays[edges] = ~blank[edges]
            begins = ~blank
            begins[1:] &= blank[:-1]
            begins[edges] = ~blank[edges]
            ends = ~blank
            ends[:-1] &= blank[1:]
            ends[edges[1:] - 1] = ~blank[edges[1:] - 1]
            place = np.cumsum(stays)
            starts = np.flatnonzero(begins)
            first = np.searchsorted(starts, bounds)
            starts, ends = place[starts] - 1, place[np.flatnonzero(ends)]
            joined = np.where(blank, np.uint8(32), _LOWER[data])[stays].tobytes()
            n_words = np.diff(first)
            n = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
            begin = np.append(0, np.cumsum(n))
            word = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], n)
            last = np.minimum(word + shingle_words, np.repeat(first[1:], n)) - 1
            digest = xxhash.xxh64_intdigest
            hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts[word].tolist(), ends[last].tolist())),
                                 np.uint64, len(word))
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(_majority(hashes, begin).view(np.int64))],
                                              ["id", "fingerprint"])
        return each

    chosen = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return map_texts(chosen, "text", work, f"id {chosen.schema[0].dataType.simpleString()}, fingerprint bigint",
                     slice_bytes=1 << 20)  # 64 counters for every word need the room


def covering_masks(bits: list[int], radius: int) -> list[int]:
    """Masks over the given bit positions such that any ``radius`` positions are all outside one of them.

    Each position has a nonzero vector of radius + 1 bits; a mask takes the positions whose
    vector has an odd product with the mask's own vector.  ``radius`` vectors never span the
    whole space, so one mask's vector is orthogonal to all of them.
    """
    n = 2**(radius + 1) - 1
    return [sum(1 << bit for i, bit in enumerate(bits) if (((i % n) + 1) & v).bit_count() % 2) for v in range(1, n + 1)]


def _signed(mask: int) -> int:
    return mask - 2**BITS if mask >= 2**(BITS - 1) else mask


def _links(prints: np.ndarray, nodes: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """As many links as connect all fingerprints of a bucket that are within ``radius`` bits, directly or by others."""
    found, left = [], np.arange(1, len(prints))
    frontier = [0]
    while len(left):
        if not frontier:
            frontier, left = [left[0]], left[1:]
            continue
        at = frontier.pop()
        near = np.bitwise_count(prints[left] ^ prints[at]) <= radius
        if near.any():
            found += [(nodes[at], nodes[i]) for i in left[near]]
            frontier += left[near].tolist()
            left = left[~near]
    return found


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """(a, b): nodes of different fingerprints that lie within ``radius`` bits, enough of them to connect every group.

    ``prints`` has one row (fingerprint, node) for each fingerprint.
    """
    def buckets(rows: DataFrame, tables: list[tuple[int, int]]) -> DataFrame:
        keys = F.array(*(F.struct(F.lit(t).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("key"))
                         for t, m in tables))
        return rows.select("fingerprint", "node", F.explode(keys).alias("k")).select("fingerprint", "node", "k.*")

    masks = covering_masks(list(range(BITS)), radius)
    keyed = buckets(prints, list(enumerate(masks)))
    sizes = keyed.groupBy("table", "key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = keyed.join(sizes, ["table", "key"])
    # Fingerprints of a full bucket agree on its mask; masks over the other bits split it, and leave few free bits.
    finer = F.array(*(F.array(*(F.struct(F.lit(len(masks) * (t + 1) + i).alias("table"), F.lit(_signed(m | x)).alias("mask"))
                                for i, x in enumerate(covering_masks([b for b in range(BITS) if not m >> b & 1], radius))))
                      for t, m in enumerate(masks)))
    split = (shared.where(F.col("size") > BUCKET).select("fingerprint", "node", F.explode(finer[F.col("table")]).alias("k"))
             .select("k.table", F.col("fingerprint").bitwiseAND(F.col("k.mask")).alias("key"), "fingerprint", "node"))
    groups = (shared.where(F.col("size") <= BUCKET).select("table", "key", "fingerprint", "node").unionByName(split)
              .groupBy("table", "key").agg(F.collect_list(F.struct("fingerprint", "node")).alias("members"))
              .where("size(members) > 1"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            at = lists.offsets.to_numpy()
            members = lists.values
            prints_, nodes = (members.field(i).to_numpy() for i in (0, 1))
            found = [x for a, b in zip(at, at[1:]) for x in _links(prints_[a:b].view(np.uint64), nodes[a:b], radius)]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return groups.select("members").mapInArrow(task, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) of every row; the id column must be a bigint.

    Texts whose fingerprints differ in at most ``radius`` bits are linked, and component_id
    is the smallest id reachable over links.  A null text has no words and fingerprint zero,
    like any other text without words.  Repeated rows have one result each.  Rows without an
    id get the component of their text, or null if no row with an id is in it.
    """
    work_root(docs.sparkSession)  # names the checkpoint folder
    found = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    prints = found.groupBy("fingerprint").agg(F.min("id").alias("node"))
    components = connected_components(near_links(prints.where("node IS NOT NULL"), radius))
    named = (prints.join(components, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return found.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Rows that repeat that id are one document.  Rows without an id can't be told apart by it
    and all stay.
    """
    groups = near_duplicates(docs, shingle_words, radius, id_col, text_col)
    stay = groups.where(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    return (docs.join(stay, id_col, "left_semi").dropDuplicates([id_col])
            .unionByName(docs.where(F.col(id_col).isNull())).select(docs.columns))
