"""Removal of word passages that an earlier document has, by doubling the window level by level.

A window can only repeat if the windows of half its length do.  The first level looks for
repeats among short windows, one of each neighbourhood; only where one was found are windows
of twice the length looked at, and so on up to the wanted length, until none are left.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.llm.tables import free_name, map_with_few
from sellerlake.llm.text import DistinctTable, Words, hash_values, keep_fields, map_texts, split_words, text_bytes
from sellerlake.llm.windows import chosen_parts, hash_filter, inside, may_hold, window_hashes
from sellerlake.session import work_root

#: Shorter windows repeat by chance and tell nothing.
SHORTEST = 6
#: A start's place among the words of its text has the lower bits.
AT_MOST = (1 << 31) - 1


def window_levels(window: int) -> list[int]:
    """Window lengths from the first level to ``window``, each about twice the one before."""
    levels = [window]
    while levels[0] > 2 * SHORTEST:
        levels.insert(0, -(-levels[0] // 2))
    return levels


def _word_hashes():
    """A function that gives words and their hashes, each distinct word of a task hashed once."""
    table = DistinctTable(lambda words: [pa.array(hash_values(pa.array(words, pa.large_binary())))])

    def each(texts: pa.Array) -> tuple[Words, np.ndarray]:
        words = split_words(*text_bytes(texts))
        if not len(words.values):
            return words, np.empty(0, np.uint64)
        codes = table.codes(words.values)
        return words, table.columns[0].to_numpy()[codes]
    return each


def _first_level(docs: DataFrame, length: int, beyond: int) -> DataFrame:
    """(hash) of windows of ``length`` words found in two documents: the smallest of each window of ``beyond`` words."""
    def work():
        hashed = _word_hashes()

        def each(batch: pa.RecordBatch) -> pa.RecordBatch:
            words, values = hashed(batch.column(1))
            parts = window_hashes(values, length)
            at = np.unique(chosen_parts(parts, beyond - length + 1)[inside(words.first, beyond)])
            doc = np.searchsorted(words.first, at, "right").astype(np.uint64)
            # Once for each document; equal windows of this slice are added up here.
            own = np.unique(np.stack([parts[at], doc]), axis=1)[0] if len(at) else parts[at]
            found, n = np.unique(own, return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["hash", "n"])
        return each

    return (map_texts(docs, "text", work, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))
            .where("n > 1").select("hash"))


def _next_level(docs: DataFrame, seen: np.ndarray, shorter: int, length: int, sampled: bool, beyond: int) -> DataFrame:
    """(hash, id, at) of windows of ``length`` words whose shorter windows are all in the filter ``seen``."""
    shared = docs.sparkSession.sparkContext.broadcast(seen)

    def work():
        hashed = _word_hashes()

        def each(batch: pa.RecordBatch) -> pa.RecordBatch:
            words, values = hashed(batch.column(1))
            windows, parts = window_hashes(values, length), window_hashes(values, shorter)
            known = may_hold(shared.value, parts)
            valid = inside(words.first, length)
            if sampled:  # the first level has looked at one part of each longest window only
                longest = known[chosen_parts(parts, beyond - shorter + 1)] & inside(words.first, beyond)
                cover = np.zeros(len(windows) + 1, np.int32)
                starts = np.flatnonzero(longest)
                np.add.at(cover, starts, 1)
                np.add.at(cover, starts + beyond - length + 1, -1)
                valid &= np.cumsum(cover[:-1]) > 0
            else:
                valid &= known[:len(windows)] & known[length - shorter:length - shorter + len(windows)]
            at = np.flatnonzero(valid)
            doc = np.searchsorted(words.first, at, "right") - 1
            return pa.RecordBatch.from_arrays(
                [pa.array(windows[at].view(np.int64)), batch.column(0).take(pa.array(doc)),
                 pa.array((at - words.first[doc]).astype(np.int32))], ["hash", "id", "at"])
        return each

    return map_texts(docs, "text", work, "hash bigint, id bigint, at int")


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """(id, at, hash): starts of windows of ``window`` words that also start in a row with a smaller id.

    ``docs`` has (id, text).  Hot windows are added up before the shuffle that finds their
    smallest id, and are joined back with Spark's split of skewed joins.
    """
    levels = window_levels(window)
    docs = docs.where("id IS NOT NULL")
    if len(levels) == 1:
        seen, shorter = np.full(1 << 10, ~np.uint64(0)), 1
    else:
        seen, shorter = hash_filter(_first_level(docs, levels[0], window)), levels.pop(0)
    sampled = True
    for length in levels:
        candidates = _next_level(docs, seen, shorter, length, sampled, window)
        if length < window:
            repeated = candidates.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last"))
            seen, shorter, sampled = hash_filter(repeated.where("first < last").select("hash")), length, False
    first = candidates.groupBy("hash").agg(F.min("id").alias("first"))
    return candidates.join(first, "hash").where("first < id").select("id", "at", "hash")


def shared_ids(docs: DataFrame) -> DataFrame:
    """Ids of (id, text) that stand for more than one text."""
    text = F.xxhash64("text", F.col("text").isNull())
    return (docs.select("id", text.alias("text")).groupBy("id").agg(F.min("text").alias("a"), F.max("text").alias("b"))
            .where("a < b").select("id", F.lit(True).alias("shared")))


def _kept_words(words: Words, starts: pa.Array, window: int) -> np.ndarray:
    """Marks the words outside all windows that begin at a document's ``starts``.

    A start's upper bits, if any are set, are those of its window's hash: the id is shared by
    different texts, and the start counts only where the text has that window.
    """
    cover = np.zeros(len(words.values) + window + 1, np.int32)
    sizes = np.diff(starts.offsets.to_numpy())
    found = starts.flatten().to_numpy()
    at, check = (found & AT_MOST) + np.repeat(words.first[:-1], sizes), found & ~AT_MOST
    if check.any():
        own = at + window <= np.repeat(words.first[1:], sizes)
        hashes = window_hashes(hash_values(words.values), window).view(np.int64) & ~AT_MOST | AT_MOST + 1
        own[own] = (check[own] == 0) | (check[own] == hashes[at[own]])
        at = at[own]
    np.add.at(cover, at, 1)
    np.add.at(cover, at + window, -1)
    return np.cumsum(cover[:len(words.values)]) == 0


def drop_repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text",
                           out_col: str = "repeats", digest: bool = False) -> DataFrame:
    """``docs`` without the words of passages that a row with a smaller id has.

    A word goes if a window of ``window`` words that covers it also starts in such a row.
    Windows are judged on the texts as they come in.  Rows that lose words have the others
    joined by one space; other texts stay as they are.  ``out_col`` is a struct added behind
    the columns: n_words, n_removed and, with ``digest``, kept_sha256 of the words left,
    joined by one space.  It must be no column of ``docs``, and the id column a bigint.

    A null text stays null and has no words.  Rows that share an id, alike or not, don't count
    as earlier than each other; rows without an id take no part and stay whole.
    """
    work_root(docs.sparkSession)  # names the checkpoint folder
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    check = F.when(F.col("shared"), F.col("hash").bitwiseAND(~AT_MOST).bitwiseOR(AT_MOST + 1)).otherwise(F.lit(0))
    removed = (repeated_windows(chosen, window).join(shared_ids(chosen), "id", "left")
               .groupBy("id").agg(F.sort_array(F.collect_set(F.col("at").cast("bigint").bitwiseOR(check))).alias("starts")).checkpoint())
    starts = free_name(docs, "starts")
    fields = f"{out_col} struct<n_words:bigint,n_removed:bigint,kept_sha256:string>"

    def work():
        def each(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = batch.column(batch.schema.get_field_index(text_col))
            words = split_words(*text_bytes(texts))
            keep = _kept_words(words, batch.column(batch.num_columns - 1), window)
            left = np.append(0, np.cumsum(keep))[words.first]
            n, n_left = np.diff(words.first), np.diff(left)
            kept = pa.LargeListArray.from_arrays(pa.array(left), words.values.filter(pa.array(keep)))
            joined = pc.binary_join(kept, pa.scalar(b" ", pa.large_binary()))
            new = pc.if_else(pa.array(n_left < n), joined.cast(pa.large_string()), texts.cast(pa.large_string()))
            shas = [hashlib.sha256(t.as_buffer()).hexdigest() for t in joined] if digest else [None] * len(n)
            found = pa.StructArray.from_arrays([pa.array(n), pa.array(n - n_left), pa.array(shas, pa.string())],
                                               ["n_words", "n_removed", "kept_sha256"])
            columns = dict(zip(batch.schema.names[:-1], batch.columns)) | {text_col: new.cast(texts.type), out_col: found}
            return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
        return each

    return map_with_few(docs, id_col, removed.withColumnRenamed("starts", starts), text_col, work, keep_fields(docs, fields))


def without_repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``drop_repeated_passages`` with the columns of ``docs`` alone; rows of which no word is left go."""
    found = free_name(docs, "repeats")
    left = drop_repeated_passages(docs, window, id_col, text_col, found)
    whole = (F.col(found)["n_removed"] == 0) | (F.col(found)["n_removed"] < F.col(found)["n_words"])
    return left.where(whole).select(docs.columns)
