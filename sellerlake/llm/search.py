"""Ranked lexical search: the best documents for each query by an integer form of BM25.

Documents are dealt into shards as they are read.  A shard keeps one list per term, cut into
blocks of neighbouring documents.  A block's postings are packed into as few bytes as its
largest values need, and beside it stand its largest count and shortest document, which
bound what the term can add to any document in it.

A query is searched shard by shard.  Once ``k`` documents are found, lists that together
can't lift a document past the k-th best are no longer essential: only documents of the
other lists are candidates, and the block bounds reject most of these before a block of the
remaining lists is unpacked.  The shards' best documents are merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerlake.llm.text import binary_array, byte_set, encode, release_memory, slices, split_words, text_bytes
from sellerlake.session import run_folder

#: Documents that a block covers.
BLOCK_DOCS = 1024
#: Text bytes of a shard, about; a longer document is a shard of its own.
SHARD_BYTES = 16 << 20
#: Queries that a task searches in a shard.
QUERY_BLOCK = 256

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NO_TERM = byte_set(bytes(b for b in range(128) if not chr(b).isalnum()))
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

#: A term's row has its packed lists; the row without a term has the shard's documents.
INDEX = "shard bigint, term binary, df bigint, blocks binary, postings binary, ids array<bigint>, lengths array<bigint>"


def _count_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Terms per text; and for each text and different term in it the text, the term's code and its count; the terms."""
    data, bounds = text_bytes(texts)
    first, words = split_words(_LOWER[data], bounds, _NO_TERM)
    codes, terms = encode(words)
    lengths = np.diff(first)
    pairs, counts = np.unique(np.repeat(np.arange(len(texts)), lengths) * max(1, len(terms)) + codes, return_counts=True)
    text, code = np.divmod(pairs, max(1, len(terms)))
    return lengths, text.astype(np.int32), code.astype(np.int32), counts.astype(np.int32), terms


def _bits(values: np.ndarray) -> np.ndarray:
    """Bits that each value (under 2 ** 53) needs."""
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def pack_shard(shard: int, ids: np.ndarray, parts: list[tuple]) -> Iterator[pa.RecordBatch]:
    """The index rows of a shard: its documents by ascending id, and one row per term."""
    lengths = np.concatenate([p[0] for p in parts])
    order = np.argsort(ids, kind="stable")
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    lengths = lengths[order]
    null = lambda name, n: pa.nulls(n, pa.list_(pa.int64()) if name in ("ids", "lengths") else pa.binary())
    yield pa.RecordBatch.from_pydict({
        "shard": pa.array([shard]), "term": null("term", 1), "df": pa.nulls(1, pa.int64()), "blocks": null("blocks", 1),
        "postings": null("postings", 1), "ids": pa.array([ids[order]], pa.list_(pa.int64())),
        "lengths": pa.array([lengths], pa.list_(pa.int64()))})

    codes, terms = encode(pa.concat_arrays([p[4] for p in parts]))
    starts = np.cumsum([0, *(len(p[4]) for p in parts)])
    begins = np.cumsum([0, *(len(p[0]) for p in parts)])
    term = np.concatenate([codes[a + p[2]] for a, p in zip(starts, parts)])
    doc = np.concatenate([place[a + p[1]] for a, p in zip(begins, parts)])
    counts = np.concatenate([p[3] for p in parts]).astype(np.int64)
    if not len(term):
        return
    order = np.argsort(term * len(ids) + doc)
    term, doc, counts = term[order], doc[order], counts[order]
    new = np.concatenate([[True], (term[1:] != term[:-1]) | (doc[1:] // BLOCK_DOCS != doc[:-1] // BLOCK_DOCS)])
    first = np.flatnonzero(new)
    block = np.cumsum(new) - 1
    gaps = np.where(new, doc % BLOCK_DOCS, np.diff(doc, prepend=0))
    most = np.maximum.reduceat(counts, first)
    width = (_bits(most) + _bits(np.maximum.reduceat(gaps, first)) + 7) // 8
    packed = (gaps << _bits(most)[block] | counts).astype("<i8").view(np.uint8).reshape(-1, 8)
    data = packed[np.arange(8) < width[block][:, None]]
    sizes = np.diff(first, append=len(term))
    ends = np.cumsum(sizes * width)
    lists = np.flatnonzero(np.diff(term[first], prepend=-1))  # each list's first block
    at = np.append(lists, len(first))
    bytes_at = np.concatenate([[0], ends])[at]
    inner = np.cumsum(sizes * width) - sizes * width - np.repeat(bytes_at[:-1], np.diff(at))
    blocks = np.stack([doc[first] // BLOCK_DOCS, sizes, width, inner, most,
                       np.minimum.reduceat(lengths[doc], first)], axis=1).astype("<i8")
    n = len(lists)
    rows = pa.RecordBatch.from_pydict({
        "shard": pa.array(np.full(n, shard)), "term": terms.take(pa.array(term[first][lists])).cast(pa.binary()),
        "df": pa.array(np.add.reduceat(sizes, lists)), "blocks": binary_array(blocks.view(np.uint8).ravel(), at * 48).cast(pa.binary()),
        "postings": binary_array(data, bytes_at).cast(pa.binary()), "ids": null("ids", n), "lengths": null("lengths", n)})
    for a in range(0, n, 10_000):
        yield rows.slice(a, 10_000)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The stored index of all documents, one row per shard and term and one per shard.

    A null text is empty.  Rows without an id count in the statistics, but no search returns
    them.  Rows that repeat an id are documents of their own.
    """
    chosen = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    missing = np.iinfo(np.int64).max

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size, ids, parts = TaskContext.get().partitionId() << 24, 0, [], []
        try:
            for part in (part for batch in batches for part in slices(batch, "text")):
                if parts and size + part.nbytes > SHARD_BYTES:
                    yield from pack_shard(shard, np.concatenate(ids), parts)
                    shard, size, ids, parts = shard + 1, 0, [], []
                size += part.nbytes
                ids.append(part.column(0).fill_null(missing).to_numpy())
                parts.append(_count_terms(part.column(1)))
            if parts:
                yield from pack_shard(shard, np.concatenate(ids), parts)
        finally:
            ids = parts = None
            release_memory()

    folder = run_folder(docs.sparkSession, "search-index")
    chosen.mapInArrow(task, INDEX).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _norm(lengths: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """How far a document's length lowers its counts, in hundredths."""
    return 50 + 50 * lengths * documents // terms


def _gain(weight: int, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """What a term adds to the score of documents that hold it ``counts`` times."""
    return weight * (10**9 * counts // (1000 * counts + 20 * norms))


class TermList:
    """A term's postings in one shard, and the most that it can add to a document, by block and overall."""

    def __init__(self, weight: int, blocks: bytes, postings: bytes, norms: np.ndarray, documents: int, terms: int):
        self.weight, self.postings, self.norms = weight, postings, norms
        self.blocks = np.frombuffer(blocks, "<i8").reshape(-1, 6)
        self.bounds = np.zeros(-(-len(norms) // BLOCK_DOCS), np.int64)
        self.bounds[self.blocks[:, 0]] = _gain(weight, self.blocks[:, 4], _norm(self.blocks[:, 5], documents, terms))
        self.most = int(self.bounds.max())
        self.row = dict(zip(self.blocks[:, 0].tolist(), range(len(self.blocks))))
        self.open: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def unpack(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Places inside the block and what the term adds there; kept for the task's further queries."""
        if block not in self.open:
            _, size, width, start, most, _ = self.blocks[self.row[block]].tolist()
            raw = np.zeros((size, 8), np.uint8)
            raw[:, :width] = np.frombuffer(self.postings, np.uint8, size * width, start).reshape(size, width)
            values = raw.view("<i8").ravel()
            places = np.cumsum(values >> most.bit_length())
            counts = values & (1 << most.bit_length()) - 1
            self.open[block] = places, _gain(self.weight, counts, self.norms[block * BLOCK_DOCS + places])
        return self.open[block]


def best_documents(lists: list[TermList], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in the shard and scores of the k best documents, best first, ties to the earlier place."""
    lists = sorted(lists, key=lambda x: x.most)
    reach = np.cumsum([x.most for x in lists])
    by_block = np.cumsum([x.bounds for x in lists], axis=0)  # what the first lists can add, by block
    places, scores, least = np.empty(0, np.int64), np.empty(0, np.int64), 0
    for block in np.flatnonzero(by_block[-1]).tolist():
        if by_block[-1, block] <= least:
            continue
        essential = int(np.searchsorted(reach, least, "right"))
        total = np.zeros(BLOCK_DOCS, np.int64)
        for x in lists[essential:]:
            if x.bounds[block]:
                at, gain = x.unpack(block)
                total[at] += gain
        found = np.flatnonzero(total)
        for i in range(essential - 1, -1, -1):
            found = found[total[found] + by_block[i, block] > least]
            if not len(found):
                break
            if lists[i].bounds[block]:
                at, gain = lists[i].unpack(block)
                total[at] += gain
        found = found[total[found] > least]
        if len(found):
            places = np.concatenate([places, block * BLOCK_DOCS + found])
            scores = np.concatenate([scores, total[found]])
            best = np.lexsort((places, -scores))[:k]
            places, scores = places[best], scores[best]
            least = int(scores[-1]) if len(scores) == k else 0
    return places, scores


def search(index: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "item_id", text_col: str = "text",
           doc_id_col: str = "doc_id") -> DataFrame:
    """(query id, rank, document id, score): the k best documents of ``index`` for each query, best first.

    Terms are runs of ASCII letters and digits and of all other characters outside ASCII;
    only A-Z are lower-cased.  Equal scores go to the smaller document id, and documents
    without any of a query's terms are no results.  Queries that share an id are one query
    with the terms of all its texts; one without a text has no results.
    """
    shards = index.where("term is null")
    stats = shards.select(F.explode("lengths").alias("n")).agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).first()
    documents, total = stats["docs"], stats["terms"] or 0
    lower = F.translate(text_col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    asked = queries.select(F.col(id_col).alias("query"), F.explode(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))).alias("term")
                           ).select("query", F.col("term").cast("binary").alias("term")).distinct()
    blocks = max(1, math.ceil(asked.select("query").distinct().count() / QUERY_BLOCK))
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.sum("df") + 1))).alias("weight")
    weights = index.join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(weight)
    wanted = (asked.groupBy("term", F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("block"))
              .agg(F.collect_list(F.struct("query")).alias("queries")).join(weights, "term"))
    folder = run_folder(index.sparkSession, "search-terms")  # once stored, Spark knows if the table is small enough to broadcast
    wanted.write.parquet(folder)
    lists = (index.select("shard", "term", "blocks", "postings").join(index.sparkSession.read.parquet(folder), "term")
             .select("block", "shard", "weight", "blocks", "postings", "queries"))
    members = shards.select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))).alias("block"), "shard", "ids", "lengths")
    kind = queries.schema[id_col].dataType
    missing = np.iinfo(np.int64).max

    def search_shard(table: pa.Table) -> pa.Table:
        rows, asked, names = table.to_batches(), {}, []
        ids = norms = None
        for batch in rows:
            for i in np.flatnonzero(batch.column("ids").is_valid().to_numpy(zero_copy_only=False)):
                ids = batch.column("ids")[i].values.to_numpy()
                norms = _norm(batch.column("lengths")[i].values.to_numpy(), documents, max(1, total))
        for batch in rows:
            for w, b, p, q in zip(*(batch.column(c) for c in ("weight", "blocks", "postings", "queries"))):
                if b.is_valid:
                    found = TermList(w.as_py(), b.as_py(), p.as_py(), norms, documents, total)
                    for x in q.as_py():
                        asked.setdefault(x["query"], []).append(found)
        out_ids, out_scores = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        known = int(np.searchsorted(ids, missing))  # documents without an id stand last
        for query, lists in asked.items():
            places, scores = best_documents(lists, k + len(ids) - known)
            keep = places < known
            names += [query] * min(k, int(keep.sum()))
            out_ids.append(ids[places[keep][:k]])
            out_scores.append(scores[keep][:k])
        return pa.table({"query": pa.array(names, table.schema.field("queries").type.value_type[0].type),
                         "id": np.concatenate(out_ids), "score": np.concatenate(out_scores)})

    found = (lists.unionByName(members, allowMissingColumns=True).groupBy("block", "shard")
             .applyInArrow(search_shard, f"query {kind.simpleString()}, id bigint, score bigint"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select(F.col("query").alias(id_col), "rank", F.col("id").alias(doc_id_col), "score"))
