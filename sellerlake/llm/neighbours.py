"""Approximate nearest neighbours by inner product, with one small-world graph per shard.

Vectors are dealt into shards of bounded size.  Each shard has a hierarchical navigable
small-world graph, stored as flat arrays of neighbours: in the order of insertion a node is
linked to the nearest nodes before it, so early links are long and late ones short, and each
layer above holds a random share of the one below.  Queries search every shard in blocks,
all queries of a block at once, and the shards' results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlake.session import work_root

#: Vectors in a shard, about.
SHARD = 4096
#: Links of a node to earlier ones, and as many to later ones.
LINKS = 16
#: Share of a layer's nodes that the layer above holds.
RISE = 1 / 16
#: Nodes that a search keeps in view, and those it follows at a time.
BEAM, STEP = 96, 4
QUERY_BLOCK = 512


def link_layer(vectors: np.ndarray) -> np.ndarray:
    """Neighbours of each row, nearest earlier rows first and then later ones; -1 where there are fewer."""
    n = len(vectors)
    links = np.full((n, 2 * LINKS), -1, np.int32)
    sources, targets, near = [], [], []
    for a in range(0, n, 512):
        rows = np.arange(a, min(a + 512, n))
        nearness = vectors[rows] @ vectors[:rows[-1] + 1].T
        nearness[np.arange(rows[-1] + 1) >= rows[:, None]] = -np.inf
        count = min(LINKS, nearness.shape[1])
        best = np.argpartition(-nearness, count - 1, axis=1)[:, :count]
        value = np.take_along_axis(nearness, best, axis=1)
        links[rows, :count] = np.where(np.isfinite(value), best, -1)
        row, k = np.nonzero(np.isfinite(value))
        sources.append(rows[row]), targets.append(best[row, k]), near.append(value[row, k])
    source, target, near = (np.concatenate(x) for x in (sources, targets, near))
    order = np.lexsort((-near, target))  # of the later nodes that link to one, it links back to the nearest
    source, target = source[order], target[order]
    rank = np.arange(len(target)) - np.searchsorted(target, target)
    back = rank < LINKS
    links[target[back], LINKS + rank[back]] = source[back]
    return links


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """Flat neighbour arrays, lowest layer first; layer k holds the first RISE ** k of the rows.

    A further coordinate gives all vectors one length, which makes the largest inner product
    with a query the shortest distance.
    """
    squares = np.einsum("ij,ij->i", vectors, vectors)
    level = np.concatenate([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]], axis=1)
    layers, n = [], len(vectors)
    while n > LINKS or not layers:
        layers.append(link_layer(level[:n]))
        n = int(n * RISE)
    return layers


def _walk(links: np.ndarray, vectors: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> np.ndarray:
    """The ``beam`` nodes nearest each query that a walk from its ``start`` nodes finds, best first; -1 for none."""
    q = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(links) + 1), bool)  # the last column takes missing nodes
    seen[q, start] = seen[:, -1] = True
    nodes = np.full((len(queries), beam), -1)
    nodes[:, :start.shape[1]] = start
    near = np.where(nodes >= 0, np.einsum("qkd,qd->qk", vectors[nodes], queries), -np.inf)
    open_ = nodes >= 0
    while open_.any():
        at = np.argpartition(np.where(open_, -near, np.inf), STEP, axis=1)[:, :STEP]
        follow = np.where(np.take_along_axis(open_, at, 1), np.take_along_axis(nodes, at, 1), -1)
        np.put_along_axis(open_, at, False, 1)
        new = np.where(follow[:, :, None] >= 0, links[follow], -1).reshape(len(queries), -1)
        new = np.sort(new, axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[q, new]] = -1
        seen[q, new] = True
        value = np.where(new >= 0, np.einsum("qkd,qd->qk", vectors[new], queries), -np.inf)
        nodes, near = np.concatenate([nodes, new], 1), np.concatenate([near, value], 1)
        open_ = np.concatenate([open_, new >= 0], 1)
        best = np.argpartition(-near, beam - 1, axis=1)[:, :beam]
        nodes, near, open_ = (np.take_along_axis(x, best, 1) for x in (nodes, near, open_))
    best = np.argsort(-near, axis=1)
    return np.take_along_axis(np.where(np.isfinite(near), nodes, -1), best, 1)


def search_graph(layers: list[np.ndarray], vectors: np.ndarray, queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """For each query the ``beam`` nodes found nearest, best first; -1 behind the last."""
    start = np.zeros((len(queries), 1), np.int64)
    for links in reversed(layers[1:]):
        found = _walk(links, vectors[:len(links)], queries, start, 2 * STEP)
        start = np.where(found >= 0, found, found[:, :1])[:, :STEP]
        start = np.where(np.arange(STEP) == 0, start, np.where(start == start[:, :1], -1, start))
        start = np.where(start < 0, start[:, :1], start)
    return _walk(layers[0], vectors, queries, start[:, :1] if len(layers) > 1 else start, beam)


def _usable(vector: Column) -> Column:
    """True for vectors of finite numbers that aren't all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, k: int, shard_size: int = SHARD) -> DataFrame:
    """One row per shard: dims, shard, the different vectors, the ids of each, and the graph's layers.

    ``vectors`` has (id, vector).  Equal vectors are one node with its k + 1 smallest ids,
    as no query can have more of them among its k nearest besides itself.
    """
    same = Window.partitionBy("vector").orderBy("id")
    nodes = (vectors.withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1)
             .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint())
    shards = max(1, math.ceil(nodes.count() / shard_size))
    hashed = F.xxhash64("vector")
    dealt = nodes.select(F.size("vector").alias("dims"), F.pmod(hashed, F.lit(shards)).cast("int").alias("shard"),
                         hashed.alias("turn"), "vector", "ids")

    def build(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("turn", "ascending")])
        dims = table["dims"][0].as_py()
        vectors = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float32).reshape(-1, dims)
        layers = build_graph(vectors)
        ids = table["ids"].combine_chunks()
        return pa.table({"dims": table["dims"][:1], "shard": table["shard"][:1], "vectors": [vectors.tobytes()],
                         "ids": pa.array([ids.to_pylist()], pa.list_(pa.list_(pa.int64()))),
                         "layers": pa.array([[layer.tobytes() for layer in layers]], pa.list_(pa.binary()))})

    return dealt.groupBy("dims", "shard").applyInArrow(
        build, "dims int, shard int, vectors binary, ids array<array<bigint>>, layers array<binary>").checkpoint()


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            shard_size: int = SHARD) -> DataFrame:
    """(query_id, rank, id, score): the k rows found nearest to each query row, itself left out.

    Nearness is the inner product in double precision, ties going to the smaller id.  Every
    usable row is in the index; ``is_query`` picks the queries among them.  Null vectors,
    zero vectors and those with null or non-finite components take no part, nor do rows
    without an id; vectors of different length never meet.  Rows that repeat an id and its
    vector are one query.  An empty table gives an empty result.
    """
    work_root(vectors.sparkSession)  # names the checkpoint folder
    query = F.coalesce(is_query, F.lit(False)).alias("is_query")
    usable = (vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"), query)
              .where(_usable(F.col("vector")) & F.col("id").isNotNull()).distinct())
    index = build_index(usable.select("id", "vector"), k, shard_size)
    queries = usable.where("is_query")
    blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    packed = (queries.groupBy(F.size("vector").alias("dims"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
              .agg(F.collect_list(F.struct("id", "vector")).alias("queries")))
    tasks = packed.join(index.select("dims", "shard"), "dims").join(index, ["dims", "shard"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
            vectors = np.frombuffer(row["vectors"], np.float32).reshape(-1, row["dims"])
            layers = [np.frombuffer(b, np.int32).reshape(-1, 2 * LINKS) for b in row["layers"]]
            asked = np.array([q["vector"] for q in row["queries"]], np.float32)
            out = []
            for query, vector, found in zip(row["queries"], asked, search_graph(layers, vectors, asked, max(BEAM, 2 * k))):
                found = found[found >= 0]
                scores = vectors[found].astype(np.float64) @ vector.astype(np.float64)
                all_ = sorted((-s, i) for s, n in zip(scores.tolist(), found.tolist()) for i in row["ids"][n] if i != query["id"])
                out += [(query["id"], i, -s) for s, i in all_[:k]]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], t) for i, t in
                                              enumerate((pa.int64(), pa.int64(), pa.float64()))], ["query_id", "id", "score"])

    found = tasks.select("dims", "queries", "vectors", "ids", "layers").mapInArrow(
        search, "query_id bigint, id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
