"""Ranked search against scores of all documents, on rows that the tests make up."""

import collections
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from sellerlake.llm import search

TERM = re.compile(search.TERM)


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def ranking(docs, queries, k):
    """{query id: [(-score, document id)]} by the formula, document by document."""
    counts = [(i, collections.Counter(terms(t))) for i, t in docs]
    sizes = [c.total() for _, c in counts]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    holding = collections.Counter(t for _, c in counts for t in c)
    asked, out = collections.defaultdict(set), {}
    for query, text in queries:
        asked[query] |= set(terms(text))
    for query, words in asked.items():
        scores = []
        for (i, c), size in zip(counts, sizes):
            norm = 100 - 50 + 50 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * norm))
                        for t in words if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        if scores:
            out[query] = sorted(scores)[:k]
    return out


@pytest.fixture(scope="module")
def rows():
    """Words of very different frequency, with copies, ties, nulls, empty texts, a very long text and other scripts."""
    r = random.Random(4)
    vocabulary = ["".join(r.choices("abcdeéß9", k=r.randint(1, 5))) for _ in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    text = lambda n: " ".join(r.choices(vocabulary, weights, k=n))
    docs = [(i, text(r.randint(1, 80))) for i in range(700)]
    docs += [(1000 + i, docs[3][1]) for i in range(60)] + [docs[3], docs[3], (2000, text(40_000)), (2001, "the " * 300)]
    docs += [(3000, None), (3001, ""), (3002, " .,-"), (None, docs[3][1]), (-5, "東京 TOKYO x_y"), (3003, "tokyo—x")]
    r.shuffle(docs)
    queries = [(i, text(12)) for i in range(25)] + [(100, docs[3][1]), (101, None), (102, "unheard-of!"), (103, "Tokyo"), (103, "東京"),
                                                    (None, text(3)), (0, "more words the"), (104, vocabulary[0])]
    return docs, queries


def test_search_equals_scoring_every_document(spark, rows):
    docs, queries = rows
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id bigint, text string, term string, shard int").repartition(3)
    asked = spark.createDataFrame([(*q, 7) for q in queries], "item_id bigint, text string, doc_id int")
    index = search.build_index(table)
    for k in (20, 2000):
        got = collections.defaultdict(list)
        for row in sorted(search.search(index, asked, k).collect(), key=lambda x: x["rank"]):
            got[row.item_id].append((-row.score, row.doc_id))
            assert row["rank"] == len(got[row.item_id])
        assert got == ranking(docs, queries, k)


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id bigint, text string")
    queries = docs.withColumnRenamed("doc_id", "item_id")
    assert search.search(search.build_index(docs.limit(0)), queries).count() == 0
    assert search.search(search.build_index(docs.where("doc_id = 2")), queries).count() == 0
    assert search.search(search.build_index(docs), queries.limit(0)).count() == 0


def test_blocks_are_skipped_without_losing_results(monkeypatch):
    monkeypatch.setattr(search, "BLOCK_DOCS", 16)
    r = random.Random(6)
    docs = [(i, " ".join(r.choices("abcdefghijkl", [2.0 ** -j for j in range(12)], k=r.randint(1, 30)))) for i in range(2000)]
    parts = [search._count_terms(pa.array([t for _, t in docs[a:a + 700]])) for a in range(0, 2000, 700)]
    members, *batches = search.pack_shard(0, np.arange(2000), parts)
    lengths = members["lengths"][0].values.to_numpy()
    total, unpacked, blocks = int(lengths.sum()), 0, 0
    for text in ("a b l", "k l", "a", "c d e f g h i j k l"):
        lists = []
        for row in (x for b in batches for x in b.to_pylist() if x["term"].decode() in text.split()):
            weight = math.floor(1000 * math.log((2 * 2000 + 2) / (2 * row["df"] + 1)))
            lists.append(search.TermList(weight, row["blocks"], row["postings"], search._norm(lengths, 2000, total), 2000, total))
        places, scores = search.best_documents(lists, 10)
        assert list(zip((-scores).tolist(), places.tolist())) == ranking(docs, [(0, text)], 10)[0]
        unpacked, blocks = unpacked + sum(len(x.open) for x in lists), blocks + sum(len(x.blocks) for x in lists)
    assert unpacked < 0.8 * blocks
