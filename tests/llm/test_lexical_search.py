import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from tessera.llm.lexical_search import BENCHMARK_MATCHES_SQL, best_documents, match_benchmark_items, search_documents
from tests.conftest import DATA_ROOT, assert_same_rows

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")))


def brute_force(docs, items, k):
    docs = [(i, terms(t)) for i, t in docs]
    docs = [(i, t) for i, t in docs if t]
    total = sum(t.total() for _, t in docs)
    df = Counter(w for _, t in docs for w in t)
    out = []
    for item in {i for i, t in items if i is not None and t is not None}:
        wanted = {w for i, t in items if i == item for w in terms(t)}
        scored = []
        for doc, counts in docs:
            m = 50 + 50 * counts.total() * len(docs) // total
            score = sum(math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df[w] + 1))) * (10**9 * counts[w] // (1000 * counts[w] + 20 * m))
                        for w in wanted if w in counts)
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        out += [(item, r + 1, doc, -score) for r, (score, doc) in enumerate(sorted(scored)[:k])]
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ranks_equal_sql(spark, scale):
    folder = os.path.join(DATA_ROOT, scale)
    assert_same_rows(match_benchmark_items(spark, folder), BENCHMARK_MATCHES_SQL, folder)


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_odd_texts_equal_brute_force(spark, odd_docs, odd_texts, block_bytes):
    items = [(1, odd_texts[3]), (2, odd_texts[3].upper() + " " + odd_texts[8]), (2, "É a-b_x é"), (3, None), (4, " .,"), (None, "a"), (5, "zzzz"), (6, "ab A b c d x " + "é" * 300)]
    got = search_documents(odd_docs, spark.createDataFrame(items, "item_id bigint, text string"), k=7, block_bytes=block_bytes)
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert sorted(map(tuple, got.collect())) == brute_force(docs, items, 7)


def test_no_documents_and_no_items(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert search_documents(no_docs, items).collect() == []
    assert search_documents(odd_docs, items.limit(0)).collect() == []


def test_interval_reading_finds_the_exact_best():
    rng = random.Random(5)
    for _ in range(200):
        n_docs, k = rng.randint(1, 60), rng.randint(1, 5)
        scores = np.zeros(n_docs, np.int64)
        lists = []
        for _ in range(rng.randint(1, 6)):
            docs = np.array(rng.sample(range(n_docs), rng.randint(1, n_docs)))
            values = -np.sort(-np.array([rng.randint(0, 9) for _ in docs]))
            scores[docs] += values
            lists.append((docs, values))
        found, final = best_documents(lists, n_docs, k)
        best = sorted((-s, d) for d, s in enumerate(scores.tolist()) if s > 0)[:k]
        assert sorted((-s, d) for d, s in zip(found.tolist(), final.tolist()))[:k] == best
