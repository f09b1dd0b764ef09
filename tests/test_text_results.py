"""Text jobs against plain Python versions."""

import math
import os
import re
from collections import Counter

import pytest

from tessera.operators import text
from tessera.plans import corpus
from tests.conftest import DATA_ROOT

TEXTS = ["ab12c 3", "", None, "12", "é😀7x77", "a.b. c", "\n5\n", "The the cat sat. The cat ran!", "Does it? Yes... no", "the cat sat on the cat"]


@pytest.mark.parametrize("pattern", ["[0-9]+", "[0-9]*", "x?", "(a|b)+", "^", "$", "."])
def test_spans_of_non_empty_matches(spark, pattern):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    got = sorted(map(tuple, text.regex_matches(docs, pattern).collect()))
    assert got == sorted((i, m.start(), m.end(), m[0]) for i, t in enumerate(TEXTS) for m in re.finditer(pattern, t or "") if m[0])


def test_sentences(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    got = [tuple(r) for r in text.sentence_table(docs, stop_words=["The"]).orderBy("doc_id", "sent_no").collect()]
    want = []
    for i, t in enumerate(TEXTS):
        sentences = [re.sub(r"\s+", " ", re.sub(r"[^\w\s]|_", "", s.lower())).strip() for s in re.split(r"[.!?]+(?=\s|$)", t or "")]
        sentences = [" ".join(w for w in s.split(" ") if w != "the") for s in sentences]
        want += [(i, k, s) for k, s in enumerate(s for s in sentences if s)]
    assert got == want


def words_of(text, least=2):
    return [w for w in re.findall(r"[^\W_]+", (text or "").lower()) if len(w) >= least]


@pytest.mark.parametrize("score", ["pmi", "count"])
def test_collocations(spark, score):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    words = [words_of(t) for t in TEXTS]
    single, pairs = Counter(w for ws in words for w in ws), Counter(p for ws in words for p in zip(ws, ws[1:]))
    ranked = [(a, b, n, math.log2(n * single.total() / single[a] / single[b])) for (a, b), n in pairs.items()]
    ranked.sort(key=lambda r: (-round(r[3], 9) if score == "pmi" else -r[2], -r[2], r[0], r[1]))
    got = [tuple(r)[1:] for r in text.collocations(docs, k=6, score=score).orderBy("rank").collect()]
    assert [g[:3] for g in got] == [r[:3] for r in ranked[:6]] and all(math.isclose(g[3], r[3], abs_tol=1e-9) for g, r in zip(got, ranked))


def test_cosine_ranks(spark):
    folder = os.path.join(DATA_ROOT, "sf0.001")
    docs = {r.doc_id: Counter(words_of(r.text)) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    df = Counter(w for c in docs.values() for w in c)

    def vector(counts):
        weights = {w: n * (math.log((1 + len(docs)) / (1 + df[w])) + 1) for w, n in counts.items() if w in df}
        size = math.sqrt(sum(v * v for v in weights.values()))
        return {w: v / size for w, v in weights.items()}

    vectors = {d: vector(c) for d, c in docs.items()}
    want = set()
    for q in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        query = vector(Counter(words_of(q.text)))
        scores = {d: sum(v * vec[w] for w, v in query.items() if w in vec) for d, vec in vectors.items() if not query.keys().isdisjoint(vec)}
        want |= {(q.item_id, d, r + 1, round(scores[d], 6)) for r, d in enumerate(sorted(scores, key=lambda d: (-round(scores[d], 10), d))[:5])}
    assert {(r.query_id, r.doc_id, r["rank"], round(r.score, 6)) for r in corpus.search_cosine(spark, folder).collect()} == want


def test_overlap_of_rankings(spark):
    folder = os.path.join(DATA_ROOT, "sf0.001")
    runs = {}
    for search in (corpus.search_tfidf, corpus.search_cosine, corpus.search_bim, corpus.search_two_poisson, corpus.search_log_tfidf):
        for r in search(spark, folder).collect():
            runs.setdefault(search.__name__, {}).setdefault(r.query_id, set()).add(r.doc_id)
    queries = [r.item_id for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    want = {(q, a, b, len(runs[a].get(q, set()) & runs[b].get(q, set()))) for q in queries for a in runs for b in runs if a < b}
    assert set(map(tuple, corpus.ranking_overlap(spark, folder).collect())) == want
