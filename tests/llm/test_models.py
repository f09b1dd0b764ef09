"""Packing, language-model scores and neighbour search against direct computation."""

import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.hamming_search import nearest_neighbours
from tessera.llm.maxent_lm import score_texts
from tessera.llm.packing import first_fit_decreasing, pack_documents


def test_pieces_rebuild_every_document(spark, odd_docs, no_docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    extra = spark.createDataFrame([(500, "an <|endoftext|> inside, it's 12 o'clock  \n\n ok")], "doc_id bigint, text string")
    docs = odd_docs.select("doc_id", "text").union(extra).where("doc_id is not null and doc_id <> 3")
    pieces = defaultdict(list)
    sequences = defaultdict(list)
    for r in pack_documents(docs, os.environ["TOKENIZER_DIR"], sequence_length=256).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for r in docs.collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for p in sorted(pieces[r.doc_id], key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + p.length].tobytes()))
            at += p.length
        assert at == len(ids)
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))] and sum(n for _, n in places) <= 256
    assert pack_documents(no_docs, os.environ["TOKENIZER_DIR"]).count() == 0


def test_first_fit_takes_the_first_bin_with_room():
    sizes = np.random.default_rng(0).integers(1, 100, 200)
    bins, _ = first_fit_decreasing(sizes, 100)
    room = [100] * 200
    for i in np.argsort(-sizes, kind="stable"):
        first = next(b for b, r in enumerate(room) if r >= sizes[i])
        assert bins[i] == first
        room[first] -= sizes[i]


def test_base_scores_and_gain_on_held_out_text(spark, data_dir, odd_docs, no_docs):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    tokens = {r.doc_id: [*(r.text or "").encode().lower().split(), b""] for r in docs.collect()}
    counts = Counter(w for i, t in tokens.items() if i % 7 for w in t)
    n, v = sum(counts.values()), len(counts)
    rows = score_texts(docs, F.col("doc_id") % 7 != 0).collect()
    assert len(rows) == len(tokens)
    for r in rows:
        t = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id % 7 == 0, len(t), sum(w in counts for w in t), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t), rel_tol=1e-9)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert score_texts(odd_docs, F.col("part") > 5).where("score < 0").count() == odd_docs.count()
    assert score_texts(no_docs, F.lit(True)).count() == 0


@pytest.mark.parametrize("spread", [0.0, 0.5, 1.0])
def test_neighbours_reach_the_recall(spark, spread):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 16))
    vectors *= np.exp(spread * rng.normal(size=1500))[:, None] / np.linalg.norm(vectors, axis=1, keepdims=True) ** (spread > 0)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [None] * 16), (2003, [float("nan")] * 16), (2004, [1.0]), (2005, [1e200] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame([*rows, *odd], "vec_id bigint, embedding array<double>")
    got = defaultdict(list)
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        assert math.isclose(r.score, vectors[r.query_id] @ vectors[r.vec_id], rel_tol=1e-12)
        got[r.query_id].append(r.vec_id)
    hits = 0
    for q in range(0, 1500, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & set(got[q]))
    assert len(got) == 75 and hits >= 0.9 * 750
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_equal_vectors_are_listed_by_identifier(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(30, 16))
    rows = [(i, base[i % 30].tolist()) for i in range(900)]
    got = defaultdict(list)
    for r in nearest_neighbours(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") < 30, k=12).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    for q in range(30):
        products = [math.fsum(a * b for a, b in zip(v, base[q])) for v in base]
        best = max(range(30), key=products.__getitem__)
        assert [i for i, _ in got[q]] == [i for i in range(best, 900, 30) if i != q][:12] and len({s for _, s in got[q]}) == 1
