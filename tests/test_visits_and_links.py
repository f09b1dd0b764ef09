"""Visits, mutual links and sign-based classification against plain Python on the whole tables."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from tessera.plans import embeddings, weblog
from tests.conftest import sf_dir

SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


@SCALES
def test_visits_equal_a_walk_over_sorted_requests(spark, scale):
    hosts = defaultdict(list)
    for r in weblog.parse_access_log(spark, sf_dir(scale)).collect():
        hosts[r.host].append((r.ts, r.content_size or 0, r.status >= 400))
    want = []
    for host, requests in hosts.items():
        last = None
        for ts, size, failed in sorted(requests):
            if last is None or ts - last > timedelta(minutes=30):
                want.append([host, ts, ts, 0, 0, 0])
            visit, last = want[-1], ts
            visit[2:] = [ts, visit[3] + 1, visit[4] + size, visit[5] + failed]
    assert sorted(map(tuple, weblog.visitor_sessions(spark, sf_dir(scale)).collect())) == sorted(map(tuple, want))


@SCALES
def test_sign_classifier_equals_direct_scores(spark, scale):
    table = spark.read.parquet(f"{sf_dir(scale)}/embeddings.parquet").select("vec_id", "embedding", "label")
    rows = [r for r in embeddings.split(table).collect() if r.label is not None and r.embedding and len(r.embedding) == 64 and None not in r.embedding]
    train = defaultdict(list)
    for r in rows:
        if r.is_train:
            train[r.label].append([v > 0 for v in r.embedding])
    total, want = sum(map(len, train.values())), []
    share = {k: [(sum(c) + 1) / (len(v) + 2) for c in zip(*v)] for k, v in train.items()}
    for r in rows:
        if not r.is_train:
            scores = {k: math.log(len(train[k]) / total) + sum(math.log(p if v > 0 else 1 - p) for p, v in zip(share[k], r.embedding)) for k in train}
            top = max(scores.values())
            want.append((r.vec_id, r.label, min(k for k, s in scores.items() if s >= top - 1e-9), round(top, 6)))
    got = [(r.vec_id, r.label, r.prediction, round(r.score, 6)) for r in embeddings.bernoulli_naive_bayes(spark, sf_dir(scale)).collect()]
    assert sorted(got) == sorted(want)
