import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import embeddings as E
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def emb(spark):
    pdf = spark.read.parquet(f"{sf_dir('odd')}/embeddings.parquet").toPandas()
    return pdf


def _pts(emb):
    rows = [(int(i), float(e[0]), float(e[1]), float(e[2])) for i, e in zip(emb.vec_id, emb.embedding)
            if e is not None]
    return rows


def test_matrix_jobs(spark, emb):
    base = sf_dir("odd")
    ids = [int(i) for i, e in zip(emb.vec_id, emb.embedding) if e is not None]
    X = np.array([np.asarray(e, dtype=float) for e in emb.embedding if e is not None])
    C = X @ X.T
    got = E.embedding_matmul(spark, base).toPandas()
    assert len(got) == len(ids) ** 2
    pos = {v: i for i, v in enumerate(ids)}
    for i, k, v in got.sample(200, random_state=0).itertuples(index=False):
        assert abs(C[pos[i], pos[k]] - v) < 1e-9
    s = E.embedding_matrix_summary(spark, base).first()
    assert abs(s.frobenius - np.sqrt((X ** 2).sum())) < 1e-9
    assert abs(s.one_norm - np.abs(X).sum(0).max()) < 1e-9
    assert abs(s.gram_det - np.linalg.det(X.T @ X)) <= 1e-6 * abs(np.linalg.det(X.T @ X))
    cen = E.center_embeddings(spark, base).toPandas()
    m = X.mean(0)
    for i, j, v in cen.sample(200, random_state=0).itertuples(index=False):
        assert abs(X[pos[i], j] - m[j] - v) < 1e-12


def test_radius_knn_boxes(spark, emb):
    base = sf_dir("odd")
    P = _pts(emb)
    got = {(a, b) for a, b, _d in E.point_radius_pairs(spark, base).collect()}
    want = {(p[0], q[0]) for p in P for q in P if math.hypot(p[1] - q[1], p[2] - q[2]) <= 0.02}
    assert got == want
    knn = E.point_knn(spark, base).toPandas()
    for pid in knn.id.drop_duplicates().sample(40, random_state=1):
        p = next(x for x in P if x[0] == pid)
        d = sorted((math.hypot(p[1] - q[1], p[2] - q[2]), q[0]) for q in P if q[0] != pid)[:4]
        row = knn[knn.id == pid].sort_values("nn")
        assert list(row.neighbour) == [b for _d, b in d]
    assert knn.id.nunique() == len(P)
    boxes = {(a, b) for a, b in E.box_overlap_pairs(spark, base).collect()}
    want = set()
    for p in P:
        for q in P:
            if p[0] < q[0]:
                rp, rq = abs(p[3]), abs(q[3])
                if p[1] - rp < q[1] + rq and q[1] - rq < p[1] + rp and p[2] - rp < q[2] + rq and q[2] - rq < p[2] + rp:
                    want.add((p[0], q[0]))
    assert boxes == want


def test_dbscan_brute_force(spark, emb):
    base = sf_dir("odd")
    P = _pts(emb)
    nb = {p[0]: [q[0] for q in P if math.hypot(p[1] - q[1], p[2] - q[2]) <= 0.02] for p in P}
    core = {i for i, n in nb.items() if len(n) >= 4}
    label = {}
    for c in sorted(core):
        if c in label:
            continue
        stack, comp = [c], set()
        while stack:
            u = stack.pop()
            if u in comp:
                continue
            comp.add(u)
            stack += [v for v in nb[u] if v in core and v not in comp]
        for u in comp:
            label[u] = min(comp)
    want = {}
    for i in nb:
        if i in core:
            want[i] = (label[i], "core")
        else:
            cs = [label[v] for v in nb[i] if v in core]
            want[i] = (min(cs), "border") if cs else (-1, "noise")
    got = {r.id: (r.cluster, r.kind) for r in E.dbscan_points(spark, base).collect()}
    assert got == want


def test_descent_perceptron_pca_cca(spark, emb):
    base = sf_dir("odd")
    P = _pts(emb)
    x = np.array([p[1] for p in P])
    y = np.array([p[2] for p in P])
    m = b = 0.0
    for _ in range(1000):
        r = y - (m * x + b)
        m, b = m + 0.05 * 2 / len(x) * (x * r).sum(), b + 0.05 * 2 / len(x) * r.sum()
    last = E.gradient_descent(spark, base).toPandas().iloc[-1]
    assert abs(last.slope - m) < 1e-9 and abs(last.intercept - b) < 1e-9
    X = np.array([np.asarray(e, dtype=float) for e in emb.embedding if e is not None])
    labels = np.array([l for e, l in zip(emb.embedding, emb.label) if e is not None])
    Xb = np.hstack([X, np.ones((len(X), 1))])
    t = (labels == 0).astype(int)
    w = np.zeros(65)
    epochs = 0
    for epoch in range(1, 301):
        yhat = (Xb @ w >= 0).astype(int)
        errs = int((t != yhat).sum())
        epochs = epoch
        if errs == 0:
            break
        w += (t - yhat) @ Xb
    got = E.perceptron(spark, base).first()
    assert got.epochs == epochs and got.separated == (errs == 0)
    assert np.allclose(got.weights, w)
    pcs = E.pca_projection(spark, base).toPandas().set_index("vec_id")
    Xc = X - X.mean(0)
    vals, vecs = np.linalg.eigh(np.cov(Xc.T, bias=True))
    top = vecs[:, np.argsort(vals)[::-1][:2]]
    for c in range(2):
        i = np.argmax(np.abs(top[:, c]))
        top[:, c] *= np.sign(top[i, c])
    ids = [int(i) for i, e in zip(emb.vec_id, emb.embedding) if e is not None]
    proj = Xc @ top
    assert np.allclose(pcs.loc[ids, ["pc1", "pc2"]].to_numpy(), proj, atol=1e-9)
    cc = E.cca_embeddings(spark, base).toPandas()
    assert (cc.correlation.diff().dropna() <= 1e-12).all() and cc.correlation.between(0, 1).all()


def test_near_pairs_are_few_and_hold_the_nearest():
    rng = np.random.default_rng(1)
    vectors, wanted = rng.normal(size=(500, 8)) + 100, rng.normal(size=(40, 8)) + 100
    vectors[100:110] = wanted[0]
    vectors[7, 3] = np.nan
    owner, chosen = E.near_pairs(vectors, wanted, 3)
    found = set(zip(owner.tolist(), chosen.tolist()))
    for i, w in enumerate(wanted):
        d = np.sqrt(((vectors - w) ** 2).sum(axis=1))
        assert {(i, int(j)) for j in np.flatnonzero(d <= np.sort(d)[2])} <= found
    assert len(found) <= 40 * 4 + 10


def test_classifiers_match_numpy(spark, emb):
    base = sf_dir("odd")
    from tests.conftest import duck
    sides = duck("SELECT vec_id, ('0x' || substr(md5('42:' || vec_id::VARCHAR), 1, 8))::BIGINT < 0.7 * 4294967296 AS tr FROM embeddings", base)
    tr = dict(zip(sides.vec_id, sides.tr))
    rows = [(int(i), np.asarray(e, dtype=float), int(l) if l == l else None)
            for i, e, l in zip(emb.vec_id, emb.embedding, emb.label) if e is not None]
    train = [r for r in rows if tr[r[0]] and r[2] is not None]
    test = [r for r in rows if not tr[r[0]]]
    got = {r.vec_id: r.prediction for r in E.knn_classifier(spark, base).collect()}
    assert {r[0] for r in test} <= set(got)
    for vid, x, _l in test[:60]:
        d = sorted((float(np.sqrt(((t[1] - x) ** 2).sum())), t[0], t[2]) for t in train)[:3]
        votes = defaultdict(int)
        for _d, _i, lab in d:
            votes[lab] += 1
        best = min(votes, key=lambda l: (-votes[l], l))
        assert got[vid] == best
    nb = E.gaussian_naive_bayes(spark, base).toPandas()
    assert len(nb) == len(test)
    tl = [r for r in train]
    Xt = np.array([r[1] for r in tl])
    yt = np.array([r[2] for r in tl])
    eps = 1e-9 * Xt.var(0).max()
    classes = sorted(set(yt))
    stats = {c: (Xt[yt == c].mean(0), Xt[yt == c].var(0) + eps, np.log((yt == c).mean())) for c in classes}
    pred = nb.set_index("vec_id").prediction
    for vid, x, _l in test:
        sc = {c: lp - 0.5 * np.log(2 * np.pi * v).sum() - ((x - mu) ** 2 / (2 * v)).sum() for c, (mu, v, lp) in stats.items()}
        assert pred[vid] == min(sc, key=lambda c: (-sc[c], c))


def test_row_products_share_the_work_and_skip_absent_cells(spark):
    vecs = {1: [1.0, None, 3.0], 2: [None, 2.0], 3: [math.inf, 0.5, None], 4: [], 5: [2.0, -1.0, 4.0], 6: [0.0, None, 0.0], 7: [None, None, None]}
    rows = spark.createDataFrame(list(vecs.items()), "i long, vec array<double>").coalesce(1)
    want = {}
    for i, a in vecs.items():
        for k, b in vecs.items():
            met = [x * y for x, y in zip(a, b) if x is not None and y is not None]
            if met:
                want[i, k] = sum(met)
    for block_rows in (2, 2048):
        got = E.row_products(rows, block_rows).withColumn("task", F.spark_partition_id()).collect()
        assert len(got) == len(want) and len({r["task"] for r in got}) > 1
        assert repr(sorted((r["i"], r["k"], r["v"]) for r in got)) == repr(sorted((*at, v) for at, v in want.items()))
