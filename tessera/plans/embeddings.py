"""Jobs over the ``embeddings`` table (vec_id, 64-value embedding, label).

Matrix work uses coordinate tables or per-partition partial products; 2-D point work
uses the first two embedding values as coordinates and grid-keyed joins.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import in_share
from tessera.operators import linalg as LA
from tessera.operators import spatial as SP
from tessera.sources.tables import read_table

DIM = 64


def _emb(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "embeddings").select(
        "vec_id", F.transform("embedding", lambda v: v.cast("double")).alias("embedding"), "label")


def cells(spark, base_dir) -> DataFrame:
    """Coordinate matrix ``(i, j, v)`` of present cells."""
    e = _emb(spark, base_dir)
    return e.select(F.col("vec_id").alias("i"), F.posexplode("embedding").alias("j", "v")).where(
        F.col("v").isNotNull()).select("i", F.col("j").cast("int"), "v")


def points(spark, base_dir) -> DataFrame:
    e = _emb(spark, base_dir)
    return e.select(F.col("vec_id").alias("id"), F.get("embedding", 0).alias("x"), F.get("embedding", 1).alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull())


def matmul(a: DataFrame, b: DataFrame) -> DataFrame:
    """``C[i,k] = sum_j A[i,j] B[j,k]`` over coordinate tables ``(i,j,v)`` and ``(j,k,v)``."""
    return (a.join(b.withColumnRenamed("v", "w"), "j")
            .groupBy("i", "k").agg(F.sum(F.col("v") * F.col("w")).alias("v")))


def dense_rows(vecs: pa.ListArray):
    """``(values, present)`` matrices of the arrays, shorter ones filled up with absent cells."""
    sizes = np.diff(vecs.offsets.to_numpy())
    cells = vecs.flatten()
    row = np.repeat(np.arange(len(vecs)), sizes)
    at = row, np.arange(len(cells)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    values = np.zeros((len(vecs), sizes.max(initial=0)))
    present = np.zeros(values.shape, bool)
    values[at] = cells.fill_null(0.0).to_numpy()
    present[at] = cells.is_valid().to_numpy(zero_copy_only=False)
    return values, present


def block_products(batches, slice_rows: int = 64):
    """Cells ``(i, k, v)`` of the products of each row in ``left`` with each in ``right``, ``slice_rows`` left ones at a time."""
    for batch in batches:
        for pair in zip(batch.column("left"), batch.column("right")):
            (ids, (a, has_a)), (others, (b, has_b)) = ((side.values.field("i"), dense_rows(side.values.field("vec"))) for side in pair)
            whole = has_a.all() and has_b.all()
            for start in range(0, len(a), slice_rows):
                x, has_x = a[start:start + slice_rows], has_a[start:start + slice_rows]
                total, met = np.zeros((len(x), len(b))), np.zeros((len(x), len(b)), bool)
                for j in range(min(a.shape[1], b.shape[1])):
                    with np.errstate(over="ignore", invalid="ignore"):
                        if whole:
                            total += np.multiply.outer(x[:, j], b[:, j])
                        else:
                            both = np.logical_and.outer(has_x[:, j], has_b[:, j])
                            total += np.where(both, np.multiply.outer(x[:, j], b[:, j]), 0.0)
                            met |= both
                i, k = np.nonzero(met | (whole and min(a.shape[1], b.shape[1]) > 0))
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(start + i)), others.take(pa.array(k)), pa.array(total[i, k])], names=["i", "k", "v"])


def row_products(rows: DataFrame, block_rows: int = 2048) -> DataFrame:
    """``A A^T`` for rows stored as arrays, by pairs of blocks of at most about ``block_rows`` rows.

    Each block is gathered once and meets every other in an equi join, with blocks small enough
    that their pairs occupy all cores.  A task multiplies a pair with numpy, some rows at a time.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    blocks = max(-(-rows.count() // block_rows), math.ceil(math.sqrt(cores)))
    gathered = rows.groupBy(F.pmod(F.xxhash64("i"), F.lit(blocks)).alias("b")).agg(F.collect_list(F.struct("i", "vec")).alias("rows"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>"))
    tasks = min(blocks * blocks, 10_000)
    left = gathered.select(F.col("b").alias("b1"), every.alias("b2"), F.col("rows").alias("left")).repartition(tasks, "b1", "b2")
    right = gathered.select(every.alias("b1"), F.col("b").alias("b2"), F.col("rows").alias("right")).repartition(tasks, "b1", "b2")
    kind = rows.schema["i"].dataType.simpleString()
    return left.join(right.hint("shuffle_hash"), ["b1", "b2"]).select("left", "right").mapInArrow(block_products, f"i {kind}, k {kind}, v double")


def embedding_matmul(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _emb(spark, base_dir).where(F.col("embedding").isNotNull()).select(F.col("vec_id").alias("i"), F.col("embedding").alias("vec"))
    return row_products(rows)


def embedding_matrix_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    c = cells(spark, base_dir)
    fro = c.agg(F.sqrt(F.sum(F.col("v") * F.col("v")))).first()[0]
    one = c.groupBy("j").agg(F.sum(F.abs("v")).alias("s")).agg(F.max("s")).first()[0]
    _n, _s, g = LA.gram_moments(_emb(spark, base_dir).where(F.col("embedding").isNotNull()), "embedding", DIM)
    det = float(np.linalg.det(g))
    return spark.createDataFrame([(float(fro or 0.0), float(one or 0.0), det)], "frobenius double, one_norm double, gram_det double")


def center_embeddings(spark: SparkSession, base_dir: str, factor: float = 1.0) -> DataFrame:
    c = cells(spark, base_dir)
    means = c.groupBy("j").agg(F.avg("v").alias("m"))
    return c.join(F.broadcast(means), "j").select("i", "j", (F.lit(factor) * (F.col("v") - F.col("m"))).alias("v"))


def point_radius_pairs(spark: SparkSession, base_dir: str, eps: float = 0.02, inclusive: bool = True) -> DataFrame:
    p = points(spark, base_dir)
    return SP.radius_join(p, p, eps, inclusive)


def point_knn(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    return SP.knn_join(points(spark, base_dir), k)


def box_overlap_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    e = _emb(spark, base_dir)
    r = F.abs(F.get("embedding", 2))
    x = F.get("embedding", 0)
    y = F.get("embedding", 1)
    boxes = e.select(F.col("vec_id").alias("id"), (x - r).alias("x0"), (x + r).alias("x1"), (y - r).alias("y0"),
                     (y + r).alias("y1")).where(F.col("x0").isNotNull() & F.col("y0").isNotNull())
    return SP.box_overlap_pairs(boxes)


def gradient_descent(spark: SparkSession, base_dir: str, rate: float = 0.05, steps: int = 1000) -> DataFrame:
    """Full-batch descent on MSE; every step follows exactly from six moments of (x, y)."""
    p = points(spark, base_dir)
    m = p.agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
              F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
              F.sum(F.col("y") * F.col("y")).alias("syy")).first()
    n, sx, sy, sxx, sxy, syy = (float(m[c] or 0.0) for c in ["n", "sx", "sy", "sxx", "sxy", "syy"])
    slope = icpt = 0.0
    out = []
    for step in range(1, steps + 1):
        gm = (-2.0 / n) * (sxy - slope * sxx - icpt * sx)
        gb = (-2.0 / n) * (sy - slope * sx - n * icpt)
        slope, icpt = slope - rate * gm, icpt - rate * gb
        cost = (syy - 2 * slope * sxy - 2 * icpt * sy + slope * slope * sxx + 2 * slope * icpt * sx + n * icpt * icpt) / n
        out.append((step, slope, icpt, cost))
    return spark.createDataFrame(out, "step int, slope double, intercept double, cost double")


def perceptron(spark: SparkSession, base_dir: str, max_epochs: int = 300, positive_label: int = 0) -> DataFrame:
    """Batch perceptron: each epoch sums ``(y - yhat) x`` over all rows with the same weights."""
    import pandas as pd
    e = _emb(spark, base_dir).where(F.col("embedding").isNotNull()).select(
        F.concat("embedding", F.array(F.lit(1.0))).alias("x"),
        F.when(F.col("label") == positive_label, 1).otherwise(0).alias("y")).cache()
    sc = spark.sparkContext
    w = np.zeros(DIM + 1)
    epochs, errors = 0, 0
    for epoch in range(1, max_epochs + 1):
        bw = sc.broadcast(w)

        def part(batches, bw=bw):
            d = np.zeros(DIM + 1)
            errs = 0
            for pdf in batches:
                X = np.nan_to_num(np.array([np.asarray(v, dtype=float) for v in pdf["x"]])) if len(pdf) else np.zeros((0, DIM + 1))
                y = pdf["y"].to_numpy()
                if len(y) == 0:
                    continue
                yhat = (X @ bw.value >= 0).astype(int)
                diff = y - yhat
                errs += int(np.count_nonzero(diff))
                d += diff @ X
            yield pd.DataFrame({"d": [d.tolist()], "e": [errs]})

        rows = e.mapInPandas(part, "d array<double>, e long").collect()
        bw.unpersist()
        errors = sum(r["e"] for r in rows)
        epochs = epoch
        if errors == 0:
            break
        w = w + sum(np.array(r["d"]) for r in rows)
    return spark.createDataFrame([(epochs, errors == 0, errors, [float(v) for v in w])],
                                 "epochs int, separated boolean, errors bigint, weights array<double>")


def _assembled(df: DataFrame, vec: str = "embedding"):
    from pyspark.ml.functions import array_to_vector
    return df.withColumn("features", array_to_vector(F.transform(vec, lambda v: F.coalesce(v, F.lit(0.0)))))


def linear_svm(spark: SparkSession, base_dir: str, C: float = 1.0, positive_label: int = 0) -> DataFrame:
    """Soft-margin linear SVM: ``1/2|w|^2 + C sum hinge`` is LinearSVC with regParam 1/(C n)."""
    from pyspark.ml.classification import LinearSVC
    e = _emb(spark, base_dir).where(F.col("embedding").isNotNull())
    data = _assembled(e).withColumn("y01", F.when(F.col("label") == positive_label, 1.0).otherwise(0.0)).cache()
    n = data.count()
    model = LinearSVC(featuresCol="features", labelCol="y01", regParam=1.0 / (C * n), standardization=False,
                      maxIter=300, tol=1e-7, fitIntercept=True).fit(data)
    dec = LA.dot(F.col("embedding"), model.coefficients.toArray()) + F.lit(float(model.intercept))
    y = F.when(F.col("label") == positive_label, 1).otherwise(-1)
    return data.select("vec_id", "label", dec.alias("decision"), y.alias("__y")).select(
        "vec_id", "label", "decision", (F.col("__y") * F.col("decision") <= 1).alias("on_margin"),
        F.when(F.col("decision") >= 0, 1).otherwise(-1).alias("prediction"))


def split(df: DataFrame) -> DataFrame:
    return df.withColumn("is_train", in_share(F.col("vec_id")))


def gaussian_naive_bayes(spark: SparkSession, base_dir: str, smoothing: float = 1e-9) -> DataFrame:
    e = split(_emb(spark, base_dir).where(F.col("embedding").isNotNull()))
    long = e.select("vec_id", "label", "is_train", F.posexplode("embedding").alias("j", "x"))
    train = long.where(F.col("is_train") & F.col("label").isNotNull())
    stats = train.groupBy("label", "j").agg(F.avg("x").alias("mu"), F.var_pop("x").alias("var"))
    eps = smoothing * train.groupBy("j").agg(F.var_pop("x").alias("v")).agg(F.max("v")).first()[0]
    prior = (e.where(F.col("is_train") & F.col("label").isNotNull()).groupBy("label").agg(F.count(F.lit(1)).alias("c"))
             .withColumn("lp", F.log(F.col("c") / F.sum("c").over(Window.partitionBy()))))
    var = F.col("var") + F.lit(eps)
    ll = -0.5 * F.log(2 * math.pi * var) - (F.col("x") - F.col("mu")) ** 2 / (2 * var)
    test = long.where(~F.col("is_train"))
    scored = (test.select("vec_id", F.col("label").alias("true"), "j", "x")
              .join(F.broadcast(stats), "j").groupBy("vec_id", "true", "label").agg(F.sum(ll).alias("s"))
              .join(F.broadcast(prior.select("label", "lp")), "label")
              .withColumn("score", F.col("s") + F.col("lp")))
    best = scored.groupBy("vec_id", "true").agg(F.max(F.struct(F.col("score"), (-F.col("label")).alias("nl"))).alias("b"))
    return best.select("vec_id", F.col("true").alias("label"), (-F.col("b.nl")).cast("int").alias("prediction"))


def bernoulli_naive_bayes(spark: SparkSession, base_dir: str, threshold: float = 0.0) -> DataFrame:
    """Label of each test embedding from which of its values lie above ``threshold``.

    The model is one array of log odds per label; each test row meets it in one expression.
    Rows without a label or without all values are left out.  Scores within 1e-9 tie, and the
    lower label wins.
    """
    rows = split(_emb(spark, base_dir).where("label is not null and size(embedding) = 64 and not exists(embedding, v -> v is null)"))
    bits = rows.select("vec_id", "label", "is_train", F.transform("embedding", lambda v: (v > threshold).cast("int")).alias("bits"))
    ones = [F.sum(F.col("bits")[d]).alias(f"d{d}") for d in range(DIM)]
    counts = bits.where("is_train").groupBy("label").agg(F.count(F.lit(1)).alias("n"), *ones).orderBy("label").collect()
    total = sum(r.n for r in counts)
    scores = []
    for r in counts:
        p = (np.array(r[2:], float) + 1) / (r.n + 2)
        base = math.log(r.n / total) + float(np.log1p(-p).sum())
        odds = F.lit([float(x) for x in np.log(p) - np.log1p(-p)])
        score = F.aggregate(F.zip_with("bits", odds, lambda b, w: b * w), F.lit(base), lambda a, x: a + x)
        scores.append(F.struct(F.lit(r.label).cast("int").alias("label"), score.alias("score")))
    if not scores:
        return bits.where("false").selectExpr("vec_id", "label", "label as prediction", "double(null) as score")
    scored = bits.where("not is_train").select("vec_id", "label", F.array(*scores).alias("scores")).withColumn("score", F.array_max("scores.score"))
    best = F.filter("scores", lambda s: s.score >= F.col("score") - 1e-9)
    return scored.select("vec_id", "label", best[0].label.alias("prediction"), "score")


def near_pairs(vectors: np.ndarray, wanted: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``(row of wanted, row of vectors)`` that surely hold the ``k`` nearest vectors of every wanted one.

    Squared distances come from one matrix product.  Its rounding errors lie far below the slack,
    so no near vector is lost; rows whose distance isn't a number stay in.
    """
    if len(vectors) <= k:
        return tuple(a.ravel() for a in np.indices((len(wanted), len(vectors))))
    with np.errstate(invalid="ignore", over="ignore"):
        sizes, wanted_sizes = (vectors ** 2).sum(axis=1), (wanted ** 2).sum(axis=1)
        squares = wanted_sizes[:, None] + sizes - 2 * (wanted @ vectors.T)
        slack = 1e-12 * (wanted_sizes[:, None] + sizes)
        limit = np.partition(squares + slack, k - 1, axis=1)[:, k - 1:k]
        return np.nonzero(~(squares - slack > limit))


def _nearest_rows(k: int, step: int = 64):
    """For every test row of a block, its ``k`` nearest training rows of another block, ties to the smaller identifier."""
    def unpacked(rows):
        vectors = rows.field("embedding").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(rows), -1)
        return rows.field("vec_id").to_numpy(), rows.field("label"), vectors

    def run(batches):
        for batch in batches:
            for train, test in zip(batch.column("train"), batch.column("test")):
                ids, labels, vectors = unpacked(train.values)
                test_ids, test_labels, wanted = unpacked(test.values)
                found = []
                for start in range(0, len(wanted), step):  # many copies of a vector may all be near
                    owner, chosen = near_pairs(vectors, wanted[start:start + step], k)
                    owner = owner + start
                    distances = np.sqrt(((vectors[chosen] - wanted[owner]) ** 2).sum(axis=1))
                    order = np.lexsort((ids[chosen], distances, owner))
                    owner, chosen, distances = owner[order], chosen[order], distances[order]
                    first = np.arange(len(owner)) - np.searchsorted(owner, owner) < k
                    found.append((owner[first], chosen[first], distances[first]))
                owner, chosen, distances = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(test_ids[owner]), test_labels.take(pa.array(owner)), pa.array(ids[chosen]), labels.take(pa.array(chosen)),
                     pa.array(distances)], names=["vec_id", "label", "nb", "nb_label", "d"])
    return run


def knn_classifier(spark: SparkSession, base_dir: str, k: int = 3, block_rows: int = 1024) -> DataFrame:
    """Exact k nearest training rows in 64-d, block by block.

    Training and test rows are packed into blocks of about ``block_rows``; every two blocks
    meet once, keep the ``k`` nearest per test row, and a final per-row top-k merges them.
    """
    e = split(_emb(spark, base_dir).where(F.col("embedding").isNotNull())).select("vec_id", "label", "embedding", "is_train")

    def blocks(rows: DataFrame, name: str) -> tuple[DataFrame, int]:
        n = max(1, -(-rows.count() // block_rows))
        return rows.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias("block")).agg(F.collect_list(F.struct("vec_id", "label", "embedding")).alias(name)), n

    train, n_train = blocks(e.where(F.col("is_train") & F.col("label").isNotNull()), "train")
    test, _ = blocks(e.where(~F.col("is_train")), "test")
    pairs = test.select("test", F.explode(F.sequence(F.lit(0), F.lit(n_train - 1))).alias("block")).join(train, "block")
    cand = pairs.select("train", "test").mapInArrow(_nearest_rows(k), "vec_id long, label int, nb long, nb_label int, d double")
    w = Window.partitionBy("vec_id").orderBy("d", "nb")
    top = cand.withColumn("r", F.row_number().over(w)).where(F.col("r") <= k)
    votes = top.groupBy("vec_id", "label", "nb_label").agg(F.count(F.lit(1)).alias("c"))
    best = votes.groupBy("vec_id", "label").agg(F.max(F.struct("c", (-F.col("nb_label")).alias("nl"))).alias("b"))
    return best.select("vec_id", "label", (-F.col("b.nl")).cast("int").alias("prediction"))


def pca_projection(spark: SparkSession, base_dir: str, k: int = 2) -> DataFrame:
    e = _emb(spark, base_dir).where(F.col("embedding").isNotNull())
    mu, comps, _vals = LA.pca(e, "embedding", DIM, k)
    centred = F.zip_with("embedding", F.array(*[F.lit(float(m)) for m in mu]), lambda a, b: F.coalesce(a, F.lit(0.0)) - b)
    return e.select("vec_id", *[LA.dot(centred, comps[:, c]).alias(f"pc{c + 1}") for c in range(k)])


def cca_embeddings(spark: SparkSession, base_dir: str, k: int = 2, left=range(0, 4), right=range(4, 8)) -> DataFrame:
    e = _emb(spark, base_dir).where(F.col("embedding").isNotNull())
    idx = list(left) + list(right)
    sub = e.select(F.array(*[F.get("embedding", i) for i in idx]).alias("v"))
    n, s, g = LA.gram_moments(sub, "v", len(idx))
    mu = s / n
    cov = g / n - np.outer(mu, mu)
    corr = LA.cca(cov, len(list(left)), k)
    return spark.createDataFrame([(i + 1, float(c)) for i, c in enumerate(corr)], "component int, correlation double")


def dbscan_points(spark: SparkSession, base_dir: str, eps: float = 0.02, min_points: int = 4) -> DataFrame:
    out = SP.dbscan(points(spark, base_dir), eps, min_points)
    return out.select("id", "cluster", "kind", (F.col("kind") == "noise").alias("outlier"))


def multi_density_dbscan(spark: SparkSession, base_dir: str, eps_list=(0.01, 0.02, 0.04), min_points: int = 4,
                         min_size: int = 20) -> DataFrame:
    """DBSCAN at rising radii on the points not yet accepted; clusters of ``min_size`` or more are kept."""
    from tessera.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    pts = points(spark, base_dir).cache()
    remaining = pts
    accepted = None
    for level, eps in enumerate(eps_list):
        lab = SP.dbscan(remaining, eps, min_points).where(F.col("cluster") >= 0)
        sizes = lab.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_size)
        acc = lab.join(sizes.select("cluster"), "cluster").select("id", "cluster", F.lit(level).alias("level")).checkpoint()
        accepted = acc if accepted is None else accepted.unionByName(acc)
        remaining = remaining.join(acc.select("id"), "id", "left_anti").checkpoint()
    return (pts.select("id").join(accepted, "id", "left")
            .select("id", F.coalesce("cluster", F.lit(-1).cast("long")).alias("cluster"), F.col("level").cast("int")))


_POINTS_SQL = ("SELECT vec_id AS id, embedding[1]::DOUBLE AS x, embedding[2]::DOUBLE AS y, abs(embedding[3]::DOUBLE) AS r "
               "FROM embeddings WHERE embedding IS NOT NULL AND embedding[1] IS NOT NULL AND embedding[2] IS NOT NULL")

POINT_RADIUS_PAIRS_SQL = f"""
WITH p AS ({_POINTS_SQL})
SELECT a.id AS a, b.id AS b, sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) AS distance FROM p a, p b
WHERE sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) <= 0.02
"""

BOX_OVERLAP_PAIRS_SQL = f"""
WITH p AS ({_POINTS_SQL})
SELECT a.id AS a, b.id AS b FROM p a, p b
WHERE a.id < b.id AND a.x - a.r < b.x + b.r AND b.x - b.r < a.x + a.r AND a.y - a.r < b.y + b.r AND b.y - b.r < a.y + a.r
"""

CENTER_EMBEDDINGS_SQL = """
WITH c AS (SELECT vec_id AS i, CAST(j - 1 AS INTEGER) AS j, embedding[j]::DOUBLE AS v
           FROM embeddings, range(1, 65) t(j) WHERE embedding IS NOT NULL AND embedding[j] IS NOT NULL),
m AS (SELECT j, avg(v) AS m FROM c GROUP BY j)
SELECT i, j, 1.0 * (v - m) AS v FROM c JOIN m USING (j)
"""
