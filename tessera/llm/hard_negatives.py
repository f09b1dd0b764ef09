"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Anchors are clustered, and each cluster shares one list per block of candidates, sorted once by
an upper bound of the score that any member could reach: a candidate's length times the cosine
of its least possible angle to a member.  Every member walks down that list until the bound
certifies that nothing better follows, so the results are exact.  A first walk finds each
anchor's positives, a second one the negatives whose scores lie just below each positive's.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import random_group
from tessera.session import scratch_path

LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
#: Vectors longer than this could have scores beyond 64 bits.
LONGEST = 2.0 ** 31
GROUP_ROWS, BLOCK_ROWS = 256, 8192


def cluster_directions(sample: np.ndarray, n_clusters: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of the sample's directions (k-means by cosine, started from evenly spaced rows)."""
    unit = sample / np.maximum(np.linalg.norm(sample, axis=1, keepdims=True), 1e-300)
    centres = unit[np.linspace(0, len(unit) - 1, n_clusters).astype(int)]
    for _ in range(rounds):
        nearest = np.argmax(unit @ centres.T, axis=1)
        sums = np.stack([unit[nearest == c].sum(axis=0) for c in range(n_clusters)])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centres)
    return centres


def score_bounds(members: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """For each candidate, an upper bound of its inner product with any member, divided by that member's length."""
    sizes, lengths = np.linalg.norm(members, axis=1), np.linalg.norm(candidates, axis=1)
    unit = members[sizes > 0] / sizes[sizes > 0, None]
    centre = unit.sum(axis=0)
    if not centre.any():
        return lengths * (1 + 1e-6)
    centre /= np.linalg.norm(centre)
    spread = np.arccos(np.clip(unit @ centre, -1, 1)).max()
    angle = np.arccos(np.clip(candidates @ centre / np.maximum(lengths, 1), -1, 1))
    return lengths * (np.cos(np.maximum(0, angle - spread)) + 1e-6)


def walk_list(members: np.ndarray, candidates: np.ndarray, ids: np.ndarray, allowed, low: np.ndarray, high: np.ndarray, k: int):
    """``(member, window, candidate, score)``: per member and score window the ``k`` best allowed candidates.

    Windows are inclusive ranges ``low`` to ``high`` of shape (members, windows).  ``allowed``
    gives a matrix for arrays of member and candidate numbers.  Ties go to the smaller identifier.
    """
    bounds, sizes = score_bounds(members, candidates), np.linalg.norm(members, axis=1)
    order = np.argsort(-bounds, kind="stable")
    exact = np.float64 if sizes.max(initial=0) * np.linalg.norm(candidates, axis=1).max(initial=0) < 2 ** 53 else np.int64
    members, candidates = members.astype(exact), candidates.astype(exact)
    n_windows = low.shape[1]
    floor = np.where(low <= high, low, MOST)
    found = np.empty((3, 0), np.int64)
    start, step = 0, 64
    active = np.flatnonzero((low <= high).any(axis=1))
    while start < len(order) and len(active):
        part = order[start:start + step]
        scores = (members[active] @ candidates[part].T).astype(np.int64)
        fits = allowed(active, part)
        new = [found]
        for w in range(n_windows):
            m, c = np.nonzero(fits & (scores >= floor[active, w, None]) & (scores <= high[active, w, None]))
            new.append(np.stack([active[m] * n_windows + w, part[c], scores[m, c]]))
        found = np.concatenate(new, axis=1)
        found = found[:, np.lexsort((ids[found[1]], -found[2], found[0]))]
        place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        last = found[:, place == k - 1]
        floor.reshape(-1)[last[0]] = last[2]
        found = found[:, place < k]
        start, step = start + step, 2 * step
        if start < len(order):
            active = active[(bounds[order[start]] * sizes[active, None] + 1 >= floor[active]).any(axis=1)]
    return found[0] // n_windows, found[0] % n_windows, found[1], found[2]


def _rows(column: pa.ListArray, i: int, dim: int):
    """Identifiers, labels, vectors and the remaining fields of one packed group."""
    rows = column[i].values
    vectors = rows.field("v").flatten().to_numpy().reshape(len(rows), dim)
    return rows.field("id").to_numpy(), rows.field("label").to_numpy(), vectors, rows


def _find_positives(dim: int, k: int):
    """For each anchor of a group, its ``k`` best rows of the same label in one block."""
    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                anchor_ids, anchor_labels, anchors, _ = _rows(batch.column("anchors"), i, dim)
                ids, labels, vectors, _ = _rows(batch.column("rows"), i, dim)
                everything = np.full((len(anchors), 1), LEAST), np.full((len(anchors), 1), MOST)
                m, _, c, score = walk_list(anchors, vectors, ids, lambda m, c: (anchor_labels[m, None] == labels[c]) & (anchor_ids[m, None] != ids[c]), *everything, k)
                yield pa.RecordBatch.from_arrays([pa.array(anchor_ids[m]), pa.array(ids[c]), pa.array(score)], names=["anchor_id", "positive_id", "positive_score"])
    return run


def _find_negatives(dim: int, k: int, least_percent: int):
    """For each positive of each anchor, the ``k`` best rows of other labels in one block, within the score window."""
    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                anchor_ids, anchor_labels, anchors, rows = _rows(batch.column("anchors"), i, dim)
                ids, labels, vectors, _ = _rows(batch.column("rows"), i, dim)
                positives = rows.field("positives")
                counts = positives.value_lengths().to_numpy()
                owner = np.repeat(np.arange(len(anchors)), counts)
                window = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                scores, positive_ids = (positives.flatten().field(f).to_numpy() for f in ("positive_score", "positive_id"))
                low, high, positive = (np.full((len(anchors), counts.max()), v, np.int64) for v in (MOST, LEAST, 0))
                high[owner, window], positive[owner, window] = scores, positive_ids
                low[owner, window] = [-(-least_percent * s // 100) for s in scores.tolist()]
                m, w, c, score = walk_list(anchors, vectors, ids, lambda m, c: anchor_labels[m, None] != labels[c], low, high, k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor_ids[m], positive[m, w], high[m, w], ids[c], score)],
                                                 names=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    return run


def _best(found: DataFrame, keys: list[str], score: str, id_col: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), id_col)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5, least_percent: int = 80, scale: int = 256,
                        id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", sample_rows: int = 4096) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for every anchor row.

    Components count as ``floor(scale * x)`` and scores are their inner products with the anchor,
    exact integers.  An anchor's positives are its best ``n_positives`` other rows of the same
    label.  Each positive gets the best ``n_negatives`` rows of other labels that score between
    ``least_percent`` of the positive's score and that score itself.  Ties go to the smaller
    identifier.  Positives with a negative score have no such rows.

    Rows without identifier or label, and vectors that are null, hold null or non-finite
    components, have another length than most, or are too long for 64-bit scores take no part;
    zero vectors do.  Of rows that share an identifier the one with the least label and vector
    stands for all.  Clusters are learned on about ``sample_rows`` anchors, which affects the
    speed only; every anchor meets every block of rows.
    """
    spark = vectors.sparkSession
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    v = F.col("row.v")
    clean = (vectors.withColumn("__anchor", F.coalesce(is_anchor, F.lit(False)))
             .select(F.col(id_col).cast("bigint").alias("id"), F.struct(F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("v"), "__anchor").alias("row"))
             .where(F.col("id").isNotNull() & F.col("row.label").isNotNull() & v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))))
    sizes = clean.groupBy(F.size(v).alias("dim")).count().orderBy(F.desc("count"), "dim").first()
    if sizes is None:
        return spark.createDataFrame([], schema)
    dim, n = sizes
    path = scratch_path(spark, "hard_negatives")
    scaled = F.transform(v, lambda x: F.floor(x * scale).cast("double"))
    (clean.where(F.size(v) == dim).groupBy("id").agg(F.min("row").alias("row"))
     .select("id", F.xxhash64("row.label").alias("label"), scaled.alias("v"), F.col("row.__anchor").alias("is_anchor"))
     .where(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x) <= LONGEST ** 2).write.parquet(f"{path}/rows"))
    rows = spark.read.parquet(f"{path}/rows")
    anchors = rows.where("is_anchor").drop("is_anchor")
    n_anchors = anchors.count()
    if not n_anchors:
        return spark.createDataFrame([], schema)
    share = int(1_000_000 * min(1.0, sample_rows / n_anchors))
    sample = anchors.where(F.pmod(F.xxhash64(F.lit(41), "id"), F.lit(1_000_000)) < share).orderBy("id").select("v").collect()
    sample = np.array([r["v"] for r in sample] or [[1.0] * dim])
    centres = cluster_directions(sample, max(1, min(64, len(sample) // 64)))

    def assign(batches):
        for batch in batches:
            directions = batch.column("v").flatten().to_numpy().reshape(-1, dim) @ centres.T
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.argmax(directions, axis=1), pa.int32())], names=[*batch.schema.names, "cluster"])

    anchors.mapInArrow(assign, "id bigint, label bigint, v array<double>, cluster int").write.parquet(f"{path}/anchors")
    anchors = spark.read.parquet(f"{path}/anchors")
    groups = F.lit(1)
    for r in anchors.groupBy("cluster").count().collect():
        groups = F.when(F.col("cluster") == r["cluster"], -(-r["count"] // GROUP_ROWS)).otherwise(groups)
    n_blocks = -(-n // BLOCK_ROWS)
    blocks = rows.groupBy(random_group(n_blocks, "id").alias("block")).agg(F.collect_list(F.struct("id", "label", "v")).alias("rows"))

    def meet_blocks(anchors: DataFrame, fields: list[str]) -> DataFrame:
        """Every group of anchors beside every block; merged, as the repeated anchors look small on disk and are too large to broadcast."""
        packed = (anchors.withColumn("part", F.pmod(F.xxhash64(F.lit(43), "id"), groups)).groupBy("cluster", "part")
                  .agg(F.collect_list(F.struct(*fields)).alias("anchors")))
        return packed.select("anchors", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block")).hint("merge").join(blocks, "block").select("anchors", "rows")

    found = meet_blocks(anchors, ["id", "label", "v"]).mapInArrow(_find_positives(dim, n_positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
    positives = _best(found, ["anchor_id"], "positive_score", "positive_id", n_positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors.join(positives, "id").write.parquet(f"{path}/positives")
    found = meet_blocks(spark.read.parquet(f"{path}/positives"), ["id", "label", "v", "positives"]).mapInArrow(
        _find_negatives(dim, n_negatives, least_percent), "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    return _best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", n_negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
