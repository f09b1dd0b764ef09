"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Rotations learned on a bounded sample turn each vector into a binary code (the signs of its
rotated components, iterative quantisation).  Codes are cut into one-byte substrings, each
with an index from its value to the vectors that hold it.  Two codes within a Hamming radius
agree in some substring up to the radius divided by the number of substrings, so probing the
near values of every substring finds all of them.  Those codes are compared whole, and the
vectors within the radius are ranked by their exact inner product.

Codes follow angles, so vectors first get one more component that makes all candidates equally
long; it is 0 for queries.  The nearest angle then belongs to the largest inner product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

NEAR = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


def learn_rotations(sample: np.ndarray, n_rotations: int, rounds: int = 15, seed: int = 3) -> np.ndarray:
    """Orthogonal rotations, side by side, that bring the sample's components close to their signs."""
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(n_rotations):
        rotation = np.linalg.qr(rng.normal(size=(sample.shape[1], sample.shape[1])))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(np.where(sample @ rotation >= 0, 1.0, -1.0).T @ sample)
            rotation = (u @ v).T
        out.append(rotation)
    return np.hstack(out)


def level(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with a component that brings their length up to ``longest``."""
    rest = np.sqrt(np.maximum(0, longest ** 2 - np.einsum("ij,ij->i", vectors, vectors)))
    return np.hstack([vectors, rest[:, None]])


def as_queries(vectors: np.ndarray) -> np.ndarray:
    return np.hstack([vectors, np.zeros((len(vectors), 1))])


def best_products(vectors: np.ndarray, ids: np.ndarray, near: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and inner products of the ``k`` best rows among ``near``; equal vectors get equal products, and ties go to the smaller identifier."""
    rough = vectors[near] @ query
    if len(near) > k:
        slack = 1e-12 * len(query) * np.abs(vectors[near]).max() * np.abs(query).max() * 4
        near = near[rough >= np.partition(rough, -k)[-k] - slack]
    exact = (vectors[near] * query).sum(axis=1)
    order = np.lexsort((ids[near], -exact))[:k]
    return near[order], exact[order]


def encode(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """Codes as bytes, padded with zero bits."""
    return np.packbits(vectors @ rotations >= 0, axis=1)


class CodeIndex:
    """One inverted list per substring and value over a block of codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.starts = np.stack([np.searchsorted(np.sort(c), np.arange(257)) for c in codes.T])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Numbers of all codes within the Hamming radius."""
        n, width = self.codes.shape
        found, reach = np.zeros(n, bool), radius // width
        for j in range(width):
            for value in np.flatnonzero(NEAR[code[j]] <= reach):
                found[self.order[self.starts[j, value]:self.starts[j, value + 1], j]] = True
            if 4 * found.sum() > n:  # the rest costs less to compare than to look up
                found[:] = True
                break
        near = np.flatnonzero(found)
        return near[np.bitwise_count(self.codes[near] ^ code).sum(axis=1, dtype=np.int64) <= radius]


def choose_radius(sample: np.ndarray, longest: float, rotations: np.ndarray, k: int, recall: float) -> int:
    """The least radius that holds the wanted share of the sample's own nearest neighbours."""
    queries = sample[:256]
    scores = queries @ sample.T
    np.fill_diagonal(scores, -np.inf)
    nearest = np.argsort(-scores, axis=1)[:, :min(k, len(sample) - 1)]
    codes = encode(level(sample, longest), rotations)
    distances = np.bitwise_count(encode(as_queries(queries), rotations)[:, None] ^ codes[nearest]).sum(axis=2, dtype=np.int64)
    return int(np.quantile(distances, recall, method="higher")) if distances.size else 8 * codes.shape[1]


def _search(rotations: np.ndarray, longest: float, radius: int, k: int):
    dim = len(rotations) - 1

    def run(batches):
        last, index = None, None
        for batch in batches:
            out = []
            for block, ids, vectors, query_ids, queries in zip(*(batch.column(c).to_pylist() for c in ("block", "ids", "vectors", "query_ids", "queries"))):
                if block != last:
                    ids_, vectors_ = np.array(ids), np.frombuffer(vectors, np.float64).reshape(-1, dim)
                    last, index = block, CodeIndex(encode(level(vectors_, longest), rotations))
                wanted = np.frombuffer(queries, np.float64).reshape(-1, dim)
                for query, vector, code in zip(query_ids, wanted, encode(as_queries(wanted), rotations)):
                    near = index.within(code, radius)
                    near = near[ids_[near] != query]
                    if len(near) < k:
                        near = np.flatnonzero(ids_ != query)
                    best, scores = best_products(vectors_, ids_, near, vector, k)
                    out += zip([query] * len(best), ids_[best].tolist(), scores.tolist())
            yield pa.RecordBatch.from_arrays([pa.array([o[c] for o in out], t) for c, t in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                                             names=["query_id", "vec_id", "score"])
    return run


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
                       sample_rows: int = 4096, n_rotations: int = 4, recall: float = 0.97, block_rows: int = 8192) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows of largest inner product for every query row.

    The index is fitted on about ``sample_rows`` rows and holds every row.  Rows with a null
    identifier, and vectors that are null, zero, of another length than most, or hold null or
    non-finite components, or whose length exceeds double precision, take no part.  Rows that share the query's identifier aren't its
    neighbours.  Ties go to the smaller identifier.  A block with fewer than ``k`` codes within
    the radius is ranked whole.
    """
    spark = vectors.sparkSession
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    values = F.col("v")
    squares = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    clean = (vectors.withColumn("__query", is_query).select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), "__query")
             .where(F.col("id").isNotNull() & F.col("v").isNotNull() & (squares < float("inf")) & F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
                    & F.exists(values, lambda x: x != 0)))
    lengths = clean.groupBy(F.size("v").alias("dim")).count().orderBy(F.desc("count"), "dim").first()
    if lengths is None:
        return spark.createDataFrame([], schema)
    dim, n = lengths
    clean = clean.where(F.size("v") == dim)
    share = min(1.0, sample_rows / n)
    sample = clean.where(F.pmod(F.xxhash64(F.lit(41), "id"), F.lit(1_000_000)) < int(1_000_000 * share)).select("id", "v").orderBy("id").collect()
    sample = np.array([r["v"] for r in sample] or [[1.0] * dim])
    longest = float(clean.agg(F.max(F.sqrt(squares))).first()[0])
    rotations = learn_rotations(level(sample, longest) / longest, n_rotations)
    radius = choose_radius(sample, longest, rotations, k, recall)

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        flat = table.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return pa.table([pa.array([key[0].as_py()], pa.int32()), pa.array([table.column("id").to_pylist()], pa.list_(pa.int64())),
                         pa.array([flat.tobytes()], pa.binary())], names=["block", "ids", "vectors"])

    def packed(rows, n_blocks, seed):
        return rows.withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(n_blocks)).cast("int")).select("block", "id", "v").groupBy(
            "block").applyInArrow(pack, "block int, ids array<bigint>, vectors binary")

    n_blocks = -(-n // block_rows)
    queries = packed(clean.where("__query"), max(1, n_blocks // 4), 43).select(
        F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"))
    found = packed(clean, n_blocks, 47).join(queries, "block").mapInArrow(_search(rotations, longest, radius, k), "query_id bigint, vec_id bigint, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)
