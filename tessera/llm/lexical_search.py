"""Ranked lexical search over whole documents with exact scores.

One pass over the texts keeps, for every document, its length and how often it holds each term
of the queries.  The statistics of the corpus come from that table.  The ranking then runs on
blocks of documents: every term's occurrences form a list sorted by impact, and the lists of a
query are read side by side (the NRA algorithm).  What has been read gives a document's lower
score bound, and the next unread impacts give its upper one.  Reading goes on until every
document that can still reach the best ``k`` has its final score.  Each task keeps only its
best ``k`` documents of every query, which Spark then merges.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import flat_text, group_count, random_group, text_slices, word_hashes
from tessera.session import scratch_path
from tessera.sources.tables import read_table

#: ASCII letters and digits and all other characters beyond ASCII make terms; the rest separates them.
TERM_BYTES = np.arange(256, dtype=np.uint8)
TERM_BYTES[[i for i in range(128) if not chr(i).isalnum()]] = 32

#: The 50 best documents of every benchmark item in DuckDB SQL.
BENCHMARK_MATCHES_SQL = r"""
WITH words AS (SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
tf AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
sizes AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM tf GROUP BY ALL),
corpus AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM sizes),
weights AS (SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM tf, corpus GROUP BY term, docs),
wanted AS (SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
scores AS (SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // terms))))::BIGINT AS score
           FROM wanted JOIN tf USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), corpus GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""


def _terms(column) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term of an Arrow column of texts, and the number of each text's first term."""
    data, offsets = flat_text(column)
    return word_hashes(TERM_BYTES[data], offsets)


def _count_terms(vocabulary: np.ndarray):
    """Per document: its identifier and length, and the numbers and counts of the vocabulary's terms in it."""
    def run(batches):
        for batch in batches:
            _, offsets = flat_text(batch.column("text"))
            for lo, hi in text_slices(offsets):
                part = batch.slice(lo, hi - lo)
                hashes, first = _terms(part.column("text"))
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[place] == hashes
                doc = np.repeat(np.arange(hi - lo), np.diff(first))[known]
                pairs, counts = np.unique(doc * len(vocabulary) + place[known], return_counts=True)
                cuts = pa.array(np.searchsorted(pairs, np.arange(hi - lo + 1) * len(vocabulary)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(first), pa.int64()),
                     pa.ListArray.from_arrays(cuts, pa.array(pairs % len(vocabulary), pa.int32())),
                     pa.ListArray.from_arrays(cuts, pa.array(counts, pa.int64()))], names=["doc_id", "n", "terms", "counts"])
    return run


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and final scores of all documents that score ``least`` and belong to the best ``k``, ties included.

    Every list holds ``(documents, scores)`` with falling scores, and each document once.
    """
    lower, unread = np.zeros(n_docs, np.int64), np.ones((len(lists), n_docs), bool)
    start, stop = 0, 4 * k
    while True:
        upper = np.zeros(n_docs, np.int64)
        for (docs, scores), missing in zip(lists, unread):
            lower[docs[start:stop]] += scores[start:stop]
            missing[docs[start:stop]] = False
            if len(scores) > stop:
                upper += missing * scores[stop]
        upper += lower
        needed = max(least, int(np.partition(lower, n_docs - k)[n_docs - k])) if n_docs >= k else least
        if not ((upper > lower) & (upper >= needed)).any():
            found = np.flatnonzero(lower >= needed)
            return found, lower[found]
        start, stop = stop, 3 * stop


def _rank_blocks(queries: dict[int, np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    """The best ``k`` documents of every query among all rows of a task."""
    def run(batches):
        best = {q: (np.empty(0, np.int64), np.empty(0, np.int64)) for q in queries}
        for batch in batches:
            batch = batch.sort_by("doc_id")
            ids = batch.column("doc_id").to_numpy()
            sizes, where = np.unique(batch.column("n").to_numpy(), return_inverse=True)
            length = np.array([50 + 50 * int(n) * n_docs // n_terms for n in sizes], np.int64)[where]
            doc = np.repeat(np.arange(len(ids)), batch.column("terms").value_lengths().to_numpy())
            term = batch.column("terms").flatten().to_numpy()
            count = batch.column("counts").flatten().to_numpy()
            score = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * length[doc]))
            order = np.lexsort((-score, term))
            doc, score = doc[order], score[order]
            cuts = np.searchsorted(term[order], np.arange(len(weights) + 1))
            for query, terms in queries.items():
                lists = [(doc[cuts[t]:cuts[t + 1]], score[cuts[t]:cuts[t + 1]]) for t in terms if cuts[t] < cuts[t + 1]]
                old_scores, old_ids = best[query]
                found, scores = best_documents(lists, len(ids), k, max(1, int(old_scores[-1])) if len(old_scores) == k else 1)
                scores, found = np.concatenate([old_scores, scores]), np.concatenate([old_ids, ids[found]])
                order = np.lexsort((found, -scores))[:k]
                best[query] = scores[order], found[order]
        for query, (scores, ids) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query), pa.int64()), pa.array(ids), pa.array(scores)],
                                             names=["item_id", "doc_id", "score"])
    return run


def _search_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame | None:
    """The best documents of one bounded block of queries."""
    spark = docs.sparkSession
    rows = pa.Table.from_pylist([r.asDict() for r in items.collect()], pa.schema([("item_id", pa.int64()), ("text", pa.string())]))
    hashes, first = _terms(rows.column("text"))
    vocabulary, numbers = np.unique(hashes, return_inverse=True)
    if not len(vocabulary):
        return None
    queries = {}
    for item, a, b in zip(rows.column("item_id").to_pylist(), first, first[1:]):
        queries[item] = np.union1d(queries.get(item, []), numbers[a:b]).astype(np.int64)
    path = scratch_path(spark, "lexical_search")
    docs.mapInArrow(_count_terms(vocabulary), "doc_id bigint, n bigint, terms array<int>, counts array<bigint>").where("n > 0").write.parquet(path)
    index = spark.read.parquet(path)
    n_docs, n_terms = index.agg(F.count("n"), F.sum("n")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for r in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[r["term"]] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["count"] + 1)))
    return index.where("doc_id is not null and size(terms) > 0").mapInArrow(
        _rank_blocks(queries, weights, n_docs, n_terms, k), "item_id bigint, doc_id bigint, score bigint")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text", block_bytes: int = 4 << 20) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents of every query, best first.

    Only scores above 0 count, and ties go to the smaller identifier.  Null and empty texts have
    no terms.  Documents without identifier count in the statistics but aren't listed; repeated
    rows are documents of their own.  Rows of ``items`` with the same identifier form one query,
    and those without identifier are ignored.  Texts may have any length, and other columns are
    not read.  Queries are worked off in blocks of about ``block_bytes`` of text, each with its
    own pass over the documents, so the memory a task needs for queries is bounded.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    items = items.select(F.col(item_col).cast("bigint").alias("item_id"), F.col(item_text_col).cast("string").alias("text")).dropna()
    n_blocks = group_count(items, "text", block_bytes)
    blocks = [_search_block(docs, items.where(random_group(n_blocks, "item_id") == b), k) for b in range(n_blocks)]
    found = docs.sparkSession.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    for block in filter(None, blocks):
        found = found.union(block)
    found = found.withColumn("part", random_group(64, "doc_id"))
    for keys in (["item_id", "part"], ["item_id"]):
        best = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")


def match_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that best match every benchmark item."""
    return search_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
