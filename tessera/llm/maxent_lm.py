"""A hashed maximum-entropy language model and its scores for every document.

The probability of a word is factored into its class given the context and the word given its
class.  The class part is a softmax over hashed features: the word before, the two skips
behind it and the bigram of the two words before.  Tasks train it by gradient steps on their
own documents; their weights are averaged in a tree and handed to the next round.  The word
part uses counts over all training text, which are joined to the documents by key range, so
no task holds the vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import (ASCII_LOWER, flat_text, group_count, id_remainder, join_bytes, mix, prefix_hashes, random_group,
                                spread_by_key, text_slices, word_spans)
from tessera.session import scratch_path
from tessera.sources.tables import read_table

END = np.uint64(0x5DEECE66D1CE4E5B)
ENDINGS = 40
SINGLES = 24
CLASSES = SINGLES + ENDINGS
KNOWN = 1024
TAILS = 256
WORDS = KNOWN + TAILS + 1
BIGRAMS = 4096
BATCH = 8192


def token_stream(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending of every token, each text closed by an end token, and the texts' token offsets."""
    hashes, tails, sizes = [], [], [np.zeros(1, np.int64)]
    for lo, hi in text_slices(offsets, 1 << 20):
        part = offsets[lo:hi + 1] - offsets[lo]
        low = ASCII_LOWER[data[offsets[lo]:offsets[hi]]]
        starts, ends = word_spans(low, part)
        sums, inverse = prefix_hashes(low)
        first = np.searchsorted(starts, part)
        hashes.append(np.insert(mix((sums[ends] - sums[starts]) * inverse[starts]), first[1:], END))
        tail = low[ends - 1].astype(np.int64) * 31 + low[np.maximum(ends - 2, starts)] * 7
        tails.append(np.insert((tail % TAILS).astype(np.uint8), first[1:], 0))
        sizes.append(np.diff(first) + 1)
    return (np.concatenate([np.empty(0, np.uint64), *hashes]), np.concatenate([np.empty(0, np.uint8), *tails]), np.cumsum(np.concatenate(sizes)))


@dataclass
class ClassModel:
    """Weights per feature bucket and class; ``top`` and ``top_rank`` number the frequent words, sorted by hash."""
    top: np.ndarray
    top_rank: np.ndarray
    weights: np.ndarray

    def words_and_classes(self, hashes: np.ndarray, tails: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's context bucket and output class."""
        tails = tails.astype(np.int32)
        if len(self.top):
            at = np.minimum(np.searchsorted(self.top, hashes), len(self.top) - 1)
            rank = np.where(self.top[at] == hashes, self.top_rank[at], KNOWN)
        else:
            rank = np.full(len(hashes), KNOWN)
        words = np.where(rank < KNOWN, rank, KNOWN + tails).astype(np.int32)
        return words, np.where(rank < SINGLES, rank, SINGLES + tails % ENDINGS).astype(np.int32)

    def features(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Weight rows of every token's context: previous word, two skips, bigram."""
        out = np.empty((4, len(words)), np.int32)
        for k in (1, 2, 3):
            previous = np.full(len(words), WORDS - 1, np.int32)
            previous[k:] = words[:-k]
            for j in range(k):
                at = offsets[:-1] + j
                previous[at[at < offsets[1:]]] = WORDS - 1
            out[k - 1] = previous + (k - 1) * WORDS
        pair = out[0].astype(np.int64) * 7919 + out[1].astype(np.int64) * 104729
        out[3] = 3 * WORDS + (pair ^ pair >> 13) % BIGRAMS
        return out

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Class probabilities for a batch of tokens."""
        z = self.weights[rows[0]]
        for r in rows[1:]:
            z += self.weights[r]
        z += self.weights[-1]
        z -= z.max(axis=1, keepdims=True)
        np.exp(z, out=z)
        z /= z.sum(axis=1, keepdims=True)
        return z

    def train(self, rows: np.ndarray, classes: np.ndarray, rate: float) -> None:
        """One gradient step: each feature row moves by its mean error, damped where it is rare."""
        error = self.probabilities(rows)
        error[np.arange(len(classes)), classes] -= 1
        self.weights[-1] -= rate * error.mean(axis=0)
        for r in rows:
            order = np.argsort(r.astype(np.uint16), kind="stable")
            ids = r[order]
            cuts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
            n = np.diff(np.append(cuts, len(ids)))[:, None]
            self.weights[ids[cuts]] -= rate * np.add.reduceat(error[order], cuts, axis=0) / (n + 20)


def _group_words(n_parts: int):
    """A text group's distinct words, dealt by key range, with their training counts and endings."""
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        hashes, tails, offsets = token_stream(*flat_text(table.column("text")))
        trained = np.repeat(table.column("training").to_numpy(), np.diff(offsets))
        words, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        counts = np.bincount(inverse[trained], minlength=len(words)).astype(np.uint32)
        rows = list(spread_by_key(words, n_parts, words, counts, tails[first]))
        return pa.table([pa.array([r[0] for r in rows], pa.int64()), pa.array([key[0].as_py()] * len(rows), pa.int64()),
                         *(pa.array([r[k] for r in rows], pa.binary()) for k in (1, 2, 3))], names=["part", "text_group", "words", "counts", "tails"])
    return run


def _sum_words(table: pa.Table) -> pa.Table:
    """Corpus counts of a key range's words, returned to each text group in its order; totals by ending; frequent words."""
    words, counts, tails = (join_bytes(table.column(c), t) for c, t in (("words", np.uint64), ("counts", np.uint32), ("tails", np.uint8)))
    distinct, first, inverse = np.unique(words, return_index=True, return_inverse=True)
    total = np.bincount(inverse, weights=counts, minlength=len(distinct)).astype(np.int64)
    tail = tails[first]
    sizes = np.array([len(w) // 8 for w in table.column("words").to_pylist()])
    stop = np.cumsum(sizes)
    back = total[inverse].astype(np.uint32 if total.max(initial=0) < 1 << 32 else np.uint64)
    wide = back.dtype == np.uint64
    seen = total > 0
    per_ending = [np.bincount(tail[seen] % ENDINGS, weights=w, minlength=ENDINGS).astype(np.int64).tolist() for w in (total[seen], np.ones(seen.sum()))]
    best = np.lexsort((distinct, -total))[:KNOWN]
    best = best[total[best] > 0]
    top = [{"word": int(distinct[i].view(np.int64)), "n": int(total[i]), "ending": int(tail[i] % ENDINGS)} for i in best]
    n = len(sizes)
    return pa.table([
        pa.array([*table.column("text_group").to_pylist(), None], pa.int64()), pa.array([*table.column("part").to_pylist(), None], pa.int64()),
        pa.array([*(back[b - s:b].tobytes() for s, b in zip(sizes, stop)), None], pa.binary()), pa.array([wide] * n + [None], pa.bool_()),
        pa.array([None] * n + [per_ending[0]], pa.list_(pa.int64())), pa.array([None] * n + [per_ending[1]], pa.list_(pa.int64())),
        pa.array([None] * n + [top], pa.list_(pa.struct([("word", pa.int64()), ("n", pa.int64()), ("ending", pa.int32())])))],
        names=["text_group", "part", "counts", "wide", "tokens", "types", "top"])


def _train_task(model: ClassModel, rate: float):
    def run(batches):
        own, n, left = ClassModel(model.top, model.top_rank, model.weights.copy()), 0, None
        for batch in batches:
            data, offsets = flat_text(batch.column("text"))
            for lo, hi in text_slices(offsets, 1 << 20):
                hashes, tails, cuts = token_stream(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
                words, classes = own.words_and_classes(hashes, tails)
                rows = own.features(words, cuts)
                for a in range(0, len(words), BATCH):
                    own.train(rows[:, a:a + BATCH], classes[a:a + BATCH], rate / (1 + 0.02 * n / BATCH) ** 0.5)
                    n += len(classes[a:a + BATCH])
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64()), pa.array([own.weights.tobytes()], pa.binary())], names=["n", "weights"])
    return run


def _average(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Mean weights of several tasks, by their numbers of tokens."""
    total, weights = 0, 0.0
    for n, w in zip(table.column("n").to_pylist(), table.column("weights")):
        total += n
        weights = weights + n * np.frombuffer(w.as_py(), np.float32)
    return pa.table([pa.array([key[0].as_py()], pa.int32()), pa.array([total], pa.int64()),
                     pa.array([(weights / total).astype(np.float32).tobytes()], pa.binary())], names=["task", "n", "weights"])


def train_class_model(texts: DataFrame, model: ClassModel, rounds: int = 2, rate: float = 1.5, fan_in: int = 16) -> ClassModel:
    """Train on every text once, a share of them in each round; task weights are averaged in a tree."""
    for k in range(rounds):
        share = texts.where(F.pmod(F.xxhash64(F.lit(3), "text"), F.lit(rounds)) == k).select("text")
        tasks = share.rdd.getNumPartitions()
        done = share.mapInArrow(_train_task(model, rate / (k + 1)), "n bigint, weights binary").withColumn("task", F.spark_partition_id())
        while tasks > 1:
            tasks = -(-tasks // fan_in)
            done = done.withColumn("task", (F.col("task") % tasks).cast("int")).groupBy("task").applyInArrow(
                _average, "task int, n bigint, weights binary")
        for r in done.select("weights").collect():
            model = ClassModel(model.top, model.top_rank, np.frombuffer(r["weights"], np.float32).reshape(-1, CLASSES).copy())
    return model


def _score_group(n_parts: int, model: ClassModel, in_class: np.ndarray, n_tokens: int, n_types: int):
    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def run(key: tuple[pa.Scalar, ...], table: pa.Table, replies: pa.Table) -> pa.Table:
        hashes, tails, offsets = token_stream(*flat_text(table.column("text")))
        words, inverse = np.unique(hashes, return_inverse=True)
        counts = np.zeros(len(words))
        part = (words % np.uint64(n_parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        bounds = np.searchsorted(part[order], np.arange(n_parts + 1))
        for p, c, wide in zip(*(replies.column(x).to_pylist() for x in ("part", "counts", "wide"))):
            counts[order[bounds[p]:bounds[p + 1]]] = np.frombuffer(c, np.uint64 if wide else np.uint32)
        count = counts[inverse]
        base = np.log10((count + 1) / (n_tokens + n_types + 1))
        buckets, classes = model.words_and_classes(hashes, tails)
        rows = model.features(buckets, offsets)
        score = np.where(classes < SINGLES, 0.0, np.log10(count + 1)) - in_class[classes]
        for a in range(0, len(classes), BATCH):
            chosen = classes[a:a + BATCH]
            p = model.probabilities(rows[:, a:a + BATCH])[np.arange(len(chosen)), chosen]
            score[a:a + BATCH] += np.log10(np.maximum(p, 1e-12))
        per_text = [np.add.reduceat(x, offsets[:-1]) for x in ((count > 0).astype(np.int64), base, score)]
        return pa.table([table.column("doc_id"), pa.array(~table.column("training").to_numpy()), pa.array(np.diff(offsets)), pa.array(per_text[0]),
                         pa.array(np.full(len(offsets) - 1, n_tokens)), pa.array(per_text[1]), pa.array(per_text[2])], names=names)
    return run


def score_texts(docs: DataFrame, training, id_col: str = "doc_id", text_col: str = "text", group_bytes: int = 16 << 20) -> DataFrame:
    """Log10 probability of every whole text, under a unigram base and under the model.

    ``training`` is the condition that marks the rows to learn from; the others are scored as
    unseen text.  Null texts count as empty and consist of their end token.  An empty training
    set leaves uniform word and class probabilities.  Repeated rows count and are scored each on
    their own, and texts of any length are read whole.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), training.alias("training"))
    n_groups = group_count(rows, "text", group_bytes)
    rows = rows.withColumn("text_group", random_group(n_groups, "doc_id", "text").cast("bigint"))
    path = scratch_path(spark, "word_counts")
    (rows.select("text", "training", "text_group").groupBy("text_group")
     .applyInArrow(_group_words(n_groups), "part bigint, text_group bigint, words binary, counts binary, tails binary").groupBy("part")
     .applyInArrow(_sum_words, "text_group bigint, part bigint, counts binary, wide boolean, tokens array<bigint>, types array<bigint>, "
                               "top array<struct<word:bigint,n:bigint,ending:int>>").write.parquet(path))
    counted = spark.read.parquet(path)
    totals = np.zeros((2, ENDINGS), np.int64)
    for r in counted.where("tokens is not null").select(F.posexplode(F.arrays_zip("tokens", "types")).alias("ending", "t")).groupBy("ending").agg(
            F.sum("t.tokens").alias("n"), F.sum("t.types").alias("v")).collect():
        totals[:, r["ending"]] = r["n"], r["v"]
    top = counted.where("top is not null").select(F.inline("top")).orderBy(F.desc("n"), "word").limit(KNOWN).collect()
    n_tokens, n_types = (int(x) for x in totals.sum(axis=1))
    single = np.zeros(CLASSES)
    for k, r in enumerate(top[:SINGLES]):
        totals[:, r["ending"]] -= r["n"], 1
        single[k] = r["n"]
    single[SINGLES:] = totals[0]
    hashes = np.array([r["word"] for r in top], np.int64).view(np.uint64)
    order = np.argsort(hashes)
    weights = np.zeros((3 * WORDS + BIGRAMS + 1, CLASSES), np.float32)
    weights[-1] = np.log((single + 1) / (single + 1).sum())
    model = train_class_model(rows.where("training and text is not null"), ClassModel(hashes[order], order, weights))
    in_class = np.concatenate([np.zeros(SINGLES), np.log10(totals.sum(axis=0) + 1)])

    replies = counted.where("text_group is not null").select("text_group", "part", "counts", "wide")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.groupBy("text_group").cogroup(replies.groupBy("text_group")).applyInArrow(
        _score_group(n_groups, model, in_class, n_tokens, n_types),
        f"doc_id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def score_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of every document, learned from six sevenths of them."""
    return score_texts(read_table(spark, base_dir, "documents"), id_remainder("doc_id", 7) != 2)
