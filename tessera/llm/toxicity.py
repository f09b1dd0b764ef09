"""Toxicity scores from a learned lexicon, matched with tolerance for misspelling.

The lexicon holds terms (and word beginnings, for inflected languages) that mark documents
labelled toxic.  It is stored as a trie; walking the trie together with a Levenshtein
automaton finds every term within one edit of a word.  Hits are weighed by their context: a
window around each hit tells quotation and reporting from direct abuse.  A logistic model
turns the counts into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import bounded_sample, id_remainder
from tessera.session import scratch_path
from tessera.sources.tables import read_table

WORDS = re.compile(r"[^\W\d_]+")
QUOTE_MARKS = "\"“”„«»‹›"
REPORTING = frozenset("said says wrote writes called quoted quote reported claimed told".split())
WINDOW = 60
STEM_LENGTHS = range(4, 9)


@dataclass
class Lexicon:
    """Terms as a trie; each node maps a letter to a child, ``"$"`` ends a whole word and ``"*"`` a word beginning."""
    words: list[str]
    stems: list[str]
    min_fuzzy_length: int = 6
    root: dict = field(default_factory=dict)
    halves: set = field(default_factory=set)

    def __post_init__(self):
        for terms, end in ((self.words, "$"), (self.stems, "*")):
            for term in terms:
                node = self.root
                for letter in term:
                    node = node.setdefault(letter, {})
                node[end] = True
        for w in self.words:
            if len(w) >= self.min_fuzzy_length:
                self.halves |= {("<", w[:len(w) // 2]), (">", w[len(w) // 2:])}
        self.half_lengths = sorted({(side, len(part)) for side, part in self.halves})

    def distance(self, word: str) -> int | None:
        """0 for a listed term, 1 for a word one insertion, deletion or substitution away, else None."""
        node = self.root
        for letter in word:
            if "*" in node:
                return 0
            node = node.get(letter)
            if node is None:
                break
        else:
            if "$" in node or "*" in node:
                return 0
        if len(word) < self.min_fuzzy_length - 1 or not any(
                (side, word[:n] if side == "<" else word[-n:]) in self.halves for side, n in self.half_lengths):
            return None
        return 1 if self._within_one(word) else None

    def _within_one(self, word: str) -> bool:
        """Walk the trie and the automaton together; a state is (letters read, edits used)."""
        stack = [(self.root, frozenset({(0, 0), (1, 1)}), 0)]
        n = len(word)
        while stack:
            node, states, depth = stack.pop()
            if "$" in node and depth >= self.min_fuzzy_length and any(n - i + e <= 1 for i, e in states):
                return True
            for letter, child in node.items():
                if letter in ("$", "*"):
                    continue
                after = set()
                for i, e in states:
                    if i < n and word[i] == letter:
                        after.add((i + 1, e))
                    if e == 0:
                        after |= {(i, 1), (i + 1, 1)} if i < n else {(i, 1)}
                        if i + 1 < n and word[i + 1] == letter:
                            after.add((i + 2, 1))
                if after:
                    stack.append((child, frozenset(after), depth + 1))
        return False


class HitCache(dict):
    """Distance of each distinct word to the lexicon: 0, 1 or None."""

    def __init__(self, lexicon: Lexicon, limit: int = 500_000):
        self.lexicon, self.limit = lexicon, limit

    def __missing__(self, word):
        if len(self) >= self.limit:
            self.clear()
        self[word] = found = self.lexicon.distance(word)
        return found


def quoted(text: str, start: int, end: int) -> bool:
    """Whether a hit stands inside quotation marks or next to a reporting verb within the window."""
    before, after = text[max(0, start - WINDOW):start], text[end:end + WINDOW]
    if any(q in before for q in QUOTE_MARKS) and any(q in after for q in QUOTE_MARKS):
        return True
    return not REPORTING.isdisjoint(WORDS.findall(before)[-4:])


def text_features(text: str, hits: HitCache) -> list[float]:
    """Direct exact, direct misspelt and quoted hits (log counts), presence of any, and hits per 100 words."""
    low = text.lower()
    words = WORDS.findall(low)
    found = {w: d for w in set(words) if (d := hits[w]) is not None}
    if not found:
        return [0.0] * 5
    exact = near = cited = 0
    for m in WORDS.finditer(low):
        d = found.get(m.group())
        if d is None:
            continue
        if quoted(low, m.start(), m.end()):
            cited += 1
        elif d:
            near += 1
        else:
            exact += 1
    return [np.log1p(exact), np.log1p(near), np.log1p(cited), float(exact > 0), min(5.0, 100 * (exact + near) / len(words))]


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray
    bias: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.bias, -40, 40)))


def _term_counts(batches):
    """Documents per class that hold each word and each word beginning, summed per task before the shuffle."""
    counts = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            words = set(WORDS.findall((text or "").lower()))
            counts[label].update(words)
            counts[label].update({w[:n] + "*" for w in words for n in STEM_LENGTHS if len(w) >= n})
    for label, c in counts.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(c), pa.string()), pa.array([label] * len(c), pa.int32()), pa.array(list(c.values()), pa.int64())],
            names=["term", "label", "n"])


def choose_terms(counts: dict[str, tuple[int, int]], n_toxic: int, n_clean: int, min_ratio: float = 30.0) -> tuple[list[str], list[str]]:
    """Whole words and word beginnings that occur far more often in toxic documents.

    A beginning is kept where its inflected forms scatter: it must hold clearly more
    documents than any one longer beginning, and no shorter one may qualify already.
    """
    def marks(term):
        toxic, clean = counts.get(term, (0, 0))
        return toxic / max(n_toxic, 1) >= min_ratio * (clean + 0.3) / max(n_clean, 1)

    words = sorted(t for t in counts if not t.endswith("*") and len(t) > 2 and marks(t))
    extensions: dict[str, list[str]] = {}
    for t in counts:
        if t.endswith("*"):
            extensions.setdefault(t[:-2], []).append(t)
    stems, seen = [], set()
    for term in sorted((t[:-1] for t in counts if t.endswith("*") and marks(t)), key=lambda t: (len(t), t)):
        if any(term[:n] in seen for n in range(1, len(term))):
            continue
        seen.add(term)
        support = counts[term + "*"][0]
        longest = term
        while True:
            children = [t for t in extensions.get(longest, ()) if counts[t][0] >= 0.95 * support]
            if not children:
                break
            longest = children[0][:-1]
        if counts.get(longest, (0, 0))[0] < 0.9 * support:
            stems.append(longest)
    known = set(stems)
    return [w for w in words if not any(w[:n] in known for n in range(1, len(w) + 1))], stems


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       label_col: str = "toxic", max_rows: int = 8000, min_docs: int = 4, min_share: float = 0.01) -> ToxicityModel:
    """Learn lexicon and weights from at most about ``max_rows`` labelled rows, evenly over both classes.

    Null labels and labels of absent documents are ignored.  Without toxic examples the
    lexicon is empty and every text scores low.  Copies (texts that share the smallest hash of
    their long words) count once.  A term needs ``min_docs`` toxic documents and
    ``min_share`` of them all, so words of single documents don't enter the lexicon, and the
    candidates number at most ``1 / min_share`` times the terms of an average document.
    """
    marked = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"])
    sample = bounded_sample(marked, "doc_id", "label", max_rows)
    long_words = F.filter(F.split("text", r"\s+"), lambda w: F.length(w) >= 10)
    texts = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "doc_id")
             .withColumn("kin", F.coalesce(F.array_min(F.transform(long_words, lambda w: F.xxhash64(w))), F.xxhash64("text")))
             .groupBy("kin", "label").agg(F.min("text").alias("text")).select("text", "label"))
    path = scratch_path(docs.sparkSession, "toxicity_sample")
    texts.write.parquet(path)
    texts = docs.sparkSession.read.parquet(path)
    sizes = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    support = max(min_docs, int(min_share * sizes.get(1, 0)))
    terms = (texts.mapInArrow(_term_counts, "term string, label int, n bigint").groupBy("term")
             .agg(F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"),
                  F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("clean"))
             .where((F.col("toxic") >= support) & (F.col("toxic") * max(sizes.get(0, 0), 1) >= 10 * F.col("clean") * max(sizes.get(1, 0), 1)))
             .collect())
    words, stems = choose_terms({r["term"]: (r["toxic"], r["clean"]) for r in terms}, sizes.get(1, 0), sizes.get(0, 0))
    lexicon = Lexicon(words, stems)

    def featurize(batches):
        hits = HitCache(lexicon)
        for batch in batches:
            rows = [text_features(t or "", hits) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column("label")], names=["x", "label"])

    rows = texts.mapInArrow(featurize, "x array<double>, label int").collect()
    x = np.array([r["x"] for r in rows]).reshape(-1, 5)
    y = np.array([r["label"] for r in rows], float)
    prior = np.array([3.0, 2.0, 0.0, 1.0, 0.5])  # where the sample says nothing, hits speak for toxicity
    weights, bias = prior.copy(), -3.0
    if len(y):
        share = np.where(y == 1, 0.1, 0.9) / np.maximum(np.where(y == 1, (y == 1).sum(), (y == 0).sum()), 1)
        for _ in range(3000):
            error = share * (1 / (1 + np.exp(-(x @ weights + bias))) - y)
            weights -= 2.0 * (x.T @ error + 1e-3 * (weights - prior))
            bias -= 2.0 * error.sum()
    return ToxicityModel(lexicon, weights, float(bias))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns plus ``score`` for every whole text; null and empty texts get the score of no hits.

    Texts may have any length, equal ones score alike, and ``keep`` must not name the new column.
    """
    source = docs.select(*keep, F.col(text_col).alias("__text"))
    schema = source.drop("__text").schema.add("score", "double")

    def run(batches):
        hits = HitCache(model.lexicon)
        for batch in batches:
            x = np.array([text_features(t or "", hits) for t in batch.column("__text").to_pylist()]).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(batch.num_columns - 1)), pa.array(model.probability(x))], names=schema.names)

    return source.mapInArrow(run, schema)


def score_document_toxicity(spark: SparkSession, base_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels: ``doc_id, held_out, score, predicted``."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").where(id_remainder("doc_id", 4) != 2)
    model = fit_toxicity_model(docs, labels)
    scored = score_toxicity(docs.withColumn("held_out", id_remainder("doc_id", 4) == 2), model, keep=("doc_id", "held_out"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
