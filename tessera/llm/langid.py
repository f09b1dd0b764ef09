"""Language identification by averaged hashed subword embeddings and a linear softmax.

A text is the mean of the embeddings of its hashed character n-grams; a linear softmax over
that mean gives the language.  Both are trained together by stochastic gradient descent in
numpy on a bounded sample of labelled documents.  Temperature scaling on held-back sample
rows makes the score an honest probability, and the same rows set the score below which a
text is rejected.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import ASCII_LOWER, bounded_sample, flat_text, id_remainder, text_slices
from tessera.sources.tables import read_table

UNKNOWN = "und"
ORDERS = (2, 3, 4)
FOLD = ASCII_LOWER.copy()
FOLD[:65] = 32
FOLD[91:97] = 32
FOLD[123:128] = 32


@dataclass
class LanguageModel:
    """``scores`` holds each n-gram bucket's contribution to each language's logit."""
    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    reject_below: float


def subword_buckets(data: np.ndarray, offsets: np.ndarray, n_buckets: int):
    """Per n-gram order, the bucket of the n-gram at each byte; ``n_buckets`` marks those that would leave their text."""
    folded = FOLD[data].astype(np.uint32)
    for n in ORDERS:
        h = np.full(len(folded), n, np.uint32)
        for j in range(n):
            h[:len(folded) - j] = h[:len(folded) - j] * np.uint32(0x01000193) + folded[j:] * np.uint32(0x9E3779B1)
        h = (h ^ (h >> np.uint32(15))) & np.uint32(n_buckets - 1)
        for j in range(1, n):
            last = offsets[1:] - j
            h[last[last >= offsets[:-1]]] = n_buckets
        yield h


def document_logits(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Logits of every whole text: the mean contribution of its n-grams, plus the bias."""
    n_buckets = len(model.scores)
    table = np.vstack([model.scores, np.zeros((1, model.scores.shape[1]), np.float32)])
    sums = np.zeros((len(offsets) - 1, table.shape[1]))
    lengths = np.diff(offsets)
    for lo, hi in text_slices(offsets, 1 << 20):
        part = offsets[lo:hi + 1] - offsets[lo]
        filled = np.flatnonzero(lengths[lo:hi])
        if len(filled):
            for h in subword_buckets(data[offsets[lo]:offsets[hi]], part, n_buckets):
                sums[lo + filled] += np.add.reduceat(table[h], part[filled], axis=0)
    grams = sum(np.maximum(lengths - n + 1, 0) for n in ORDERS)
    return sums / np.maximum(grams, 1)[:, None] + model.bias


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _sample_features(n_buckets: int):
    def run(batches):
        for batch in batches:
            data, offsets = flat_text(batch.column("text"))
            ids, shares = [], []
            for a, b in zip(offsets[:-1], offsets[1:]):
                hashed = subword_buckets(data[a:b], np.array([0, b - a]), n_buckets)
                c = np.bincount(np.concatenate(list(hashed)), minlength=n_buckets + 1)[:n_buckets]
                found = np.flatnonzero(c)
                ids.append(found.astype(np.uint32).tobytes())
                shares.append((c[found] / max(1, c.sum())).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array(ids, pa.binary()), pa.array(shares, pa.binary())], names=["lang", "ids", "shares"])
    return run


def train_model(names: list[str], ids: list[np.ndarray], shares: list[np.ndarray], n_buckets: int, dim: int, epochs: int, rate: float, seed: int) -> LanguageModel:
    """Fit embeddings and softmax on texts given by their language, n-gram buckets and the buckets' shares."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(names))
    # an order that doesn't depend on partitions
    order = sorted(range(len(names)), key=lambda i: (names[i], zlib.crc32(ids[i]), zlib.crc32(shares[i])))
    texts = [(ids[i], shares[i], languages.index(names[i])) for i in order if len(ids[i])]
    order = rng.permutation(len(texts))
    held = order[:len(order) // 5]
    train = order[len(order) // 5:]
    embed = rng.normal(0, 0.1, (n_buckets, dim)).astype(np.float32)
    weights = np.zeros((dim, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    step = rate
    for _ in range(epochs):
        for i in rng.permutation(train):
            ids, x, y = texts[i]
            mean = x @ embed[ids]
            error = softmax(mean @ weights + bias)
            error[y] -= 1
            pull = weights @ error
            weights -= step * np.outer(mean, error)
            bias -= step * 0.1 * error
            embed[ids] -= (step * 50) * x[:, None] * pull
        step *= 0.7
    model = LanguageModel(languages, (embed @ weights).astype(np.float32), bias, 1.0, 0.0)
    if len(held):
        logits = np.array([texts[i][1] @ model.scores[texts[i][0]] + bias for i in held])
        truth = np.array([texts[i][2] for i in held])
        grid = np.geomspace(0.25, 8, 26)
        loss = [-np.log(softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in grid]
        model.temperature = float(grid[int(np.argmin(loss))])
        best = softmax(logits / model.temperature).max(axis=1)
        model.reject_below = float(min(0.5 * best.min(), 0.9 / len(languages) + 0.1))
    return model


def _train_in_task(**settings):
    """Trains on all rows of a task and gives the model's arrays as one row."""
    def run(batches):
        names, ids, shares = [], [], []
        for batch in batches:
            names += batch.column("lang").to_pylist()
            for column, kind, out in (("ids", np.uint32, ids), ("shares", np.float32, shares)):
                out += [np.frombuffer(v.as_buffer(), kind) for v in batch.column(column)]
        if names:
            m = train_model(names, ids, shares, **settings)
            yield pa.RecordBatch.from_pylist([{"languages": m.languages, "scores": m.scores.tobytes(), "bias": m.bias.tobytes(),
                                               "temperature": m.temperature, "reject_below": m.reject_below}])
    return run


def fit_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                       max_rows: int = 4000, n_buckets: int = 1 << 14, dim: int = 16, epochs: int = 6,
                       rate: float = 0.5, seed: int = 5) -> LanguageModel | None:
    """Train on at most about ``max_rows`` labelled rows, evenly over the languages; None without labelled text.

    The bounded sample is trained on in one task, and only the model reaches the driver.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("lang").isNotNull() & (F.length("text") > 0))
    sample = bounded_sample(rows, "doc_id", "lang", max_rows).select("text", "lang").mapInArrow(_sample_features(n_buckets), "lang string, ids binary, shares binary")
    fitted = sample.repartition(1).mapInArrow(_train_in_task(n_buckets=n_buckets, dim=dim, epochs=epochs, rate=rate, seed=seed),
                                              "languages array<string>, scores binary, bias binary, temperature double, reject_below double").first()
    if fitted is None:
        return None
    languages = list(fitted["languages"])
    return LanguageModel(languages, np.frombuffer(fitted["scores"], np.float32).reshape(n_buckets, len(languages)), np.frombuffer(fitted["bias"], np.float32),
                         fitted["temperature"], fitted["reject_below"])


def identify_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text",
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns plus ``lang_pred``, ``score`` and ``accepted`` for every text.

    Null, empty and letterless texts give ``und`` with score 0 and are not accepted; so do all
    texts when there is no model.  Long texts are read whole, repeated rows are judged alike, and
    of equally likely languages the first by name is taken.  ``keep`` must not name the new columns.
    """
    source = docs.select(*keep, F.col(text_col).alias("__text"))
    schema = source.drop("__text").schema.add("lang_pred", "string").add("score", "double").add("accepted", "boolean")

    def run(batches):
        for batch in batches:
            column = batch.column("__text")
            n = batch.num_rows
            letters = pc.fill_null(pc.match_substring_regex(column, r"\pL"), False).to_numpy(zero_copy_only=False)
            if model is None:
                letters = np.zeros(n, bool)
                names, score = np.full(n, UNKNOWN, object), np.zeros(n)
            else:
                p = softmax(document_logits(model, *flat_text(column)) / model.temperature)
                names = np.array(model.languages, object)[p.argmax(axis=1)] if n else np.empty(0, object)
                names[~letters] = UNKNOWN
                score = np.where(letters, p.max(axis=1), 0.0)
            accepted = letters & (score >= (model.reject_below if model else 1.0))
            kept = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(names, pa.string()), pa.array(score), pa.array(accepted)], names=schema.names)

    return source.mapInArrow(run, schema)


def predict_document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them: ``doc_id, held_out, lang_pred, score, accepted``."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = id_remainder("doc_id", 5) == 0
    model = fit_language_model(docs.where(~held_out))
    return identify_languages(docs.withColumn("held_out", held_out), model, keep=("doc_id", "held_out"))
