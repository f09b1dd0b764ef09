"""Spam detection from raw mail files and a label index (``mail_messages``, ``mail_index``).

Messages are labelled, tokenised JVM-side, split by a hash of their path, and classified
by a blacklist of spam-only terms and by multinomial naive Bayes.  Both models are a few
grouped aggregates and joins on ``term``; nothing is collected but the 40 blacklist terms.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import in_share
from tessera.functions.mail import mail_token_array
from tessera.operators.evaluation import class_report, confusion_matrix
from tessera.sources.tables import read_table, spread, write_table, written_table

MAIL_STOP_WORDS = ["and", "are", "but", "can", "for", "from", "not", "that", "the", "they", "this", "was",
                   "will", "with", "you"]


def label_frames(messages: DataFrame, index: DataFrame):
    """``(labelled, unlabelled, missing_files)``."""
    idx = (index.select(F.lower(F.regexp_replace("label", r"^\s+|\s+$", "")).alias("label"), "path").distinct()
           .where(F.col("label").isin("spam", "ham")))
    agreed = (idx.groupBy("path").agg(F.count_distinct("label").alias("__k"), F.first("label").alias("label"))
              .where(F.col("__k") == 1).drop("__k"))
    labelled = messages.join(agreed, "path").select(
        "path", "label", F.when(F.col("label") == "spam", 1).otherwise(0).alias("is_spam"), "raw")
    unlabelled = messages.join(agreed, "path", "left_anti").select("path")
    missing = index.join(messages.select("path"), "path", "left_anti")
    return labelled, unlabelled, missing


def _sources(spark, base_dir):
    return (read_table(spark, base_dir, "mail_messages").select("path", "raw"),
            read_table(spark, base_dir, "mail_index").select("label", "path"))


def load_mail_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    return label_frames(*_sources(spark, base_dir))[0]


def write_mail_corpus(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    labelled, unlabelled, missing = label_frames(*_sources(spark, base_dir))
    write_table(labelled, f"{out_dir}/mail_corpus")
    write_table(unlabelled, f"{out_dir}/mail_unlabelled")
    write_table(missing, f"{out_dir}/mail_index_missing")
    return {k: spark.read.parquet(f"{out_dir}/{v}").count() for k, v in
            (("labelled", "mail_corpus"), ("unlabelled", "mail_unlabelled"), ("missing", "mail_index_missing"))}


def save_mail_corpus(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the labelled messages, those without a label, and index lines without a message; returns the first table as written."""
    return written_table(write_mail_corpus, spark, base_dir, "mail_corpus", out_dir)


def tokens_of(corpus: DataFrame, stop_words=MAIL_STOP_WORDS) -> DataFrame:
    """``(path, token, n)`` per message and distinct token."""
    return (spread(corpus).select("path", F.explode(mail_token_array(F.col("raw"), stop_words)).alias("token"))
            .groupBy("path", "token").agg(F.count(F.lit(1)).alias("n")))


def mail_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return tokens_of(load_mail_corpus(spark, base_dir))


def _split(spark, base_dir):
    corpus = load_mail_corpus(spark, base_dir).withColumn("is_train", in_share(F.col("path")))
    toks = tokens_of(corpus).join(corpus.select("path", "is_spam", "is_train"), "path")
    return corpus.select("path", "is_spam", "is_train"), toks


def exclusive_terms(tokens: DataFrame, label: str, k: int = 40) -> DataFrame:
    """Terms present in positive documents and absent from negative ones, by document count."""
    per = tokens.groupBy(F.col("token").alias("term")).agg(
        F.count_if(F.col(label) == 1).alias("spam_docs"), F.count_if(F.col(label) == 0).alias("ham_docs"))
    top = per.where((F.col("spam_docs") > 0) & (F.col("ham_docs") == 0)).orderBy(
        F.col("spam_docs").desc(), F.col("term")).limit(k)
    from pyspark.sql import Window
    return top.select(F.row_number().over(Window.orderBy(F.col("spam_docs").desc(), F.col("term"))).cast("int").alias("rank"),
                      "term", "spam_docs")


def spam_exclusive_terms(spark: SparkSession, base_dir: str, k: int = 40) -> DataFrame:
    _msgs, toks = _split(spark, base_dir)
    return exclusive_terms(toks.where("is_train"), "is_spam", k)


def blacklist_predictions(msgs: DataFrame, toks: DataFrame, k: int = 40) -> DataFrame:
    terms = exclusive_terms(toks.where("is_train"), "is_spam", k).select(F.col("term").alias("token"))
    hits = toks.where(~F.col("is_train")).join(F.broadcast(terms), "token").select("path").distinct()
    test = msgs.where(~F.col("is_train"))
    return (test.join(hits.withColumn("__hit", F.lit(1)), "path", "left")
            .select("path", F.col("is_spam").alias("label"), F.coalesce("__hit", F.lit(0)).alias("prediction")))


def spam_blacklist_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return blacklist_predictions(*_split(spark, base_dir))


def naive_bayes_predictions(msgs: DataFrame, toks: DataFrame) -> DataFrame:
    """Multinomial naive Bayes with add-one smoothing over the training vocabulary.

    Where all training messages are of one class, so are all predictions, with infinite log-odds;
    without training messages the log-odds are 0.
    """
    train = toks.where("is_train")
    per_term = train.groupBy(F.col("token")).agg(
        F.sum(F.when(F.col("is_spam") == 1, F.col("n")).otherwise(0)).alias("c1"),
        F.sum(F.when(F.col("is_spam") == 0, F.col("n")).otherwise(0)).alias("c0"))
    tot = per_term.agg(F.count(F.lit(1)).alias("v"), F.sum("c1").alias("t1"), F.sum("c0").alias("t0")).first()
    pri = msgs.where("is_train").agg(F.count_if(F.col("is_spam") == 1).alias("s"), F.count(F.lit(1)).alias("n")).first()
    v, t1, t0 = tot["v"] or 0, tot["t1"] or 0, tot["t0"] or 0
    spam, ham = pri["s"], pri["n"] - pri["s"]
    prior = math.log(spam / ham) if spam and ham else math.inf if spam else -math.inf if ham else 0.0
    ll = per_term.select("token", (F.log((F.col("c1") + 1) / F.lit(float(t1 + v)))
                                   - F.log((F.col("c0") + 1) / F.lit(float(t0 + v)))).alias("llr"))
    test_toks = toks.where(~F.col("is_train")).join(ll, "token")
    scores = test_toks.groupBy("path").agg(F.sum(F.col("n") * F.col("llr")).alias("__s"))
    test = msgs.where(~F.col("is_train"))
    out = test.join(scores, "path", "left").withColumn("log_odds", F.lit(prior) + F.coalesce("__s", F.lit(0.0)))
    return out.select("path", F.col("is_spam").alias("label"),
                      (F.col("log_odds") > 0).cast("int").alias("prediction"), "log_odds")


def spam_naive_bayes(spark: SparkSession, base_dir: str) -> DataFrame:
    return naive_bayes_predictions(*_split(spark, base_dir))


def spam_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return confusion_matrix(spam_naive_bayes(spark, base_dir), "label", "prediction", [0, 1])


def spam_classifier_report(spark: SparkSession, base_dir: str) -> DataFrame:
    msgs, toks = _split(spark, base_dir)
    msgs = msgs.cache()
    toks = toks.cache()
    out = None
    for name, pred in (("blacklist", blacklist_predictions(msgs, toks)), ("naive_bayes", naive_bayes_predictions(msgs, toks))):
        rep = class_report(pred, "label", "prediction", [1, 0], names=["spam", "ham"], with_fpr=True, averages=True)
        rep = rep.select(F.lit(name).alias("model"), "*")
        out = rep if out is None else out.unionByName(rep)
    return out
