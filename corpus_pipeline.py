"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, base_dir)`` and returns a table; all but the last return the
columns of ``documents``.  ``run`` writes every stage's result as Parquet below the shared
folder and reads it back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontaminate import find_leaks
from tessera.llm.jaccard_join import link_documents
from tessera.llm.langid import fit_language_model, identify_languages
from tessera.llm.line_dedup import remove_boilerplate
from tessera.llm.packing import pack_documents
from tessera.session import scratch_path
from tessera.sources.tables import read_table


def _text_apart(docs: DataFrame, *needed: str) -> DataFrame:
    """``needed`` columns beside a struct ``row`` of all others than the text, so names that a stage adds can't clash."""
    return docs.select(F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("row"), *needed)


def _restored(parts: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    return parts.select(*[changed.get(c, F.col("text") if c == "text" else F.col("row")[c]).alias(c) for c in columns])


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose identifier and text ``gone`` doesn't hold in ``key``; either may be null."""
    gone = gone.select(F.col("key.id").alias("__id"), F.col("key.text").alias("__text")).distinct()
    return docs.join(gone, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__text")), "left_anti")


def _keyed(docs: DataFrame) -> DataFrame:
    """Texts under a key that tells apart rows with the same or no identifier; those without come last."""
    return docs.select(F.struct(F.col("doc_id").isNull().alias("nameless"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text")).alias("key"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in a language the labels teach; null, letterless and unrecognised texts go."""
    model = fit_language_model(docs)
    return _restored(identify_languages(_text_apart(docs, "text"), model, keep=("row", "text")).where("accepted"), docs.columns)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without lines that spread over many sites; those left without any text go."""
    cleaned = remove_boilerplate(_text_apart(docs, "doc_id", "text", "source")).where("lines_removed = 0 or trim(text) <> ''")
    length = F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType)
    return _restored(cleaned, docs.columns, n_chars=length)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the least identifier of every group of similar ones; of equal rows one stays."""
    linked = link_documents(_keyed(docs), id_col="key").where("component_id < doc_id").withColumnRenamed("doc_id", "key")
    return _without(docs, linked).dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, find_leaks(_keyed(docs), read_table(spark, base_dir, "benchmark"), id_col="key").withColumnRenamed("doc_id", "key"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token pieces of every document, packed into training sequences."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, base_dir, "documents")
    base = scratch_path(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
