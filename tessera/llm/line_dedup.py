"""Removal of boilerplate lines that spread over many sites.

A HyperLogLog sketch per line hash counts the distinct sites that hold the line; sketches
merge in the aggregation, so a line in every document costs no more than any other.  Lines
whose estimate lies near the limit get an exact distinct count.  Lines at or above the limit
are removed from every document but the first that holds them, so no content is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.joins import bounded_broadcast
from tessera.session import scratch_path
from tessera.sources.tables import read_table

#: A line in 20 documents reaches this many sites even where one site holds a third of all documents.
MIN_SITES = 5


def _line_hashes(text):
    return F.transform(F.split(text, "\n"), lambda line: F.when(F.trim(line) != "", F.xxhash64(line)))


def spread_lines(lines: DataFrame, min_sites: int, band: float = 0.25, sketch_bits: int = 10) -> DataFrame:
    """``(line, first_doc)`` of the lines on at least ``min_sites`` sites; ``lines`` has ``line, doc, site``.

    ``band`` is the relative distance from the limit within which the estimate is replaced
    by an exact count; it must exceed the sketch's error (about 3 % at 10 bits).
    """
    path = scratch_path(lines.sparkSession, "spread_lines")
    lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(sketch_bits))).alias("sites"), F.min("doc").alias("first_doc")).where(
        F.col("sites") >= min_sites * (1 - band)).write.parquet(path)
    estimated = lines.sparkSession.read.parquet(path)
    near = estimated.where(F.col("sites") <= min_sites * (1 + band)).select("line", "first_doc")
    exact = (lines.join(bounded_broadcast(near), "line").groupBy("line", "first_doc", "site").count()
             .groupBy("line", "first_doc").agg(F.count("site").alias("sites")).where(F.col("sites") >= min_sites))
    return estimated.where(F.col("sites") > min_sites * (1 + band)).select("line", "first_doc").unionByName(exact.select("line", "first_doc"))


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, id_col: str = "doc_id", text_col: str = "text",
                       site_col: str = "source") -> DataFrame:
    """All rows and columns of ``docs`` with boilerplate lines cut from the text, plus ``lines_removed``.

    A null site counts as no site; blank lines always stay; a null text stays null.  Rows that
    agree in identifier and text are one document here.  A document whose every line is
    boilerplate kept elsewhere is left with an empty text.
    """
    spark = docs.sparkSession
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    path = scratch_path(spark, "document_lines")
    docs.select(key.alias("doc"), F.xxhash64(site_col).alias("hash"), F.col(site_col).isNotNull().alias("known"),
                F.explode(F.array_distinct(_line_hashes(F.col(text_col)))).alias("line")).where("line is not null").select(
        "doc", F.when(F.col("known"), F.col("hash")).alias("site"), "line").write.parquet(path)
    lines = spark.read.parquet(path)
    cut_col = "cut"
    while cut_col in docs.columns:
        cut_col += "_"
    spread = spread_lines(lines, min_sites)
    spread.write.parquet(f"{path}_spread")
    cut = (lines.join(bounded_broadcast(spark.read.parquet(f"{path}_spread")), "line").where(~F.col("doc").eqNullSafe(F.col("first_doc")))
           .groupBy("doc").agg(F.collect_set("line").alias(cut_col)))
    joined = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("row"), key.alias("doc")).alias("d").join(
        cut.alias("c"), F.col("d.doc").eqNullSafe(F.col("c.doc")), "left").select("row", cut_col)
    kept = F.filter(F.split(F.col("row")[text_col], "\n"), lambda line: (F.trim(line) == "") | ~F.array_contains(cut_col, F.xxhash64(line)))
    text = F.when(F.col(cut_col).isNull(), F.col("row")[text_col]).otherwise(F.array_join(kept, "\n"))
    removed = F.when(F.col(cut_col).isNull(), 0).otherwise(F.size(F.split(F.col("row")[text_col], "\n")) - F.size(kept))
    return joined.select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns],
                         removed.cast("bigint").alias("lines_removed"))


def clean_document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without its boilerplate lines: ``doc_id, text, source, lines_removed``."""
    return remove_boilerplate(read_table(spark, base_dir, "documents").select("doc_id", "text", "source"))
