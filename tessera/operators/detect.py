"""Malware features from file bytes: header fields, printable strings and class-exclusive tokens.

Files are read as bytes (``binaryFile``) and never executed.  Bytes are decoded one to one
(ISO-8859-1), runs of at least ``min_run`` printable ASCII characters are the strings, and
tokens of at least ``min_token`` letters, digits or underscores are taken from them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.executables import ELF_FEATURES, PE_FEATURES, elf_features, pe_features

PRINTABLE_RUN = "[\\x20-\\x7e]{%d,}"


def _header_table(files: DataFrame, magic: bytes, names: list[str], read) -> DataFrame:
    """``(path, valid, <names>)`` for every file that starts with ``magic``; invalid files have null features."""
    def run(batches):
        for batch in batches:
            rows = [read(np.frombuffer(c.as_buffer(), np.uint8)) for c in batch.column("content")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("path"), pa.array([r is not None for r in rows], pa.bool_()), *[pa.array([r and r[n] for r in rows], pa.int64()) for n in names]],
                names=["path", "valid", *names])

    chosen = files.where(F.substring("content", 1, len(magic)) == F.lit(magic)).select("path", "content")
    return chosen.mapInArrow(run, "path string, valid boolean, " + ", ".join(f"{n} bigint" for n in names))


def pe_feature_table(files: DataFrame) -> DataFrame:
    """Header fields, packer flag and import counts of every Windows executable among ``(path, content)`` rows.

    Files that are cut off or have broken headers keep their row, with ``valid`` false.  An
    import table that can't be read counts as empty.
    """
    return _header_table(files, b"MZ", PE_FEATURES, pe_features)


def elf_feature_table(files: DataFrame) -> DataFrame:
    """Header fields, segment and section totals and dynamic symbols of every ELF file; invalid files keep their row."""
    return _header_table(files, b"\x7fELF", ELF_FEATURES, elf_features)


def string_tokens(files: DataFrame, min_run: int = 10, min_token: int = 3) -> DataFrame:
    """``(path, token, n)`` per file and distinct lower-case token of its printable strings."""
    text = F.lower(F.decode(F.col("content"), "ISO-8859-1"))
    runs = F.regexp_extract_all(text, F.lit(PRINTABLE_RUN % min_run), 0)
    toks = F.flatten(F.transform(runs, lambda r: F.regexp_extract_all(r, F.lit("[a-z0-9_]{%d,}" % min_token), 0)))
    return (files.select("path", F.explode(toks).alias("token"))
            .groupBy("path", "token").agg(F.count(F.lit(1)).alias("n")))


def exclusive_tokens(tokens: DataFrame, labels: DataFrame, positive: str = "malware", k: int = 40) -> list[str]:
    """The ``k`` tokens that occur most often in positive files and in no other file of ``(path, label)`` rows."""
    per = tokens.join(labels.select("path", (F.col("label") == positive).alias("__positive")), "path").groupBy("token").agg(
        F.sum("n").alias("n"), F.every("__positive").alias("exclusive"))
    return [r["token"] for r in per.where("exclusive").orderBy(F.desc("n"), "token").limit(k).collect()]


def binary_string_features(files: DataFrame, positive: str = "malware", k: int = 40) -> DataFrame:
    """``(path, label, is_train, token_counts)`` per file: how often it holds each class-exclusive token.

    The tokens are chosen from files with ``is_train`` only.  ``token_counts`` maps each of
    them, most frequent first, to its count in the file, 0 included.
    """
    tokens = string_tokens(files)
    chosen = exclusive_tokens(tokens, files.where("is_train"), positive, k)
    counts = tokens.where(F.col("token").isin(chosen)).groupBy("path").agg(
        F.map_from_entries(F.collect_list(F.struct("token", "n"))).alias("found"))
    every = F.array(*[F.lit(t) for t in chosen]).cast("array<string>")
    return files.select("path", "label", "is_train").join(counts, "path", "left").select(
        "path", "label", "is_train", F.map_from_arrays(every, F.transform(every, lambda t: F.coalesce(F.col("found")[t], F.lit(0)))).alias("token_counts"))
