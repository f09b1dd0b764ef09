"""Packing tokenised documents into fixed-length training sequences.

Documents are dealt into random groups.  Inside a group every document is cut into full
sequences and a remainder, and the remainders are placed first-fit decreasing: a tournament
tree over the bins' free room finds the first bin that still fits in logarithmic time.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import group_count, random_group
from tessera.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MARKER = "<|endoftext|>"
MARKER_ID = 50256
END_ID = 1
PIECE_SCHEMA = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


class PieceCache(dict):
    """Token ids of each pre-token as little-endian 32-bit bytes, encoded once and then looked up."""

    def __init__(self, rank_file: str, limit: int = 400_000):
        import base64

        import tiktoken
        with open(rank_file, "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self.encode = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.limit = limit

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        ids = np.array(self.encode(piece), "<u4").tobytes()
        self[piece] = ids
        return ids


def make_encoder(tokenizer_dir: str):
    """A function from text to its token ids as bytes; the end-of-text marker written in a text is one id."""
    import regex
    cache = PieceCache(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    split = regex.compile(SPLIT_PATTERN).findall
    marker = np.array([MARKER_ID], "<u4").tobytes()

    def encode(text: str) -> bytes:
        return marker.join(b"".join(map(cache.__getitem__, split(part))) for part in text.split(MARKER))
    return encode


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each size (all at most ``capacity``); ties keep their order."""
    n = len(sizes)
    width = 1
    while width < max(n, 1):
        width *= 2
    room = [capacity] * (2 * width)
    bins, offsets = np.empty(n, np.int64), np.empty(n, np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[i]), 1
        while node < width:
            node *= 2
            if room[node] < size:
                node += 1
        bins[i], offsets[i] = node - width, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack_documents(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text",
                   sequence_length: int = 2048, group_bytes: int = 8 << 20) -> DataFrame:
    """One row per piece: the document, where the piece starts in it, and its sequence and offset there.

    A null text counts as empty and packs as its end token alone; repeated rows are packed
    each on their own.  Texts longer than a sequence are cut into several pieces, whatever their
    length.  An empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    n_groups = group_count(rows, "text", group_bytes)
    rows = rows.withColumn("pack_group", random_group(n_groups, "doc_id", "text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    encoders = {}

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        if "encode" not in encoders:
            encoders["encode"] = make_encoder(tokenizer_dir)
        encode, end = encoders["encode"], np.array([END_ID], "<u4").tobytes()
        rows_of, pieces, tails, n_full = [], [], [], 0
        base = key[0].as_py() << 32
        for row, text in enumerate(table.column("text").to_pylist()):
            ids = encode(text or "") + end
            total = len(ids) // 4
            for start in range(0, total, sequence_length):
                length = min(sequence_length, total - start)
                if length == sequence_length:
                    n_full += 1
                else:
                    tails.append(len(pieces))
                rows_of.append(row)
                pieces.append([start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), total, base + n_full - 1, 0])
        bins, offsets = first_fit_decreasing(np.array([pieces[i][1] for i in tails], np.int64), sequence_length)
        for i, b, o in zip(tails, bins.tolist(), offsets.tolist()):
            pieces[i][4:] = [base + n_full + b, o]
        columns = np.array(pieces, np.int64).reshape(-1, 6).T
        return pa.table([table.column("doc_id").take(pa.array(rows_of, pa.int64())), *map(pa.array, columns)],
                        names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return rows.groupBy("pack_group").applyInArrow(pack, f"doc_id {id_type}, {PIECE_SCHEMA}")


def pack_corpus(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document packed into sequences of 2,048 tokens; the tokenizer folder defaults to TOKENIZER_DIR."""
    return pack_documents(read_table(spark, base_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
