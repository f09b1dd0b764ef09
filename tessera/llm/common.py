"""Helpers shared by the corpus operators: flat text buffers, stable row hashes, bounded samples."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import bounded_broadcast

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Random value of each byte, and the odd factor whose powers weigh its place in a word.
BYTE_VALUES = np.random.default_rng(2024).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
PLACE = 0x9E3779B97F4A7C15
BITMAP_BITS = 25


def id_remainder(column: str, modulus: int) -> Column:
    """crc32 of an identifier written as text, modulo ``modulus``; a null identifier counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % modulus


def flat_text(column) -> tuple[np.ndarray, np.ndarray]:
    """All texts of an Arrow column as one byte array and their ``n + 1`` offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def byte_texts(column) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null counts as empty."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


def group_count(docs: DataFrame, text_col: str, group_bytes: int) -> int:
    """How many groups of about ``group_bytes`` of text the table needs (one cheap aggregate)."""
    total = docs.agg(F.sum(F.octet_length(text_col) + F.lit(16))).first()[0] or 0
    return max(1, -(-total // group_bytes))


def random_group(n: int, *columns: str, seed: int = 17) -> Column:
    """A seeded pseudo-random group in ``[0, n)`` that depends on the row's values only."""
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in columns]), F.lit(n)).cast("int")


def bounded_sample(rows: DataFrame, id_col: str, class_col: str, max_rows: int, seed: int = 29) -> DataFrame:
    """About ``max_rows`` rows, spread evenly over the classes and chosen by a seeded hash of the identifier."""
    counts = rows.where(F.col(class_col).isNotNull()).groupBy(F.col(class_col).alias("__class")).agg(F.count(class_col).alias("__rows"))
    share = max(1, max_rows // max(1, counts.count()))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1_000_000))
    return rows.join(bounded_broadcast(counts), F.col(class_col) == F.col("__class")).where(
        bucket < F.floor(F.lit(1_000_000 * share) / F.col("__rows"))).select(*[rows[c] for c in rows.columns])


def text_slices(offsets: np.ndarray, limit: int = 4 << 20):
    """Ranges of texts of about ``limit`` bytes together, so array work needs bounded memory."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
        yield lo, min(hi, n)
        lo = hi


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so their high and low bits are equally random."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int, kept={}) -> np.ndarray:
    if len(kept.get(base, ())) < n:
        factors = np.full(max(n, 1 << 20), base, np.uint64)
        factors[:1] = 1
        kept[base] = np.multiply.accumulate(factors)
    return kept[base][:n]


def prefix_hashes(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> tuple[np.ndarray, np.ndarray]:
    """Running sums and inverse weights: ``(sums[b] - sums[a]) * inverse[a]`` identifies bytes ``a`` to ``b``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _powers(PLACE, len(data)), out=sums[1:])
    return sums, _powers(pow(PLACE, -1, 1 << 64), len(data) + 1)


def word_spans(low: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word: a run without ASCII white space that stays inside its text."""
    inside = ~IS_SPACE[low]
    edge = np.zeros(len(low) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | np.concatenate([[True], ~inside[:-1]])))
    return starts, np.flatnonzero(inside & (edge[1:] | np.concatenate([~inside[1:], [True]]))) + 1


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word with A-Z lower-cased, and the number of each text's first word."""
    low = ASCII_LOWER[data]
    starts, ends = word_spans(low, offsets)
    sums, inverse = prefix_hashes(low)
    return mix((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, offsets)


def spread_by_key(keys: np.ndarray, n: int, *columns: np.ndarray):
    """``(part, columns...)`` for each non-empty part of ``keys % n``, every column as bytes."""
    part = (keys % np.uint64(n)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    part = part[order]
    cuts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])) if len(part) else []
    columns = [c[order] for c in columns]
    for a, b in zip(cuts, [*cuts[1:], len(part)]):
        yield int(part[a]), *(c[a:b].tobytes() for c in columns)


def join_bytes(column, dtype) -> np.ndarray:
    """The arrays packed in a binary column, one after another."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def key_bitmap(keys: DataFrame, column: str, bits: int = BITMAP_BITS) -> np.ndarray:
    """A bitmap of fixed size over the keys' leading bits: it lets all keys through, and few others."""
    slot = F.shiftrightunsigned(F.col(column), 64 - bits)
    rows = (keys.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number(F.col("slot") + 1).alias("block"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col("slot") + 1)).alias("map")))
    out = np.zeros((1 << bits) // 8, np.uint8)
    for r in rows.toLocalIterator():
        out[(r["block"] - 1) * 4096:r["block"] * 4096] = np.frombuffer(bytes(r["map"]), np.uint8)
    return out


def in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be among those of ``key_bitmap``."""
    slot = (keys >> np.uint64(64 - int(len(bitmap) * 8 - 1).bit_length())).astype(np.int64)
    return ((bitmap[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1).astype(bool)
