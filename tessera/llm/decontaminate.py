"""Finding benchmark items inside documents, tolerant of small edits.

An item with at most ``k`` edits keeps one of any ``k + 1`` pieces unchanged.  So every item is
cut into that many pieces, and where a piece stands in a text, the rest of the item is compared
to its left and right by edit distance: no place within the limit is missed, wherever it starts.
A count of the items' byte n-grams first rules out places that can't be within the allowed
distance, since every edit destroys at most ``GRAM`` of them.  Items too short to tell an edited
copy from chance must stand unedited, as whole words.
"""

from __future__ import annotations

from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import ASCII_LOWER, flat_text, mix, text_slices
from tessera.sources.tables import read_table

GRAM = 8
FOLD = ASCII_LOWER.copy()
FOLD[[9, 10, 11, 12, 13]] = 32
MIN_ITEM_BYTES = 40
IS_WORD = np.array([b < 128 and chr(b).isalnum() for b in range(256)])


def gram_hashes(data: np.ndarray, bits: int) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on, in ``[0, 2**bits)``."""
    wide = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, GRAM)).view("<u8").ravel()
    return ((wide * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)


def piece_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each position on; ``size`` is 8 to 16."""
    wide = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 8)).view("<u8").ravel()
    return mix(mix(wide[:len(data) - size + 1]) + wide[size - 8:])


def edit_distance_within(item: bytes, text: bytes, limit: int) -> tuple[int, int] | None:
    """Fewest edits from ``item`` to a prefix of ``text``, and that prefix's length; None beyond ``limit``.

    A column of the distance table is held as two bit vectors of its vertical differences, so
    each byte of ``text`` costs a few operations on whole columns.
    """
    n = len(item)
    if item == text[:n]:
        return 0, n
    full, last = (1 << n) - 1, 1 << (n - 1)
    where: dict[int, int] = {}
    for i, byte in enumerate(item):
        where[byte] = where.get(byte, 0) | 1 << i
    up, down, score = full, 0, n
    best = (n, 0)
    for j, byte in enumerate(text, 1):
        same = where.get(byte, 0)
        vertical = same | down
        diagonal = (((same & up) + up) ^ up) | same
        plus, minus = down | ~(diagonal | up) & full, up & diagonal
        score += bool(plus & last) - bool(minus & last)
        plus, minus = (plus << 1 | 1) & full, minus << 1 & full
        up, down = minus | ~(vertical | plus) & full, plus & vertical
        if score < best[0] or score == best[0] and abs(j - n) < abs(best[1] - n):
            best = score, j
    return best if best[0] <= limit else None


@dataclass
class ItemIndex:
    """Benchmark items with their n-gram bitmap and the sorted hashes of their pieces, by piece size."""
    ids: list
    texts: list[bytes]
    max_edit_share: float = 0.08

    def __post_init__(self):
        self.short = {}
        for i, t in enumerate(self.texts):
            if len(t) < MIN_ITEM_BYTES:
                self.short.setdefault(t.decode("latin-1"), []).append(i)
        self.finder = None
        if self.short:
            self.finder = ahocorasick.Automaton()
            for t, numbers in self.short.items():
                self.finder.add_word(t, (len(t), numbers))
            self.finder.make_automaton()
        total = sum(map(len, self.texts))
        self.bits = int(np.clip(np.ceil(np.log2(max(total, 1) * 16)), 16, 27))
        self.known = np.zeros(1 << self.bits, bool)
        for t in filter(lambda t: len(t) >= MIN_ITEM_BYTES, self.texts):
            self.known[gram_hashes(np.frombuffer(t, np.uint8), self.bits)] = True
        self.lengths = np.array([len(t) for t in self.texts], np.int64)
        self.edits = (self.lengths * self.max_edit_share).astype(np.int64)
        self.need = self.lengths - GRAM + 1 - self.edits * GRAM
        sizes = self.lengths // (self.edits + 1)
        self.classes = []
        long = self.lengths >= MIN_ITEM_BYTES
        for size in np.unique(sizes[long]).tolist():
            members = np.flatnonzero((sizes == size) & long)
            offsets = [np.arange(self.edits[i] + 1) * size for i in members]
            keys = np.concatenate([piece_hashes(np.frombuffer(self.texts[i], np.uint8), size)[o] for i, o in zip(members, offsets)])
            order = np.argsort(keys, kind="stable")
            held = np.zeros(1 << self.bits, bool)
            held[keys >> np.uint64(64 - self.bits)] = True
            self.classes.append((size, held, keys[order], np.repeat(members, self.edits[members] + 1)[order], np.concatenate(offsets)[order]))

    def find_short(self, data: np.ndarray, ends: np.ndarray):
        """Places of the short items: unedited, and not inside a longer ASCII word."""
        if not self.finder:
            return
        wordy = np.concatenate([IS_WORD[data], [False]])
        for last, (size, items) in self.finder.iter(data.tobytes().decode("latin-1")):
            start, end = last - size + 1, last + 1
            doc = int(np.searchsorted(ends, start, "right"))
            begin = int(ends[doc - 1]) if doc else 0
            if end <= ends[doc] and not (start > begin and wordy[start - 1] and wordy[start]) and not (end < ends[doc] and wordy[end] and wordy[last]):
                yield from ((i, start, size, 0) for i in items)

    def find(self, data: np.ndarray, ends: np.ndarray):
        """Matches ``(item number, start, length, edits)`` in folded text whose documents end at ``ends``."""
        yield from self.find_short(data, ends)
        if len(data) < MIN_ITEM_BYTES // 2 or not self.classes:
            return
        hits = np.concatenate([[0], np.cumsum(self.known[gram_hashes(data, self.bits)], dtype=np.int32)])
        first = np.concatenate([[0], ends[:-1]])
        exact = set()
        for size, held, keys, items, offsets in self.classes:
            found = piece_hashes(data, size)
            places = np.flatnonzero(held[found >> np.uint64(64 - self.bits)])
            for lo in range(0, len(places), 4096):
                at = places[lo:lo + 4096]
                left = np.searchsorted(keys, found[at], "left")
                times = np.searchsorted(keys, found[at], "right") - left
                piece = np.repeat(left - np.cumsum(times) + times, times) + np.arange(times.sum())
                at, item, offset = np.repeat(at, times), items[piece], offsets[piece]
                doc = np.searchsorted(ends, at, "right")
                begin = np.maximum(first[doc], at - offset - self.edits[item])
                end = np.minimum(ends[doc], at - offset + self.lengths[item] + self.edits[item])
                near = (at + size <= end) & (hits[np.maximum(end - GRAM + 1, 0)] - hits[np.minimum(begin, len(hits) - 1)] >= self.need[item])
                for p, i, o, d, a, b in zip(*(x[near].tolist() for x in (at, item, offset, doc, begin, end))):
                    if (d, i) in exact:
                        continue
                    text, limit = self.texts[i], int(self.edits[i])
                    before = edit_distance_within(text[:o][::-1], data[a:p][::-1].tobytes(), limit)
                    after = before and edit_distance_within(text[o + size:], data[p + size:b].tobytes(), limit - before[0])
                    if after:
                        edits = before[0] + after[0]
                        if edits == 0:
                            exact.add((d, i))
                        yield i, p - before[1], before[1] + size + after[1], edits


def _item_blocks(items: DataFrame, block_bytes: int):
    """The items in blocks of bounded size, each small enough to send to every task."""
    total, longest = items.agg(F.sum(F.octet_length("text")), F.max(F.octet_length("text"))).first()
    n = max(1, -(-(total or 0) // block_bytes))
    for b in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(n)) == b).collect()
        folded = [(r["item_id"], FOLD[np.frombuffer(r["text"].encode(), np.uint8)].tobytes().strip()) for r in rows]
        folded = [(i, t) for i, t in sorted(folded) if t]
        if folded:
            yield ItemIndex([i for i, _ in folded], [t for _, t in folded])


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               block_bytes: int = 4 << 20) -> DataFrame:
    """``(doc_id, item_id, start, length, edits)``: the closest place of every item found in every document.

    A place counts when at most 8 % of the item's bytes are edited; case and the kind of
    white space don't matter.  ``start`` and ``length`` are UTF-8 bytes.  Null or empty texts
    hold nothing.  Items under 40 bytes count only unedited and as whole words; places of longer
    ones may start anywhere, also inside a word or in text without spaces.  Of equally close
    places the first is given, and repeated documents each get their own rows.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    items = items.select("item_id", "text").where("item_id is not null and text is not null").dropDuplicates()
    schema = (f"doc_id {source.schema['doc_id'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}, "
              "start bigint, length bigint, edits int")
    names = ["doc_id", "item_id", "start", "length", "edits"]
    found = docs.sparkSession.createDataFrame([], schema)

    def search(index: ItemIndex):
        def run(batches):
            for batch in batches:
                data, offsets = flat_text(batch.column("text"))
                rows = {}
                for lo, hi in text_slices(offsets, 2 << 20):
                    part = FOLD[data[offsets[lo]:offsets[hi]]]
                    for item, start, length, edits in index.find(part, offsets[lo + 1:hi + 1] - offsets[lo]):
                        at = start + offsets[lo]
                        doc = int(np.searchsorted(offsets, at, "right")) - 1
                        place = (edits, int(at - offsets[doc]), length)
                        rows[doc, item] = min(place, rows.get((doc, item), place))
                order = sorted(rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array([d for d, _ in order], pa.int64())),
                     pa.array([index.ids[i] for _, i in order], pa.int64() if all(isinstance(i, int) for i in index.ids) else None),
                     pa.array([rows[k][1] for k in order], pa.int64()), pa.array([rows[k][2] for k in order], pa.int64()),
                     pa.array([rows[k][0] for k in order], pa.int32())], names=names)
        return run

    for index in _item_blocks(items, block_bytes):
        found = found.unionByName(source.mapInArrow(search(index), schema))
    return found


def find_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
