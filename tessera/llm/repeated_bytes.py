"""Removal of long passages that occur more than once in a corpus.

A byte is removed when some string of ``WINDOW`` bytes covers it and also starts elsewhere.
Every such string holds an anchor: the ``GRAM`` bytes with the least hash in it, so equal
strings have equal anchors.  The text around an anchor is its context.

* Contexts that occur twice are repeated as a whole, which their hashes show.
* Contexts that only share half of their surroundings are cut at the edge of a repeat.  Their
  suffixes are sorted column by column from the right: each round inserts one symbol of every
  context, which updates the order of all suffixes and the common prefixes of neighbours.  A
  suffix that shares ``WINDOW`` bytes with a neighbour starts a repeated string.

Sorting touches only contexts with an equal neighbourhood, in key ranges of bounded size that
Spark spreads and sorts, so no task holds the corpus.  Where very many different contexts share
a half, as around a passage that stands in many texts, Spark counts their strings of ``WINDOW``
bytes instead, which adds up before the shuffle.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import flat_text, group_count, in_bitmap, join_bytes, key_bitmap, mix, prefix_hashes, random_group, spread_by_key, text_slices
from tessera.session import scratch_path
from tessera.sources.tables import read_table

WINDOW = 200
GRAM = 32
SIDE = (WINDOW - GRAM) // 2
REACH = WINDOW - GRAM
WIDTH = REACH + WINDOW
OUTSIDE = 256


def sliding(values: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` (minimum or maximum) over every ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values = best(values[:-span], values[span:])
        span *= 2
    return best(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def find_anchors(data: np.ndarray, offsets: np.ndarray):
    """Anchors of all texts: position, context range, context hash, and the keys of its left and right half.

    A half that the text's end cuts short has key 0: no repeated string can need it.
    """
    if len(data) < WINDOW:
        return [np.empty(0, np.int64)] * 3 + [np.empty(0, np.uint64)] * 3
    sums, inverse = prefix_hashes(data)
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * inverse[:len(data) - GRAM + 1]) | np.uint64(1)
    least = sliding(grams, REACH + 1, np.minimum)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        least[max(a, b - WINDOW + 1):b] = 0
    edge = np.zeros(REACH, np.uint64)
    at = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), REACH + 1, np.maximum) == grams)
    text = np.searchsorted(offsets, at, "right") - 1
    begin, end = np.maximum(at - REACH, offsets[text]), np.minimum(at + WINDOW, offsets[text + 1])

    def hashed(a, b, salt):
        return mix((sums[b] - sums[a]) * inverse[a] + np.uint64(salt))
    context = mix(hashed(begin, end, 3) + (at - begin).astype(np.uint64) * np.uint64(1024) + (end - at).astype(np.uint64))
    left = np.where(at - begin >= SIDE, hashed(np.maximum(at - SIDE, 0), at + GRAM, 5), np.uint64(0))
    right = np.where(end - at >= GRAM + SIDE, hashed(at, np.minimum(at + GRAM + SIDE, len(data)), 7), np.uint64(0))
    return at, begin, end, context, left, right


def among(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``known``."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values if len(known) else np.zeros(len(values), bool)


def crowded_windows(data: np.ndarray, offsets: np.ndarray, anchors, crowded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each string of ``WINDOW`` bytes that holds a crowded half, once per start."""
    at, _, _, _, left, right = anchors
    change = np.zeros(len(data) + 1, np.int32)
    for keys, first, last in ((left, REACH, SIDE), (right, SIDE, 0)):
        places = at[(keys > 0) & in_bitmap(crowded, keys)]
        np.add.at(change, np.maximum(places - first, 0), 1)
        np.add.at(change, places - last + 1, -1)
    starts = np.flatnonzero(np.cumsum(change[:-1]) > 0)
    starts = starts[starts + WINDOW <= offsets[np.searchsorted(offsets, starts, "right")]]
    if len(starts) == 0:
        return starts, np.empty(0, np.uint64)
    sums, inverse = prefix_hashes(data)
    return starts, mix((sums[starts + WINDOW] - sums[starts]) * inverse[starts])


def _emit_keys(n_parts: int):
    def run(batches):
        for batch in batches:
            data, offsets = flat_text(batch.column("text"))
            groups = batch.column("text_group").to_numpy(zero_copy_only=False)
            found = []
            for lo, hi in text_slices(offsets, 1 << 20):
                part = offsets[lo:hi + 1] - offsets[lo]
                at, _, _, context, left, right = find_anchors(data[offsets[lo]:offsets[hi]], part)
                group = groups[lo:hi][np.searchsorted(part, at, "right") - 1]
                found += [(left[left > 0], context[left > 0], group[left > 0]), (right[right > 0], context[right > 0], group[right > 0])]
            keys, contexts, group = (np.concatenate([f[k] for f in found]) if found else np.empty(0, np.uint64) for k in range(3))
            rows = list(spread_by_key(keys, n_parts, keys, contexts, group.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), *[pa.binary()] * 3))],
                                             names=["part", "keys", "contexts", "groups"])
    return run


def _sample_keys(share: int):
    """One in ``share`` of the keys with their contexts."""
    def run(batches):
        for batch in batches:
            keys, contexts = join_bytes(batch.column("keys"), np.int64), join_bytes(batch.column("contexts"), np.int64)
            picked = mix(contexts.view(np.uint64) + np.arange(len(keys), dtype=np.uint64)) % np.uint64(share) == 0
            yield pa.RecordBatch.from_arrays([pa.array(keys[picked]), pa.array(contexts[picked])], names=["key", "context"])
    return run


def find_crowds(keys: DataFrame, crowd: int) -> tuple[np.ndarray, np.ndarray]:
    """A bitmap of the keys that about ``crowd`` different contexts share, and the contexts that occur so often.

    Both come from a sample.  It only decides how a key is handled, not what is found.
    """
    share = max(1, crowd // 128)
    least = max(3, crowd // share)
    sample = keys.mapInArrow(_sample_keys(share), "key bigint, context bigint")
    crowded = key_bitmap(sample.distinct().groupBy("key").count().where(F.col("count") >= least), "key")
    frequent = sample.groupBy("context").count().where(F.col("count") >= least).select("context").collect()
    return crowded, np.sort(np.array([r[0] for r in frequent], np.int64).view(np.uint64))


def _thin_keys(n_parts: int, crowded: np.ndarray, frequent: np.ndarray):
    """The keys without crowded ones, and with frequent contexts once per batch."""
    def run(batches):
        for batch in batches:
            keys, contexts = join_bytes(batch.column("keys"), np.uint64), join_bytes(batch.column("contexts"), np.uint64)
            groups = join_bytes(batch.column("groups"), np.int32)
            often = among(frequent, contexts)
            kept = ~often
            places = np.flatnonzero(often)
            kept[places[np.unique(mix(keys[places] ^ contexts[places]), return_index=True)[1]]] = True
            kept &= ~in_bitmap(crowded, keys)
            rows = list(spread_by_key(keys[kept], n_parts, keys[kept], contexts[kept], groups[kept]))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), *[pa.binary()] * 3))],
                                             names=["part", "keys", "contexts", "groups"])
    return run


def _emit_windows(crowded: np.ndarray):
    """Hashes of the strings around crowded halves, with their number in each text group."""
    def run(batches):
        for batch in batches:
            data, offsets = flat_text(batch.column("text"))
            groups = batch.column("text_group").to_numpy(zero_copy_only=False)
            for lo, hi in text_slices(offsets, 1 << 20):
                part, piece = offsets[lo:hi + 1] - offsets[lo], data[offsets[lo]:offsets[hi]]
                starts, windows = crowded_windows(piece, part, find_anchors(piece, part), crowded)
                group = groups[lo:hi][np.searchsorted(part, starts, "right") - 1]
                order = np.lexsort((group, windows))
                windows, group = windows[order], group[order]
                heads = np.flatnonzero(np.concatenate([[True], (windows[1:] != windows[:-1]) | (group[1:] != group[:-1])])[:len(windows)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(windows[heads].view(np.int64)), pa.array(group[heads].astype(np.int64)), pa.array(np.diff(np.append(heads, len(windows))))],
                    names=["window", "text_group", "n"])
    return run


def _pack_windows(batches):
    for batch in batches:
        rows = list(spread_by_key(batch.column("text_group").to_numpy().astype(np.uint64), 1 << 31, batch.column("window").to_numpy()))
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.binary()))],
                                         names=["text_group", "windows"])


def repeated_windows(rows: DataFrame, crowded: np.ndarray) -> DataFrame:
    """Hashes of the strings around crowded halves that occur twice, for each text group that holds them."""
    return (rows.select("text", "text_group").mapInArrow(_emit_windows(crowded), "window bigint, text_group bigint, n bigint")
            .groupBy("window", "text_group").agg(F.sum("n").alias("n"))
            .groupBy("window").agg(F.sum("n").alias("n"), F.collect_list("text_group").alias("text_groups")).where("n > 1")
            .select(F.explode("text_groups").alias("text_group"), "window").mapInArrow(_pack_windows, "text_group bigint, windows binary"))


def _classify(table: pa.Table) -> pa.Table:
    """Contexts that occur twice, for each text group that holds them, and those that share a key with another."""
    keys, contexts = join_bytes(table.column("keys"), np.uint64), join_bytes(table.column("contexts"), np.uint64)
    groups = join_bytes(table.column("groups"), np.int32)
    order = np.lexsort((groups, contexts, keys))
    keys, contexts, groups = keys[order], contexts[order], groups[order]
    new_key = np.concatenate([[True], keys[1:] != keys[:-1]])
    new_context = new_key | np.concatenate([[True], contexts[1:] != contexts[:-1]])
    heads = np.flatnonzero(new_context)
    times = np.diff(np.append(heads, len(keys)))
    once_each = new_context | np.concatenate([[True], groups[1:] != groups[:-1]])
    whole = once_each & np.repeat(times > 1, times)
    starts = np.flatnonzero(new_key[heads])
    variants = np.diff(np.append(starts, len(heads)))
    mixed = np.flatnonzero(np.repeat(variants > 1, variants))
    rows = [(g, c, None) for g, c in spread_by_key(groups[whole].astype(np.uint64), 1 << 31, contexts[whole])]
    rows.append((-1, None, mix(keys[heads[mixed]] ^ contexts[heads[mixed]]).tobytes()))
    return pa.table([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.binary(), pa.binary()))],
                    names=["text_group", "whole", "mixed"])


def _unpack(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(join_bytes(batch.column("mixed"), np.int64))], names=["entry"])


def _emit_contexts(bitmap: np.ndarray, n_parts: int, crowded: np.ndarray, frequent: np.ndarray):
    """The bytes of contexts that must be compared, with their place around the anchor.

    Frequent contexts go as a whole, so they only serve the others' comparison, in group -1.
    """
    def run(batches):
        for batch in batches:
            data, offsets = flat_text(batch.column("text"))
            groups = batch.column("text_group").to_numpy(zero_copy_only=False)
            for lo, hi in text_slices(offsets, 1 << 20):
                rows = {}
                part, piece = offsets[lo:hi + 1] - offsets[lo], data[offsets[lo]:offsets[hi]]
                at, begin, end, context, left, right = find_anchors(piece, part)
                group = np.where(among(frequent, context), -1, groups[lo:hi][np.searchsorted(part, at, "right") - 1])
                for keys in (left, right):
                    for i in np.flatnonzero((keys > 0) & ~in_bitmap(crowded, keys) & in_bitmap(bitmap, mix(keys ^ context))):
                        row = (int(keys[i] % np.uint64(n_parts)), int(context[i].view(np.int64)), int(group[i]))
                        if row not in rows:
                            rows[row] = (*row, int(at[i] - begin[i]), piece[begin[i]:end[i]].tobytes())
                rows = list(rows.values())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                    names=["part", "context", "text_group", "before", "bytes"])
    return run


def repeated_starts(columns: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """``out[t, i]``: whether row ``i``'s ``window`` symbols from column ``t`` on equal another row's there.

    ``columns`` is the transposed collection (one row of it per column).  Going from the last
    column to the first, a stable sort by the inserted symbol keeps all suffixes in order, and
    neighbours with the same symbol share one more than the least prefix between them before.
    """
    width, n = columns.shape
    order, common = np.arange(n), np.zeros(n, np.int16)
    out = np.zeros((width - window + 1, n), bool)
    for t in range(width - 1, -1, -1):
        symbols = columns[t][order]
        moved = np.argsort(symbols, kind="stable")
        order, symbols = order[moved], symbols[moved]
        levels = [common]
        while 2 << (len(levels) - 1) <= n:
            step = 1 << (len(levels) - 1)
            levels.append(np.minimum(levels[-1][:-step], levels[-1][step:]))
        after, same = np.zeros(n, np.int16), np.flatnonzero(symbols[1:] == symbols[:-1]) + 1
        low, high = moved[same - 1] + 1, moved[same]
        level = np.frexp(high - low + 1)[1] - 1
        for k in np.unique(level):
            at = level == k
            after[same[at]] = np.minimum(levels[k][low[at]], levels[k][high[at] - (1 << int(k)) + 1]) + 1
        common = after
        if t < len(out):
            equal = common >= window
            out[t, order] = equal | np.append(equal[1:], False)
    return out


def _sort_contexts(table: pa.Table) -> pa.Table:
    """Repeated stretches of each context, as offsets from its start, for each text group that holds it."""
    contexts = table.column("context").to_numpy()
    _, first, inverse = np.unique(contexts, return_index=True, return_inverse=True)
    before = table.column("before").to_numpy()[first]
    texts = table.column("bytes").take(pa.array(first)).to_pylist()
    columns = np.full((len(first), WIDTH), OUTSIDE, np.uint16)
    for i, text in enumerate(texts):
        shift = REACH - before[i]
        columns[i, shift:shift + len(text)] = np.frombuffer(text, np.uint8)
    inside = np.array([[REACH - b, REACH - b + len(t)] for b, t in zip(before, texts)]).reshape(-1, 2)
    found = repeated_starts(np.ascontiguousarray(columns.T)).T
    starts = np.arange(found.shape[1])
    found &= (starts >= inside[:, :1]) & (starts + WINDOW <= inside[:, 1:])
    edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, begin = np.nonzero(edges == 1)
    end = np.nonzero(edges == -1)[1] - 1 + WINDOW
    shift = inside[row, 0]
    held = np.argsort(inverse, kind="stable")
    sizes = np.bincount(inverse, minlength=len(first))
    stop = np.cumsum(sizes)
    picks = np.repeat(np.arange(len(row)), sizes[row])
    within = np.arange(len(picks)) - np.repeat(np.cumsum(sizes[row]) - sizes[row], sizes[row])
    source = held[(stop - sizes)[row[picks]] + within]
    return pa.table([table.column("text_group").take(pa.array(source)), pa.array(contexts[source]), pa.array((begin - shift)[picks].astype(np.int32)),
                     pa.array((end - shift)[picks].astype(np.int32))], names=["text_group", "context", "begin", "end"])


def _cut(keep_text: bool, crowded: np.ndarray, frequent: np.ndarray):
    def run(key: tuple[pa.Scalar, ...], docs: pa.Table, notes: pa.Table) -> pa.Table:
        whole = np.unique(np.concatenate([join_bytes(notes.column("whole").drop_null(), np.uint64), frequent]))
        windows = np.unique(join_bytes(notes.column("windows").drop_null(), np.uint64))
        edges = notes.filter(pa.compute.is_valid(notes.column("context")))
        contexts = edges.column("context").to_numpy().view(np.uint64)
        order = np.argsort(contexts, kind="stable")
        contexts, begins, ends = contexts[order], edges.column("begin").to_numpy()[order], edges.column("end").to_numpy()[order]
        data, offsets = flat_text(docs.column("text"))
        rows = []
        for lo, hi in text_slices(offsets, 1 << 20):
            part, piece = offsets[lo:hi + 1] - offsets[lo], data[offsets[lo]:offsets[hi]]
            anchors = find_anchors(piece, part)
            _, begin, end, context, _, _ = anchors
            change = np.zeros(len(piece) + 1, np.int32)
            full = among(whole, context)
            np.add.at(change, begin[full], 1)
            np.add.at(change, end[full], -1)
            left, right = np.searchsorted(contexts, context, "left"), np.searchsorted(contexts, context, "right")
            for i in np.flatnonzero(right > left):
                np.add.at(change, begin[i] + begins[left[i]:right[i]], 1)
                np.add.at(change, begin[i] + ends[left[i]:right[i]], -1)
            if len(windows):
                starts, hashes = crowded_windows(piece, part, anchors, crowded)
                starts = starts[among(windows, hashes)]
                change[starts] += 1
                change[starts + WINDOW] -= 1
            removed = np.cumsum(change[:-1]) > 0
            for a, b in zip(part[:-1].tolist(), part[1:].tolist()):
                gone = removed[a:b]
                kept = piece[a:b][~gone].tobytes()
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((b - a, int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept if keep_text else None))
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        return pa.table([docs.column("doc_id"), *(pa.array([r[k] for r in rows], t) for k, t in enumerate(types))],
                        names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
    return run


def differing_contexts(rows: DataFrame, n_parts: int, crowd: int) -> tuple[DataFrame, DataFrame, np.ndarray, np.ndarray]:
    """Notes on repeated contexts, the contexts to compare by ``part``, and what ``find_crowds`` gives."""
    spark = rows.sparkSession
    base = scratch_path(spark, "repeated_bytes")
    schema = "part bigint, keys binary, contexts binary, groups binary"
    rows.select("text", "text_group").mapInArrow(_emit_keys(n_parts), schema).write.parquet(f"{base}/keys")
    keys = spark.read.parquet(f"{base}/keys")
    crowded, frequent = find_crowds(keys, crowd)
    (keys.mapInArrow(_thin_keys(n_parts, crowded, frequent), schema)
     .groupBy("part").applyInArrow(_classify, "text_group bigint, whole binary, mixed binary").write.parquet(f"{base}/notes"))
    notes = spark.read.parquet(f"{base}/notes")
    mixed = notes.where("mixed is not null").select("mixed").mapInArrow(_unpack, "entry bigint")
    n_ranges = max(1, -(-mixed.count() // 20_000))
    contexts = rows.select("text", "text_group").mapInArrow(
        _emit_contexts(key_bitmap(mixed, "entry"), n_ranges, crowded, frequent),
        "part bigint, context bigint, text_group bigint, before int, bytes binary")
    return notes.where("whole is not null").select("text_group", "whole"), contexts, crowded, frequent


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_bytes: int = 16 << 20,
                   keep_text: bool = True, crowd: int = 2048) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept)`` for every row; ``kept`` is null unless asked for.

    Texts count as UTF-8 bytes, null as empty.  Every occurrence of a repeated string goes, the
    first one too, also within one text and between repeated rows.  Halves that about ``crowd``
    different contexts share are counted rather than sorted; the result is the same.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    n_parts = group_count(rows, "text", part_bytes)
    rows = rows.withColumn("text_group", random_group(n_parts, "doc_id", "text").cast("bigint"))
    notes, contexts, crowded, frequent = differing_contexts(rows, n_parts, crowd)
    edges = contexts.groupBy("part").applyInArrow(_sort_contexts, "text_group bigint, context bigint, begin int, end int").where("text_group >= 0")
    notes = notes.unionByName(edges, allowMissingColumns=True)
    if crowded.any():
        notes = notes.unionByName(repeated_windows(rows, crowded), allowMissingColumns=True)
    else:
        notes = notes.withColumn("windows", F.lit(None).cast("binary"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    found = rows.groupBy("text_group").cogroup(notes.groupBy("text_group")).applyInArrow(
        _cut(keep_text, crowded, frequent), f"doc_id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
    return found


def cut_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes or more that occur elsewhere."""
    return remove_repeats(read_table(spark, base_dir, "documents"), keep_text=False).drop("kept")
