"""Exact similarity join of documents on their sets of word n-grams.

Two sets with Jaccard similarity of at least ``NEED / OF`` differ in few elements.  The hash
universe is cut into segments, their number set by the sets' size band: since each differing
element spoils at most one segment, similar sets agree on many whole segments.  A document
that shares too few segments with anybody therefore has no partner and drops out at once.
The others look for partners through their cheapest segments only: as many as guarantee that
one of them is unspoiled, taken in order of how many documents share them.  Candidates are
verified on the whole sets.  Large groups of near copies grow together by a few turns of one
candidate per set, first the most typical one of its neighbours.  Sets that still share a segment with
another group are then compared by single elements, the finest segments.  Of the pairs that these
leave, bit sketches of the sets rule out most that differ too much before whole sets are compared.

Segment keys travel in packed arrays, one row per task and key range, so hundreds of keys per
document cost little more than their bytes.  Equal sets are joined first and count once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import flat_text, group_count, in_bitmap, join_bytes, key_bitmap, mix, spread_by_key, text_slices, word_hashes
from tessera.operators.graph import connected_components
from tessera.session import scratch_path
from tessera.sources.tables import read_table

NEED, OF = 75, 100
SHINGLE = 5
KEYS = "part bigint, keys binary, owners binary"
SMALL = 64
#: Turns in which each set tries one candidate only, before all pairs that are left.
STARS = 2
#: Bits of the sketches that bound how far two sets differ.
SKETCH_BITS = 1024
SKETCH = [f"bits{i}" for i in range(SKETCH_BITS // 64)]
#: Keys that each entry carries to tell whether a pair has met before; more repeats pass with fewer.
HEAD = 16
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
#: Smallest size of each band; sets that are similar lie in the same or in neighbouring bands.
BANDS = np.unique(np.ceil((OF / NEED) ** np.arange(110)).astype(np.int64))


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct word 5-gram hashes of every text, one after another, and their offsets.

    A text of one to four words has its whole word sequence as the only element.
    """
    words, first = word_hashes(data, offsets)
    grams = np.zeros(max(0, len(words) - SHINGLE + 1), np.uint64)
    for k in range(SHINGLE):
        grams += words[k:k + len(grams)] * FACTORS[k]
    grams = mix(grams)
    out, sizes = [], [0]
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= SHINGLE:
            found = np.sort(grams[a:b - SHINGLE + 1])
            found = found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif b > a:
            found = mix(np.array([(words[a:b] * FACTORS[:b - a]).sum() + np.uint64(b - a)], np.uint64))
        else:
            found = grams[:0]
        out.append(found)
        sizes.append(len(found))
    return np.concatenate(out) if out else grams[:0], np.cumsum(sizes)


def set_ids(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit identity of each set (its lowest bit clear); empty sets get 0."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(elements + np.uint64(77)), dtype=np.uint64)])
    ids = mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64)) & ~np.uint64(1)
    return np.where(np.diff(offsets) > 0, ids, np.uint64(0))


def segment_keys(elements: np.ndarray, offsets: np.ndarray, ids: np.ndarray):
    """For a set's own size band and the one below: segment keys, their owners, and each owner's quota.

    The quota is the number of its segments that a similar partner must share.  It marks the
    band below by the owner's lowest bit.
    """
    sizes = np.diff(offsets)
    band = np.searchsorted(BANDS, sizes, "right") - 1
    for below in (0, 1):
        space = band - below
        upper = BANDS[np.clip(space + 1, 0, len(BANDS) - 1)] - 1
        chosen = (sizes > 0) & (space >= 0)
        if below:
            chosen &= NEED * sizes <= OF * upper
        members = np.flatnonzero(chosen)
        if len(members) == 0:
            continue
        partner = np.minimum(sizes * OF // NEED, upper) if below else sizes * OF // NEED
        spoiled = (OF - NEED) * (sizes + partner) // (OF + NEED)
        segments = np.where(BANDS[space] < SMALL, 1 << 31, BANDS[space] * 4 // 5)
        rows = np.repeat(members, sizes[members])
        taken = np.repeat(chosen, sizes)
        part = elements[taken]
        segment = ((part >> np.uint64(32)) * segments[rows].astype(np.uint64)) >> np.uint64(32)
        cuts = np.flatnonzero(np.concatenate([[True], (segment[1:] != segment[:-1]) | (rows[1:] != rows[:-1])]))
        keys = mix(np.add.reduceat(mix(part), cuts) + segment[cuts] * FACTORS[0] + space[rows[cuts]].astype(np.uint64) * FACTORS[1])
        quota = np.bincount(rows[cuts], minlength=len(sizes))[members] - spoiled[members]
        yield keys, ids[rows[cuts]] | np.uint64(below), ids[members] | np.uint64(below), np.maximum(quota, 0)


def element_keys(elements: np.ndarray, offsets: np.ndarray, ids: np.ndarray):
    """As ``segment_keys`` with every element as its own segment, so that only the owner's missing elements count as spoiled."""
    sizes = np.diff(offsets)
    band = np.searchsorted(BANDS, sizes, "right") - 1
    for below in (0, 1):
        space = band - below
        chosen = (sizes > 0) & (space >= 0)
        if below:
            chosen &= NEED * sizes <= OF * (BANDS[np.clip(space + 1, 0, len(BANDS) - 1)] - 1)
        partner = np.maximum(-(-sizes * NEED // OF), BANDS[np.maximum(space, 0)])
        quota = -(-NEED * (sizes + partner) // (NEED + OF))
        taken = np.repeat(chosen, sizes)
        yield (mix(elements + np.repeat(space, sizes).astype(np.uint64) * FACTORS[1])[taken], np.repeat(ids, sizes)[taken] | np.uint64(below),
               ids[chosen] | np.uint64(below), quota[chosen])


def _packed(found: list, n_parts: int) -> pa.RecordBatch:
    """Keys with their owners by key range, then quotas with theirs by owner range."""
    keys, owners, listed, quotas = (np.concatenate([f[k] for f in found]) for k in range(4))
    rows = [*spread_by_key(keys, n_parts, keys, owners),
            *((n_parts + p, q, o) for p, o, q in spread_by_key(listed >> np.uint64(1), n_parts, listed, quotas.astype(np.uint64)))]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.binary(), pa.binary()))],
                                      names=["part", "keys", "owners"])


def _emit_elements(n_parts: int):
    def run(batches):
        for batch in batches:
            data, cuts = flat_text(batch.column("members"))
            ids = batch.column("set_id").to_numpy(zero_copy_only=False).view(np.uint64)
            for lo, hi in text_slices(cuts, 16 << 20):
                yield _packed(list(element_keys(data[cuts[lo]:cuts[hi]].view(np.uint64), (cuts[lo:hi + 1] - cuts[lo]) // 8, ids[lo:hi])), n_parts)
    return run


def _emit_segments(n_parts: int):
    def run(batches):
        seen = set()
        for batch in batches:
            data, offsets = flat_text(batch.column("text"))
            for begin, end in text_slices(offsets, 6 << 20):  # bounds the keys held at once
                out = []
                for lo, hi in text_slices(offsets[begin:end + 1], 1 << 20):
                    lo, hi = lo + begin, hi + begin
                    elements, cuts = shingle_sets(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
                    ids = set_ids(elements, cuts)
                    fresh = np.array([i not in seen and not seen.add(i) for i in ids.tolist()], bool)
                    elements = elements[np.repeat(fresh, np.diff(cuts))]
                    cuts = np.concatenate([[0], np.cumsum(np.diff(cuts)[fresh])])
                    out += list(segment_keys(elements, cuts, ids[fresh]))
                if not out:
                    continue
                yield _packed(out, n_parts)
    return run


def _share(n_parts: int):
    """Per key range: the keys that several sets share, sent on by owner with their number of sharers.

    Keys that only sets of the band above share don't count: these sets meet in their own band.
    """
    names = ["part", "owners", "keys", "sharers"]

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        keys, owners = join_bytes(table.column("keys"), np.uint64), join_bytes(table.column("owners"), np.uint64)
        if key[0].as_py() >= n_parts:  # quotas pass through
            rows = [(key[0].as_py() - n_parts, owners.tobytes(), np.zeros(len(keys), np.uint64).tobytes(), keys.astype(np.int64).tobytes())]
        else:
            order = np.lexsort((owners, keys))
            keys, owners = keys[order], owners[order]
            new_key = np.concatenate([[True], keys[1:] != keys[:-1]])
            distinct = new_key | np.concatenate([[True], owners[1:] != owners[:-1]])
            keys, owners, new_key = keys[distinct], owners[distinct], new_key[distinct]
            cuts = np.flatnonzero(new_key)
            sharers = np.repeat(np.diff(np.append(cuts, len(keys))), np.diff(np.append(cuts, len(keys))))
            own = np.add.reduceat(owners & np.uint64(1) == 0, cuts, dtype=np.int64) if len(cuts) else cuts
            shared = (sharers > 1) & np.repeat(own > 0, np.diff(np.append(cuts, len(keys))))
            rows = list(spread_by_key(owners[shared] >> np.uint64(1), n_parts, owners[shared], keys[shared], sharers[shared]))
        return pa.table([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), *[pa.binary()] * 3))], names=names)
    return run


def _allocate(table: pa.Table) -> pa.Table:
    """The cheapest segments, one of which any partner must share, of the sets that meet their quota of shared segments.

    Both sets of a similar pair keep the first segment they share in the common order.  A set's
    weight is the number of times that others share its segments: large at the centre of a group.
    """
    owners, keys = join_bytes(table.column("owners"), np.uint64), join_bytes(table.column("keys"), np.uint64)
    sharers = join_bytes(table.column("sharers"), np.int64)
    order = np.lexsort((keys, sharers * (keys != 0), owners))
    owners, keys, sharers = owners[order], keys[order], sharers[order]
    cuts = np.flatnonzero(np.concatenate([[True], owners[1:] != owners[:-1]])) if len(owners) else np.empty(0, np.int64)
    sizes = np.diff(np.append(cuts, len(owners)))
    quotas = np.maximum.reduceat(np.where(keys == 0, sharers, 0), cuts) if len(cuts) else sizes
    heads = np.add.reduceat((keys == 0).astype(np.int64), cuts) if len(cuts) else sizes
    weights = np.add.reduceat(np.where(keys != 0, sharers, 0), cuts) if len(cuts) else sizes
    rank = np.arange(len(owners)) - np.repeat(cuts + heads, sizes)
    shared = sizes - heads
    keep = (keys != 0) & np.repeat((shared >= quotas) & (shared > 0), sizes) & (rank <= np.repeat(shared - quotas, sizes))
    return pa.table([pa.array((owners[keep] & ~np.uint64(1)).view(np.int64)), pa.array(keys[keep].view(np.int64)),
                     pa.array((owners[keep] & np.uint64(1)).astype(bool)), pa.array(np.repeat(weights, sizes)[keep])],
                    names=["set_id", "key", "below", "weight"])


def _describe_sets(bitmap: np.ndarray):
    """Identity and size of every row's set; its elements too where it may have a partner."""
    def run(batches):
        for batch in batches:
            data, offsets = flat_text(batch.column("text"))
            ids, sizes, members = [], [], []
            for lo, hi in text_slices(offsets, 1 << 20):
                elements, cuts = shingle_sets(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
                own = set_ids(elements, cuts)
                wanted = in_bitmap(bitmap, own)
                ids.append(own)
                sizes.append(np.diff(cuts))
                members += [elements[a:b].tobytes() if w else None for a, b, w in zip(cuts[:-1], cuts[1:], wanted)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate([np.empty(0, np.uint64), *ids]).view(np.int64)),
                 pa.array(np.concatenate([np.empty(0, np.int64), *sizes])), pa.array(members, pa.binary())],
                names=["doc_id", "set_id", "n_shingles", "members"])
    return run


def _similar(batches):
    """Pairs whose sets reach the required similarity."""
    for batch in batches:
        good = []
        for a, b in zip(batch.column("members_a").to_pylist(), batch.column("members_b").to_pylist()):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            both = np.sort(np.concatenate([a, b]))
            common = int((both[1:] == both[:-1]).sum())
            good.append(OF * common >= NEED * (len(a) + len(b) - common))
        yield pa.RecordBatch.from_arrays([batch.column("src"), batch.column("dst")], names=["src", "dst"]).filter(pa.array(good, pa.bool_()))


def verified_links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``(src, dst)`` pairs whose sets are similar."""
    return (pairs.join(sets.select(F.col("set_id").alias("src"), F.col("members").alias("members_a")), "src")
            .join(sets.select(F.col("set_id").alias("dst"), F.col("members").alias("members_b")), "dst")
            .select("src", "dst", "members_a", "members_b").mapInArrow(_similar, "src bigint, dst bigint"))


def _cheapest_keys(keys: DataFrame, n_parts: int) -> DataFrame:
    """``(set_id, key, below, weight)`` entries through which every similar pair meets."""
    return (keys.groupBy("part").applyInArrow(_share(n_parts), "part bigint, owners binary, keys binary, sharers binary")
            .groupBy("part").applyInArrow(_allocate, "set_id bigint, key bigint, below boolean, weight bigint"))


def _unsettled(entries: DataFrame) -> DataFrame:
    """The entries of keys that more than one component still shares."""
    mixed = entries.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a <> b").select("key")
    return entries.join(mixed, "key")


def _star_pairs(entries: DataFrame, turn: int) -> DataFrame:
    """One candidate per set: of its keys' centres in other components, the one met most often.

    In the first turn a key's centre is its set of the largest weight, which most sets of a group
    resemble.  Later all keys choose by the same random order of the sets, a new one each turn.
    """
    rank = F.xxhash64("set_id", F.lit(turn)) if turn else -F.col("weight")
    centres = entries.groupBy("key").agg(F.min(F.struct(rank.alias("rank"), "set_id", "component")).alias("centre"))
    return (entries.join(centres, "key").where("component <> centre.component")
            .groupBy(F.col("set_id").alias("src"), F.col("centre.set_id").alias("centre")).agg(F.count("key").alias("n"))
            .groupBy("src").agg(F.max_by("centre", F.struct("n", "centre")).alias("dst")))


def parity_sketches(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per set, whether an odd number of its elements falls on each of ``SKETCH_BITS`` places, as 64-bit words.

    Elements that two sets share cancel out, so the sets differ by at least as many elements as their sketches by bits.
    """
    n = len(offsets) - 1
    spots = np.repeat(np.arange(n), np.diff(offsets)) * SKETCH_BITS + (mix(elements) % np.uint64(SKETCH_BITS)).astype(np.int64)
    odd = np.bincount(spots, minlength=n * SKETCH_BITS).reshape(n, SKETCH_BITS) & 1
    return np.packbits(odd.astype(bool), axis=1).view(np.int64)


def _sketch_sets(batches):
    for batch in batches:
        data, cuts = flat_text(batch.column("members"))
        for lo in range(0, batch.num_rows, 500):
            own = cuts[lo:min(lo + 500, batch.num_rows) + 1]
            sketches = parity_sketches(data[own[0]:own[-1]].view(np.uint64), (own - own[0]) // 8)
            yield pa.RecordBatch.from_arrays([batch.column("set_id").slice(lo, len(own) - 1), pa.array(np.diff(own) // 8), *map(pa.array, sketches.T.copy())],
                                             names=["set_id", "size", *SKETCH])


def _all_pairs(entries: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of sets from different components that share a key and whose sketches allow similarity, unless both belong to the band above.

    A pair that shares several keys meets at the least of them.  Each entry carries the first few
    keys of its set to see that; repeats beyond these are removed afterwards.
    """
    heads = entries.groupBy("set_id", "below").agg(F.slice(F.sort_array(F.collect_set("key")), 1, HEAD).alias("head"))
    sketches = sets.mapInArrow(_sketch_sets, "set_id bigint, size bigint, " + ", ".join(f"{c} bigint" for c in SKETCH))
    entries = entries.join(heads, ["set_id", "below"]).join(sketches, "set_id")
    differ = " + ".join(f"bit_count(x.{c} ^ y.{c})" for c in SKETCH)
    return (entries.alias("x").join(entries.alias("y"), "key").where("x.component < y.component and not (x.below and y.below)")
            .where(f"({NEED + OF}) * ({differ}) <= {OF - NEED} * (x.size + y.size)")
            .where("coalesce(array_min(array_intersect(x.head, y.head)) >= key, true)")
            .select(F.col("x.set_id").alias("src"), F.col("y.set_id").alias("dst")).distinct())


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_bytes: int = 8 << 20) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row.

    Documents are linked when their sets of word 5-grams have a Jaccard similarity of at least
    0.75; ``component_id`` is the least identifier reachable over links.  Rows without words
    are linked with nothing and keep their own identifier.  Rows with a null identifier take
    part in linking, but can't name a component.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    n_parts = group_count(rows, "text", part_bytes)
    base = scratch_path(spark, "similar_sets")
    _cheapest_keys(rows.select("text").mapInArrow(_emit_segments(n_parts), KEYS), n_parts).write.parquet(f"{base}/entries")
    entries = spark.read.parquet(f"{base}/entries")

    id_type = rows.schema["doc_id"].dataType.simpleString()
    described = _describe_sets(key_bitmap(entries.select("set_id").distinct(), "set_id"))
    rows.mapInArrow(described, f"doc_id {id_type}, set_id bigint, n_shingles bigint, members binary").write.parquet(f"{base}/sets")
    described = spark.read.parquet(f"{base}/sets")
    sets = described.where("members is not null").groupBy("set_id").agg(F.first("members").alias("members"))

    nodes = entries.select(F.col("set_id").alias("id")).distinct()
    left = entries.withColumn("component", F.col("set_id"))
    for turn in range(STARS):
        verified_links(_star_pairs(left, turn), sets).write.parquet(f"{base}/links/turn={turn}")
        groups = connected_components(nodes, spark.read.parquet(f"{base}/links").select("src", "dst")).withColumnRenamed("id", "set_id")
        _unsettled(left.drop("component").join(groups, "set_id")).write.parquet(f"{base}/left/turn={turn}")
        left = spark.read.parquet(f"{base}/left/turn={turn}")

    open_sets = sets.join(left.select("set_id").distinct(), "set_id", "left_semi")
    _cheapest_keys(open_sets.mapInArrow(_emit_elements(n_parts), KEYS), n_parts).write.parquet(f"{base}/elements")
    left = _unsettled(spark.read.parquet(f"{base}/elements").join(left.select("set_id", "component").distinct(), "set_id"))
    verified_links(_all_pairs(left, open_sets), sets).write.parquet(f"{base}/links/turn={STARS}")
    groups = connected_components(nodes, spark.read.parquet(f"{base}/links").select("src", "dst"))

    known = described.select("doc_id", "set_id", "n_shingles").join(groups.withColumnRenamed("id", "set_id"), "set_id", "left").withColumn(
        "group", F.coalesce("component", "set_id"))
    least = known.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return known.join(least, "group", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def link_similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of similar documents."""
    return link_documents(read_table(spark, base_dir, "documents"))
