"""Near-duplicate groups and repeated passages against brute force."""

import hashlib
import random
from collections import Counter

import numpy as np

from tessera.llm.jaccard_join import link_documents, parity_sketches
from tessera.llm.repeated_bytes import WINDOW, differing_contexts, remove_repeats, repeated_starts


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else ({tuple(words)} if words else set())


def expected_groups(rows):
    """``(doc_id, set size, component)`` by comparing all pairs."""
    sets = [shingles(r.text) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    least = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    return Counter((r.doc_id, len(s), least[g] if s else r.doc_id) for r, s, g in zip(rows, sets, group))


def test_groups_equal_all_pairs(odd_docs):
    want = expected_groups(odd_docs.select("doc_id", "text").collect())
    assert Counter(tuple(r) for r in link_documents(odd_docs).collect()) == want


def test_near_copies_around_the_limit(spark):
    """Edited copies of one text, of several lengths: some link to many others, some to none."""
    rng = random.Random(3)
    base = [f"w{k}" for k in range(150)]
    rows = []
    for i in range(120):
        words = base[:rng.choice([110, 130, 150])]
        for _ in range(rng.randint(0, 7)):
            words[rng.randrange(len(words))] = f"edit{rng.random()}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    want = expected_groups(docs.collect())
    assert 1 < len({component for _, _, component in want}) < len(rows)
    assert Counter(tuple(r) for r in link_documents(docs).collect()) == want


def expected_cuts(docs):
    """What ``remove_repeats`` must give, by counting every string of ``WINDOW`` bytes."""
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.select("doc_id", "text").collect()]
    seen = Counter(t[i:i + WINDOW] for _, t in texts for i in range(len(t) - WINDOW + 1))
    want = Counter()
    for doc, t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - WINDOW + 1):
            if seen[t[i:i + WINDOW]] > 1:
                gone[i:i + WINDOW] = True
        kept = np.frombuffer(t, np.uint8)[~gone].tobytes()
        want[doc, len(t), int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(kept).hexdigest(), kept] += 1
    return want


def test_repeats_equal_window_counts(odd_docs):
    assert Counter((*r[:5], bytes(r[5])) for r in remove_repeats(odd_docs).collect()) == expected_cuts(odd_docs)


def test_a_passage_in_many_texts_is_not_compared_in_one_group(spark):
    """Passages of several lengths, each between words of its own text, and exact copies of one text."""
    rng = random.Random(9)
    letters = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passages = [letters(n) for n in (130, 190, 230, 700)]
    texts = [letters(rng.randint(0, 300)) + passages[i % 4] + letters(rng.randint(0, 300)) for i in range(400)] + [letters(600)] * 100
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    rows = docs.selectExpr("text", "doc_id % 2 as text_group")
    contexts = differing_contexts(rows, 2, 20)[1]
    assert max((r["count"] for r in contexts.groupBy("part").count().collect()), default=0) < 100
    assert differing_contexts(rows, 2, 10_000)[1].count() > 400
    assert Counter((*r[:5], bytes(r[5])) for r in remove_repeats(docs, part_bytes=60_000, crowd=20).collect()) == expected_cuts(docs)


def test_column_sort_finds_equal_windows():
    rng = np.random.default_rng(1)
    rows = rng.integers(0, 2, (60, 20)).astype(np.uint16)
    found = repeated_starts(np.ascontiguousarray(rows.T), 6)
    for t in range(15):
        counts = Counter(r[t:t + 6].tobytes() for r in rows)
        assert [counts[r[t:t + 6].tobytes()] > 1 for r in rows] == found[t].tolist()


def test_empty_tables(no_docs):
    assert link_documents(no_docs).count() == 0
    assert remove_repeats(no_docs).count() == 0


def test_sketches_never_overstate_the_difference():
    rng = np.random.default_rng(2)
    universe = rng.integers(0, 2**63, 4000, np.uint64)
    sets = [np.unique(rng.choice(universe, n)) for n in (1, 5, 60, 61, 900, 3000)] * 2
    sketches = parity_sketches(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    for a, x in zip(sets, sketches):
        for b, y in zip(sets, sketches):
            assert np.bitwise_count(x ^ y).sum() <= len(np.setxor1d(a, b))
    assert np.bitwise_count(sketches[2] ^ sketches[3]).sum() > 100
