"""License, toxicity, language, boilerplate and benchmark scans on small invented rows."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tessera.llm.common import bounded_sample
from tessera.llm.decontaminate import edit_distance_within, find_leaks
from tessera.llm.langid import fit_language_model, identify_languages, predict_document_languages
from tessera.llm.license_scan import scan_licenses
from tessera.llm.line_dedup import remove_boilerplate
from tessera.llm.toxicity import Lexicon, fit_toxicity_model, score_document_toxicity, score_toxicity


def test_license_labels_and_places(spark, odd_docs, no_docs):
    rows = [(1, "Released under the MIT License."), (2, "mit-license; see GNU General Public License, version 3"),
            (3, "SPDX-License-Identifier: Apache-2.0"), (4, "licensed under CC BY-NC 4.0, all rights reserved"), (5, "summit license"), (6, None)]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert (got[1].base_labels, got[1].labels, got[1].n_words, got[1].first_word) == ("mit", "mit", 5, 3)
    assert (got[2].base_labels, got[2].labels, got[2].n_base, got[2].last_word) == ("gpl,mit", "gpl,gpl-3.0,mit", 2, 4)
    assert (got[3].base_labels, got[3].labels) == ("", "apache-2.0")
    assert got[4].labels == "all-rights-reserved,cc-by-nc-4.0"
    assert (got[5].labels, got[5].score, got[6].n_words, got[6].first_word) == ("", 0.0, 0, None)
    assert scan_licenses(odd_docs).count() == odd_docs.count() and scan_licenses(no_docs).count() == 0


TEXTS = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
// of this software and associated documentation files (the "Software"), to deal in the Software without restriction.""",
    "bsd,bsd-3-clause": """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *  3. Neither the name of the copyright holder nor the names of its
 *     contributors may be used to endorse or promote products derived from
 *     this software without specific prior written permission.""",
    "apache,apache-2.0": """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.""",
    "gpl,gpl-3.0": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
\t\tPublic License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    "cc-by-4.0": "shared under Creative\n      Commons Attribution 4.0", "": "not cc by any means", "mpl-2.0": "SPDX-License-Identifier: MPL-2.0",
}


def test_sentences_of_license_texts_also_when_wrapped(spark):
    rows = [(i, f"é {t} x") for i, t in enumerate(TEXTS.values())]
    got = sorted(scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect())
    assert [r.labels for r in got] == list(TEXTS)
    for (_, text), r in zip(rows, got):
        assert all(text.encode()[s.start:s.end].decode().strip("x ") and s.start >= 3 and s.end <= len(text.encode()) - 2 for s in r.spans)


def test_phrase_places_equal_a_plain_count(spark):
    rng = random.Random(1)
    words = ["mit", "license", "apache", "General", "public", "x1", "É"]
    rows = [(i, "".join(rng.choice(words) + rng.choice([" ", "-", "\n\n", "é", ", "]) for _ in range(rng.choice([0, 3, 40, 3000])))) for i in range(60)]
    for r in scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect():
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x7f" else c for c in rows[r.doc_id][1]))
        places = [(i, label) for i in range(len(found)) for p, label in (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))
                  if found[i:i + len(p.split())] == p.split()]
        assert (r.n_words, r.n_base, r.base_labels) == (len(found), len(places), ",".join(sorted({label for _, label in places})))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))


def test_boilerplate_goes_from_all_but_the_first_document(spark, no_docs):
    rows = [(i, f"own line {i}\nshared footer\n\nrare {i % 2}", f"site{i % 12}" if i else None, "x") for i in range(30)]
    docs = spark.createDataFrame([*rows, (99, None, "s", "x")], "doc_id bigint, text string, source string, cut string")
    got = {r.doc_id: r for r in remove_boilerplate(docs, min_sites=10).collect()}
    assert got[0].text == rows[0][1] and got[99].text is None and len(got) == 31
    assert all(got[i].text == f"own line {i}\n\nrare {i % 2}" and got[i].lines_removed == 1 for i in range(1, 30))
    assert remove_boilerplate(no_docs).count() == 0


def test_passages_in_twenty_documents_go_where_one_site_holds_a_third(spark):
    rng = random.Random(5)
    held = [[f"own line {i}"] for i in range(600)]
    for p in range(40):
        for i in rng.sample(range(600), 20):
            held[i].append(f"passage {p}")
    rows = [(i, "\n".join(lines), f"site{0 if i % 3 == 0 else rng.randint(1, 19)}") for i, lines in enumerate(held)]
    got = remove_boilerplate(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    left = sorted(line for r in got for line in r.text.split("\n") if line.startswith("passage"))
    assert left == sorted(f"passage {p}" for p in range(40)) and sum(r.lines_removed for r in got) == 40 * 19


@pytest.mark.parametrize("edits", [0, 3])
def test_leaks_are_found_with_small_edits(spark, odd_docs, no_docs, edits):
    rng = random.Random(edits)
    word = lambda: "".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 9)))
    items = [(i, " ".join(word() for _ in range(30))) for i in range(20)]
    docs = []
    for i, text in items:
        leaked = list(text)
        for _ in range(edits):
            leaked[rng.randrange(len(leaked))] = "q"
        docs.append((i, " ".join(word() for _ in range(50)) + "\n" + "".join(leaked).upper() + " " + word()))
    clean = [(100 + i, " ".join(word() for _ in range(200))) for i in range(20)]
    items = spark.createDataFrame([*items, (None, "x"), (50, None)], "item_id bigint, text string")
    found = find_leaks(spark.createDataFrame([*docs, *clean, (None, None)], "doc_id bigint, text string"), items).collect()
    assert all(r.doc_id == r.item_id and r.edits <= edits for r in found)
    assert len(found) >= (20 if edits == 0 else 18)
    assert find_leaks(odd_docs, items).count() == 0 and find_leaks(no_docs, items).count() == 0


def test_no_leak_within_the_limit_is_missed(spark):
    """Items with as many edits as allowed, between letters without spaces, and Chinese characters."""
    rng = random.Random(4)
    letters = lambda n, kind="etaoin shrdlu": "".join(rng.choice(kind) for _ in range(n))
    items, docs = [], []
    for i in range(80):
        text = "a" + letters(rng.randint(40, 400)) + "b"
        leaked = list(text)
        for k in rng.sample(range(len(text)), int(len(text) * 0.08)):
            leaked[k] = rng.choice(["", "q", leaked[k] + "q"])
        items.append((i, text))
        docs.append((i, letters(90, "vwxyz") + "".join(leaked) + letters(90, "vwxyz")))
    han = "".join(map(chr, range(0x4E00, 0x4F00)))
    items.append((80, letters(60, han)))
    docs.append((80, letters(50, han) + items[80][1] + letters(50, han)))
    found = find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(81)]
    assert all(r.edits <= 0.08 * len(items[r.item_id][1].encode()) for r in found)


def test_short_items_count_unedited_and_as_whole_words(spark):
    items = [(1, "What is the capital?"), (2, "中文问题"), (3, "ab"), (4, "ab"), (5, " \n")]
    docs = [(1, "so: what is\nTHE capital?"), (2, "whatwhat is the capital?"), (3, "Xwhat is the capital?"), (4, "what is a capital?"), (5, "前中文问题后"), (6, "cab abc"), (7, "ab"), (8, "a"), (9, "b")]
    found = find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string").coalesce(1), spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted((r.doc_id, r.item_id, r.start, r.length, r.edits) for r in found.collect()) == [(1, 1, 4, 20, 0), (5, 2, 3, 12, 0), (7, 3, 0, 2, 0), (7, 4, 0, 2, 0)]


def test_samples_keep_every_class(spark):
    rows = spark.range(6000).selectExpr("id", "if(id < 3000, 0, id) as kind", "id as extra")
    kept = bounded_sample(rows, "id", "kind", 4000)
    assert kept.columns == ["id", "kind", "extra"] and kept.where("kind > 0").count() == 3000 and kept.where("kind = 0").count() < 20


def test_edit_distance_equals_the_table():
    rng = random.Random(2)
    for _ in range(300):
        a = bytes(rng.choice(b"ab") for _ in range(rng.randint(1, 12)))
        b = bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 14)))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        got = edit_distance_within(a, b, 5)
        assert (got[0] if got else None) == (min(row) if min(row) <= 5 else None)


def test_languages_of_held_out_documents(spark, data_dir, odd_docs, no_docs):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang")
    got = predict_document_languages(spark, data_dir).where("held_out").join(docs, "doc_id").where("lang is not null")
    assert got.where("lang = lang_pred").count() >= 0.98 * got.count()
    model = fit_language_model(odd_docs)
    rows = identify_languages(odd_docs, model, keep=("doc_id", "text")).collect()
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) for r in rows)
    assert fit_language_model(no_docs) is None and identify_languages(no_docs, None).count() == 0


def test_lexicon_tolerates_one_edit():
    lexicon = Lexicon(["scoundrel"], ["villain"])
    assert [lexicon.distance(w) for w in ("scoundrel", "scoundre", "scooundrel", "scxundrel", "scxundrex", "villainous", "other")] == [0, 1, 1, 1, None, 0, None]


def test_toxicity_of_held_out_documents(spark, odd_docs, no_docs):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet").where("toxic is not null")
    got = score_document_toxicity(spark, base).where("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted").alias("p")).collect()
    share = {r.toxic: r.p for r in got}
    assert share[1] > 0.9 and share[0] < 0.02
    model = fit_toxicity_model(no_docs, labels.limit(0))
    assert score_toxicity(odd_docs, model).where("score between 0 and 0.3").count() == odd_docs.count()
