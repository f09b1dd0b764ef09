"""The corpus pipeline over texts that the test invents, with rows planted for every stage."""

import os
import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars int, score string, lines_removed string, row string, text_ string, "
          "key string, accepted int, component_id int")


def prose(rng, letters, n):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    rng = random.Random(11)
    alphabets = {"aa": "abcdefgh", "bb": "стухфцчш"}
    boilerplate = "subscribe to our letter for more of the same"
    item = prose(rng, "abcdefgh", 30)
    rows = [(i, prose(rng, alphabets[lang], 60), lang, f"site{i % 9}") for i in range(300) for lang in (("aa", "bb")[i % 2],)]
    rows = [(i, t + "\n" + boilerplate if i % 5 == 0 else t, lang, s) for i, t, lang, s in rows]
    twin = rows[7][1]
    rows += [(None, twin, "bb", "site1"),  # a copy without identifier
             (8, twin + " " + rows[9][1][:3], "bb", None),  # a near copy under an identifier that another text has
             (400, prose(rng, "abcdefgh", 20) + " " + item, "aa", "site2"), (None, item, "aa", None), (9, prose(rng, "abcdefgh", 30) + " " + item, "aa", "site3"),
             (401, None, None, None), (402, "", "aa", "x"), (403, " 123 ...", None, "x"), rows[11], rows[11]]
    docs = spark.createDataFrame([(i, t, lang, s, len(t or ""), "s", "l", "r", "t", "k", 1, 2) for i, t, lang, s in rows], SCHEMA)
    folder = str(tmp_path_factory.mktemp("tables"))
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, rows, boilerplate, item


def test_every_stage_decides_by_row(spark, planted, tmp_path):
    folder, rows, boilerplate, item = planted
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.schema.names == docs.schema.names
        out.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = [(r.doc_id, r.text) for r in docs.collect()]
        assert all((r.score, r.lines_removed, r.row, r.accepted, r.component_id) == ("s", "l", "r", 1, 2) for r in docs.collect())
    texts = [(i, t) for i, t, _, _ in rows]
    assert sorted(kept["language_id"], key=repr) == sorted([(i, t) for i, t in texts if i not in (401, 402, 403)], key=repr)
    assert len(kept["line_dedup"]) == len(kept["language_id"]) and sum(boilerplate in t for _, t in kept["line_dedup"]) == 1
    plain = {(i, t.replace("\n" + boilerplate, "")) for i, t in kept["near_duplicates"]}
    twin = rows[7][1]
    assert plain == {(i, t.replace("\n" + boilerplate, "")) for i, t in texts if i not in (401, 402, 403) and (i == 7 or not t.startswith(twin))}
    assert len(kept["near_duplicates"]) == len(plain)
    assert sorted(kept["decontamination"], key=repr) == sorted([(i, t) for i, t in kept["near_duplicates"] if item not in t], key=repr)
    assert {(8, rows[8][1]), (9, rows[9][1])} <= set(kept["decontamination"])


def test_run_packs_what_is_left(spark, planted):
    pieces = pipeline.run(spark, planted[0])
    assert {"doc_id", "sequence_id", "offset"} <= set(pieces.columns) and pieces.select("doc_id").distinct().count() == 300


def test_empty_table(spark, planted, tmp_path):
    spark.read.parquet(f"{planted[0]}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{planted[0]}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert os.environ["TOKENIZER_DIR"] and pipeline.run(spark, str(tmp_path)).count() == 0
