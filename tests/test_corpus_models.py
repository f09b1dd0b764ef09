"""Document vectors, label classifiers and concordance on small hand-made rows."""

import math

import pytest

from tessera.operators.text import concordance


def test_concordance_rows(spark):
    docs = spark.createDataFrame([(1, "the cat saw the dog and the cat ran"), (2, "Cat"), (3, "no match"), (4, None)],
                                 "doc_id long, text string")
    got = sorted(tuple(r) for r in concordance(docs, ["cat"], width=2).collect())
    assert got == [("cat", 1, 1, "the", "saw the"), ("cat", 1, 7, "and the", "ran"), ("cat", 2, 0, "", "")]
