"""Small tables with odd rows for the corpus operators."""

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, part int, key string"


def sentence(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts():
    """Invented texts: nulls, empty and blank ones, repeats, near copies, one very long, one periodic."""
    rng = random.Random(7)
    base = [sentence(rng, rng.randint(1, 120)) for _ in range(40)]
    long = sentence(rng, 20_000)
    words = base[3].split() + sentence(rng, 90).split()
    near = " ".join(words)
    words[50] = "changed"
    return [*base, None, None, "", "  \n\t ", base[5], base[5], near, " ".join(words), near.upper(), long, "ab " * 700, "a b c d", "A b  c\nd", "é" * 300, "x"]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts with extra columns whose names could clash; one identifier is null and one is used twice."""
    ids = [*range(len(odd_texts) - 2), None, 3]
    rows = [(i, t, None if k % 7 == 0 else "xx", None if k % 5 == 0 else f"s{k % 3}", 1, k, "k") for k, (i, t) in enumerate(zip(ids, odd_texts))]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
