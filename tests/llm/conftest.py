from __future__ import annotations

import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

SCHEMA = "doc_id long, text string, lang string, source string, id int, _key string"


@pytest.fixture(scope="session")
def make_words():
    """Made-up words, the same on every run."""
    rng = random.Random(3)

    def make(n: int) -> list[str]:
        return ["".join(rng.choice("abcdefghijklmno") for _ in range(rng.randint(2, 8))) for _ in range(n)]

    return make


@pytest.fixture(scope="session")
def documents(spark, make_words):
    """Made-up documents: copies, near copies, shared passages, nulls, blanks, repeated rows, one long text."""
    base, passage = make_words(120), make_words(60)
    near = [list(base) for _ in range(6)]
    for i, words in enumerate(near):
        words[10 + 15 * i] = f"new{i}"
    texts = [" ".join(base), " ".join(base), *(" ".join(w) for w in near), " ".join(make_words(40) + passage + make_words(40)), " ".join(passage + make_words(90))]
    texts += [None, "", "  \n ", "One two", "ONE  two", "É é 日本 ẞ", "w " * 300, " ".join(make_words(30_000)), "x" * 5000]
    texts += [" ".join(make_words(80)) for _ in range(12)]
    rows = [(i * 3, t, ("en", "fr", None)[i % 3], ("a", "b", None, "é")[i % 4], i, "own") for i, t in enumerate(texts)]
    rows.append(rows[8])
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
