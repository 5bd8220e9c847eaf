"""Periodic runs against a version that tries every period at every place."""

from __future__ import annotations

import random
import re

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from legwork.llm import periodic


def plain_runs(items: list) -> list[tuple[int, int, int]]:
    """(start, length, period), by start and period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(items) // 2 + 1):
        start = 0
        for i in range(len(items) - period + 1):
            if i == len(items) - period or items[i] != items[i + period]:
                length = i + period - start
                if length >= max(12, 2 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapse(items: list, runs: list[tuple[int, int, int]]) -> list:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return [w for i, w in enumerate(items) if i not in gone]


def found_runs(items: list[int]) -> list[tuple[int, int, int]]:
    codes = np.array(items, np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(7)
    return sorted((s, e - s, p) for s, e, p in periodic.find_runs(codes).tolist())


def _word(rules: dict[str, str], length: int) -> list[int]:
    text = "a"
    while len(text) < length:
        text = "".join(rules[c] for c in text)
    return [ord(c) for c in text[:length]]


#: Where two stretches of period 2 meet out of step, every odd period appears.
_MEETING = [1, 2] * 40 + [2, 1] * 40


@settings(max_examples=400, deadline=None)
@example(_MEETING)
@example([*_MEETING, 3] * 3)
@example([1, 2, 3] * 30 + [2, 3, 1] * 30 + [1, 2, 3] * 20)
@example(_word({"a": "ab", "b": "a"}, 900))
@example(_word({"a": "ab", "b": "ba"}, 1100))
@example([1] * 50 + [2] + [1] * 50 + [2] + [1] * 50)
@given(
    st.one_of(
        st.lists(st.integers(0, 1), max_size=160),
        st.lists(st.integers(0, 3), max_size=120),
        st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=30), st.integers(1, 6)), max_size=5).map(lambda parts: [x for unit, n in parts for x in unit * n]),
    )
)
def test_every_run_is_found(items):
    assert found_runs(items) == plain_runs(items)


def test_long_periods():
    rng = random.Random(5)
    for period in (12, 23, 24, 47, 100, 333, 700):
        unit = [rng.randrange(10**6) for _ in range(period)]
        items = [rng.randrange(10**6) for _ in range(37)] + (unit * 3)[: 2 * period + rng.randrange(period)] + [rng.randrange(10**6) for _ in range(9)]
        assert found_runs(items) == plain_runs(items) != []


def test_runs_of_documents(spark, documents, no_documents, make_words):
    unit = make_words(40)
    texts = ["\t".join(unit * 3) + "\n", " ".join(make_words(30) + unit[:20] * 2 + ["End"]), "A a " * 9, "é\x0bè " * 7, "x  " * 12, "x " * 11]
    docs = documents.select("doc_id", "text", "lang").union(spark.createDataFrame([(1000 + i, t, "runs") for i, t in enumerate(texts)], "doc_id long, text string, lang string"))
    docs = docs.withColumnRenamed("lang", "runs")
    want = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", r.text or "") for r in docs.collect()}
    rows = periodic.collapse_runs(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        items = want[r.doc_id]
        # The two longest texts hold no repeated words by chance in a row.
        runs = plain_runs(items) if len(items) < 5000 else []
        assert (r.n_words, [tuple(x) for x in r.runs]) == (len(items), runs)
        assert r.collapsed == " ".join(plain_collapse(items, runs))
    assert sum(bool(r.runs) for r in rows) >= 6
    assert periodic.collapse_runs(no_documents).count() == 0
