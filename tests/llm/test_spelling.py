"""Spelling variants against a version that compares all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from legwork.llm import spelling
from plain import LOWER


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts: list[str | None]) -> set[tuple]:
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER)))
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}
    near = {w: sorted((v for v in n if _one_edit(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: v[0] if v and n[v[0]] >= 2 * n[w] else None for w, v in near.items()}

    def root(word: str) -> str:
        while form[word]:
            word = form[word]
        return word

    return {(w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


@pytest.fixture(scope="module")
def misspelt(spark):
    """Made-up words and slips of the pen in them, in several steps."""
    rng = random.Random(11)
    letters = "abcdeéÿ"
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(4, 9))) for _ in range(60)] + ["x" * 400, "ßßßßßß", "aaaaa", "aaaaaa"]
    for _ in range(250):
        w = rng.choice(words)
        i = rng.randrange(len(w) + 1)
        words.append(rng.choice([w[:i] + w[i + 1 :], w[:i] + rng.choice(letters) + w[i:], w[:i] + rng.choice(letters) + w[i + 1 :]]))
    bag = [w.upper() if w.isascii() and rng.random() < 0.2 else w for i, w in enumerate(words) for _ in range(1 + 2 ** (i % 8))]
    rng.shuffle(bag)
    texts = [" ".join(bag[i::40]) for i in range(40)] + [None, "", "12 é", "one, two;three"]
    return texts, spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, word string").repartition(5)


def test_variants_equal_all_pairs(misspelt):
    texts, docs = misspelt
    found = {tuple(r) for r in spelling.spelling_variants(docs).collect()}
    assert found == plain_variants(texts)
    assert any(form and form != root for _, form, root, *_ in found)


def test_large_blocks_are_cut_without_loss(misspelt):
    _, docs = misspelt
    words = spelling.word_counts(docs).filter("n >= 3 and char_length(word) >= 5").cache()
    whole = sorted(map(tuple, spelling.near_words(words).collect()))
    assert sorted(map(tuple, spelling.near_words(words, block=3).collect())) == whole
    assert len(whole) == len(set(whole)) > 50


def test_long_texts_are_counted_in_parts(monkeypatch):
    text = "ab cde " * 50 + "x" * 90
    monkeypatch.setattr(spelling, "_PIECE", 10)
    pattern = re.compile(spelling.LETTERS)
    assert [w for part in spelling._pieces(text, pattern) for w in pattern.findall(part)] == pattern.findall(text)


def test_no_documents(no_documents):
    assert spelling.spelling_variants(no_documents).count() == 0
