"""Models and searches: plain counts, held-out accuracy and defined odd cases."""

from __future__ import annotations

import math
import pickle
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from legwork.llm import contamination, language, likelihood, mixing, quality, urls
from legwork.llm.words import ALPHANUMERIC, words
from plain import blank_words, letter_words


def test_benchmark_passages_equal_plain_search(spark, documents, no_documents, make_words):
    texts = {r.doc_id: r.text for r in documents.collect()}
    source = letter_words(texts[24])
    items = [(1, " ".join(source[40:60])), (2, "two"), (3, None), (None, " ".join(source[5:18])), (4, " ".join(make_words(30))), (1, " ".join(source[40:60])), (5, "é É")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    patterns = {}
    for item, text in items:
        words = letter_words(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            patterns.setdefault(tuple(words[i : i + 13]), set()).add(item)
    for part_bytes in (contamination.PART_BYTES, 100):
        for r in contamination.find_passages(documents, benchmark, part_bytes=part_bytes).collect():
            words, hit, named = letter_words(r.text), set(), set()
            for n in {len(p) for p in patterns}:
                for i in range(len(words) - n + 1):
                    if (own := tuple(words[i : i + n])) in patterns:
                        hit |= set(range(i, i + n))
                        named |= {str(x) for x in patterns[own] if x is not None}
            found = r.benchmark_hits
            assert (found.n_words, found.n_hit, found["items"]) == (len(words), len(hit), sorted(named))
            assert {w for h in found.hits for w in range(h.start, h.end)} == hit
    assert contamination.remove_contaminated(documents, benchmark).columns == documents.columns
    assert contamination.remove_contaminated(documents, benchmark.limit(0)).count() == documents.count()
    assert contamination.remove_contaminated(no_documents, benchmark).count() == 0


def test_large_benchmark_has_small_tables():
    """3 MB of made-up text in which two of three words are the same."""
    rng = np.random.default_rng(1)
    texts = [" ".join(f"w{x} of the" for x in rng.integers(0, 10**6, 170)) for _ in range(1200)]
    size = sum(map(len, texts))
    sets = contamination.pattern_sets(pa.array(texts))
    assert size > 2_500_000 and len(pickle.dumps(sets)) < 8 * size
    found = words(pa.array([texts[700][100:1500], "of the " * 50, texts[3]]), ALPHANUMERIC)
    (patterns,) = sets
    assert np.mean(patterns.shift == 0) < 0.3
    at, item = patterns.find(found.hashes, found.bounds)
    assert {700, 3} == set(item.tolist()) and len(at) >= sum(max(0, n - 14) for n in found.counts[[0, 2]].tolist())


def test_mix_meets_targets(documents, no_documents):
    docs = documents.dropDuplicates(["doc_id"])
    plan = mixing.schedule(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    sizes = {r.doc_id: len(blank_words(r.text)) for r in docs.collect()}
    assert {r.doc_id: r.size for r in plan} == sizes
    taken, total = Counter(), Counter()
    for r in plan:
        taken[r.source] += r.taken
        total[r.source] += r.size
        assert r.taken <= 2 * r.size
    for r in plan:
        assert r.source_size == total[r.source] and r.target <= 2 * r.source_size
        assert abs(taken[r.source] - r.target) <= 1
    assert sum({r.source: r.target for r in plan}.values()) == pytest.approx(1.5 * sum(sizes.values()))
    mixed = mixing.mix(documents)
    assert mixed.columns == documents.columns
    assert sum(len(blank_words(r.text)) for r in mixed.collect()) == sum(taken.values())
    assert sorted(mixing.schedule(docs).collect()) == sorted(mixing.schedule(docs.repartition(3)).collect())
    assert mixing.mix(no_documents).count() == 0


def test_documents_without_an_id_are_mixed_by_their_text(spark, make_words):
    """Every text is taken once at least when the mix takes all words twice."""
    texts = [" ".join(make_words(30)) for _ in range(5)]
    docs = spark.createDataFrame([(None, t, "a") for t in [*texts, texts[0]]] + [(1, texts[0], "a")], "doc_id long, text string, source string")
    mixed = [r.text for r in mixing.mix(docs, share=2.0).collect()]
    assert Counter(mixed) == {t: 2 + 2 * (t == texts[0]) for t in texts}


def test_likelihoods_follow_training_counts(documents, no_documents):
    learn = F.col("doc_id") % 2 == 0
    rows = documents.collect()
    counts = Counter(w for r in rows if r.doc_id % 2 == 0 for w in [*blank_words(r.text), None])
    n, different = sum(counts.values()), len(counts)
    found = {r.doc_id: r for r in likelihood.text_likelihoods(documents, learn).collect()}
    for r in rows:
        tokens = [*blank_words(r.text), None]
        own = found[r.doc_id]
        assert (own.n_tokens, own.n_known, own.train_tokens) == (len(tokens), sum(w in counts for w in tokens), n)
        assert own.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (different + 1))) for w in tokens))
        assert own.score < 0
    # A copy of a learned text follows its word pairs.
    assert found[3].score > 0.5 * found[3].base_score
    assert likelihood.text_likelihoods(no_documents, learn).count() == 0
    assert all(r.score == 0 for r in likelihood.text_likelihoods(documents, F.lit(False)).collect())


def test_quality_on_held_out_rows(spark, make_words, no_documents):
    """Made-up good texts, and bad ones that shout or repeat themselves."""
    rows = []
    for i in range(240):
        words = make_words(60)
        rows.append((i, " ".join(words) if i % 3 else (" ".join(words).upper() + "!! ") * 2 if i % 2 else " ".join(w for w in words[:6] for _ in range(10)), int(i % 3 > 0)))
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, quality int")
    labels = docs.select("doc_id", "quality").filter("doc_id % 4 != 1")
    score = quality.quality_scorer(docs.drop("quality"), labels)
    found = {r.doc_id: r for r in docs.withColumn("score", score(F.col("text"))).collect()}
    held = [r for r in found.values() if r.doc_id % 4 == 1 and r.quality is not None]
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in held) >= 0.95 * len(held)
    assert found[900].score == found[901].score and all(0 <= r.score <= 1 for r in found.values())
    assert quality.keep_good(docs, labels).columns == docs.columns
    nothing = quality.quality_scorer(docs, labels.limit(0))
    assert {r[0] for r in docs.select(nothing(F.col("text"))).collect()} == {0.5}
    assert quality.keep_good(no_documents, labels).count() == 0


def test_language_on_held_out_rows(spark, no_documents):
    """Made-up languages with alphabets that overlap."""
    import random

    rng = random.Random(1)
    alphabets = {"xa": "aeioukmnp", "xb": "aeiouschtr", "xc": "äöükmnsch"}
    rows = [(i, " ".join("".join(rng.choice(alphabets[n]) for _ in range(6)) for _ in range(40)), n) for i in range(150) for n in [sorted(alphabets)[i % 3]]]
    docs = spark.createDataFrame([*rows, (900, None, "xa"), (901, "12 -- !", "xb"), (902, "", None), (903, "𝔘 日本", None)], "doc_id long, text string, lang string")
    identify = language.language_identifier(docs.filter("doc_id % 4 != 1"))
    found = {r.doc_id: r for r in docs.withColumn("found", identify(F.col("text"))).collect()}
    assert all(r.found.lang == r.lang for r in found.values() if r.doc_id < 900)
    assert all(found[i].found.lang == language.UNKNOWN and found[i].found.score == 0 for i in (900, 901, 902))
    assert not found[903].found.fits
    nothing = language.language_identifier(no_documents)
    assert {r[0].lang for r in docs.select(nothing(F.col("text"))).collect()} == {language.UNKNOWN}


def test_language_with_few_long_texts_is_learned(spark):
    """Made-up languages; the second has six texts, each longer than the sample, the third copies of one text."""
    import random

    rng = random.Random(2)
    make = lambda letters, n: " ".join("".join(rng.choice(letters) for _ in range(6)) for _ in range(n))
    rows = [(make("aeioukmnp", 40), "xa") for _ in range(100)] + [(make("bcdfghjlq", 4000), "xb") for _ in range(6)] + [(make("rstvwxyzä", 40), "xc")] * 300
    docs = spark.createDataFrame(rows, "text string, lang string")
    identify = language.language_identifier(docs, train_bytes=20_000)
    assert all(r.found.lang == r.lang for r in docs.select("lang", identify(F.col("text")).alias("found")).collect())


def test_rare_kind_of_url_is_learned(spark, monkeypatch):
    """Made-up URLs: 600 allowed, 15 blocked, with runs too rare to count among all."""
    monkeypatch.setattr(urls, "MIN_SHARE", 200)
    rows = [*(f"http://site{i}.com/news/{i}" for i in range(600)), *(f"http://spin{i}.net/casino/{i}" for i in range(15)), "http://spin99.org/casino/99", "http://site99.org/news/99"]
    pages = spark.createDataFrame([*enumerate(rows)], "page_id long, url string")
    found = {r.page_id: r.verdict for r in urls.judge_urls(pages, (("allow", "com/"), ("block", "net/"))).collect()}
    assert (found[615], found[616]) == ("block", "allow")


def test_url_rules_and_models(spark):
    rules = (("allow", "com/"), ("block", "bad.com/x/"), ("allow", "ok.bad.com/x/"), ("block", "net/"))
    cases = {
        "http://A.com/p?q#f": ("a.com", "/p", "com/", "allow"), "http://bad.com/x/1": ("bad.com", "/x/1", "bad.com/x/", "block"),
        "https://m.ok.bad.com/x/": ("m.ok.bad.com", "/x/", "ok.bad.com/x/", "allow"), "http://com": ("com", "", None, None),
        "http://notcom/": ("notcom", "/", None, None), "a.com/x": ("", "", None, None), None: ("", "", None, None), "x://h?a/b": ("h", "", None, None),
    }
    rows = [*cases, *(f"http://site{i}.com/news/{i}" for i in range(40)), *(f"http://spin{i}.net/casino/{i}" for i in range(40)), "http://spin7.org/casino/3", "http://site9.org/news/4"]
    pages = spark.createDataFrame([*enumerate(rows), (0, rows[0])], "page_id long, url string")
    found = urls.judge_urls(pages, rules).collect()
    assert len(found) == len(rows) + 1
    by_url = {rows[r.page_id]: r for r in found}
    for url, (host, path, rule, verdict) in cases.items():
        own = by_url[url]
        assert (own.host, own.path, own.rule) == (host, path, rule) and own.verdict == (verdict or own.verdict)
    assert by_url["http://spin7.org/casino/3"].verdict == "block" and by_url["http://site9.org/news/4"].verdict == "allow"
    assert by_url[None].verdict == "allow"
    assert {r.verdict for r in urls.judge_urls(pages, ()).collect()} == {"allow"}
    assert urls.judge_urls(pages.limit(0), rules).count() == 0
