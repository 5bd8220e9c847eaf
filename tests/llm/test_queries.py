"""The queries over whole tables, column by column, against plain versions of the same task.

The tables hold nulls, blank texts, copies and repeated passages.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from legwork.llm import queries
from plain import blank_words, components, letter_words, shingles


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def docs(spark, odd):
    return {r.doc_id: r for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}


def by_id(found, *columns):
    rows = found.select("doc_id", *columns).collect()
    out = {r[0]: tuple(r)[1:] for r in rows}
    assert len(out) == len(rows)
    return out


def test_url_rules(spark, odd):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    found = queries.url_verdicts(spark, odd).collect()
    assert sorted(r.page_id for r in found) == sorted(urls)
    for r in found:
        rest = (urls[r.page_id] or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
        fits = [x for x in rules for h, p in [x.split("/", 1)] if ("." + host).endswith("." + h) and path.startswith("/" + p)]
        rule = max(fits, key=len, default=None)
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == rules[rule] if rule else r.verdict in ("allow", "block")


def test_exact_copies(spark, odd, docs):
    groups = defaultdict(list)
    for i, r in docs.items():
        groups[r.text or ""].append(i)
    want = {i: (max(g), len(g), i == max(g), sha(text)) for text, g in groups.items() for i in g}
    assert by_id(queries.exact_copies_of_documents(spark, odd), "keep_id", "group_size", "kept", "text_sha256") == want


def test_fuzzy_passages(spark, odd, docs):
    """Every word of a 50-word run that an earlier document has too lies in a reported passage."""
    texts = {i: blank_words(docs[i].text) for i in sorted(docs)}
    covered = defaultdict(set)
    for r in queries.fuzzy_passages(spark, odd).collect():
        own, other = texts[r.doc_id][r.start_word : r.end_word], texts[r.source_id][r.source_start_word : r.source_end_word]
        assert r.source_id < r.doc_id and 50 <= r.n_matched <= sum((Counter(own) & Counter(other)).values())
        assert r.n_matched >= 0.8 * max(len(own), len(other))
        covered[r.doc_id] |= set(range(r.start_word, r.end_word))
    seen, repeated = set(), 0
    for i, words in texts.items():
        runs = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        for k, run in enumerate(runs):
            if run in seen:
                repeated += 1
                assert covered[i].issuperset(range(k, k + 50)), (i, k)
        seen.update(runs)
    assert repeated > 1000
    # These two agree in 202 words around a changed one, after an insertion of 55 words.
    assert len(covered[404]) >= 202


def test_likelihood(spark, odd, docs):
    tokens = {i: [*blank_words(r.text), None] for i, r in docs.items()}
    counts = Counter(t for i, own in tokens.items() if fold(i, 5) != 1 for t in own)
    n, v = sum(counts.values()), len(counts)
    found = by_id(queries.document_likelihood(spark, odd), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    assert found.keys() == tokens.keys()
    for i, own in tokens.items():
        base = sum(np.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in own)
        assert found[i][:4] == (fold(i, 5) == 1, len(own), sum(t in counts for t in own), n)
        assert found[i][4] == pytest.approx(base) and found[i][5] < 0
    held = [x for x in found.values() if x[0]]
    assert sum(x[5] for x in held) > 0.9 * sum(x[4] for x in held)


def test_source_mix(spark, odd, docs):
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for i, r in docs.items()}
    total = Counter()
    for i, r in docs.items():
        total[r.source] += size[i]
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sorted(total, key=lambda s: (s is None, s or "")))}
    target, left = {}, 1.5 * sum(size.values())
    while rest := {s: w for s, w in weight.items() if s not in target}:
        part = {s: left * w / sum(rest.values()) for s, w in rest.items()}
        full = {s: 2 * total[s] for s in rest if part[s] > 2 * total[s]}
        target |= full or part
        left -= sum(full.values())
    found = by_id(queries.source_mix(spark, odd), "size", "source_size", "target", "taken")
    assert {i: x[:2] for i, x in found.items()} == {i: (size[i], total[r.source]) for i, r in docs.items()}
    taken = Counter()
    for i, (own, _, goal, words) in found.items():
        assert goal == pytest.approx(target[docs[i].source]) and 0 <= words <= 2 * own
        taken[docs[i].source] += words
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)


def test_similar_documents(spark, odd, docs):
    sets = {i: shingles(r.text) for i, r in docs.items()}
    order = sorted((i for i in sets if sets[i]), key=lambda i: len(sets[i]))
    links = []
    for k, a in enumerate(order):
        for b in order[k + 1 :]:
            if 100 * len(sets[a]) < 80 * len(sets[b]):
                break
            both = len(sets[a] & sets[b])
            if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                links.append((a, b))
    label = components(links, list(sets))
    assert len(links) > 50
    assert by_id(queries.similar_documents(spark, odd), "n_shingles", "component_id") == {i: (len(s), label[i]) for i, s in sets.items()}


def test_repeated_strings(spark, odd, docs):
    seen, want = set(), {}
    for i in sorted(docs):
        data = (docs[i].text or "").encode()
        edges = np.zeros(len(data) + 1, int)
        for k in range(len(data) - 99):
            own = hash(data[k : k + 100])
            if own in seen:
                edges[k] += 1
                edges[k + 100] -= 1
            seen.add(own)
        gone = np.cumsum(edges)[:-1] > 0
        spans = int(np.count_nonzero(np.diff(np.concatenate([[False], gone]).astype(int)) == 1))
        want[i] = (len(data), int(gone.sum()), spans, sha(np.frombuffer(data, np.uint8)[~gone].tobytes()))
    assert by_id(queries.repeated_strings(spark, odd), "n_bytes", "n_removed", "n_spans", "kept_sha256") == want


def test_quality_on_held_out_documents(spark, odd, docs):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{odd}/labels.parquet").collect() if r.quality is not None}
    found = by_id(queries.document_quality(spark, odd), "held_out", "score", "predicted")
    assert found.keys() == docs.keys()
    for i, (held, score, predicted) in found.items():
        assert held == (fold(i, 3) == 1) and 0 <= score <= 1 and predicted == (score >= 0.5)
    right = [found[i][2] == q for i, q in labels.items() if i in found and found[i][0]]
    assert len(right) > 50 and np.mean(right) >= 0.9


def test_benchmark_contamination(spark, odd, docs):
    windows = defaultdict(set)
    for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect():
        words = letter_words(r.text)
        for k in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[k : k + 13])].add(str(r.item_id))
    sizes, want = {len(w) for w in windows}, {}
    for i, r in docs.items():
        words, hit, items = letter_words(r.text), set(), set()
        for n in sizes:
            for k in range(len(words) - n + 1):
                if own := windows.get(tuple(words[k : k + n])):
                    hit.update(range(k, k + n))
                    items |= own
        want[i] = (len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(words))
    assert sum(x[4] for x in want.values()) > 5
    assert by_id(queries.benchmark_contamination(spark, odd), "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def test_language_on_held_out_documents(spark, odd, docs):
    found = by_id(queries.document_language(spark, odd), "held_out", "lang_pred", "score")
    assert found.keys() == docs.keys()
    known = {r.lang for r in docs.values()} - {None}
    for i, (held, lang, score) in found.items():
        letters = any(c.isalpha() for c in docs[i].text or "")
        assert held == (fold(i, 4) == 2) and 0 <= score <= 1 and (lang in known if letters else lang == "und")
    right = [found[i][1] == r.lang for i, r in docs.items() if found[i][0] and r.lang and found[i][1] != "und"]
    assert len(right) > 100 and np.mean(right) >= 0.98
