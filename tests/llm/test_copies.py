"""Exact copies, similar documents, repeated strings and passages against plain versions."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np

from legwork.llm import exact_copies, passages, repeats, similar
from legwork.llm.passages import align, chain_pieces
from plain import components, shingles


def test_equal_texts_share_a_name(documents):
    rows = documents.collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r.text or ""].append(r.doc_id)
    for block in (64, exact_copies.BLOCK_BYTES):
        found = exact_copies.copy_groups(documents, block_bytes=block).collect()
        assert len(found) == len(rows)
        texts = {r.doc_id: r.text or "" for r in rows}
        for r in found:
            own = groups[texts[r.doc_id]]
            assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), r.doc_id == max(own))
            assert r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_one_copy_stays_with_its_columns(documents, no_documents):
    kept = exact_copies.drop_copies(documents)
    assert kept.columns == documents.columns
    texts = [r.text or "" for r in kept.collect()]
    assert sorted(texts) == sorted({r.text or "" for r in documents.collect()})
    assert exact_copies.drop_copies(no_documents).count() == 0


def test_similar_documents_equal_all_pairs(documents, no_documents):
    sets = {r.doc_id: shingles(r.text) for r in documents.collect()}
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = components(links, ids)
    assert len(links) > 5
    for block in (2, similar.BLOCK):
        found = similar.similar_groups(documents, block=block).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), expected[i]) for i in ids}
    kept = similar.keep_one_of_similar(documents)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == set(expected.values())
    assert similar.similar_groups(no_documents).count() == 0


def test_family_in_blocks_loses_no_link(spark, make_words):
    """A chain of texts, each similar to the next only, compared in blocks of three."""
    words, rows = make_words(100), []
    for i in range(30):
        words[(7 * i) % 100] = f"step{i}"
        rows.append((i - 15, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets = {i: shingles(t) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
    found = {r.doc_id: r.component_id for r in similar.similar_groups(docs, block=3).collect()}
    assert found == components(links, list(sets))


def _cut(rows, window):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - window + 1):
            if data[i : i + window] in seen:
                gone[i : i + window] = True
            seen.add(data[i : i + window])
        out[doc_id] = bytes(b for b, g in zip(data, gone, strict=True) if not g)
    return out


def test_repeated_strings_are_cut(documents, no_documents):
    rows = {(r.doc_id, r.text) for r in documents.collect() if len(r.text or "") < 100_000}
    docs = documents.filter("text is null or length(text) < 100000")
    found = repeats.remove_repeats(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == _cut(rows, repeats.WINDOW)
    texts = {i: (t or "").encode() for i, t in rows}
    for r in found:
        data, at = b"", 0
        for span in r.spans:
            data, at = data + texts[r.doc_id][at : span.start], span.end
        assert data + texts[r.doc_id][at:] == bytes(r.kept) and r.n_bytes == len(texts[r.doc_id])
    assert repeats.remove_repeats(no_documents).count() == 0


def test_passages_with_changes_are_found(spark, make_words, no_documents):
    passage, short = make_words(70), make_words(40)
    changed = [w if i not in (20, 45) else "changed" for i, w in enumerate(passage)]
    rows = [
        (1, make_words(100) + passage + make_words(20)),
        (2, make_words(30) + changed[:33] + changed[34:] + make_words(90)),
        (3, make_words(50) + short), (4, short + make_words(70)), (5, make_words(300)),
    ]
    docs = spark.createDataFrame([*((i, " ".join(w)) for i, w in rows), (6, None), (7, "")], "doc_id long, text string")
    (found,) = passages.repeated_passages(docs).collect()
    assert (found.doc_id, found.source_id, found.start_word, found.end_word) == (2, 1, 30, 99)
    assert (found.source_start_word, found.source_end_word, found.n_matched) == (100, 170, 67)
    assert passages.repeated_passages(no_documents).count() == 0


def test_passage_of_sentences_met_elsewhere(spark, make_words):
    """Each half stands alone before the first document with both, and again between the two."""
    one, two = make_words(30), make_words(30)
    rows = [one + make_words(40), make_words(40) + two, make_words(35) + one + two + make_words(20), make_words(20) + one, two + make_words(50), make_words(25) + one + two + make_words(30)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(rows)], "doc_id long, text string")
    (found,) = passages.repeated_passages(docs).collect()
    assert tuple(found) == (5, 2, 25, 85, 35, 95, 60)


def test_changed_passages_whose_halves_stand_elsewhere(spark, make_words):
    """Made-up passages of 80 words, five of them changed; each half stands alone before either document."""
    rng, rows, cases = random.Random(5), [], 60
    for i in range(cases):
        words = make_words(80)
        changed = list(words)
        for k in rng.sample(range(80), 5):
            changed[k] = f"new{k}"
        parts = [words[:40], words[40:], words, changed[:40], changed[40:], changed]
        rows += [(6 * i + k, " ".join(make_words(25) + part + make_words(25))) for k, part in enumerate(parts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.source_id) for r in passages.repeated_passages(docs).collect()}
    assert found <= {(6 * i + 5, 6 * i + 2) for i in range(cases)} and len(found) >= 0.9 * cases


def test_no_passage_with_few_unchanged_words_in_a_row_is_lost(spark, make_words):
    """Made-up passages with every seventh word changed, whose halves stand alone before either document."""
    rows, cases = [], 60
    for i in range(cases):
        words = make_words(66)
        changed = [f"new{k}" if k % 7 == 3 else w for k, w in enumerate(words)]
        parts = [words[:33], words[33:], words, changed[:33], changed[33:], changed]
        rows += [(6 * i + k, " ".join(make_words(25) + part + make_words(25))) for k, part in enumerate(parts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.source_id) for r in passages.repeated_passages(docs).collect()}
    assert found == {(6 * i + 5, 6 * i + 2) for i in range(cases)}


def test_many_small_changes_lose_no_passage(spark, make_words):
    """Every tenth word is changed, or every seventh."""
    rows = []
    for i in range(0, 120, 2):
        words = make_words(61)
        changed = [f"new{k}" if k % (10 if i % 4 else 7) == i % 7 else w for k, w in enumerate(words)]
        rows += [(i, make_words(30) + words + make_words(30)), (i + 1, make_words(40) + changed + make_words(30))]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    found = {(r.doc_id, r.source_id) for r in passages.repeated_passages(docs).collect()}
    assert found == {(i + 1, i) for i in range(0, 120, 2)}


def test_insertions_of_any_length_lose_no_passage(spark, make_words):
    """A short shared stretch, an insertion, then a passage with one changed word."""
    rows, gaps = [], [10, 30, 44, 45, 46, 47, 48, 49, 55, 80, 120, 200]
    for i, gap in enumerate(gaps):
        lead, passage = make_words(130), make_words(90)
        changed = [*passage[:41], "changed", *passage[42:]]
        rows += [(2 * i, make_words(20) + lead + passage + make_words(9)), (2 * i + 1, make_words(30) + lead + make_words(gap) + changed + make_words(12))]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    agree = {i: set() for i in range(len(gaps))}
    for r in passages.repeated_passages(docs).collect():
        assert r.source_id == r.doc_id - 1
        agree[r.source_id // 2] |= set(range(r.start_word, r.end_word))
    for i, gap in enumerate(gaps):
        # Every word of both stretches lies in a reported passage.
        assert agree[i] >= {*range(30, 160), *range(160 + gap, 250 + gap)}, gap


def test_chains_keep_order_and_pay_for_gaps():
    assert chain_pieces([0, 30, 60], [100, 130, 165], [20, 20, 20]) == [(0, 2)]
    assert sorted(chain_pieces([0, 30], [100, 10], [20, 20])) == [(0, 0), (1, 1)]
    assert sorted(chain_pieces([0, 80], [0, 160], [60, 90])) == [(0, 0), (1, 1)]
    assert sorted(chain_pieces([0, 500], [0, 500], [20, 20])) == [(0, 0), (1, 1)]


def test_alignment_counts_equal_words():
    a = np.arange(50, dtype=np.uint32)
    b = np.concatenate([[99, 98], a[:20], [97], a[22:]]).astype(np.uint32)
    assert align(a, b) == (48, 0, 50, 2, 51)
    assert align(a, a + 100)[0] == 0


def test_chance_agreement_does_not_stretch_a_passage():
    a, b = np.arange(100, dtype=np.uint32), np.arange(1000, 1100, dtype=np.uint32)
    b[24:79] = a[24:79]
    b[3] = a[3]
    assert align(a, b, (24, 24)) == (55, 24, 79, 24, 79)
    # A phrase that both have at other distances leads nowhere else.
    b[14:18] = a[2:6]
    assert align(a, b, (30, 30)) == (55, 24, 79, 24, 79)


def test_two_passages_far_apart_are_both_found():
    a, b = np.arange(170, dtype=np.uint32), np.arange(1000, 1170, dtype=np.uint32)
    b[:60], b[105:] = a[:60], a[105:]
    assert sorted(passages.alignments(a, b, (0, 0), 50, 0.8)) == [(60, 0, 60, 0, 60), (65, 105, 170, 105, 170)]
