"""Packing into sequences: an exact round trip, full windows and balanced steps."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from legwork.llm.packing import balanced_steps, lay_out, pack_documents

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 200), max_size=40))
def test_every_token_has_one_place_in_a_full_sequence(lengths):
    sequences = lay_out(lengths, window=64, shortest=8)
    covered = defaultdict(list)
    for pieces in sequences:
        total = sum(n for n, _, _ in pieces)
        assert 0 < total <= 64 and total & (total - 1) == 0
        for n, doc, start in pieces:
            covered[doc] += range(start, start + n)
    assert {d: sorted(c) for d, c in covered.items()} == {d: list(range(n)) for d, n in enumerate(lengths)}


def test_whole_documents_fill_the_gaps_of_longer_ones():
    assert sorted(map(sorted, lay_out([40, 24, 30, 2], window=64, shortest=8))) == [[(2, 3, 0), (30, 2, 0)], [(24, 1, 0), (40, 0, 0)]]


def test_steps_are_balanced():
    lengths = [4096] * 37 + [2048] * 5 + [512] * 9 + [1]
    steps = balanced_steps(lengths, 1 << 15)
    filled = np.bincount(steps, lengths)
    assert len(filled) == -(-sum(lengths) // (1 << 15)) and filled.max() - filled.min() <= 4096
    assert balanced_steps([]) == []


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a tokenizer file")
def test_pieces_give_back_the_tokens_of_each_document(spark, documents, no_documents):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(TOKENIZER)
    extra = ["it's 3.14 km　wide ΑΣ ΑΣ", "é ́a", "<|endoftext|> a<|startoftext|>b", "don't\tDON'T\r\n\x0b\x0c'll", "\x1c\x85 x y"]
    docs = documents.select("doc_id", "text", "source").union(spark.createDataFrame([(1000 + i, t, "ids") for i, t in enumerate(extra)], "doc_id long, text string, source string"))
    docs = docs.dropDuplicates(["doc_id"]).withColumnRenamed("source", "ids")
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = pack_documents(docs, TOKENIZER).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert pieces.keys() == texts.keys()
    for doc_id, own in pieces.items():
        own.sort(key=lambda r: r.start)
        assert [r.start for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == plain.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2]
        assert {r.doc_tokens for r in own} == {len(ids)}
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
        assert {r.sequence_tokens for r in own} == {sum(r.length for r in own)}
        assert own[0].sequence_tokens in {2**i for i in range(13)} and len({r.step_id for r in own}) == 1
    assert pack_documents(no_documents, TOKENIZER).count() == 0
