from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from legwork.llm.packed import pack, range_bounds, unpack
from legwork.llm.words import ALPHANUMERIC, slices, text_grams, words
from plain import blank_words, letter_words

TEXTS = st.lists(st.none() | st.text("aBc1é日 \t\n.-", max_size=30), max_size=8)


@given(TEXTS)
def test_words_equal_those_of_the_patterns(texts):
    for kind, plain in ((None, blank_words), (ALPHANUMERIC, letter_words)):
        found = words(pa.array(texts, pa.string()), *([kind] if kind is not None else []))
        expected = [plain(t) for t in texts]
        assert found.counts.tolist() == [len(w) for w in expected]
        flat = [w for own in expected for w in own]
        names = dict(zip(flat, found.hashes.tolist(), strict=True))
        assert [names[w] for w in flat] == found.hashes.tolist()
        assert len(set(names.values())) == len(names)


def test_hashes_do_not_depend_on_place():
    """Words far into a long text, beyond the blocks that hashes are summed in."""
    texts = pa.array(["pear " * 60_000 + "fig", "fig pear"])
    found = words(texts)
    assert len(np.unique(found.hashes)) == 2
    assert found.hashes[-1] == found.hashes[0] and found.hashes[-2] == found.hashes[60_000]


def test_grams_stay_inside_texts():
    rows, keys = text_grams(words(pa.array(["a b c", "b c", None, "a b c d"])), 3)
    assert rows.tolist() == [0, 1, 3, 3]
    assert keys[0] == keys[2] and len(set(keys.tolist())) == 3


@given(st.lists(st.integers(0, 2**64 - 1)))
def test_packing_round_trip(values):
    own = np.array(values, np.uint64)
    assert unpack(pack(own)).tolist() == values
    assert unpack(pack(np.sort(own), True), True).tolist() == sorted(values)
    bounds = range_bounds(np.sort(own), 5)
    assert bounds[0] == 0 and bounds[-1] == len(values) and (np.diff(bounds) >= 0).all()


def test_slices_keep_every_row():
    batch = pa.record_batch({"text": ["a" * 10, None, "b" * 100, "", "c"], "n": range(5)})
    parts = list(slices([batch], "text", 20))
    assert len(parts) > 1 and [n for p in parts for n in p["n"].to_pylist()] == list(range(5))
