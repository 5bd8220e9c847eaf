"""Find benchmark passages inside documents with Wu-Manber multi-pattern search.

Both sides are read as words of letters and digits with A-Z lower-cased. A
pattern is a run of WINDOW consecutive words of a benchmark item; an item of
fewer words, but not none, is one pattern. The search moves a window over each
document: the last two words of the window are looked up in a shift table that
says how far the window may jump without passing an occurrence; where it may not
jump, the patterns that end in those two words are compared word by word.

Defined results: a null or empty text has no words and no hits; a null item id
marks words as hit but names no item; repeated items count once; an empty
benchmark hits nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.llm.storage import free_name, stored
from legwork.llm.words import ALPHANUMERIC, grams, in_slices, mix, words

WINDOW = 13
#: Benchmark text placed in one search, in bytes; a larger benchmark takes several passes.
#: The tables sent to the tasks take some five times as much.
PART_BYTES = 16 << 20
_SEGMENT = 1024

RESULT = "n_words long, n_hit long, hits array<struct<start:long,end:long>>, items array<string>"


class PatternSet:
    """Patterns of one length with their shift table and their buckets.

    Patterns are kept as places in the benchmark's words, which all sets share. A bucket holds
    the patterns that agree in their last and first block of words.
    """

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray, starts: np.ndarray, length: int):
        self.hashes, self.bounds, self.length, self.block = hashes, bounds, length, min(2, length)
        blocks = grams(hashes, self.block)
        last = length - self.block
        # Few slots are taken by chance if there are several for each pattern.
        slots = 1 << max(12, (4 * len(starts)).bit_length())
        self.shift = np.full(slots, last + 1, np.uint8)
        for j in range(last + 1):
            self.shift[self._slots(blocks[starts + j])] = last - j
        keys = self._keys(blocks, starts)
        order = np.argsort(keys, kind="stable")
        self.keys, self.starts = keys[order], starts[order].astype(np.int32)

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return (blocks & np.uint64(len(self.shift) - 1)).astype(np.int64)

    def _keys(self, blocks: np.ndarray, at: np.ndarray) -> np.ndarray:
        return blocks[at + self.length - self.block] ^ mix(blocks[at])

    def find(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first word, item) of every occurrence inside one text."""
        blocks = grams(hashes, self.block)
        slots = self._slots(blocks)
        first, stop = bounds[:-1], bounds[1:] - self.length + 1
        pieces = np.maximum(0, -(-(stop - first) // _SEGMENT))
        at = np.repeat(first, pieces)
        at = at + _SEGMENT * (np.arange(len(at)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        end = np.minimum(at + _SEGMENT, np.repeat(stop, pieces))
        met = []
        while at.size:
            jump = self.shift[slots[at + self.length - self.block]].astype(np.int64)
            met.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            at, end = at[at < end], end[at < end]
        met = np.concatenate(met) if met else np.zeros(0, np.int64)
        keys = self._keys(blocks, met)
        low, high = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        found, which = [], []
        for k in range(int((high - low).max(initial=0))):
            there = low + k < high
            at, pattern = met[there], self.starts[low[there] + k]
            for j in range(self.length):
                same = hashes[at + j] == self.hashes[pattern + j]
                at, pattern = at[same], pattern[same]
            found.append(at)
            which.append(np.searchsorted(self.bounds, pattern, "right") - 1)
        return (np.concatenate(found), np.concatenate(which)) if found else (met[:0], met[:0])


def pattern_sets(texts: pa.Array, window: int = WINDOW) -> list[PatternSet]:
    """The patterns of benchmark texts, one set for each pattern length."""
    found = words(texts, ALPHANUMERIC)
    counts, sets = found.counts, []
    for length in np.unique(np.minimum(counts[counts > 0], window)).tolist():
        own = np.flatnonzero(counts >= window if length == window else counts == length)
        sizes = counts[own] - length + 1
        starts = np.repeat(found.bounds[own] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        sets.append(PatternSet(found.hashes, found.bounds, starts, length))
    return sets


def _search(sets: list[PatternSet], ids: list[str | None], texts: pa.Array, before: pa.Array | None) -> pa.Array:
    found = words(texts, ALPHANUMERIC)
    edge, pairs = np.zeros(len(found.hashes) + 1, np.int64), []
    for patterns in sets:
        at, item = patterns.find(found.hashes, found.bounds)
        np.add.at(edge, at, 1)
        np.add.at(edge, at + patterns.length, -1)
        pairs.append(np.stack([np.searchsorted(found.bounds, at, "right") - 1, item]))
    items: dict[int, set[str]] = {}
    for row, item in np.unique(np.concatenate(pairs, axis=1), axis=1).T.tolist() if pairs else []:
        if ids[item] is not None:
            items.setdefault(row, set()).add(ids[item])
    if before is not None:
        for row, old in enumerate(before.to_pylist()):
            items.setdefault(row, set()).update(old["items"])
            for hit in old["hits"]:
                edge[found.bounds[row] + hit["start"]] += 1
                edge[found.bounds[row] + hit["end"]] -= 1
    hit = np.zeros(len(found.hashes) + 2, bool)
    hit[1:-1] = np.cumsum(edge[:-1]) > 0
    begins, stops = hit[1:-1] & ~hit[:-2], hit[1:-1] & ~hit[2:]
    inner = found.bounds[(found.bounds > 0) & (found.bounds < len(found.hashes))]
    begins[inner] |= hit[1:-1][inner]
    stops[inner - 1] |= hit[1:-1][inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    offsets = np.searchsorted(starts, found.bounds)
    base = np.repeat(found.bounds[:-1], np.diff(offsets))
    n_hit = np.diff(np.concatenate([[0], np.cumsum(hit[1:-1])])[found.bounds])
    spans = pa.StructArray.from_arrays([pa.array(starts - base, pa.int64()), pa.array(ends - base, pa.int64())], ["start", "end"])
    return pa.StructArray.from_arrays(
        [
            pa.array(found.counts, pa.int64()),
            pa.array(n_hit, pa.int64()),
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans),
            pa.array([sorted(items.get(i, ())) for i in range(len(texts))], pa.list_(pa.string())),
        ],
        ["n_words", "n_hit", "hits", "items"],
    )


def find_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", into: str = "benchmark_hits",
    item_id: str = "item_id", item_text: str = "text", window: int = WINDOW, part_bytes: int = PART_BYTES,
) -> DataFrame:
    """``docs`` plus a struct column ``into``: word count, hit words, hit word spans, ids of the items found.

    A benchmark of up to ``part_bytes`` is searched in one pass over the documents.
    A larger one is dealt into parts of about that size, each searched in a pass of
    its own whose hits are added to those before.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // part_bytes) or 1
    for part in range(parts):
        own = items.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).toArrow()
        sets, ids = pattern_sets(own["text"].combine_chunks(), window), own["id"].to_pylist()
        shared = docs.sparkSession.sparkContext.broadcast((sets, ids))

        if part == 0:

            @F.arrow_udf(RESULT)
            def search(texts: pa.Array) -> pa.Array:
                return in_slices(lambda t: _search(*shared.value, t, None), texts)

            docs = docs.withColumn(into, search(F.col(text).cast("string")))
        else:

            @F.arrow_udf(RESULT)
            def search_on(texts: pa.Array, before: pa.Array) -> pa.Array:
                return in_slices(lambda t, b: _search(*shared.value, t, b), texts, before)

            docs = stored(docs).withColumn(into, search_on(F.col(text).cast("string"), F.col(into)))
    return docs


def is_contaminated(hits: str = "benchmark_hits") -> Column:
    """Whether at least one word in twenty, and at least one, lies in a benchmark passage."""
    return (F.col(hits)["n_hit"] > 0) & (20 * F.col(hits)["n_hit"] >= F.col(hits)["n_words"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents, columns unchanged, that :func:`is_contaminated` does not name."""
    into = free_name(docs, "_benchmark_hits")
    return find_passages(docs, benchmark, text, into).filter(~is_contaminated(into)).drop(into)
