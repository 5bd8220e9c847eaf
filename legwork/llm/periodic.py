"""Find stretches of words that repeat with a period, and collapse them to one period.

A run is a stretch of a text whose words are the same every ``period`` words, that is at
least two periods and MIN_RUN words long, and that no neighbouring word extends. Periods up
to 11 words are found by comparing a text with itself, shifted. For longer periods the scales
4, 8, 16, ... words each cover the periods of 3 to 6 times their size:

1. A string synchronising set is chosen: places where the hash of the next ``scale`` words is
   smallest among ``scale`` + 1 neighbours, judged from their content alone. Both halves of a
   repetition are therefore marked at the same places.
2. Two marked places with equal surroundings propose their distance as a period. Each proposal
   is extended as far as the period holds.
3. Stretches whose own period is at most a third of the scale are left unmarked, or they would
   be marked everywhere. They are known from smaller scales. A longer period can only hide
   where two of them with the same period meet, and there it is read off their phases.

Texts are worked through in batches, and words are compared by 64-bit hashes. A batch needs
some 100 bytes a word of those texts that repeat anything at all.

Defined results: a null or empty text has no words and no runs; rows stay as they are, repeated
or not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.llm.words import Words, mix, slices, text_bytes, words

MIN_RUN = 12
_SHORT = 11
_SCALE = 4
_PRIMES = (2147483647, 2147483629)
_LAST = np.uint64((1 << 64) - 1)
_BASE = np.uint64(0x9E3779B97F4A7C15)

Runs = np.ndarray  #: rows of start, end, period


def _distinct(runs: Runs) -> Runs:
    """Of runs over the same stretch, the one with the smallest period."""
    runs = runs[np.lexsort(runs.T[::-1])]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def _short_periods(codes: np.ndarray) -> Runs:
    """Runs of periods up to _SHORT, with those under MIN_RUN words that larger scales ask for."""
    found = [np.zeros((0, 3), np.int64)]
    for period in range(1, min(_SHORT, len(codes) - 1) + 1):
        same = np.zeros(len(codes) - period + 2, bool)
        same[1:-1] = codes[period:] == codes[:-period]
        edges = np.flatnonzero(same[1:] != same[:-1])
        start, end = edges[::2], edges[1::2] + period
        keep = end - start >= max(2 * period, min(MIN_RUN, 4 * period))
        found.append(np.stack([start[keep], end[keep], np.full(keep.sum(), period)], axis=1))
    return _distinct(np.concatenate(found))


def _join(grams: np.ndarray, size: int) -> np.ndarray:
    """Hashes of 2 * ``size`` words from those of ``size`` words."""
    return mix(grams[:-size] * _BASE + grams[size:])


def _synchronising(grams: np.ndarray, scale: int, runs: Runs) -> np.ndarray:
    """Marked places, ascending, each with 2 * ``scale`` words to its right."""
    values = grams.copy()
    for start, end, _ in runs[(3 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= scale)].tolist():
        values[start : end - scale + 1] = _LAST
    lowest, covered = values, 1
    while covered <= scale:
        step = min(covered, scale + 1 - covered)
        lowest, covered = np.minimum(lowest[:-step], lowest[step:]), covered + step
    size = len(lowest)
    return np.flatnonzero((lowest != _LAST) & ((lowest == values[:size]) | (lowest == values[scale : scale + size])))


def _equal_pairs(at: np.ndarray, around: np.ndarray, scale: int) -> np.ndarray:
    """(place, period) for marked places with equal surroundings, 3 to 6 scales apart."""
    order = np.argsort(around, kind="stable")
    at, around = at[order], around[order]
    found = [np.zeros((0, 2), np.int64)]
    for lag in range(1, len(at)):
        near = (around[lag:] == around[:-lag]) & (at[lag:] - at[:-lag] < 6 * scale)
        if not near.any():
            break
        near = np.flatnonzero(near)
        apart = at[near + lag] - at[near]
        found.append(np.stack([at[near], apart], axis=1)[apart >= 3 * scale])
    return np.concatenate(found)


def _meeting_pairs(codes: np.ndarray, scale: int, runs: Runs) -> np.ndarray:
    """(place, period) where two stretches with the same small period meet."""
    runs = runs[(3 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= 3 * scale)]
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    meet = (runs[1:, 2] == runs[:-1, 2]) & (runs[1:, 0] <= runs[:-1, 1]) & (runs[1:, 0] > runs[:-1, 0])
    found = [np.zeros((0, 2), np.int64)]
    for before, at, small in np.stack([runs[:-1, 0], runs[1:, 0], runs[1:, 2]], axis=1)[meet].tolist():
        unit = codes[at : at + small]
        for shift in range(2 * small, 3 * small):
            if codes[at - shift] == unit[0] and (codes[at - shift : at - shift + small] == unit).all():
                first = shift + -(-(3 * scale - shift) // small) * small
                periods = np.arange(first, min(6 * scale, at - before + 1), small)
                found.append(np.stack([at - periods, periods], axis=1))
                break
    return np.concatenate(found)


class _Stretches:
    """Compares stretches of one sequence by prefix sums modulo two primes."""

    def __init__(self, codes: np.ndarray):
        self.size, self.tables = len(codes), []
        for prime in _PRIMES:
            powers = np.ones(len(codes) + 1, np.int64)
            filled, power = 1, 1_000_003
            while filled < len(powers):
                part = powers[: min(filled, len(powers) - filled)]
                powers[filled : filled + len(part)] = part * power % prime
                filled, power = 2 * filled, power * power % prime
            sums = np.zeros(len(codes) + 1, np.int64)
            np.cumsum((codes % np.uint64(prime)).astype(np.int64) * powers[:-1] % prime, out=sums[1:])
            self.tables.append((prime, powers, sums % prime))

    def same(self, at: np.ndarray, period: np.ndarray, size: np.ndarray) -> np.ndarray:
        out = np.ones(len(at), bool)
        for prime, powers, sums in self.tables:
            here, there = sums[at + size] - sums[at], sums[at + period + size] - sums[at + period]
            out &= (here % prime * powers[period] - there) % prime == 0
        return out

    def extend(self, pairs: np.ndarray) -> Runs:
        """The longest stretch around each place in which its period holds."""
        at, period = pairs.T
        right = self._reach(self.size - at - period, lambda size: self.same(at, period, size))
        left = self._reach(at, lambda size: self.same(at - size, period, size))
        return np.stack([at - left, at + period + right, period], axis=1)

    @staticmethod
    def _reach(most: np.ndarray, holds) -> np.ndarray:
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            good = holds(middle)
            low, high = np.where(good, middle, low), np.where(good, high, middle - 1)
        return low


def find_runs(codes: np.ndarray, longest: int | None = None) -> Runs:
    """All runs of a sequence of 64-bit codes as rows of start, end and period, sorted.

    No run is looked for that is longer than ``longest``.
    """
    runs = _short_periods(codes)
    scale, grams = 1, codes
    while scale < _SCALE and scale < len(grams):
        scale, grams = 2 * scale, _join(grams, scale)
    stretches = None
    while 6 * scale <= (longest or len(codes)) and scale < len(grams):
        around = _join(grams, scale)
        at = _synchronising(grams, scale, runs)
        pairs = np.unique(np.concatenate([_equal_pairs(at, around[at], scale), _meeting_pairs(codes, scale, runs)]), axis=0)
        if len(pairs):
            stretches = stretches or _Stretches(codes)
            more = np.unique(stretches.extend(pairs), axis=0)
            runs = _distinct(np.concatenate([runs, more[more[:, 1] - more[:, 0] >= 2 * more[:, 2]]]))
        scale, grams = 2 * scale, around
    return runs[runs[:, 1] - runs[:, 0] >= MIN_RUN]


def _may_repeat(codes: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Which texts have a run of a short period, or eight words that come twice."""
    out = np.zeros(texts, bool)
    runs = _short_periods(codes)
    out[text[runs[:, 0]]] = True
    grams = _join(_join(codes, 1), 2) if len(codes) > 2 * _SCALE else codes[:0]
    if len(grams) > _SCALE:
        at = _synchronising(grams, _SCALE, runs)
        around = _join(grams, _SCALE)[at] + mix(text[at].astype(np.uint64))
        order = np.argsort(around)
        out[text[at[order][1:][around[order][1:] == around[order][:-1]]]] = True
    return out


def _apart(found: Words, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of some texts in one sequence, a code of its own after each text; also the
    text of each place and where each text begins."""
    sizes = found.counts[rows]
    begin = np.cumsum(sizes + 1) - sizes - 1
    codes = mix(np.arange(1, int(sizes.sum()) + len(rows) + 1, dtype=np.uint64) ^ _LAST)
    codes[np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())] = found.hashes[np.repeat(found.bounds[:-1][rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
    return codes, np.repeat(rows, sizes + 1), begin


def text_runs(found: Words) -> tuple[np.ndarray, Runs]:
    """(text, run) for all runs of a batch, by text, start and period; places count from the text's first word."""
    rows = np.arange(len(found.counts))
    codes, text, _ = _apart(found, rows)
    rows = np.flatnonzero(_may_repeat(codes, text, len(rows)))
    if not len(rows):
        return rows, np.zeros((0, 3), np.int64)
    codes, text, begin = _apart(found, rows)
    runs = find_runs(codes, int(found.counts[rows].max()))
    of = text[runs[:, 0]]
    runs[:, :2] -= begin[np.searchsorted(rows, of)][:, None]
    order = np.lexsort((runs[:, 2], runs[:, 0], of))
    return of[order], runs[order]


def _kept_text(data: np.ndarray, found: Words, drop: np.ndarray) -> pa.Array:
    """The texts' words without those marked in ``drop``, joined by one space."""
    keep = np.flatnonzero(~drop)
    row = found.rows[keep]
    last = np.ones(len(keep), bool)
    last[:-1] = row[1:] != row[:-1]
    marks = np.zeros(len(data) + 2, np.int8)
    # A word is followed by a blank unless it ends the text; that blank becomes the space.
    ends = found.ends[keep] + ~last
    marks[found.starts[keep]] += 1
    np.subtract.at(marks, ends, 1)
    data = np.append(data, np.uint8(32))
    data[found.ends[keep[~last]]] = 32
    inside = np.cumsum(marks[:-1], dtype=np.int8) > 0
    sizes = np.bincount(row, ends - found.starts[keep], len(found.counts)).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside].tobytes())])


_RUN = "array<struct<start:long,length:long,period:long>>"


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, runs (by start, then period), collapsed.

    ``collapsed`` is the text without the words that only repeat a run's first period, its
    words joined by one space.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = words(batch["text"], lower=False)
            of, runs = text_runs(found)
            marks = np.zeros(len(found.hashes) + 1, np.int64)
            np.add.at(marks, found.bounds[of] + runs[:, 0] + runs[:, 2], 1)
            np.subtract.at(marks, found.bounds[of] + runs[:, 1], 1)
            spans = pa.StructArray.from_arrays([pa.array(runs[:, 0]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])], ["start", "length", "period"])
            bounds = np.searchsorted(of, np.arange(batch.num_rows + 1)).astype(np.int32)
            kept = _kept_text(text_bytes(batch["text"])[0], found, np.cumsum(marks[:-1]) > 0)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found.counts), pa.ListArray.from_arrays(pa.array(bounds), spans), kept.cast(pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"],
            )

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = dict(texts.dtypes)["doc_id"]
    return texts.mapInArrow(collapse, f"doc_id {kind}, n_words long, runs {_RUN}, collapsed string")
