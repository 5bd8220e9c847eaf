"""Words of whole text batches as numpy arrays: positions and 64-bit hashes.

The functions here run inside Spark tasks on Arrow string arrays. A batch is
handled as one run of UTF-8 bytes, so no Python loop visits words or rows, and
working memory beside the words stays at a few megabytes for texts of any length.
A null text is a text without words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BLOCK = 1 << 17
_BASE = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_INVERSE = pow(_BASE, -1, 1 << 64)
_UP = _powers(_BASE, _BLOCK + 1)
_DOWN = _powers(_INVERSE, _BLOCK + 1)
_STEP_UP, _STEP_DOWN = pow(_BASE, _BLOCK, 1 << 64), pow(_INVERSE, _BLOCK, 1 << 64)
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LOWER_CODES = _CODES[_LOWER]


def _classes(allowed) -> np.ndarray:
    return np.array([allowed(b) for b in range(256)], dtype=bool)


#: Bytes of words split at blanks: everything but space and the controls 0x09 to 0x0D.
NON_BLANK = _classes(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Bytes of words of letters and digits: 0-9, A-Z, a-z and every non-ASCII character.
ALPHANUMERIC = _classes(lambda b: 0x30 <= b <= 0x39 or 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A or b >= 0x80)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array and the offsets at which its n texts begin and end."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()) if texts.null_count == 0 else texts.fill_null("").cast(pa.large_binary())
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each span of bytes; both bounds must be in ascending order."""
    codes = _LOWER_CODES if lower else _CODES
    low, high, inverse = (np.zeros(len(starts), np.uint64) for _ in range(3))
    carry, up, down = np.uint64(0), 1, 1
    for at in range(0, len(data) + 1, _BLOCK):
        block = codes[data[at : at + _BLOCK]] * _UP[: min(_BLOCK, len(data) - at)]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block, out=sums[1:])
        sums = sums * np.uint64(up) + carry
        a, b = np.searchsorted(starts, [at, at + _BLOCK])
        low[a:b] = sums[starts[a:b] - at]
        inverse[a:b] = _DOWN[starts[a:b] - at] * np.uint64(down)
        a, b = np.searchsorted(ends, [at, at + _BLOCK])
        high[a:b] = sums[ends[a:b] - at]
        carry, up, down = sums[-1], up * _STEP_UP & _MASK, down * _STEP_DOWN & _MASK
    return mix((high - low) * inverse)


@dataclass
class Words:
    """The words of a batch: hashes, byte spans, and the first word of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    #: n + 1 positions: text i has the words bounds[i] to bounds[i + 1].
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def words(texts: pa.Array, kind: np.ndarray = NON_BLANK, lower: bool = True) -> Words:
    """Split texts into maximal runs of the bytes in ``kind``; A-Z count as a-z if ``lower``."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] |= inside[1:-1][edges]
    stops[edges - 1] |= inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(span_hashes(data, starts, ends, lower), starts, ends, np.searchsorted(starts, offsets))


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of n consecutive values, one for each start that has n values left."""
    size = max(0, len(hashes) - n + 1)
    total = np.zeros(size, np.uint64)
    for i in range(n):
        total = total * np.uint64(_BASE) + hashes[i : i + size]
    return mix(total)


def text_grams(found: Words, n: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of every run of n words inside one text, in order of the texts.

    With ``short``, a text of fewer than n words, but not none, gives one hash of all its words.
    """
    rows, counts = found.rows, found.counts
    size = max(0, len(rows) - n + 1)
    whole = rows[:size] == rows[n - 1 :]
    at, keys = rows[:size][whole], grams(found.hashes, n)[whole]
    if short and (small := np.flatnonzero((counts > 0) & (counts < n))).size:
        more = [grams(found.hashes[found.bounds[i] : found.bounds[i + 1]], int(counts[i]))[0] ^ np.uint64(counts[i]) for i in small]
        at, keys = np.concatenate([at, small]), np.concatenate([keys, np.array(more, np.uint64)])
        order = np.argsort(at, kind="stable")
        at, keys = at[order], keys[order]
    return at, keys


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into parts of about ``limit`` bytes of text, never inside a row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch[column])[1][1:]
        cuts = [0, *(np.flatnonzero(np.diff(ends // limit)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(a, b - a)


def in_slices(work: Callable[..., pa.Array], *columns: pa.Array) -> pa.Array:
    """``work(*columns)``, the first column being texts, done in parts to save memory."""
    batch = pa.RecordBatch.from_arrays([*columns], [str(i) for i in range(len(columns))])
    return pa.concat_arrays([work(*part.columns) for part in slices([batch], "0")] or [work(*columns)])
