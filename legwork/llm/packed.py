"""Sorted 64-bit keys packed into binary columns.

A shuffle of one row per key costs far more than the keys. Jobs that move a key for
nearly every word of a corpus therefore pack the keys of one batch and one key range
into a single binary value.
"""

from __future__ import annotations

import numpy as np

_SPAN = 1 << 64


def pack(values: np.ndarray, ascending: bool = False) -> bytes:
    """Integers as bytes, all lowest bytes first, so that equal high bytes compress away."""
    values = values.astype(np.uint64)
    if ascending and len(values):
        values = np.concatenate([values[:1], np.diff(values)])
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    return bytes([width]) + values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(data: bytes, ascending: bool = False) -> np.ndarray:
    width = data[0]
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :width] = planes.T
    out = out.view(np.uint64).reshape(-1)
    return np.cumsum(out, dtype=np.uint64) if ascending else out


def range_bounds(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal ranges of 64-bit keys begins and ends in sorted keys."""
    inner = np.array([_SPAN * i // ranges for i in range(1, ranges)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, inner), [len(keys)]])
