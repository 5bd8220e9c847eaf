"""Remove byte strings of WINDOW bytes that already occurred earlier in the corpus.

Every window of WINDOW bytes is filed under an anchor: the PROBE-byte string inside it
with the smallest hash. Equal windows have equal anchors, and neighbouring windows
mostly share one, so a corpus has about one anchor for each 37 bytes.

1. Anchors are packed by hash range and brought together with a hash of all the text
   that windows around them can see. Anchors met once are done. Where that whole text
   occurred before, all windows of the anchor are repeats.
2. Anchors whose surroundings differ lie where a repeat begins, ends or was edited. Only
   there are single windows hashed and compared.
3. The repeated windows of a document are joined into spans and cut out.

Of equal strings inside one batch only the first travels, so a passage that a third of
all documents share does not gather in one task.

Defined results: a null text is empty and keeps its id; texts shorter than WINDOW keep
everything; an id must stand for one text, and rows that repeat both are the same
occurrence, so neither removes the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.llm.packed import pack, range_bounds, unpack
from legwork.llm.storage import shuffle_partitions, stored
from legwork.llm.words import mix, slices, span_hashes, text_bytes

WINDOW = 100
PROBE = 28
#: Bytes of text whose anchors are looked for at once.
_SLICE = 2 << 20
_CHUNK = 1 << 17
_PLACE = np.uint64((1 << 18) - 1)


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    covered = 1
    while 2 * covered <= width:
        values, covered = np.minimum(values[:-covered], values[covered:]), 2 * covered
    rest = width - covered
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def anchors(data: np.ndarray, offsets: np.ndarray, window: int = WINDOW, probe: int = PROBE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of each anchor, and of the first and last window filed under it."""
    starts = np.maximum(offsets[1:] - offsets[:-1] - window + 1, 0)
    begin = np.repeat(offsets[:-1] - np.concatenate([[0], np.cumsum(starts)[:-1]]), starts) + np.arange(starts.sum())
    place = np.zeros(max(0, len(data) - window + 1), np.int64)
    for at in range(0, len(place), _CHUNK):
        own = data[at : at + _CHUNK + window - 1]
        spots = np.arange(len(own) - probe + 1)
        hashes = span_hashes(own, spots, spots + probe)
        lowest = _window_minimum(hashes & ~_PLACE | spots.astype(np.uint64), window - probe + 1)
        place[at : at + len(lowest)] = at + (lowest & _PLACE).astype(np.int64)
    under = place[begin]
    new = np.ones(len(under) + 1, bool)
    new[1:-1] = under[1:] != under[:-1]
    edges = np.flatnonzero(new)
    return under[edges[:-1]], begin[edges[:-1]], begin[edges[1:] - 1]


def _first_of_equal(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort order by all columns, the last two being id and place, and which rows are the
    first occurrence of their other columns; the same occurrence given twice counts once."""
    order = np.lexsort(columns[::-1])
    *keys, ids, at = (c[order] for c in columns)
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    start = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return order, (ids == ids[start]) & (at == at[start])


def _rows(names: list[str], group: str, places: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Pack columns, sorted by ``places``, into one row for each different place."""
    edges = np.flatnonzero(np.diff(places, prepend=-1, append=-1)) if len(places) else np.zeros(1, int)
    out = {group: pa.array(places[edges[:-1]], pa.int32())}
    out |= {n: pa.array([pack(columns[n][a:b]) for a, b in zip(edges, edges[1:], strict=False)] if n in columns else [None] * (len(edges) - 1), pa.binary()) for n in names}
    return pa.table(out)


def _block(ids: np.ndarray, blocks: int) -> np.ndarray:
    return (mix(ids.astype(np.uint64)) % np.uint64(blocks)).astype(np.int32)


_SPAN = ["ids", "first", "last"]


def _spans(ids: np.ndarray, first: np.ndarray, last: np.ndarray, blocks: int) -> pa.Table:
    """Ranges of windows, packed by the block of their document."""
    block = _block(ids, blocks)
    order = np.argsort(block, kind="stable")
    return _rows(_SPAN, "block", block[order], ids=ids[order], first=first[order], last=last[order])


def _read(table: pa.Table, *names: str) -> list[np.ndarray]:
    """The unpacked columns of all rows that have them."""
    return [np.concatenate([np.zeros(0, np.uint64), *(unpack(x) for x in table[n].to_pylist() if x)]).view(np.int64) for n in names]


_POSTED = ["keys", "views", "ids", "at", "first", "last", "old_ids", "old_first", "old_last"]


def _post(keys: np.ndarray, views: np.ndarray, ids: np.ndarray, at: np.ndarray, first: np.ndarray, last: np.ndarray, ranges: int) -> pa.Table:
    """First occurrences by key range; later ones of the batch are repeats (``old_``)."""
    order, new = _first_of_equal(keys, views, ids, at)
    part = np.repeat(np.arange(ranges), np.diff(range_bounds(keys[order], ranges)))
    sent, old = order[new], order[~new]
    one = _rows(_POSTED, "part", part[new], keys=keys[sent], views=views[sent], ids=ids[sent], at=at[sent], first=first[sent], last=last[sent])
    two = _rows(_POSTED, "part", part[~new], old_ids=ids[old], old_first=first[old], old_last=last[old])
    return pa.concat_tables([one, two])


def _binary(first: str, names: list[str]) -> str:
    return ", ".join([f"{first} int", *(f"{n} binary" for n in names)])


def _anchor_postings(docs: DataFrame, ranges: int, window: int) -> DataFrame:
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE):
            data, offsets = text_bytes(batch["text"])
            at, first, last = anchors(data, offsets, window)
            if not len(at):
                continue
            row = np.searchsorted(offsets, at, "right") - 1
            low, high = np.maximum(offsets[row], at - (window - PROBE)), np.minimum(offsets[row + 1], at + window)
            # Surroundings cut short by the text's ends differ from whole ones.
            views = span_hashes(data, low, high) ^ mix((at - low << 32 | high - at).astype(np.uint64))
            # Anchors have small hashes; mixed again, they spread over all key ranges.
            keys, ids = mix(span_hashes(data, at, at + PROBE)), batch["id"].to_numpy()[row]
            yield from _post(keys, views, ids, at - offsets[row], first - offsets[row], last - offsets[row], ranges).to_batches()

    return docs.mapInArrow(post, _binary("part", _POSTED))


def _window_postings(texts: DataFrame, unsure: DataFrame, ranges: int, window: int) -> DataFrame:
    def post(texts: pa.Table, spans: pa.Table) -> pa.Table:
        data, offsets = text_bytes(texts["text"])
        ids = texts["id"].to_numpy()
        at, row = _places(ids, offsets, *_read(spans, *_SPAN))
        keys = span_hashes(data, at, at + window)
        at = at - offsets[row]
        return _post(keys, np.zeros(len(keys), np.uint64), ids[row], at, at, at, ranges)

    return texts.groupBy("block").cogroup(unsure.groupBy("block")).applyInArrow(post, _binary("part", _POSTED))


def _places(ids: np.ndarray, offsets: np.ndarray, span_ids: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every window start of the spans as a place in the block's bytes, ascending, and its text."""
    marks = np.zeros(int(offsets[-1]) + 1, np.int32)
    row, span = _rows_of(ids, span_ids)
    np.add.at(marks, offsets[row] + first[span], 1)
    np.add.at(marks, offsets[row] + last[span] + 1, -1)
    at = np.flatnonzero(np.cumsum(marks, dtype=np.int32) > 0)
    return at, np.searchsorted(offsets, at, "right") - 1


def _rows_of(ids: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (row, i) where ``ids[row] == wanted[i]``."""
    order = np.argsort(ids, kind="stable")
    low, high = np.searchsorted(ids[order], wanted), np.searchsorted(ids[order], wanted, "right")
    which = np.repeat(np.arange(len(wanted)), high - low)
    inside = np.arange(len(which)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
    return order[low[which] + inside], which


def _resolve(postings: DataFrame, blocks: int) -> DataFrame:
    """Window ranges by document block; ``sure`` ones are repeats, others need a closer look."""

    def resolve(table: pa.Table) -> pa.Table:
        keys, views, ids, at, first, last = _read(table, *_POSTED[:6])
        order, new = _first_of_equal(keys, views, ids, at)
        keys, views, ids, first, last = (c[order] for c in (keys, views, ids, first, last))
        old = [np.concatenate([x, y[~new]]) for x, y in zip(_read(table, *_POSTED[6:]), (ids, first, last), strict=True)]
        # A key seen in different surroundings.
        differs = (keys[1:] == keys[:-1]) & (views[1:] != views[:-1])
        group = np.cumsum(np.concatenate([[True], keys[1:] != keys[:-1]])) - 1 if len(keys) else np.zeros(0, int)
        mixed = np.bincount(group[1:], differs, int(group[-1]) + 1)[group] > 0 if len(keys) else np.zeros(0, bool)
        open_ = new & mixed
        sure, unsure = _spans(*old, blocks), _spans(ids[open_], first[open_], last[open_], blocks)
        return pa.concat_tables([t.append_column("sure", pa.array([k] * t.num_rows, pa.bool_())) for t, k in ((sure, True), (unsure, False))])

    return postings.groupBy("part").applyInArrow(resolve, f"{_binary('block', _SPAN)}, sure boolean")


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_bytes, spans (byte ranges removed), kept (the bytes left).

    A byte goes if it lies in a string of ``window`` bytes that also starts earlier: in a
    document with a smaller id, or before in the same one.
    """
    parts = blocks = shuffle_partitions(docs.sparkSession)
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    long_texts = texts.filter((F.octet_length("text") >= window) & F.col("id").isNotNull())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b["id"], b["text"], pa.array(_block(b["id"].fill_null(0).to_numpy(), blocks))], ["id", "text", "block"])

    found = stored(_resolve(_anchor_postings(long_texts, parts, window), blocks), "repeated-anchors")
    placed = "id long, text string, block int"
    windows = _window_postings(long_texts.mapInArrow(place, placed), found.filter("not sure"), parts, window)
    single = stored(_resolve(windows, blocks).filter("sure"), "repeated-windows")

    def cut(texts: pa.Table, spans: pa.Table) -> pa.Table:
        data, offsets = text_bytes(texts["text"])
        at, _ = _places(texts["id"].fill_null(-1).to_numpy(), offsets, *_read(spans, *_SPAN))
        marks = np.zeros(len(data) + 1, np.int8)
        marks[at] += 1
        marks[at + window] -= 1
        gone = np.zeros(len(data) + 2, bool)
        gone[1:-1] = np.cumsum(marks[:-1], dtype=np.int32) > 0
        begins, stops = gone[1:-1] & ~gone[:-2], gone[1:-1] & ~gone[2:]
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        begins[inner] |= gone[1:-1][inner]
        stops[inner - 1] |= gone[1:-1][inner - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        bounds = np.searchsorted(starts, offsets)
        base = np.repeat(offsets[:-1], np.diff(bounds))
        ranges = pa.StructArray.from_arrays([pa.array(starts - base), pa.array(ends - base)], ["start", "end"])
        left = np.concatenate([[0], np.cumsum(~gone[1:-1])])[offsets]
        kept = pa.Array.from_buffers(pa.large_binary(), texts.num_rows, [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[~gone[1:-1]].tobytes())])
        return pa.table({"doc_id": texts["id"], "n_bytes": np.diff(offsets).astype(np.int64), "spans": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), ranges), "kept": kept.cast(pa.binary())})

    repeats = found.filter("sure").select("block", *_SPAN).union(single.select("block", *_SPAN))
    return (
        texts.mapInArrow(place, placed).groupBy("block").cogroup(repeats.groupBy("block"))
        .applyInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
    )
