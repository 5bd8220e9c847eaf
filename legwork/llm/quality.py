"""Quality scores from random-indexing word vectors and a small neural network.

A text is read as runs of letters, of digits and of symbols. Every run falls into one
of SLOTS slots by hash and has a fixed sparse random index vector. Its word vector is
the sum of the index vectors met around it in the training texts. A document is the
mean of its word vectors, its share of runs that equal one of the two before, and
its length. A two-layer network turns that into a logit, and a temperature fitted on
rows that the network did not see makes the score a probability.

Training uses at most about TRAIN_ROWS labelled rows, chosen by a hash of their id.
Only sums and document features reach the driver, never texts.

Defined results: null and empty texts get one and the same score; rows without a
label, or with a label other than 0 and 1, teach nothing; with no usable label at all
every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.llm.storage import stored
from legwork.llm.words import in_slices, slices, span_hashes, text_bytes

TRAIN_ROWS = 8000
SLOTS = 1 << 15
WIDTH = 32
_NONZERO = 4
_HIDDEN = 32
_CHUNK = 1 << 17
#: Labelled rows draw one of so many lots, from a hash of their id.
_LOTS = 1 << 48

#: 0 blanks, 1 letters (A-Z, a-z and non-ASCII characters), 2 digits, 3 symbols.
_CLASS = np.array([0 if b <= 0x20 else 2 if 0x30 <= b <= 0x39 else 1 if 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A or b >= 0x80 else 3 for b in range(256)], np.uint8)


def index_vectors() -> np.ndarray:
    """The fixed index vector of each slot: a few entries of +1 or -1, the rest 0."""
    rng = np.random.default_rng(7)
    out = np.zeros((SLOTS, WIDTH), np.float32)
    for _ in range(_NONZERO):
        out[np.arange(SLOTS), rng.integers(0, WIDTH, SLOTS)] = rng.choice([-1.0, 1.0], SLOTS)
    return out


def runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slot of each run of letters, digits or symbols, and the first run of each text."""
    data, offsets = text_bytes(texts)
    kind = _CLASS[data]
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[offsets] = True
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1], edges[1:]
    filled = kind[starts] > 0
    starts, ends = starts[filled], ends[filled]
    slots = (span_hashes(data, starts, ends) % np.uint64(SLOTS)).astype(np.int32)
    return slots, np.searchsorted(starts, offsets)


def context_sums(texts: pa.Array, index: np.ndarray) -> np.ndarray:
    """Sum, for each slot, of the index vectors of up to two runs on either side."""
    slots, bounds = runs(texts)
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    out = np.zeros((SLOTS, WIDTH))
    for gap in (1, 2):
        near = rows[gap:] == rows[:-gap]
        left, right = slots[:-gap][near], slots[gap:][near]
        for k in range(WIDTH):
            out[:, k] += np.bincount(left, index[right, k], SLOTS) + np.bincount(right, index[left, k], SLOTS)
    return out


def features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row per text: pooled word vector, repetition at distance one and two, log length."""
    slots, bounds = runs(texts)
    counts = np.diff(bounds)
    rows = np.repeat(np.arange(len(counts)), counts)
    out = np.zeros((len(counts), WIDTH + 3))
    for at in range(0, len(slots), _CHUNK):
        part = rows[at : at + _CHUNK]
        first = np.flatnonzero(np.diff(part, prepend=-1))
        out[part[first], :WIDTH] += np.add.reduceat(vectors[slots[at : at + _CHUNK]], first, axis=0)
    for gap in (1, 2):
        same = (slots[gap:] == slots[:-gap]) & (rows[gap:] == rows[:-gap])
        out[:, WIDTH + gap - 1] = np.bincount(rows[gap:][same], minlength=len(counts))
    out[:, :-1] /= np.maximum(counts, 1)[:, None]
    out[:, -1] = np.log1p(counts)
    return out


@dataclass
class Network:
    """Two dense layers over standardised features; ``temperature`` divides the logit."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, steps: int = 600) -> Network:
    """Train on four rows in five with Adam, then fit the temperature on the others."""
    rng = np.random.default_rng(11)
    held = np.arange(len(y)) % 5 == 4
    net = Network(x.mean(0), x.std(0) + 1e-6, [])
    a, b = (x[~held] - net.mean) / net.scale, y[~held]
    net.layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], _HIDDEN)), np.zeros(_HIDDEN), rng.normal(0, _HIDDEN**-0.5, _HIDDEN), np.zeros(1)]
    first, second = ([np.zeros_like(p) for p in net.layers] for _ in range(2))
    for step in range(1, steps + 1):
        hidden = np.tanh(a @ net.layers[0] + net.layers[1])
        error = (1 / (1 + np.exp(-np.clip(hidden @ net.layers[2] + net.layers[3], -30, 30))) - b) / len(b)
        back = np.outer(error, net.layers[2]) * (1 - hidden**2)
        for i, g in enumerate([a.T @ back + 1e-4 * net.layers[0], back.sum(0), hidden.T @ error + 1e-4 * net.layers[2], error.sum(keepdims=True)]):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            net.layers[i] = net.layers[i] - 0.01 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    if held.any():
        sign, logits = 2 * y[held] - 1, net.logits(x[held])
        net.temperature = min(np.geomspace(0.25, 8, 41), key=lambda t: np.logaddexp(0, -sign * logits / t).sum())
    return net


def quality_scorer(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
    label: str = "quality", train_rows: int = TRAIN_ROWS, parts: int = 8,
):
    """Learn from the labelled documents; return a function from a text column to its score.

    ``labels`` holds ``doc_id`` and ``label``. About ``train_rows`` of its rows are used.
    """
    known = labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("double").alias("_label")).filter("_label in (0, 1) and _id is not null")
    drawn = min(_LOTS, -(-_LOTS * train_rows // max(1, known.count())))
    few = known.filter(F.pmod(F.xxhash64("_id"), F.lit(_LOTS)) < drawn)
    sample = stored(
        docs.select(F.col(doc_id).alias("_id"), F.col(text).cast("string").alias("text")).join(F.broadcast(few), "_id").repartition(parts, "_id"),
        "quality-sample",
    )
    index = index_vectors()

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((context_sums(b["text"], index) for b in slices(batches, "text")), np.zeros((SLOTS, WIDTH)))
        yield pa.RecordBatch.from_pydict({"sums": [total.astype(np.float32).tobytes()]})

    vectors = np.zeros((SLOTS, WIDTH), np.float32)
    for row in sample.select("text").mapInArrow(sums, "sums binary").toLocalIterator():
        vectors += np.frombuffer(row[0], np.float32).reshape(SLOTS, WIDTH)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-6

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([b["_id"].cast(pa.string()), b["_label"], pa.array(list(features(b["text"], vectors)), pa.list_(pa.float64()))], ["id", "label", "features"])

    rows = sorted(sample.mapInArrow(pooled, "id string, label double, features array<double>").collect())
    y = np.array([r.label for r in rows])
    net = fit_network(np.array([r.features for r in rows]), y) if rows else None
    model = docs.sparkSession.sparkContext.broadcast((vectors, net))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        vectors, net = model.value
        return in_slices(lambda t: pa.array(net.scores(features(t, vectors)) if net else np.full(len(t), 0.5)), texts)

    def scorer(column: Column) -> Column:
        return score(column.cast("string"))

    return scorer


def keep_good(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents, columns unchanged, whose score is at least ``threshold``."""
    return docs.filter(quality_scorer(docs, labels, doc_id, text)(F.col(text)) >= threshold)
