"""Pack tokenised documents into training sequences of a few fixed lengths.

A document longer than a window fills whole windows first. What remains of it, like every
shorter document, is routed to a tier: the smallest power of two that holds it. Tiers are
packed from the longest to the shortest. Each window takes one document of its tier, then
the longest documents of its own and shorter tiers that still fit, and the last gap is
filled by cutting a short document. Windows are therefore full, and nothing is padded. Only
the last window of a slice of documents can run short; it is cut into powers of two.

Finished sequences are dealt to steps of nearly equal token counts, longest first.

Everything happens in the task that reads the documents: no text and no token is shuffled.

Defined results: a null or empty text is only its end token; a repeated row is packed again;
a null id is kept.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.llm.words import slices, text_bytes, words

WINDOW = 4096
#: The shortest tier; documents below it share its windows.
SHORTEST = 256
STEP_TOKENS = 1 << 16
#: Different words remembered by a worker (some 30 bytes each), and tokenised at once.
_REMEMBERED = 3_000_000
_TOGETHER = 50_000

Piece = tuple[int, int, int]  #: length, document, start


class WordTokens:
    """Token ids of whole texts for a tokenizer that never joins words across blanks.

    Each different word is tokenised once and remembered, sorted by its hash.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self._keys, self._at, self._size, self._ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32), np.zeros(0, np.uint32), np.zeros(0, "<u4")

    def _learn(self, keys: np.ndarray, spelt: list[str]) -> None:
        """Remember the ids of new words; ``keys`` are their hashes in ascending order."""
        found = [encoded.ids for encoded in self._tokenizer.encode_batch_fast(spelt, add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.uint32, len(found))
        at, into = np.cumsum(size) - size + len(self._ids), np.searchsorted(self._keys, keys)
        self._keys, self._at, self._size = (np.insert(old, into, new) for old, new in ((self._keys, keys), (self._at, at), (self._size, size)))
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(found), "<u4")])

    def __call__(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text closed by ``end_id``, and the n + 1 places where texts begin and end."""
        found, data = words(texts, lower=False), text_bytes(texts)[0].tobytes()
        keys, first, which = np.unique(found.hashes, return_index=True, return_inverse=True)
        if len(self._keys) > _REMEMBERED:
            self._forget()
        new = np.flatnonzero(~np.isin(keys, self._keys, assume_unique=True))
        for part in (new[i : i + _TOGETHER] for i in range(0, len(new), _TOGETHER)):
            spans = zip(found.starts[first[part]].tolist(), found.ends[first[part]].tolist(), strict=True)
            self._learn(keys[part], [data[a:b].decode() for a, b in spans])
        word = np.searchsorted(self._keys, keys)[which]
        at, size = self._at[word].astype(np.int64), self._size[word].astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(size)])
        flat = self._ids[np.repeat(at - ends[:-1], size) + np.arange(ends[-1])]
        bounds = ends[found.bounds]
        return np.insert(flat, bounds[1:], end_id).astype("<u4"), bounds + np.arange(len(bounds))


@lru_cache(maxsize=1)
def _word_tokens(definition: str) -> WordTokens:
    return WordTokens(definition)


def _next_piece(tiers: dict[int, list[Piece]], room: int) -> Piece | None:
    """The longest waiting piece of at most ``room`` tokens, else ``room`` tokens cut from the shortest."""
    for size in sorted(tiers, reverse=True):
        if i := bisect_right(tiers[size], room, key=lambda piece: piece[0]):
            return tiers[size].pop(i - 1)
    for size in sorted(tiers):
        if tiers[size]:
            length, doc, start = tiers[size].pop(0)
            _route(tiers, (length - room, doc, start + room))
            return room, doc, start
    return None


def _route(tiers: dict[int, list[Piece]], piece: Piece) -> None:
    insort(tiers[max(min(tiers), 1 << (piece[0] - 1).bit_length())], piece)


def _powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Cut a sequence that isn't full into sequences whose lengths are powers of two."""
    total = sum(length for length, _, _ in pieces)
    while total:
        room = 1 << (total.bit_length() - 1)
        total, part = total - room, []
        while room:
            length, doc, start = pieces.pop(0)
            if length > room:
                pieces.insert(0, (length - room, doc, start + room))
            part.append((min(length, room), doc, start))
            room -= part[-1][0]
        yield part


def lay_out(lengths: list[int], window: int = WINDOW, shortest: int = SHORTEST) -> list[list[Piece]]:
    """Sequences of pieces that cover documents of the given lengths exactly once.

    ``window`` and ``shortest`` are powers of two, and so is the length of every sequence.
    """
    tiers: dict[int, list[Piece]] = {shortest << i: [] for i in range((window // shortest).bit_length())}
    sequences: list[list[Piece]] = []
    for doc, length in enumerate(lengths):
        rest = length % window
        sequences += [[(window, doc, start)] for start in range(0, length - rest, window)]
        if rest:
            tiers[max(shortest, 1 << (rest - 1).bit_length())].append((rest, doc, length - rest))
    for tier in tiers.values():
        tier.sort()
    for size in sorted(tiers, reverse=True):
        while tiers[size]:
            pieces = [tiers[size].pop()]
            room = size - pieces[0][0]
            while room and (piece := _next_piece(tiers, room)):
                pieces.append(piece)
                room -= piece[0]
            sequences += _powers_of_two(pieces) if room else [pieces]
    return sequences


def balanced_steps(lengths: list[int], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A step for each sequence: the longest first, always to the step with the fewest tokens."""
    steps = [(0, i) for i in range(-(-sum(lengths) // step_tokens))]
    out = [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        filled, out[i] = steps[0]
        heapq.heapreplace(steps, (filled + lengths[i], out[i]))
    return out


_PACKED = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, sequence_tokens long, step_id long"


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
    window: int = WINDOW,
    shortest: int = SHORTEST,
    step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """One row per piece of a document: where it starts there, its ids and its place in a sequence.

    ``tokenizer`` is the path of a tokenizer definition (JSON) that splits texts at blanks;
    the caller reads it once and the tasks get its content. ``ids`` are little-endian unsigned
    32-bit integers. ``sequence_tokens`` is the length of the sequence and ``step_id`` the
    training step it is dealt to.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _word_tokens(definition)
        sequence = step = TaskContext.get().partitionId() << 36
        for batch in slices(batches, "text"):
            ids, bounds = tokens(batch["text"], end_id)
            sequences = lay_out(np.diff(bounds).tolist(), window, shortest)
            sizes = [sum(length for length, _, _ in pieces) for pieces in sequences]
            steps = balanced_steps(sizes, step_tokens)
            length, doc, start = np.array([piece for pieces in sequences for piece in pieces], np.int64).T
            count = np.array([len(pieces) for pieces in sequences])
            of = np.repeat(np.arange(len(count)), count)
            before = np.cumsum(length) - length
            at = bounds[doc] + start
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"].take(pa.array(doc)),
                    "start": start,
                    "length": length,
                    "ids": pa.array([ids[a:b].tobytes() for a, b in zip(at, at + length, strict=True)], pa.binary()),
                    "doc_tokens": np.diff(bounds)[doc],
                    "sequence_id": sequence + of,
                    "offset": before - before[np.cumsum(count) - count][of],
                    "sequence_tokens": np.array(sizes, np.int64)[of],
                    "step_id": step + np.array(steps, np.int64)[of],
                }
            )
            sequence, step = sequence + len(sizes), step + max(steps) + 1

    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return texts.mapInArrow(pack, _PACKED)
