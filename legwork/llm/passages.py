"""Find passages that documents repeat, small changes included, by collinear chaining.

1. Seeds are all runs of SEED words. They are packed by hash range; each occurrence is
   matched with the first document that has the seed and with the one before it, so a
   seed of many documents gives no pairs of them all.
2. The seeds of one passage may each have been met elsewhere. Where neighbouring seeds lead
   to different first documents, or places, runs of RUN words are therefore matched in the
   same way; so each run of 50 words met earlier leads to a document that has all of it. For
   changed passages, all pairs of such seeds some way apart are matched too; what stands
   between the two may differ. Seeds that follow each other in their first document are
   posted together, as a set, so that pairs take little room.
3. The matches of two documents are merged where they lie on one diagonal. The pieces are
   chained in order in both documents; a chain pays for the words it skips. A Fenwick
   tree over the source's places finds the best piece to go on from.
4. The words around each chain are fetched once from either document and aligned both
   ways from its beginning. Of the aligned words, the longest ranges are reported in which
   enough words agree and at least IDENTITY of the length.

A changed passage is found by its seeds: one without SEED equal words in a row is not. One
whose parts all stand elsewhere too is found by its pairs: it needs an unchanged seed on
either side of the place where the parts meet, PAIR_GAP words apart.

Defined results: null and short texts have no passages; a document is never its own
source; an id must stand for one text, and a row without an id is left out; the source
has the smaller id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.llm.packed import pack, range_bounds, unpack
from legwork.llm.storage import shuffle_partitions, stored
from legwork.llm.words import mix, slices, text_grams, words

SEED = 5
#: A longer run of words, a multiple of SEED, that finds the document with a whole passage.
RUN = 50
#: A seed is paired with those that begin so many words later.
PAIR_GAP = (16, 48)
MIN_WORDS = 50
IDENTITY = 0.8
_GAP_COST = 0.25
_MIN_CHAIN = 20
#: Most words from one seed to the next of one piece, or between two stretches of an alignment.
_REACH = 48
#: Seeds posted together start in the same TILE words of the first document that has them.
TILE = 16
_MATCH = ["keys", "ids", "at", "firsts", "first_at", "nears", "near_at", "home"]
_POSTING = ["keys", "ids", "at", "held"]
_CHAIN = ["id", "source", "start", "end", "source_start", "source_end"]


def _packed(ranges: int, keys: np.ndarray, *values: np.ndarray) -> list[pa.Array]:
    """Keys and what belongs to them as one row per range of keys, after the range's number."""
    order = np.argsort(keys, kind="stable")
    bounds = range_bounds(keys[order], ranges)
    full = np.flatnonzero(np.diff(bounds))
    cut = [order[bounds[i] : bounds[i + 1]] for i in full]
    return [pa.array(full, pa.int32()), *(pa.array([pack(x[c], up) for c in cut], pa.binary()) for x, up in ((keys, True), *((v, False) for v in values)))]


def _seed_postings(docs: DataFrame, ranges: int) -> DataFrame:
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = words(batch["text"])
            row, keys = text_grams(found, SEED, short=False)
            # Seeds come in order, so a seed's place is its rank within the text.
            at = np.arange(len(row)) - np.searchsorted(row, row)
            yield pa.RecordBatch.from_arrays(_packed(ranges, keys, batch["id"].to_numpy()[row], at), ["part", "keys", "ids", "at"])

    return docs.mapInArrow(post, "part int, keys binary, ids binary, at binary")


def shared_pairs(keys: np.ndarray, ids: np.ndarray, at: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, ...]:
    """Keys, ids and places by which postings meet if they have a pair of seeds in common, and each one's posting.

    ``held`` has a bit for every seed of a posting, as ``seed_pairs`` gives it. Postings with the
    same seeds meet as they are; the first document of each such set gives all its pairs too.
    """
    order = np.lexsort((ids.view(np.int64), held, keys))
    k, h, i = keys[order], held[order], ids[order]
    new_key = np.concatenate([[True], k[1:] != k[:-1]])
    new_set = new_key | np.concatenate([[True], h[1:] != h[:-1]])
    first = np.maximum.accumulate(np.where(new_set, np.arange(len(k)), 0))
    starts = np.flatnonzero(new_key)
    sets = np.repeat(np.add.reduceat(new_set, starts, dtype=int), np.diff(np.append(starts, len(k))))
    one = order[(sets > 1) & (i == i[first])]
    bits = (held[one, None] >> np.arange(2 * TILE, dtype=np.uint64)) & np.uint64(1) > 0
    row, a, b = np.nonzero(bits[:, :TILE, None] & bits[:, None, TILE:])
    pairs = mix(keys[one[row]] ^ (1 + a * TILE + b).astype(np.uint64))
    # A posting stands at its first seed.
    places = at[one[row]] + (a - bits.argmax(1)[row]).astype(np.uint64)
    return tuple(np.concatenate(x) for x in ((mix(keys ^ mix(held)), pairs), (ids, ids[one[row]]), (at, places), (np.arange(len(keys)), one[row])))


def _matches(postings: DataFrame, blocks: int) -> DataFrame:
    """Every place of a key that several documents have, packed by the block of its document.

    Beside it stand a place in the first document that has the key and one in the document
    before; in the first document itself, both are its own. Repetitions go with repetitions
    in turn, so that a text repeated in both documents stays on few diagonals. ``home`` is the
    first place of all. Postings of seed pairs give each match once, and only those with another document.
    """
    paired = "held" in postings.columns

    def match(table: pa.Table) -> pa.Table:
        keys, ids, at, *held = (np.concatenate([unpack(x, n == "keys") for x in table[n].to_pylist()]) for n in _POSTING[: 3 + paired])
        if paired:
            keys, ids, at, posting = shared_pairs(keys, ids, at, *held)
        order = np.lexsort((at, ids.view(np.int64), keys))
        keys, ids, at = keys[order], ids[order], at[order]
        places = np.arange(len(keys))
        new_key = np.concatenate([[True], keys[1:] != keys[:-1]])
        new_doc = new_key | np.concatenate([[True], ids[1:] != ids[:-1]])
        first = np.maximum.accumulate(np.where(new_key, places, 0))
        own = np.maximum.accumulate(np.where(new_doc, places, 0))
        own_before = own[np.maximum(own - 1, 0)]
        bounds = np.append(np.flatnonzero(new_key), len(keys))
        shared = np.repeat(ids[bounds[:-1]] != ids[bounds[1:] - 1], np.diff(bounds))
        size = np.diff(np.append(np.flatnonzero(new_doc), len(keys)))
        times = np.repeat(size, size)
        # Rows that repeat an id give each place once.
        kept = np.flatnonzero(shared & (new_doc | np.concatenate([[True], at[1:] != at[:-1]])))
        own, first = own[kept], first[kept]
        home = at[first]
        near = np.where(own == first, own, own_before[kept])
        first, near = (x + (kept - own) % times[x] for x in (first, near))
        if paired:
            match_of = posting[order][kept].astype(np.uint64)
            for x in (first, near):
                match_of = mix(mix(match_of ^ ids[x]) ^ (at[x] - at[kept]))
            other = np.flatnonzero(ids[first] != ids[kept])
            other = other[np.lexsort((at[kept[other]], match_of[other]))]
            other = other[np.concatenate([[True], match_of[other[1:]] != match_of[other[:-1]]])[: len(other)]]
            kept, first, near, home = (x[other] for x in (kept, first, near, home))
        block = (mix(ids[kept]) % np.uint64(blocks)).astype(np.int32)
        order = np.argsort(block, kind="stable")
        bounds = np.searchsorted(block[order], np.arange(blocks + 1))
        full = np.flatnonzero(np.diff(bounds))
        cut = [order[bounds[i] : bounds[i + 1]] for i in full]
        # Long runs join several keys, so half of each is enough. Where both partners are the
        # same, the second takes no room once compressed.
        values = (keys[kept] & np.uint64(0xFFFFFFFF), ids[kept], at[kept], ids[first], at[first], ids[near] - ids[first], at[near] ^ at[first], home ^ at[first])
        return pa.table({"block": pa.array(full, pa.int32()), **{n: pa.array([pack(v[c]) for c in cut], pa.binary()) for n, v in zip(_MATCH, values, strict=True)}})

    return postings.groupBy("part").applyInArrow(match, "block int, " + ", ".join(f"{n} binary" for n in _MATCH))


def long_runs(keys: np.ndarray, ids: np.ndarray, at: np.ndarray, first: np.ndarray, shift: np.ndarray) -> tuple[np.ndarray, ...]:
    """Keys, ids and places of the runs of RUN words in which every seed is given, in order of id and place.

    ``first`` is the first document with a seed and ``shift`` how far its place there is off. A
    run whose seeds agree in both is left out: that document has all of it.
    """
    last = RUN - SEED
    n = max(0, len(keys) - last)
    turns = np.cumsum(np.concatenate([[0], (first[1:] != first[:-1]) | (shift[1:] != shift[:-1])]))
    # Places are different, so none is missing between two that are as far apart as their ranks.
    whole = np.flatnonzero((ids[:n] == ids[last:]) & (at[last:] - at[:n] == last) & (turns[last : last + n] != turns[:n])) if n else np.zeros(0, int)
    total = np.full(len(whole), RUN, np.uint64)
    for i in range(0, RUN, SEED):
        total = mix(total ^ keys[whole + i])
    return total, ids[whole], at[whole]


def seed_pairs(ids: np.ndarray, at: np.ndarray, first: np.ndarray, shift: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, ...]:
    """All pairs of seeds that lead to different documents or far places, as keys, ids, places and seeds held.

    Seeds are given as to ``long_runs``; ``first`` and ``home``, the first place there, tell which
    seed it is. Those that follow each other on one diagonal in one tile of ``first`` are taken
    together: a key names two tiles, and ``held`` has a bit for every seed of either. What a text
    repeats is given once in every PAIR_GAP[0] words.
    """
    same = [ids, first, shift, home // TILE, at - home]
    starts = np.flatnonzero(np.concatenate([[True], np.any([x[1:] != x[:-1] for x in same], 0)])) if len(ids) else np.zeros(0, int)
    ends = np.append(starts[1:], len(ids))[: len(starts)] - 1
    seeds = np.bitwise_or.reduceat(np.uint64(1) << (home % TILE).astype(np.uint64), starts) if len(ids) else np.zeros(0, np.uint64)
    tile = mix(mix(first[starts].astype(np.uint64)) ^ (home[starts] // TILE).astype(np.uint64))
    found = [np.zeros((2, 0), int)]
    for step in range(1, len(starts)):
        a, b = starts[:-step], starts[step:]
        near = (ids[a] == ids[b]) & (at[b] - at[ends[:-step]] <= PAIR_GAP[1])
        if not near.any():
            break
        good = near & (at[ends[step:]] - at[a] >= PAIR_GAP[0]) & ((first[a] != first[b]) | (np.abs(shift[a] - shift[b]) > _REACH))
        found.append(np.flatnonzero(good) + np.array([[0], [step]]))
    a, b = np.concatenate(found, 1)
    out = [mix(mix(tile[a]) ^ tile[b]), ids[starts[a]], at[starts[a]], seeds[a] | seeds[b] << np.uint64(TILE)]
    spot = out[2] // PAIR_GAP[0]
    order = np.lexsort((out[2], spot, out[3], out[0], out[1]))
    new = np.any([x[order[1:]] != x[order[:-1]] for x in (spot, out[3], out[0], out[1])], 0)
    order = order[np.concatenate([[True], new])[: len(order)]]
    return tuple(x[order] for x in out)


def chain_pieces(start: list[int], source: list[int], length: list[int]) -> list[tuple[int, int]]:
    """Best chains of pieces as (first piece, last piece); pieces come sorted by ``start``.

    A chain's score is the words it covers less _GAP_COST for each word skipped in either
    text. With places and scores shifted by that cost, the best predecessor is a prefix
    maximum over the source's places, which a Fenwick tree keeps. A chain is parted where it
    skips more words than an alignment gets across, so that each part is aligned.
    """
    n = len(start)
    ends = sorted({s + w for s, w in zip(source, length, strict=True)})
    rank = {e: i + 1 for i, e in enumerate(ends)}
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(ends) + 1)
    score, before = [0.0] * n, [-1] * n
    # A piece can follow another only after that one has ended in the document.
    waiting = sorted(range(n), key=lambda i: start[i] + length[i])
    done = 0
    for i in range(n):
        while done < n and start[waiting[done]] + length[waiting[done]] <= start[i]:
            j = waiting[done]
            end = source[j] + length[j]
            entry, k = (score[j] + _GAP_COST * (start[j] + length[j] + end), j), rank[end]
            while k < len(tree):
                tree[k] = max(tree[k], entry)
                k += k & -k
            done += 1
        low, high = 0, len(ends)
        while low < high:
            middle = (low + high) // 2
            low, high = (middle + 1, high) if ends[middle] <= source[i] else (low, middle)
        best, k = (0.0, -1), low
        while k:
            best = max(best, tree[k])
            k -= k & -k
        gain = best[0] - _GAP_COST * (start[i] + source[i]) if best[1] >= 0 else 0.0
        score[i], before[i] = length[i] + max(gain, 0.0), best[1] if gain > 0 else -1
    used, chains = [False] * n, []
    for i in sorted(range(n), key=lambda i: -score[i]):
        if used[i]:
            continue
        first = last = i
        used[i] = True
        while (j := before[first]) >= 0 and not used[j]:
            if max(start[first] - start[j], source[first] - source[j]) - length[j] > _REACH - 3:
                chains.append((first, last))
                last = j
            first = j
            used[j] = True
        chains.append((first, last))
    return chains


def _chain(ids: np.ndarray, at: np.ndarray, sources: np.ndarray, source_at: np.ndarray, size: int) -> pa.Table:
    shift = at - source_at
    order = np.lexsort((at, shift, sources, ids))
    ids, at, sources, source_at, shift = (x[order] for x in (ids, at, sources, source_at, shift))
    # Seeds on one diagonal with little between them are one piece.
    new = np.ones(len(ids) + 1, bool)
    new[1:-1] = (ids[1:] != ids[:-1]) | (sources[1:] != sources[:-1]) | (shift[1:] != shift[:-1]) | (at[1:] - at[:-1] > _REACH)
    edges = np.flatnonzero(new) if len(ids) else np.zeros(1, int)
    first, last = edges[:-1], edges[1:] - 1
    length = at[last] - at[first] + size
    ids, sources, start, source = ids[first], sources[first], at[first], source_at[first]
    order = np.lexsort((start, sources, ids))
    ids, sources, start, source, length = (x[order] for x in (ids, sources, start, source, length))
    pair = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (sources[1:] != sources[:-1]), [True]])) if len(ids) else np.zeros(1, int)
    alone = pair[:-1][np.diff(pair) == 1]
    found = [np.stack([alone, alone], 1)]
    several = np.flatnonzero(np.diff(pair) > 1)
    for a, b in zip(pair[several].tolist(), pair[several + 1].tolist(), strict=True):
        found.append(a + np.array(chain_pieces(start[a:b].tolist(), source[a:b].tolist(), length[a:b].tolist())))
    a, b = np.concatenate(found).T
    out = [ids[a], sources[a], start[a], start[b] + length[b], source[a], source[b] + length[b]]
    long = out[3] - out[2] >= _MIN_CHAIN
    return pa.table({n: x[long] for n, x in zip(_CHAIN, out, strict=True)})


def _chains(matches: DataFrame, size: int, ranges: int = 0) -> DataFrame:
    """(id, source, start, end, source_start, source_end) in words, and ``part`` null.

    Every match stands for ``size`` words. With ``ranges``, rows with a ``part`` hold the places of long runs and pairs of matched seeds.
    """

    def chain(table: pa.Table) -> pa.Table:
        keys, *places = (np.concatenate([unpack(x) for x in table[n].to_pylist()]) for n in _MATCH)
        places[4], places[5], places[6] = places[4] + places[2], places[5] ^ places[3], places[6] ^ places[3]
        ids, at, first, first_at, near, near_at, home = (x.view(np.int64) for x in places)
        a, b = np.flatnonzero(first != ids), np.flatnonzero((near != ids) & (near != first))
        both = np.concatenate([a, b])
        found = _chain(ids[both], at[both], np.concatenate([first[a], near[b]]), np.concatenate([first_at[a], near_at[b]]), size)
        runs = [pa.array([], t) for t in (pa.int32(), *[pa.binary()] * 4)]
        if ranges:
            order = np.lexsort((at, ids))
            keys, *seeds, home = (x[order] for x in (keys, ids, at, first, at - first_at, home))
            whole = long_runs(keys, *seeds)
            both = zip([*whole, np.zeros(len(whole[0]), np.uint64)], seed_pairs(*seeds, home), strict=True)
            runs = _packed(ranges, *(np.concatenate(x) for x in both))
        posted = pa.table(dict(zip(["part", *_POSTING], runs, strict=True)))
        return pa.concat_tables([posted, found], promote_options="default")

    return matches.groupBy("block").applyInArrow(chain, "part int, " + "".join(f"{n} binary, " for n in _POSTING) + ", ".join(f"{n} long" for n in _CHAIN))


def _all_chains(texts: DataFrame, parts: int) -> DataFrame:
    """Chains of seeds, and those of long runs and pairs that no chain of seeds between the same documents covers."""
    # More ranges than partitions keep what one call holds small.
    linked = stored(_chains(_matches(_seed_postings(texts, 4 * parts), parts), SEED, 4 * parts), "chains", free=True)
    short = linked.filter("part is null").select(*_CHAIN)
    runs = _chains(_matches(linked.filter("part is not null").select("part", *_POSTING), parts), PAIR_GAP[0] + SEED + TILE).select(*_CHAIN)
    inside = (
        (F.col("s.id") == F.col("r.id")) & (F.col("s.source") == F.col("r.source"))
        & (F.col("s.start") <= F.col("r.start")) & (F.col("s.end") >= F.col("r.end"))
        & (F.col("s.source_start") <= F.col("r.source_start")) & (F.col("s.source_end") >= F.col("r.source_end"))
    )
    return stored(short.union(runs.alias("r").join(short.alias("s"), inside, "left_anti")), "chains", free=True)


def _excerpts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(id, start, end, words): hashes of the words of each wanted range, once."""

    def fetch(texts: pa.Table, wanted: pa.Table) -> pa.Table:
        found = words(texts["text"])
        rows = dict(zip(texts["id"].to_pylist(), found.bounds[:-1].tolist(), strict=True))
        stops = dict(zip(texts["id"].to_pylist(), found.bounds[1:].tolist(), strict=True))
        own = (found.hashes >> np.uint64(32)).astype(np.uint32)
        cut = [own[rows[i] + a : min(rows[i] + b, stops[i])].tobytes() for i, a, b in zip(*(wanted[n].to_pylist() for n in ("id", "start", "end")), strict=True)]
        return pa.table({"id": wanted["id"], "start": wanted["start"], "end": wanted["end"], "words": pa.array(cut, pa.binary())})

    return texts.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(fetch, "id long, start long, end long, words binary")


def equal_words(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that agree when two sequences are aligned from their beginnings.

    Equal stretches are taken whole; between them the alignment goes on at the nearest
    place where three words agree again, and single words before it count too.
    """
    own, other, i, j = [], [], 0, 0
    while i < len(a) and j < len(b):
        n = min(len(a) - i, len(b) - j)
        differ = np.flatnonzero(a[i : i + n] != b[j : j + n])
        same = int(differ[0]) if len(differ) else n
        own.append(np.arange(i, i + same))
        other.append(np.arange(j, j + same))
        i, j = i + same, j + same
        x, y = a[i : i + _REACH], b[j : j + _REACH]
        p = q = min(len(x), len(y))
        more = False
        if p >= 3:
            agree = x[:, None] == y
            agree = agree[:-2, :-2] & agree[1:-1, 1:-1] & agree[2:, 2:]
            if more := bool(agree.any()):
                rows, columns = np.nonzero(agree)
                k = int(np.argmin(rows + columns))
                p, q = int(rows[k]), int(columns[k])
        m = min(p, q)
        alone = np.flatnonzero(x[p - m : p] == y[q - m : q])
        own.append(alone + i + p - m)
        other.append(alone + j + q - m)
        if not more:
            break
        i, j = i + p, j + q
    return (np.concatenate(own), np.concatenate(other)) if own else (np.zeros(0, int), np.zeros(0, int))


def best_ranges(own: np.ndarray, other: np.ndarray, min_words: int, identity: float) -> list[tuple[int, int, int, int, int]]:
    """Ranges of aligned words with at least ``min_words`` that agree and ``identity`` of either length.

    The range with the most words comes first, then what is left on either side of it.
    """
    edges = np.concatenate([[0], np.flatnonzero((np.diff(own) != 1) | (np.diff(other) != 1)) + 1, [len(own)]])
    found, todo = [], [(0, len(edges) - 1)]
    while todo:
        low, high = todo.pop()
        best = (max(min_words, 1) - 1, 0, 0)
        for x in range(low, high):
            if edges[high] - edges[x] <= best[0]:
                break
            ends = edges[x + 1 : high + 1]
            matches = ends - edges[x]
            length = np.maximum(own[ends - 1] - own[edges[x]], other[ends - 1] - other[edges[x]]) + 1
            good = np.flatnonzero(matches >= identity * length)
            if len(good) and matches[good[-1]] > best[0]:
                best = (int(matches[good[-1]]), x, x + 1 + int(good[-1]))
        matches, x, y = best
        if y:
            a, b = edges[x], edges[y] - 1
            found.append((matches, int(own[a]), int(own[b]) + 1, int(other[a]), int(other[b]) + 1))
            todo += [(low, x), (y, high)]
    return found


def align(a: np.ndarray, b: np.ndarray, at: tuple[int, int] = (0, 0), min_words: int = 1, identity: float = IDENTITY) -> tuple[int, int, int, int, int]:
    """Best alignment of two word sequences through the places ``at``: matches and both ranges."""
    return next(iter(alignments(a, b, at, min_words, identity)), (0, 0, 0, 0, 0))


def alignments(a: np.ndarray, b: np.ndarray, at: tuple[int, int], min_words: int, identity: float) -> list[tuple[int, int, int, int, int]]:
    """All passages on the alignment that goes both ways from the places ``at``."""
    i, j = at
    before, after = equal_words(a[:i][::-1], b[:j][::-1]), equal_words(a[i:], b[j:])
    own, other = (np.concatenate([k - 1 - x[::-1], k + y]) for k, x, y in zip(at, before, after, strict=True))
    return best_ranges(own, other, min_words, identity) if len(own) else []


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS, identity: float = IDENTITY) -> DataFrame:
    """One row per passage: doc_id, source_id, the word range in both, and the words that agree.

    A passage that several earlier documents have may be given with some of them only.
    """
    parts = shuffle_partitions(docs.sparkSession)
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text")).filter("id is not null and text is not null")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            block = (mix(b["id"].to_numpy().astype(np.uint64)) % np.uint64(parts)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(block)], [*b.schema.names, "block"])

    chains = _all_chains(texts, parts)
    # The shortest passage may go on for so many words on either side of the shortest chain.
    margin = max(0, math.ceil(min_words / identity) - _MIN_CHAIN)
    low = {n: F.greatest(F.lit(0), F.col(n) - margin) for n in ("start", "source_start")}
    high = {n: F.col(n) + margin for n in ("end", "source_end")}
    through = [(F.col(n) - x).alias(k) for (n, x), k in zip(low.items(), ("at", "source_at"), strict=True)]
    chains = chains.select("id", "source", *(x.cast("long").alias(n) for n, x in (low | high).items()), *through)
    own = chains.select("id", "start", "end")
    wanted = own.union(chains.select("source", "source_start", "source_end")).distinct().mapInArrow(place, "id long, start long, end long, block int")
    excerpts = stored(_excerpts(texts.mapInArrow(place, "id long, text string, block int"), wanted), "excerpts", free=True)
    theirs = excerpts.select(F.col("id").alias("source"), F.col("start").alias("source_start"), F.col("end").alias("source_end"), F.col("words").alias("source_words"))

    def find(own: pa.Array, source: pa.Array, at: pa.Array, source_at: pa.Array) -> pa.Array:
        rows = zip(*(x.to_pylist() for x in (own, source, at, source_at)), strict=True)
        found = [alignments(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32), (i, j), min_words, identity) for a, b, i, j in rows]
        columns = np.array([x for own in found for x in own], np.int64).reshape(-1, 5).T
        each = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["matches", "start", "end", "source_start", "source_end"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), each)

    finder = F.arrow_udf(find, "array<struct<matches:long,start:long,end:long,source_start:long,source_end:long>>")
    aligned = (
        chains.join(excerpts, ["id", "start", "end"]).join(theirs, ["source", "source_start", "source_end"])
        .select("id", "source", "start", "source_start", F.explode(finder("words", "source_words", "at", "source_at")).alias("found"))
    )
    return aligned.select(
        F.col("id").alias("doc_id"), F.col("source").alias("source_id"),
        (F.col("start") + F.col("found.start")).alias("start_word"), (F.col("start") + F.col("found.end")).alias("end_word"),
        (F.col("source_start") + F.col("found.source_start")).alias("source_start_word"), (F.col("source_start") + F.col("found.source_end")).alias("source_end_word"),
        F.col("found.matches").alias("n_matched"),
    ).distinct()
