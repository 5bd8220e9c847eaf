"""Log-probabilities of texts under a bigram model with deleted interpolation.

A word's probability after the word before it mixes three estimates: how often it
followed that word, how often it occurs at all, and a smoothed count that leaves room
for unknown words. The mixture depends on how often the word before was seen. Its
weights are learned by expectation-maximisation on one learning document in HELD_OUT,
against counts from which those documents were deleted; scores then use all counts.

Documents are dealt into blocks. A block packs its different words and word pairs by
key range, the owner of a range adds up all blocks and sends every block the totals of
just its own keys. So tables that grow with the corpus are never held in one place.

Defined results: a null text is empty; an empty text is one token, its end; repeated
rows count as often as they occur; with nothing to learn from, every text scores 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.llm.packed import pack, range_bounds, unpack
from legwork.llm.storage import shuffle_partitions, stored
from legwork.llm.words import mix, words

HELD_OUT = 5
_START, _END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
_PAIR = np.uint64(0x9E3779B97F4A7C15)
#: Cells of the table from which weights are learned: context bucket, bigram and unigram estimate.
_BUCKETS, _RATIOS, _SHARES = 40, 200, 21
#: What a block is for: counts that stay, counts deleted while weights are learned, scores only.
_KEPT, _DELETED, _SCORED = 0, 1, 2


class _Tokens:
    """Words of a block and the ends of its texts, with their different words and pairs."""

    def __init__(self, texts: pa.Array):
        found = words(texts)
        self.bounds = found.bounds + np.arange(len(found.bounds))
        ends = np.zeros(self.bounds[-1], bool)
        ends[self.bounds[1:] - 1] = True
        token = np.full(len(ends), _END, np.uint64)
        token[~ends] = found.hashes
        before = np.roll(token, 1)
        before[self.bounds[:-1]] = _START
        self.first = self.bounds[:-1]
        self.words, self.word, self.word_counts = np.unique(token, return_inverse=True, return_counts=True)
        self.pairs, self.pair, self.pair_counts = np.unique(mix(before * _PAIR + token), return_inverse=True, return_counts=True)
        self.end = int(np.searchsorted(self.words, _END))

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.first) if len(self.first) else np.zeros(0)


def _blocks(docs: DataFrame, learn: Column, doc_id: str, text: str) -> DataFrame:
    """(id, text, role, block): each block has documents of one role only."""
    parts = shuffle_partitions(docs.sparkSession)
    place = F.xxhash64("id", F.lit("block"))
    role = F.when(~F.col("learn"), _SCORED).when(F.pmod(F.xxhash64("id", F.lit("held")), F.lit(HELD_OUT)) == 0, _DELETED).otherwise(_KEPT)
    few = max(1, parts // 3)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    block = F.when(F.col("role") == _KEPT, F.pmod(place, F.lit(parts))).otherwise(parts + F.pmod(place, F.lit(few)) * 2 + F.col("role") - 1)
    return rows.withColumn("role", role).withColumn("block", block.cast("int")).drop("learn")


def _counts(blocks: DataFrame, ranges: int) -> DataFrame:
    """Different words and pairs of each block with their counts, packed by key range."""
    names = ["words", "word_counts", "pairs", "pair_counts"]
    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("role", pa.int32()), *((n, pa.binary()) for n in names)])

    def count(table: pa.Table) -> pa.Table:
        own = _Tokens(table["text"])
        cuts = {name: range_bounds(getattr(own, name), ranges) for name in ("words", "pairs")}
        out: dict[str, object] = {"part": pa.array(range(ranges), pa.int32())}
        out |= {name: pa.array([table[name][0].as_py()] * ranges, pa.int32()) for name in ("block", "role")}
        for name in names:
            cut = cuts["words" if name.startswith("word") else "pairs"]
            out[name] = [pack(getattr(own, name)[a:b], name in cuts) for a, b in zip(cut, cut[1:], strict=False)]
        return pa.Table.from_pydict(out, schema)

    return blocks.groupBy("block").applyInArrow(count, "part int, block int, role int, words binary, word_counts binary, pairs binary, pair_counts binary")


def _totals(counts: DataFrame) -> DataFrame:
    """For each block and key range, the corpus counts of the block's keys, in their order.

    ``kept_`` columns leave out the deleted documents, and only blocks of those have them.
    ``tokens`` and ``different`` (and their ``kept_`` forms) are sums over the range, once.
    """
    fields = ["words", "pairs", "kept_words", "kept_pairs"]
    numbers = ["tokens", "different", "kept_tokens", "kept_different"]
    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), *((n, pa.binary()) for n in fields), *((n, pa.int64()) for n in numbers)])

    def total(table: pa.Table) -> pa.Table:
        roles = table["role"].to_numpy()
        out = {"part": table["part"], "block": table["block"], **{n: [0] * len(roles) for n in numbers}}
        for name in ("word", "pair"):
            keys = [unpack(x, True) for x in table[f"{name}s"].to_pylist()]
            seen = np.concatenate([unpack(x) for x in table[f"{name}_counts"].to_pylist()]).astype(np.float64)
            sizes = [len(k) for k in keys]
            role = np.repeat(roles, sizes)
            different, which = np.unique(np.concatenate(keys), return_inverse=True)
            cuts = np.cumsum(sizes)[:-1]
            kept = np.bincount(which, seen * (role == _KEPT), len(different))
            every = kept + np.bincount(which, seen * (role == _DELETED), len(different))
            out[f"{name}s"] = [pack(every[w]) for w in np.split(which, cuts)]
            out[f"kept_{name}s"] = [pack(kept[w]) if r == _DELETED else None for w, r in zip(np.split(which, cuts), roles, strict=True)]
            if name == "word":
                for start, value in (("", every), ("kept_", kept)):
                    out[f"{start}tokens"][0], out[f"{start}different"][0] = int(value.sum()), int((value > 0).sum())
        return pa.Table.from_pydict(out, schema)

    types = ", ".join([*(f"{n} binary" for n in fields), *(f"{n} long" for n in numbers)])
    return counts.groupBy("part").applyInArrow(total, f"part int, block int, {types}")


class _Estimates:
    """For each token: its count, the bucket of the word before, and the three estimates."""

    def __init__(self, own: _Tokens, totals: pa.Table, start: str, tokens: int, different: int):
        totals = totals.sort_by("part")
        of_word, of_pair = (np.concatenate([unpack(x) for x in totals[f"{start}{n}"].to_pylist()]).astype(np.float64) for n in ("words", "pairs"))
        self.count = of_word[own.word]
        before = np.roll(self.count, 1)
        before[own.first] = of_word[own.end]  # as many texts begin as end
        self.bucket = np.where(before > 0, np.log2(np.maximum(before, 1)).astype(int) + 1, 0).clip(max=_BUCKETS - 1)
        self.after = of_pair[own.pair] / np.maximum(before, 1)
        self.alone = self.count / max(tokens, 1)
        self.smooth = (self.count + 0.5) / (tokens + 0.5 * (different + 1))


def learn_weights(cells: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Mixture weights of each context bucket from rows (bucket, ratio, share, count)."""
    weights = np.full((_BUCKETS, 3), 1 / 3)
    bucket, count = cells[:, 0].astype(int), cells[:, 3]
    estimates = np.stack([np.where(cells[:, 1] > 0, 2 ** ((cells[:, 1] - 1) / 5 - 4), 0), cells[:, 2] / (_SHARES - 1), np.ones(len(cells))], 1)
    pooled = np.full(3, 1 / 3)
    for _ in range(rounds):
        part = weights[bucket] * estimates
        part *= (count / part.sum(1))[:, None]
        found = np.stack([np.bincount(bucket, part[:, k], _BUCKETS) for k in range(3)], 1)
        pooled = found.sum(0) / max(found.sum(), 1e-9)
        weights = (found + 5 * pooled) / (found.sum(1, keepdims=True) + 5)
    weights[0, 0] = 0  # nothing has followed a word never seen
    return weights / weights.sum(1, keepdims=True)


def text_likelihoods(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    Scores are log10 probabilities of the whole text; ``learn`` names the documents to learn from.
    """
    blocks = _blocks(docs, learn, doc_id, text)
    totals = stored(_totals(_counts(blocks, shuffle_partitions(docs.sparkSession))), "corpus-counts")
    size = totals.agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("tokens", "different", "kept_tokens", "kept_different"))).first()

    def tally(texts: pa.Table, counts: pa.Table) -> pa.Table:
        found = _Estimates(_Tokens(texts["text"]), counts, "kept_", size.kept_tokens, size.kept_different)
        with np.errstate(divide="ignore"):
            ratio = np.where(found.after > 0, 1 + np.round(5 * (np.log2(found.after / found.smooth) + 4)), 0)
        share = np.round(np.minimum(found.alone / found.smooth, 1) * (_SHARES - 1))
        cell = (found.bucket * _RATIOS + np.clip(ratio, found.after > 0, _RATIOS - 1).astype(int)) * _SHARES + share.astype(int)
        cells, n = np.unique(cell, return_counts=True)
        return pa.table({"cell": cells.astype(np.int64), "n": n.astype(np.int64)})

    weights = np.tile([0.0, 0.0, 1.0], (_BUCKETS, 1))
    if size.kept_tokens:
        held = blocks.filter(F.col("role") == _DELETED).select("block", "text")
        kept = totals.filter("kept_words is not null").select("part", "block", "kept_words", "kept_pairs")
        # At most one row for each cell of the table.
        cells = held.groupBy("block").cogroup(kept.groupBy("block")).applyInArrow(tally, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
        if cells:
            cell, n = np.array([r.cell for r in cells]), np.array([r.n for r in cells], float)
            weights = learn_weights(np.stack([cell // (_RATIOS * _SHARES), cell // _SHARES % _RATIOS, cell % _SHARES, n], 1))

    id_type = docs.select(doc_id).schema[0].dataType.simpleString()

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        own = _Tokens(texts["text"])
        found = _Estimates(own, counts, "", size.tokens, size.different)
        w = weights[found.bucket]
        mixed = w[:, 0] * found.after + w[:, 1] * found.alone + w[:, 2] * found.smooth
        return pa.table(
            {
                "doc_id": texts["id"],
                "n_tokens": np.diff(own.bounds).astype(np.int64),
                "n_known": own.sums((found.count > 0).astype(np.int64)),
                "train_tokens": np.full(texts.num_rows, size.tokens, np.int64),
                "base_score": own.sums(np.log10(found.smooth)),
                "score": own.sums(np.log10(mixed)),
            }
        )

    every = totals.select("part", "block", "words", "pairs")
    return (
        blocks.select("block", "id", "text").groupBy("block").cogroup(every.groupBy("block"))
        .applyInArrow(score, f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    )
