"""Identify the language of texts with Kneser-Ney character models.

Texts are lower-cased and reduced to letters with one space between words. Each
language has an interpolated Kneser-Ney model over runs of four characters. The
runs of all languages lie in one sorted array of integer keys per length, with the
log-probability that every language gives them, so one binary search serves all
languages. A text goes to the language with the lowest cross-entropy per character.

The models are fitted on a bounded sample: different texts of each language, in order
of their hash, up to TRAIN_BYTES. Long texts are cut for it, so that every language has
a few. One text in five of the sample is kept back to calibrate the confidence and the
cross-entropy above which a text is rejected.

Defined results: a null text, or one without letters, is UNKNOWN with score 0; so is
every text if no document names a language. Ties go to the first language in order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legwork.llm.words import in_slices

ORDER = 4
TRAIN_BYTES = 1 << 20
#: All languages together, so that many languages get smaller samples each.
TOTAL_BYTES = 24 << 20
#: Different texts of a language that are learned from at least, if it has as many.
FEW = 10
UNKNOWN = "und"
_DISCOUNT = 0.75
_CHUNK = 1 << 20
_SPACE = 32


def _letter_table() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x10000)])


_LETTERS = _letter_table()


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Character codes of all texts, each as ``" word word "``, and where each text begins."""
    texts = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    codes = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False))
    low = codes & 0xFFFF
    letter = _LETTERS[low]
    if (far := np.flatnonzero(codes > 0xFFFF)).size:
        letter = letter.copy()
        letter[far] = [chr(c).isalpha() for c in codes[far]]
    first = np.zeros(len(codes) + 1, bool)
    first[0], first[ends] = True, True
    begins = letter & (first[:-1] | ~np.concatenate([[False], letter[:-1]]))
    # A space stands before each word and after the last one of a text.
    words = np.cumsum(begins)
    places = np.flatnonzero(letter)
    bounds = np.concatenate([[0], ends])
    n_letters, n_words = (np.concatenate([[0], np.cumsum(x)])[bounds] for x in (letter, begins))
    filled = np.diff(n_words) > 0
    closed = np.concatenate([[0], np.cumsum(filled)])
    rows = np.repeat(np.arange(len(texts)), np.diff(n_letters))
    out = np.full(len(places) + int(n_words[-1]) + int(closed[-1]), _SPACE, np.uint64)
    out[np.arange(len(places)) + words[places] + closed[rows]] = low[places]
    return out, n_letters + n_words + closed


def keys(codes: np.ndarray, n: int) -> np.ndarray:
    """Runs of n characters as integers, for each start that has n left."""
    size = max(0, len(codes) - n + 1)
    out = np.zeros(size, np.uint64)
    for i in range(n):
        out = out << np.uint64(16) | codes[i : i + size]
    return out


def _find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return at, table[at] == wanted


@dataclass
class LanguageModels:
    """For each run length, sorted keys with one column of values per language."""

    names: list[str]
    runs: list[np.ndarray] = field(default_factory=list)
    log_probs: list[np.ndarray] = field(default_factory=list)
    #: log of the weight that a context leaves to the shorter one.
    back_off: list[np.ndarray] = field(default_factory=list)
    floor: float = 0.0
    temperature: float = 1.0
    limit: np.ndarray | None = None

    def log_likelihood(self, codes: np.ndarray) -> np.ndarray:
        """Log-probability of the last character of each run of ORDER characters."""
        out = np.zeros((max(0, len(codes) - ORDER + 1), len(self.names)), np.float32)
        todo = np.arange(len(out))
        for n in range(ORDER, 0, -1):
            own = keys(codes[ORDER - n :], n)[todo] if n == ORDER else keys(codes, n)[todo + ORDER - n]
            at, known = _find(self.runs[n - 1], own)
            out[todo[known]] += self.log_probs[n - 1][at[known]]
            todo, own = todo[~known], own[~known]
            if not todo.size:
                return out
            if n > 1:
                at, known = _find(self.runs[n - 2], own >> np.uint64(16))
                out[todo[known]] += self.back_off[n - 2][at[known]]
        out[todo] += self.floor
        return out

    def cross_entropy(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Mean negative log-probability per character and language; number of characters."""
        codes, bounds = letters(texts)
        counts = np.maximum(0, np.diff(bounds) - ORDER + 1)
        total = np.zeros((len(texts), len(self.names)))
        for at in range(0, max(0, len(codes) - ORDER + 1), _CHUNK):
            value = self.log_likelihood(codes[at : at + _CHUNK + ORDER - 1])
            place = np.arange(at, at + len(value))
            row = np.searchsorted(bounds, place, "right") - 1
            inside = place + ORDER <= bounds[row + 1]
            for k in range(len(self.names)):
                total[:, k] -= np.bincount(row[inside], value[inside, k], len(texts))
        return total / np.maximum(counts, 1)[:, None], np.diff(bounds)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Language index, confidence, whether the text fits its language, whether it has letters."""
        entropy, size = self.cross_entropy(texts)
        best = entropy.argmin(1)
        odds = np.exp(-(entropy - entropy.min(1, keepdims=True)) / self.temperature)
        fits = entropy.min(1) <= self.limit[best] if self.limit is not None else np.ones(len(best), bool)
        return best, 1 / odds.sum(1), fits, size > 0


def fit_models(texts: dict[str, pa.Array]) -> LanguageModels:
    """Kneser-Ney models of the texts of each language, calibrated on every fifth text."""
    model = LanguageModels(sorted(texts))
    counts: list[list[tuple[np.ndarray, np.ndarray]]] = []
    for name in model.names:
        held = np.arange(len(texts[name])) % 5 == 4
        codes, bounds = letters(texts[name].filter(pa.array(~held)))
        place = np.arange(max(0, len(codes) - ORDER + 1))
        inside = place + ORDER <= bounds[np.searchsorted(bounds, place, "right").clip(max=len(bounds) - 1)]
        own = [np.unique(keys(codes, ORDER)[inside], return_counts=True)]
        for n in range(ORDER - 1, 0, -1):  # shorter runs count the different characters met before them
            mask = np.uint64((1 << 16 * n) - 1)
            own.insert(0, np.unique(own[0][0] & mask, return_counts=True))
        counts.append(own)
    alphabet = len(np.unique(np.concatenate([c[0][0] for c in counts]))) + 1
    model.floor = -float(np.log(alphabet))
    lower = None
    for n in range(1, ORDER + 1):
        runs = np.unique(np.concatenate([c[n - 1][0] for c in counts]))
        heads = runs >> np.uint64(16)
        value = np.zeros((len(runs), len(counts)), np.float64)
        for k, own in enumerate(counts):
            grams, seen = own[n - 1]
            contexts, which = np.unique(grams >> np.uint64(16), return_inverse=True)
            total, kinds = np.bincount(which, seen, len(contexts)), np.bincount(which, minlength=len(contexts))
            at, known = _find(contexts, heads) if len(contexts) else (np.zeros(len(runs), int), np.zeros(len(runs), bool))
            left = np.where(known, _DISCOUNT * kinds[at] / total[at], 1.0) if len(contexts) else np.ones(len(runs))
            shorter = np.full(len(runs), 1 / alphabet) if lower is None else lower[1][np.searchsorted(lower[0], runs & np.uint64((1 << 16 * (n - 1)) - 1)), k]
            value[:, k] = left * shorter
            if len(contexts):
                where = np.searchsorted(runs, grams)
                value[where, k] += (seen - _DISCOUNT) / total[which]
                if n > 1:
                    place, there = _find(model.runs[n - 2], contexts)
                    model.back_off[n - 2][place[there], k] = np.log(_DISCOUNT * kinds / total)[there]
        lower = (runs, value)
        model.runs.append(runs)
        model.log_probs.append(np.log(value).astype(np.float32))
        model.back_off.append(np.zeros(value.shape, np.float32))
    entropy, truth = [], []
    for k, name in enumerate(model.names):
        held = texts[name].filter(pa.array(np.arange(len(texts[name])) % 5 == 4))
        own, size = model.cross_entropy(held)
        entropy.append(own[size > ORDER])
        truth += [k] * int((size > ORDER).sum())
    if truth:
        entropy, truth = np.concatenate(entropy), np.array(truth)
        gap = entropy - entropy[np.arange(len(truth)), truth][:, None]
        model.temperature = min(np.geomspace(0.02, 2, 41), key=lambda t: np.log(np.exp(np.clip(-gap / t, -50, 50)).sum(1)).sum())
        own = [entropy[truth == k, k] for k in range(len(model.names))]
        model.limit = np.array([x.mean() + 6 * x.std() + 0.5 if len(x) else np.inf for x in own])
    return model


def language_identifier(docs: DataFrame, text: str = "text", lang: str = "lang", train_bytes: int = TRAIN_BYTES):
    """Learn from documents that name their language; return a function from a text column
    to a struct of lang, score and fits (false: unlike anything learned, so better rejected)."""
    known = docs.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang")).filter("text is not null and lang is not null")
    each = min(train_bytes, TOTAL_BYTES // max(1, known.select("lang").distinct().count()))
    # Texts are cut so that FEW of them always fit, at up to four bytes a character.
    texts = known.select("lang", F.xxhash64("text").alias("hash"), F.left("text", F.lit(max(1, each // (4 * FEW)))).alias("text"))
    # Each level, the number of leading zeros of the hash, has about half as many texts as the one before.
    texts = texts.withColumn("level", 64 - F.length(F.bin("hash"))).withColumn("size", F.octet_length("text"))
    levels = texts.groupBy("lang", "level", "hash").agg(F.max("size").alias("size")).groupBy("lang", "level").agg(F.sum("size").alias("size")).collect()
    lowest, filled = {}, {}
    for r in sorted(levels, key=lambda r: -r.level):
        if filled.get(r.lang, 0) < each:
            lowest[r.lang], filled[r.lang] = r.level, filled.get(r.lang, 0) + r.size
    enough = F.lit(64)
    for name, level in lowest.items():
        enough = F.when(F.col("lang") == name, level).otherwise(enough)
    before = F.sum("size").over(Window.partitionBy("lang").orderBy(F.desc("level"), "hash").rowsBetween(Window.unboundedPreceding, -1))
    sample = texts.filter(F.col("level") >= enough).dropDuplicates(["lang", "hash"]).withColumn("before", F.coalesce(before, F.lit(0)))
    sample = sample.filter(F.col("before") < each).select("text", "lang").toArrow().sort_by([("lang", "ascending"), ("text", "ascending")])
    order = np.random.default_rng(3).permutation(sample.num_rows)
    sample = sample.take(pa.array(order))
    texts = {name: sample.filter(pc.equal(sample["lang"], name))["text"].combine_chunks() for name in pc.unique(sample["lang"]).to_pylist()}
    model = docs.sparkSession.sparkContext.broadcast(fit_models(texts) if texts else None)

    def judge(texts: pa.Array) -> pa.Array:
        if model.value is None:
            names, score, fits = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        else:
            best, score, fits, filled = model.value.predict(texts)
            names = np.where(filled, np.array(model.value.names, object)[best], UNKNOWN)
            score, fits = np.where(filled, score, 0.0), fits & filled
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score, pa.float64()), pa.array(fits)], ["lang", "score", "fits"])

    @F.arrow_udf("lang string, score double, fits boolean")
    def identify(texts: pa.Array) -> pa.Array:
        return in_slices(judge, texts)

    def identifier(column: Column) -> Column:
        return identify(column.cast("string"))

    return identifier
