"""Group words with their likely misspellings: words one edit away from a far more frequent one.

1. Words are counted over all texts, in each task first.
2. One inserted, deleted or replaced character leaves the first or the last half of a word as it
   was. Words are filed under both halves, once for words of their own length and once for
   words one shorter, so that near words of equal and of neighbouring lengths meet in a block.
3. In each block a product of letter-count matrices gives the squared distances of all its
   words. One edit changes them by at most two. Pairs that near are compared letter by letter.
4. Each word takes the most frequent near word as its form, if that is frequent enough, and
   forms are followed to the last one, twice as far in every round.

Blocks of more than BLOCK words are cut into parts, and pairs of parts are compared by different
tasks. No pair of words becomes a row unless the two are near.

Defined results: null and empty texts have no words; every row of a document counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.llm.storage import shuffle_partitions, stored

LETTERS = "[A-Za-zÀ-ÿ]+"
#: A word's form has at least this many times its occurrences.
RATIO = 2
BLOCK = 1024
_DIMENSIONS = 32
_GROUP_ROWS = 50_000
_CELLS = 1 << 20
_COUNTED = 1 << 17
_PIECE = 1 << 20
_LOWER = bytes(range(256)).replace(bytes(range(65, 91)), bytes(range(97, 123)))


def _pieces(text: str, inside: re.Pattern[str]) -> Iterator[str]:
    """A text in parts of about _PIECE characters that cut no word."""
    at = 0
    while at < len(text):
        end = min(at + _PIECE, len(text))
        if end < len(text) and (rest := inside.match(text, end)):
            end = rest.end()
        yield text[at:end]
        at = end


def word_counts(docs: DataFrame, text: str = "text", letters: str = LETTERS) -> DataFrame:
    """(word, n): how often each maximal run of ``letters`` occurs, A-Z as a-z."""
    pattern = re.compile(letters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})

        for batch in batches:
            for whole in batch["text"]:
                for part in _pieces(whole.as_py() or "", pattern):
                    found.update(pattern.findall(part.encode().translate(_LOWER).decode()))
                    if len(found) > _COUNTED:
                        yield rows()
                        found.clear()
        yield rows()

    counted = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


class _Words:
    """Words of one group as letter codes, with a product-ready count of each letter."""

    def __init__(self, words: list[str]):
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.starts = np.cumsum(self.sizes) - self.sizes
        at = np.repeat(np.arange(len(words)), self.sizes) * _DIMENSIONS + self.codes % _DIMENSIONS
        self.counts = np.bincount(at, minlength=len(words) * _DIMENSIONS).reshape(-1, _DIMENSIONS).astype(np.float32)

    def _equal_run(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many letters two words share from their start (step 1) or end (step -1)."""
        shortest = np.minimum(self.sizes[a], self.sizes[b])
        first = [self.starts[x] if step > 0 else self.starts[x] + self.sizes[x] - 1 for x in (a, b)]
        out, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
        for i in range(int(shortest.max(initial=0))):
            open_ = open_[shortest[open_] > i]
            open_ = open_[self.codes[first[0][open_] + step * i] == self.codes[first[1][open_] + step * i]]
            if not len(open_):
                break
            out[open_] += 1
        return out

    def one_edit(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which pairs of different words are one edit apart, and how many letters they begin with in common."""
        head = self._equal_run(a, b, 1)
        return head + self._equal_run(a, b, -1) >= np.maximum(self.sizes[a], self.sizes[b]) - 1, head


def _close_counts(counts: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows in the same block whose letter counts have a squared distance of at most two."""
    norms = (counts * counts).sum(axis=1)
    width = 2
    while (sizes > width // 2).any():
        own = np.flatnonzero((sizes > max(1, width // 2)) & (sizes <= width))
        together = max(1, _CELLS // (width * width))
        for part in (own[i : i + together] for i in range(0, len(own), together)):
            rows = starts[part][:, None] + np.arange(width)
            real = np.arange(width) < sizes[part][:, None]
            rows = np.where(real, rows, 0)
            own_counts, own_norms = counts[rows], np.where(real, norms[rows], np.inf)
            squares = own_norms[:, :, None] + own_norms[:, None, :] - 2 * (own_counts @ own_counts.transpose(0, 2, 1))
            block, a, b = np.nonzero(squares <= 2)
            ahead = a < b
            yield rows[block[ahead], a[ahead]], rows[block[ahead], b[ahead]]
        width *= 2


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """(word, near, near_n) for all words one edit apart, both ways; ``words`` has word and n."""
    parts = max(shuffle_partitions(words.sparkSession), words.count() * 4 // _GROUP_ROWS)
    halves = (
        words.withColumn("own", F.char_length("word"))
        .withColumn("size", F.explode(F.array("own", F.col("own") - 1)))
        .withColumn("tail", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn("half", F.expr("if(tail, right(word, size - size div 2), left(word, size div 2))"))
        .select("word", "n", "size", F.xxhash64("size", "tail", "half").alias("block"), "tail")
    )
    large = halves.groupBy("block").count().filter(F.col("count") > block).select("block", F.ceil(F.col("count") / block).alias("cuts"))
    part = F.pmod(F.xxhash64("word"), F.coalesce("cuts", F.lit(1)))
    other = F.explode(F.sequence(F.lit(0), F.coalesce("cuts", F.lit(1)) - 1))
    cells = (
        halves.join(large, "block", "left").withColumn("part", part).withColumn("other", other)
        .withColumn("crossing", F.col("part") != F.col("other"))
        .withColumn("block", F.when(F.col("cuts").isNull(), F.col("block")).otherwise(F.xxhash64("block", F.least("part", "other"), F.greatest("part", "other"))))
        .select("word", "n", "size", "block", "tail", "crossing", F.col("part").alias("side"), F.pmod("block", F.lit(parts)).alias("task"))
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        known, n = _Words(table["word"].to_pylist()), table["n"].to_numpy()
        size, side = table["size"].to_numpy(), table["side"].to_numpy()
        tail, crossing = (table[c].to_numpy(zero_copy_only=False) for c in ("tail", "crossing"))
        edges = _edges(table["block"].to_numpy())
        found = [np.zeros((2, 0), np.int64)]
        for a, b in _close_counts(known.counts, edges[:-1], np.diff(edges)):
            # Of two words that are both longer than the block's size, their own block takes care.
            fits = (np.minimum(known.sizes[a], known.sizes[b]) == size[a]) & ((side[a] != side[b]) == crossing[a])
            a, b = a[fits], b[fits]
            near, head = known.one_edit(a, b)
            near &= ~tail[a] | (head < size[a] // 2)
            found.append(np.stack([a[near], b[near]]))
        a, b = np.concatenate(found, axis=1)
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        return pa.table({"word": table["word"].take(pa.array(a)), "near": table["word"].take(pa.array(b)), "near_n": n[b]})

    return cells.groupBy("task").applyInArrow(compare, "word string, near string, near_n long")


def _edges(sorted_keys: np.ndarray) -> np.ndarray:
    """Where each stretch of equal keys begins, and the end."""
    return np.flatnonzero(np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1], [True]]))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the steps from word to form end."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("via"), F.col("root").alias("further"))
        moved = stored(roots.join(ahead, F.col("root") == F.col("via"), "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling")
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3, ratio: int = RATIO) -> DataFrame:
    """One row per word of at least ``min_length`` characters and ``min_count`` occurrences.

    word; form: its most frequent near word (of equals the first in code-point order), if that
    occurs ``ratio`` times as often, else null; root: the last form, or the word itself; n;
    n_near: how many words are one edit away; form_n: the form's occurrences.
    """
    words = stored(word_counts(docs, text).filter((F.col("n") >= min_count) & (F.char_length("word") >= min_length)), "spelling")
    nearest = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    frequent = -F.col("best.less") >= ratio * F.col("n")
    found = stored(
        words.join(nearest, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n")
        ),
        "spelling",
    )
    roots = last_forms(found.filter("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
