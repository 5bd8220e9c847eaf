"""Group documents whose sets of word shingles have a Jaccard similarity of at least 0.8.

The join follows adaptive multi-match prefixes. Shingles are ordered from rare to
frequent over all documents. Two similar sets must share at least m shingles among
the first ``size - ceil(0.8 * size) + m`` of each. A document with rare first shingles
uses m = 1; one whose first shingles are frequent, and would bring many candidates,
lengthens its prefix and asks for more shared shingles before a pair is verified.

1. Documents with equal sets become one. Every document's shingles are packed by key
   range and counted; only shingles that two documents share go on.
2. A document with too many shingles of its own can have no partner and leaves. The
   others fall into families connected by shared prefix shingles. All links lie inside.
3. Families are compared in blocks of at most about BLOCK documents. Every block also
   holds the same few pivots, which connect the blocks. Where a large family is still
   in several components, all but its largest are compared with the whole family, again
   in blocks. Pairs inside one component are never formed across blocks, no pair is
   ever a row, and no link between components is lost.

Defined results: a text without words has no shingles and its own id as component; a
text of fewer words than a shingle is one shingle; an id must stand for one text, and
rows that repeat both are linked as one document; a row without an id takes the
component of an equal text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.llm.components import connected_components
from legwork.llm.packed import pack, range_bounds, unpack
from legwork.llm.storage import shuffle_partitions, stored
from legwork.llm.words import in_slices, mix, slices, text_grams, words

SHINGLE = 5
#: Similarity as a fraction of whole numbers, so that the limit itself is exact.
SIMILARITY = (4, 5)
BLOCK = 512
PIVOTS = 48
_MOST_MATCHES = 6


def _overlap(size: np.ndarray) -> np.ndarray:
    """The fewest shingles that a set of this size shares with a similar one."""
    a, b = SIMILARITY
    return -(-size * a // b)


def _distinct(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(text index, shingle), sorted by shingle, each pair once."""
    rows, keys = text_grams(words(texts), width)
    order = np.argsort(keys, kind="stable")
    rows, keys = rows[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    return rows[new], keys[new]


def _set_sums(rows: np.ndarray, keys: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size and two independent 64-bit sums of each text's set."""
    order = np.argsort(rows, kind="stable")
    sizes = np.bincount(rows, minlength=n)
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    sums = []
    for salt in (1, 2):
        total = np.concatenate([[np.uint64(0)], np.cumsum(mix(keys[order] + np.uint64(salt)), dtype=np.uint64)])
        sums.append((total[first + sizes] - total[first]).view(np.int64))
    return sizes, *sums


def _sets(docs: DataFrame, width: int) -> DataFrame:
    def summed(texts: pa.Array) -> pa.Array:
        own = _set_sums(*_distinct(texts, width), len(texts))
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in own], ["size", "one", "two"])

    @F.arrow_udf("size long, one long, two long")
    def sums(texts: pa.Array) -> pa.Array:
        return in_slices(summed, texts)

    return docs.select("id", sums("text").alias("set")).select("id", "set.*")


def _postings(docs: DataFrame, width: int, ranges: int) -> DataFrame:
    """Shingles with their documents, packed by key range.

    Of equal sets in one task, those that follow a smaller id are left out, so the
    smallest id of all is always there.
    """

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        smallest: dict[tuple[int, int], int] = {}
        for batch in slices(batches, "text"):
            rows, keys = _distinct(batch["text"], width)
            sizes, one, two = _set_sums(rows, keys, batch.num_rows)
            new = np.zeros(batch.num_rows, bool)
            for i, (own, *name) in enumerate(zip(batch["id"].to_pylist(), one.tolist(), two.tolist(), strict=True)):
                if sizes[i] and own < smallest.get(tuple(name), own + 1):
                    smallest[tuple(name)] = own
                    new[i] = True
            rows, keys = rows[new[rows]], keys[new[rows]]
            ids, bounds = batch["id"].to_numpy()[rows], range_bounds(keys, ranges)
            full = np.flatnonzero(np.diff(bounds))
            yield pa.RecordBatch.from_pydict(
                {
                    "part": pa.array(full, pa.int32()),
                    "ids": [pack(ids[bounds[i] : bounds[i + 1]]) for i in full],
                    "keys": [pack(keys[bounds[i] : bounds[i + 1]], True) for i in full],
                },
                pa.schema([("part", pa.int32()), ("ids", pa.binary()), ("keys", pa.binary())]),
            )

    return docs.filter("id is not null").mapInArrow(post, "part int, ids binary, keys binary")


def _shared(postings: DataFrame, blocks: int) -> DataFrame:
    """Of each shingle that several documents have: its documents and how many they are."""
    schema = pa.schema([("block", pa.int32()), ("ids", pa.binary()), ("keys", pa.binary()), ("counts", pa.binary())])

    def share(table: pa.Table) -> pa.Table:
        keys = np.concatenate([unpack(x, True) for x in table["keys"].to_pylist()])
        ids = np.concatenate([unpack(x) for x in table["ids"].to_pylist()])
        order = np.lexsort((ids, keys))
        keys, ids = keys[order], ids[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])
        keys, ids = keys[new], ids[new]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        size = np.diff(np.append(first, len(keys)))
        counts = np.repeat(size, size)
        keys, ids, counts = keys[counts > 1], ids[counts > 1], counts[counts > 1]
        block = (mix(ids) % np.uint64(blocks)).astype(np.int32)
        order = np.argsort(block, kind="stable")
        bounds = np.searchsorted(block[order], np.arange(blocks + 1))
        full = np.flatnonzero(np.diff(bounds))
        cut = [order[bounds[i] : bounds[i + 1]] for i in full]
        return pa.Table.from_pydict({"block": pa.array(full, pa.int32()), "ids": [pack(ids[c]) for c in cut], "keys": [pack(keys[c], True) for c in cut], "counts": [pack(counts[c]) for c in cut]}, schema)

    return postings.groupBy("part").applyInArrow(share, "block int, ids binary, keys binary, counts binary")


def _prefix(size: int, counts: np.ndarray) -> tuple[int, int]:
    """(shared shingles in the prefix, matches asked for) at the lowest estimated cost.

    Each posting met costs 1. What passes the filter is at most the postings divided by
    the matches asked for, and costs a comparison of the set.
    """
    own = size - len(counts)
    total = np.concatenate([[0], np.cumsum(counts - 1)])
    best = None
    for m in range(1, _MOST_MATCHES + 1):
        length = size - int(_overlap(np.int64(size))) + m
        if length > size:
            break
        met = total[max(0, length - own)]
        cost = met + met / m * min(size, 64)
        if best is None or cost < best[0]:
            best = (cost, max(0, length - own), m)
    return best[1:]


def _candidates(shared: DataFrame, sizes: DataFrame) -> DataFrame:
    """Documents that may have a partner: shared shingles from rare to frequent, and their prefix."""
    schema = pa.schema([("id", pa.int64()), ("size", pa.int64()), ("prefix", pa.int32()), ("matches", pa.int32()), ("first", pa.int32()), ("keys", pa.binary())])

    def choose(left: pa.Table, right: pa.Table) -> pa.Table:
        out: dict[str, list] = {name: [] for name in schema.names}
        if left.num_rows and right.num_rows:
            ids, keys, counts = (np.concatenate([unpack(x, name == "keys") for x in left[name].to_pylist()]) for name in ("ids", "keys", "counts"))
            ids = ids.view(np.int64)
            order = np.lexsort((keys, counts, ids))
            ids, keys, counts = ids[order], keys[order], counts[order].astype(np.int64)
            order = np.argsort(right["id"].to_numpy())
            known, size = right["id"].to_numpy()[order], right["size"].to_numpy()[order]
            low, high = np.searchsorted(ids, known), np.searchsorted(ids, known, "right")
            for i in np.flatnonzero((high - low >= _overlap(size)) & (size > 0)):
                own = slice(low[i], high[i])
                prefix, matches = _prefix(int(size[i]), counts[own])
                shortest = int(size[i] - _overlap(size[i]) + 1 - (size[i] - (high[i] - low[i])))
                for name, x in zip(schema.names, (known[i], size[i], prefix, matches, shortest, keys[own].tobytes()), strict=True):
                    out[name].append(x)
        return pa.Table.from_pydict(out, schema)

    return shared.groupBy("block").cogroup(sizes.groupBy("block")).applyInArrow(choose, "id long, size long, prefix int, matches int, first int, keys binary")


def _incidence(sets: list[np.ndarray]) -> Iterator[np.ndarray]:
    """0/1 matrices of sets by key, a few thousand keys at a time; keys of one set are left out."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    keys, which, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.cumsum(count > 1) - 1
    used = count[which] > 1
    rows, columns = rows[used], place[which[used]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    step = 4096
    for at in range(0, int((count > 1).sum()), step):
        a, b = np.searchsorted(columns, [at, at + step])
        out = np.zeros((len(sets), min(step, int(columns[b - 1]) - at + 1)), np.float32)
        out[rows[a:b], columns[a:b] - at] = 1
        yield out


def _common(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    total = np.zeros((len(left), len(right)), np.float32)
    for x in _incidence(sets):
        total += x[left] @ x[right].T
    return total


def links_between(sets: list[np.ndarray], sizes: np.ndarray, prefix: np.ndarray, matches: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which of the sets ``left`` are similar to which of ``right``, as a matrix."""
    near = _common([s[:p] for s, p in zip(sets, prefix, strict=True)], left, right) >= np.minimum(matches[left][:, None], matches[right])
    if not near.any():
        return near
    i, j = near.any(1), near.any(0)
    same = np.zeros(near.shape)
    same[np.ix_(i, j)] = _common(sets, left[i], right[j])
    a, b = SIMILARITY
    return near & (b * same >= a * (sizes[left][:, None] + sizes[right] - same))


def _spanning(links: np.ndarray, left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """The smallest position that each of n sets reaches over the links."""
    label = np.arange(n)
    while True:
        old = label.copy()
        np.minimum.at(label, left, np.where(links, label[right], n).min(1, initial=n))
        np.minimum.at(label, right, np.where(links, label[left][:, None], n).min(0, initial=n))
        label = label[label]
        if (label == old).all():
            return label


def _compare(units: DataFrame) -> DataFrame:
    """Links (a, b) that connect all similar sets of each unit.

    In a unit, sets with ``role`` 0 or 1 are compared with those of ``role`` 1 or 2.
    """

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("unit", "ascending"), ("id", "ascending")])
        unit, ids = table["unit"].to_numpy(), table["id"].to_numpy()
        sizes, prefix, matches, role = (table[c].to_numpy() for c in ("size", "prefix", "matches", "role"))
        sets = [np.frombuffer(x, np.uint64) for x in table["keys"].to_pylist()]
        edges = np.flatnonzero(np.concatenate([[True], unit[1:] != unit[:-1], [True]]))
        a, b = [], []
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            if high - low > 1:
                own = slice(low, high)
                left, right = np.flatnonzero(role[own] <= 1), np.flatnonzero(role[own] >= 1)
                links = links_between(sets[own], sizes[own], prefix[own], matches[own], left, right)
                label = _spanning(links, left, right, high - low)
                moved = np.flatnonzero(label != np.arange(high - low))
                a.append(ids[own][moved])
                b.append(ids[own][label[moved]])
        empty = [np.zeros(0, np.int64)]
        return pa.Table.from_pydict({"a": np.concatenate(a or empty), "b": np.concatenate(b or empty)})

    buckets = 4 * shuffle_partitions(units.sparkSession)
    return units.withColumn("bucket", F.pmod("unit", F.lit(buckets))).groupBy("bucket").applyInArrow(compare, "a long, b long")


def _links(found: DataFrame, block: int) -> DataFrame:
    """All links needed to connect the similar sets among the candidates."""
    prefixes = found.selectExpr("id", f"posexplode(transform(sequence(1, first), i -> substring(keys, i * 8 - 7, 8))) as (at, key)")
    centres = stored(prefixes.groupBy("key").agg(F.min("id").alias("centre"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"), "centres")
    families = connected_components(prefixes.join(centres, "key").select(F.col("id").alias("a"), F.col("centre").alias("b")))
    sizes = stored(families.groupBy("component").agg(F.count(F.lit(1)).alias("members")), "family-sizes")
    placed = (
        families.join(sizes, "component")
        .withColumn("blocks", F.ceil(F.col("members") / block).cast("int"))
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("pivot", (F.col("blocks") > 1) & (F.pmod(F.xxhash64("node", F.lit("pivot")), F.col("members")) < PIVOTS))
    )
    members = stored(placed.join(found, placed["node"] == found["id"]).drop("node"), "families")
    everywhere = F.when(F.col("pivot"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("own"))
    first = members.withColumn("place", F.explode(everywhere)).withColumn("unit", F.xxhash64("component", "place")).withColumn("role", F.lit(1))
    links = stored(_compare(first), "links")
    large = members.filter("blocks > 1")
    if large.isEmpty():
        return links
    joined = connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("part"))
    parts = stored(large.select("id", "component").join(joined, "id", "left").select("id", "component", F.coalesce("part", "id").alias("part")), "parts")
    counts = parts.groupBy("component", "part").agg(F.count(F.lit(1)).alias("n"))
    main = counts.groupBy("component").agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.sum("n").alias("all"), F.max("n").alias("most"))
    main = stored(main.filter("all > most").withColumn("outer", F.ceil((F.col("all") - F.col("most")) / block).cast("int")).select("component", "main", "outer"), "split-families")
    if main.isEmpty():
        return links
    rest = stored(parts.join(main, "component").select("id", "outer", (F.col("part") != F.col("main")).alias("apart")), "outer-parts")
    again = large.join(rest, "id").withColumn("column", F.pmod(F.xxhash64("id", F.lit("outer")), F.col("outer")).cast("int"))
    rows = again.withColumn("i", F.col("own")).withColumn("j", F.explode(F.sequence(F.lit(0), F.col("outer") - 1))).withColumn("role", F.lit(0))
    columns = again.filter("apart").withColumn("i", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("j", F.col("column")).withColumn("role", F.lit(2))
    units = rows.unionByName(columns).withColumn("unit", F.xxhash64("component", "i", "j", F.lit("outer")))
    return links.union(_compare(units))


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = SHINGLE, block: int = BLOCK) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest id that links reach)."""
    parts = shuffle_partitions(docs.sparkSession)
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    sets = stored(_sets(texts, width), "shingle-sets")
    same = ["size", "one", "two"]
    groups = stored(sets.filter("size > 0").groupBy(*same).agg(F.min("id").alias("first")), "equal-sets")
    sizes = groups.filter("first is not null").select(F.col("first").alias("id"), "size")
    # The block of a document must be the one that _shared computes.
    sizes = sizes.mapInArrow(lambda batches: _with_block(batches, parts), "id long, size long, block int")
    found = stored(_candidates(_shared(_postings(texts, width, parts), parts), sizes), "candidates")
    components = connected_components(_links(found, block))
    grouped = stored(groups.join(components, groups["first"] == components["node"], "left").select(*same, F.coalesce("component", "first").alias("component")), "components")
    return sets.join(grouped, same, "left").select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def _with_block(batches: Iterator[pa.RecordBatch], blocks: int) -> Iterator[pa.RecordBatch]:
    for b in batches:
        block = (mix(b["id"].to_numpy().astype(np.uint64)) % np.uint64(blocks)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([b["id"], b["size"], pa.array(block)], ["id", "size", "block"])


def keep_one_of_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, columns unchanged, that have the smallest id of their group."""
    first = similar_groups(docs, doc_id, text).filter("doc_id <=> component_id").select(F.col("doc_id").alias("_first")).distinct()
    return docs.join(first, docs[doc_id].cast("long").eqNullSafe(first["_first"]), "left_semi")
