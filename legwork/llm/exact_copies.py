"""Find documents with equal texts by deterministic block naming.

Each text is cut into blocks of BLOCK_BYTES bytes. All blocks are sorted, and every
distinct block gets an integer name in that order. Neighbouring names of a document
are then paired and the pairs are named the same way, level by level, until one name
is left. Blocks and pairs are compared in full, never by a hash alone, so two
documents end with the same name exactly if their texts are equal.

The sort is dealt by hash and then by document, so a block that a third of all
documents share is spread over many tasks. Names that such a block was given on
both sides of a task boundary are made one afterwards.

Defined results: a null text counts as empty, and all empty texts are equal; a row
without an id stays only if no equal text has one; of rows that repeat both id and
text, :func:`drop_copies` keeps one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.llm.storage import free_name, shuffle_partitions, stored

BLOCK_BYTES = 8192
_RANK_BITS = 40


def _number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name each run of equal values in a sorted partition.

    A run whose hash is the first or the last of the partition may go on in another
    one: its value is given out once more, in a row of its own, to match the names.
    """
    rank = (TaskContext.get().partitionId() << _RANK_BITS) - 1
    last_value, first_hash, tail_hash, tail = None, None, None, []
    schema = pa.schema([("id", pa.int64()), ("key", pa.int64()), ("blocks", pa.int64()), ("at", pa.int64()), ("name", pa.int64()), ("edge", pa.binary())])

    def edges(found: list[tuple[int, bytes]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"name": n, "edge": v} for n, v in found], schema)

    for batch in batches:
        if not batch.num_rows:
            continue
        hashes, values = batch["hash"].to_numpy(), batch["value"]
        begins = np.ones(len(values), bool)
        begins[1:] = pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
        begins[0] = values[0].as_py() != last_value
        names = rank + np.cumsum(begins)
        rank, last_value = int(names[-1]), values[-1].as_py()
        first_hash = hashes[0] if first_hash is None else first_hash
        if (own := np.flatnonzero(begins & (hashes == first_hash))).size:
            yield edges([(int(names[i]), values[int(i)].as_py()) for i in own])
        if tail_hash != hashes[-1]:
            tail_hash, tail = hashes[-1], []
        tail += [(int(names[i]), values[int(i)].as_py()) for i in np.flatnonzero(begins & (hashes == tail_hash))]
        columns = [batch[c] for c in ("id", "key", "blocks", "at")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(names, pa.int64()), pa.nulls(len(values), pa.binary())], schema=schema)
    if tail and tail_hash != first_hash:
        yield edges(tail)


def _name(values: DataFrame) -> DataFrame:
    """(id, key, blocks, at, name): an integer for each distinct ``value``."""
    named = stored(
        values.withColumn("hash", F.xxhash64("value"))
        .repartitionByRange(shuffle_partitions(values.sparkSession), "hash", "id", "at")
        .sortWithinPartitions("hash", "value")
        .mapInArrow(_number_runs, "id long, key long, blocks long, at long, name long, edge binary"),
        "block-names",
    )
    edges = named.filter(F.col("edge").isNotNull()).select("name", "edge")
    first = edges.groupBy("edge").agg(F.min("name").alias("first"))
    # At most a few names for each sorted partition.
    same = edges.join(first, "edge").filter("name != first").select("name", "first")
    return (
        named.filter(F.col("edge").isNull())
        .join(F.broadcast(same), "name", "left")
        .select("id", "key", "blocks", "at", F.coalesce("first", "name").alias("name"))
    )


def text_names(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(id, key, blocks, name), once for each different pair of id and text.

    ``key`` is the text's xxhash64; texts are equal exactly if ``blocks`` and ``name`` are.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")
    blocks = (
        docs.select(F.col(doc_id).cast("long").alias("id"), body.alias("body"))
        .withColumn("key", F.xxhash64("body"))
        .withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.octet_length("body") / block_bytes)).cast("long"))
        .selectExpr(
            "id", "key", "blocks",
            f"posexplode(transform(sequence(0, int(blocks) - 1), i -> substring(body, i * {block_bytes} + 1, {block_bytes}))) as (at, value)",
        )
        .withColumn("at", F.col("at").cast("long"))
    )
    names, done, width = _name(blocks), [], 1
    longest = names.agg(F.max("blocks")).first()[0] or 1
    while True:
        # A document of up to ``width`` blocks is down to one name.
        done.append(names.filter((F.col("blocks") <= width) & (F.col("blocks") > width // 2)))
        if width >= longest:
            break
        pair = F.concat_ws(" ", F.max(F.when(F.col("at") % 2 == 0, F.col("name"))), F.max(F.when(F.col("at") % 2 == 1, F.col("name"))))
        pairs = (
            names.filter(F.col("blocks") > width)
            .groupBy("id", "key", "blocks", F.floor(F.col("at") / 2).alias("half"))
            .agg(pair.cast("binary").alias("value"))
            .withColumnRenamed("half", "at")
        )
        names, width = _name(pairs), width * 2
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select("id", "key", "blocks", "name").distinct()


def copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256, text_key."""
    body = F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(body).alias("text_key"), F.sha2(body, 256).alias("text_sha256"))
    names = text_names(docs, doc_id, text, block_bytes)
    named = stored(
        rows.join(names, rows["doc_id"].eqNullSafe(names["id"]) & (rows["text_key"] == names["key"])).drop("id", "key"),
        "named-texts",
    )
    groups = stored(named.groupBy("blocks", "name").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "copy-groups")
    return named.join(groups, ["blocks", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256", "text_key"
    )


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, columns unchanged, without all but one of each group of equal texts."""
    key = F.xxhash64(F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary"))
    own = free_name(docs, "_text")
    kept = stored(copy_groups(docs, doc_id, text).filter("kept").select(F.xxhash64("doc_id", "text_key").alias(own)), "kept-texts")
    out = docs.withColumn(own, F.xxhash64(F.col(doc_id).cast("long"), key)).join(kept.distinct(), own, "left_semi")
    if not kept.groupBy(own).count().filter("count > 1").isEmpty():
        out = out.dropDuplicates([own])
    return out.drop(own)
