"""Mix sources to target weights by weighted fair queueing.

Sources share a budget of words by weight. No source gives more than a set number
of passes over its documents: what it cannot fill is shared among the others, again
by weight. Within a source, documents queue in a shuffled order that a hash of
their id fixes. A document's virtual finish time is the number of the source's words
up to its end, divided by the source's target; every source reaches time 1 when its
target is filled, so the mix is everything up to time 1, in order of time.

Queue positions are sums over hash buckets of a source plus a running sum inside the
bucket, so one source may hold any share of the rows.

Defined results: a null text or one without words has size 0 and is never taken; a
null source is a source of its own, last in order; a source without words has target 0.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legwork.llm.storage import free_name, one_row_per, shuffle_partitions, stored
from legwork.llm.words import text_bytes, words

WEIGHTS = (5.0, 2.0, 1.0)
BUDGET_SHARE = 1.5
MAX_PASSES = 2
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = BUDGET_SHARE, passes: int = MAX_PASSES) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources take the weights in turn, by code point, null last. In order of how soon
    they run dry, a source stays at its limit if its part of what is left is above it.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    limit = passes * F.col("source_size")
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = Window.orderBy(limit / F.col("weight"), "turn").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - (F.sum(limit).over(everything) - F.sum(limit).over(rest))
    part = sizes.withColumn("turn", turn).withColumn("weight", weight).withColumn("level", left / F.sum("weight").over(rest))
    level = F.max(F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))).over(everything)
    return part.withColumn("target", F.least(limit.cast("double"), F.coalesce(level * F.col("weight"), limit))).drop("turn", "weight", "level")


def schedule(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
    weights: Sequence[float] = WEIGHTS, share: float = BUDGET_SHARE, passes: int = MAX_PASSES,
) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken, and its copies in the mix.

    ``copies`` has the finish time and the number of words of each time the document
    is taken. A document that time 1 cuts gives only its words up to there.
    """
    buckets = 16 * shuffle_partitions(docs.sparkSession)
    size = F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(_WORD)), F.lit(0)).cast("long")
    rows = stored(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"), size.alias("size"))
        .withColumn("queue", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
        .withColumn("place", F.xxhash64("doc_id", F.lit("mix")))
        .withColumn("bucket", F.pmod("place", F.lit(buckets))),
        "mix-sizes",
    )
    sums = rows.groupBy("queue", "source", "bucket").agg(F.sum("size").alias("bucket_size"))
    targets = source_targets(sums.groupBy("queue", "source").agg(F.sum("bucket_size").alias("source_size")), weights, share, passes)
    before = F.sum("bucket_size").over(Window.partitionBy("queue").orderBy("bucket")) - F.col("bucket_size")
    starts = sums.select("queue", "bucket", before.alias("before")).join(targets.drop("source"), "queue")
    order = Window.partitionBy("queue", "bucket").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    queued = rows.withColumn("inside", F.sum("size").over(order)).join(starts, ["queue", "bucket"])
    end = [F.col("before") + F.col("inside") + k * F.col("source_size") for k in range(passes)]
    words_in = [F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - e + F.col("size"))) for e in end]
    copies = F.array(*(F.struct(F.try_divide(e, F.col("target")).alias("finish"), w.alias("words")) for e, w in zip(end, words_in, strict=True)))
    return queued.select(
        "doc_id", "size", "source_size", "target", sum(words_in[1:], words_in[0]).alias("taken"),
        F.filter(copies, lambda c: c["words"] > 0).alias("copies"),
    )


def _first_words(texts: pa.Array, counts: pa.Array) -> pa.Array:
    found = words(texts)
    data, offsets = text_bytes(texts)
    cut = [None] * len(texts)
    for i, n in enumerate(counts.to_pylist()):
        if texts[i].is_valid:
            cut[i] = data[offsets[i] : found.ends[found.bounds[i] + n - 1]].tobytes().decode()
    return pa.array(cut, pa.string())


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The documents of the mix in order of virtual finish time, each as often as it is taken.

    Columns are unchanged; the text of a document that the budget cuts ends with its last
    word taken. Of rows that repeat an id, one takes part; without an id, rows are told
    apart by source and text.
    """
    key, take = free_name(docs, "_key"), free_name(docs, "_take")
    columns = docs.columns
    docs = one_row_per(docs.withColumn(key, F.when(F.col(doc_id).isNotNull(), F.xxhash64(doc_id)).otherwise(F.xxhash64(source, text, F.lit("text")))), key)
    plan = schedule(docs, key, text, source, **options)
    taken = plan.select(F.col("doc_id").alias(key), "size", F.explode("copies").alias("copy")).select(key, F.struct("size", "copy.*").alias(take))
    mixed = docs.join(taken, key).orderBy(F.col(take)["finish"], key)
    part = F.col(take)["words"] < F.col(take)["size"]
    cut = F.arrow_udf(_first_words, "string")(F.when(part, F.col(text).cast("string")), F.col(take)["words"])
    return mixed.withColumn(text, F.coalesce(cut, text)).select(*columns)
