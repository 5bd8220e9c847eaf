"""Gap-free positions 1..n over a whole table without a single-task window.

``row_number()`` over a window with no partition moves every row to one task.
Instead the table is range-partitioned and sorted (``orderBy``), each row gets
``monotonically_increasing_id`` (partition index in the high bits, index
within the partition in the low 33 bits), and the sorted table is checkpointed
so those ids cannot change if a task is re-run. Positions are then the count of
rows in earlier partitions plus the index within the partition. The counts have
one row per partition, so they are read back, turned into start offsets and
broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.session import shared_root

_LOW_BITS = 33


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` plus ``name``: 1..n in ``order``, which must be a total order."""
    shared_root(df.sparkSession)
    frozen = (
        df.orderBy(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright("_mid", _LOW_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    counts = sorted(
        (r._part, r._cnt)
        for r in frozen.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_cnt")).collect()
    )
    starts, total = [], 0
    for p, n in counts:
        starts.append((p, total))
        total += n
    spark = df.sparkSession
    offsets = spark.createDataFrame(starts or [(0, 0)], "_part long, _off long")
    return (
        frozen.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_off") + local + 1).cast("bigint"))
        .drop("_part", "_off", "_mid")
    )
