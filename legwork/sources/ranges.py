"""Row sources generated on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def id_range(spark: SparkSession, n: int, partitions: int | None = None, start: int = 0,
             name: str = "value") -> DataFrame:
    """Exactly ``n`` consecutive integers from ``start`` in column ``name``, over ``partitions``."""
    p = partitions or spark.sparkContext.defaultParallelism
    return spark.range(start, start + n, 1, max(1, p)).select(F.col("id").alias(name))
