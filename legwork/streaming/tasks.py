"""How many tasks the rows of a batch are dealt to."""

from __future__ import annotations

from pyspark.sql import SparkSession

# A task sorts about so many rows, however many there are.
ROWS_PER_TASK = 250_000


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Tasks to deal ``rows`` to: at least one per core, and more the more rows there are.

    Left to itself, Spark sizes tasks by compressed bytes. Repetitive rows such as legs take
    up many times that once they are sorted.
    """
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
