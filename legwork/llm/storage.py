"""Intermediate tables in the shared folder that the session names.

A table written here cuts the lineage of what is built on it: a lost executor
costs a reread, not a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from legwork.session import job_folder


_FREE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str = "llm", free: bool = False) -> DataFrame:
    """Write ``df`` as Parquet into a new folder under spark.checkpoint.dir and read it back.

    With ``free``, Spark gives up the disk of this job's shuffles as soon as it is written.
    """
    folder, conf = job_folder(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(_FREE)
    conf.set(_FREE, str(free or before == "true").lower())
    try:
        df.write.parquet(folder)
    finally:
        conf.set(_FREE, before)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which its user sizes for the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def one_row_per(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows that repeat ``keys``, moving the other columns only if there are any."""
    if df.groupBy(*keys).count().filter("count > 1").isEmpty():
        return df
    return df.dropDuplicates([*keys])


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
