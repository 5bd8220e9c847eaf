"""Append-only, versioned Parquet outputs.

A job never overwrites or deletes: each run writes a complete new version
folder, then appends one row naming it to the table's ``_commits`` log. Readers
take the newest committed version, so a rerun or a restart after a crash
(which leaves an uncommitted folder behind) never shows a row twice.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMITS = "_commits"


def publish(df: DataFrame, root: str, partition_by: Sequence[str] = (), tag: str = "") -> str:
    """Write ``df`` as a new version of the table at ``root``; return its folder."""
    version = f"{root}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    spark = df.sparkSession
    spark.createDataFrame(
        [(version, tag, time.time_ns())], "path string, tag string, committed_ns long"
    ).coalesce(1).write.mode("append").parquet(f"{root}/{_COMMITS}")
    return version


def note(tags: DataFrame, root: str) -> None:
    """Append rows that have a ``tag`` but no data of their own to the commit log."""
    tags.select(F.lit("").alias("path"), "tag", F.lit(time.time_ns()).alias("committed_ns")).coalesce(1).write.mode(
        "append"
    ).parquet(f"{root}/{_COMMITS}")


def commits(spark: SparkSession, root: str) -> DataFrame:
    """The commit log of a table: path, tag and commit time of every version."""
    return spark.read.schema("path string, tag string, committed_ns long").parquet(f"{root}/{_COMMITS}")


def has_commits(spark: SparkSession, root: str) -> bool:
    try:
        return commits(spark, root).limit(1).count() > 0
    except Exception as exc:  # no log folder yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise


def latest_version(spark: SparkSession, root: str) -> tuple[str, str] | None:
    """(path, tag) of the newest committed version, or None."""
    if not has_commits(spark, root):
        return None
    row = commits(spark, root).orderBy(F.col("committed_ns").desc()).first()
    return row.path, row.tag


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    found = latest_version(spark, root)
    if found is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(found[0])


def latest_by_label(spark: SparkSession, root: str) -> dict[str, tuple[str, str]]:
    """For tables whose tags are ``label|mark``: label -> (path, mark) of its newest version."""
    if not has_commits(spark, root):
        return {}
    label = F.substring_index("tag", "|", 1)
    newest = commits(spark, root).groupBy(label.alias("label")).agg(F.max_by(F.struct("path", "tag"), "committed_ns").alias("last"))
    return {r.label: (r.last.path, r.last.tag.partition("|")[2]) for r in newest.collect()}
