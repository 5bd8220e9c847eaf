"""A results table keyed by some columns, kept current batch by batch.

Every applied batch writes a complete new version of the table and commits it
with the batch's label (see :mod:`legwork.sources.store`). The labels in the
commit log are the applied batches: a batch whose label is there is skipped, so
reapplying changes nothing, and any other is applied, whatever its order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legwork.sources import store


class KeyedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str]):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.keys = list(keys)
        self._latest = store.latest_version(spark, root)

    def last_batch(self) -> str | None:
        return None if self._latest is None else self._latest[1]

    def is_applied(self, label: str) -> bool:
        if self._latest is None:
            return False
        return not store.commits(self.spark, self.root).where(F.col("tag") == label).isEmpty()

    def current(self) -> DataFrame:
        if self._latest is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._latest[0])

    def _commit(self, df: DataFrame, label: str) -> None:
        self._latest = (store.publish(df, self.root, tag=label), label)

    def replace_keys(self, touched: DataFrame, rows: DataFrame, label: str, on: Sequence[str] | None = None) -> bool:
        """Drop every row whose ``on`` columns appear in ``touched`` and add ``rows``.

        ``on`` defaults to the table keys; use a prefix of them to replace whole
        groups (e.g. all legs of a passenger). Returns False if ``label`` was
        already applied.
        """
        if self.is_applied(label):
            return False
        on = list(on or self.keys)
        kept = self.current().join(touched.select(*on).distinct(), on, "left_anti")
        self._commit(kept.unionByName(rows.select(*self.schema.fieldNames())), label)
        return True

    def add(self, delta: DataFrame, sums: Sequence[str], label: str) -> bool:
        """Add ``delta``'s ``sums`` columns into the rows with the same keys."""
        if self.is_applied(label):
            return False
        both = self.current().unionByName(delta.select(*self.schema.fieldNames()))
        new = both.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in sums])
        self._commit(new.select(*self.schema.fieldNames()), label)
        return True
