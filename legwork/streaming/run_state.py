"""Longest runs as kept state: one summary per passenger and month of departure.

A batch of legs summarises again only the months that it touches, and merges the summaries of
the passengers that it touches (see :mod:`legwork.operators.run_summaries`). With a delay, a
watermark decides which legs are too late; they go to a table of their own. Months before the
watermark can't change any more, and are folded into one summary per passenger.

Folders under ``root``: ``legs`` (by month of departure), ``late``, ``received`` (the latest
departure per date of arrival), ``state`` (the summaries changed by each batch; a row without
a month is a passenger's whole summary) and ``folded`` (all summaries, written every
``fold_every`` batches, so that reading takes a bounded number of folders).

A batch counts once its ``state`` is committed. Rows that an interrupted batch left in the
other folders carry the mark of a write that was never committed, and are passed over.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from legwork.operators.lateness import is_late, latest_before, latest_departures
from legwork.operators.run_summaries import SUMMARY, merged, run_values, summarise
from legwork.operators.sequence_scan import heavy_entities
from legwork.operators.sequences import DEFAULT_RESET
from legwork.sources import store

_STATE = f"passenger_id bigint, month date, summary {SUMMARY}, batch bigint"
_LEGS = "passenger_id bigint, flight_id bigint, origin string, destination string, departs_at timestamp_ntz, received_at timestamp_ntz"


class RunState:
    def __init__(self, spark: SparkSession, root: str, reset: str = DEFAULT_RESET, delay_days: int | None = None, fold_every: int = 16):
        self.spark, self.root, self.reset, self.delay_days, self.fold_every = spark, root, reset, delay_days, fold_every

    def _batches(self) -> dict[str, tuple[str, str]]:
        return store.latest_by_label(self.spark, f"{self.root}/state")

    def last_batch(self) -> str | None:
        return max(self._batches(), default=None)

    def _folded(self) -> tuple[str, str | None, dt.date | None]:
        """Label and folder of the last fold, and the month before which history is closed."""
        folds = store.latest_by_label(self.spark, f"{self.root}/folded")
        label = max(folds, default="")
        path, closed = folds.get(label, (None, ""))
        return label, path, dt.date.fromisoformat(closed) if closed else None

    def _summaries(self) -> DataFrame:
        """The newest summary of every passenger and month, and of every passenger."""
        return self._newest(self._written())

    def _written(self) -> DataFrame:
        """All summaries written since the last fold, and those of the fold."""
        folded, path, _ = self._folded()
        paths = [path] * bool(path) + [p for label, (p, _) in self._batches().items() if label > folded]
        if not paths:
            return self.spark.createDataFrame([], _STATE)
        return self.spark.read.schema(_STATE).parquet(*paths)

    @staticmethod
    def _newest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("passenger_id", "month").agg(F.max_by("summary", "batch").alias("summary"), F.max("batch").alias("batch"))

    def _committed(self, rows: DataFrame, current: str | None = None) -> DataFrame:
        """Rows of committed writes and of the current one."""
        writes = store.commits(self.spark, f"{self.root}/state").select(F.substring_index("tag", "|", -1).alias("write")) if self._batches() else None
        if current:
            own = self.spark.range(1).select(F.lit(current).alias("write"))
            writes = own if writes is None else writes.union(own)
        return rows.join(writes, "write", "left_semi")

    def apply(self, legs: DataFrame, batch_id: int) -> None:
        """Take in a batch of legs; a batch that was applied before is skipped."""
        label, write = f"{batch_id:012d}", uuid.uuid4().hex
        batches, (folded, _, closed) = self._batches(), self._folded()
        if label in batches:
            return
        legs = legs.withColumns({"write": F.lit(write), "month": F.trunc("departs_at", "month"), "received_on": F.to_date("received_at")})
        received, late = f"{self.root}/received", F.lit(False)
        latest_departures(legs).withColumn("write", F.lit(write)).write.mode("append").parquet(received)
        if self.delay_days is not None:
            before = latest_before(self._committed(self.spark.read.parquet(received), write))
            legs = legs.join(before, "received_on")
            # A leg of an earlier date of arrival that comes out of turn may find its month closed.
            late = is_late(F.lit(self.delay_days)) | (F.col("month") < F.lit(closed) if closed else F.lit(False))
        legs = legs.select("passenger_id", "flight_id", "origin", "destination", "departs_at", "received_at", "write", "month", late.alias("late")).persist()
        legs.where("late").drop("late", "month").write.mode("append").parquet(f"{self.root}/late")
        legs = legs.where("not late").drop("late")
        legs.hint("rebalance", F.col("month")).write.partitionBy("month").mode("append").parquet(f"{self.root}/legs")

        months = [r.month for r in legs.select("month").distinct().collect()]
        changed = summaries = self.spark.createDataFrame([], _STATE)
        if months:
            stored = self.spark.read.schema(f"{_LEGS}, write string, month date").parquet(f"{self.root}/legs").where(F.col("month").isin(months))
            touched = legs.select("passenger_id", "month").distinct()
            again = self._committed(stored, write).join(touched, ["passenger_id", "month"], "left_semi")
            heavy = heavy_entities(stored, "passenger_id")
            summaries = summarise(again, ["passenger_id", "month"], self.reset, heavy=heavy).withColumn("batch", F.lit(batch_id).cast("bigint")).persist()
            # A passenger's summaries move once; they are compared, picked and merged where they are found.
            known = self._written().where("month is not null").unionByName(summaries).repartition("passenger_id")
            last = F.max("batch").over(Window.partitionBy("passenger_id"))
            theirs = self._newest(known).withColumn("last", last).where(F.col("last") == batch_id)
            whole = merged(theirs, ["passenger_id"], "month").withColumns({"month": F.lit(None).cast("date"), "batch": F.lit(batch_id).cast("bigint")})
            changed = summaries.unionByName(whole)
        store.publish(changed.select("passenger_id", "month", "summary", "batch"), f"{self.root}/state", tag=f"{label}|{write}")
        summaries.unpersist()
        legs.unpersist()
        if sum(name > folded for name in [*batches, label]) >= self.fold_every:
            self.fold()

    def fold(self) -> None:
        """Write all summaries into one folder, those of closed months as one per passenger."""
        rows, closed = self._summaries(), None
        if self.delay_days is not None:
            before = latest_before(self._committed(self.spark.read.parquet(f"{self.root}/received")))
            newest = before.agg(F.max_by("latest_before", "received_on").alias("at")).first().at
            closed = newest and (newest - dt.timedelta(days=self.delay_days)).date().replace(day=1)
        if closed:
            old = F.col("month") < F.lit(closed)
            history = merged(rows.where(old), ["passenger_id"], "month").select(
                "passenger_id", F.lit(closed - dt.timedelta(days=1)).alias("month"), "summary", F.lit(-1).cast("bigint").alias("batch")
            )
            rows = rows.where(~F.coalesce(old, F.lit(False))).unionByName(history)
        store.publish(rows, f"{self.root}/folded", tag=f"{self.last_batch()}|{closed or ''}")

    def current(self) -> DataFrame:
        """One row per passenger with a leg that counts: the longest runs."""
        return self._summaries().where("month is null").select("passenger_id", *run_values(F.col("summary"), self.reset))

    def late_legs(self) -> DataFrame:
        """The legs that came too late, as received."""
        if not self._batches():
            return self.spark.createDataFrame([], _LEGS)
        return self._committed(self.spark.read.schema(f"{_LEGS}, write string").parquet(f"{self.root}/late")).drop("write")

    def with_late_legs(self) -> DataFrame:
        """One row per passenger: the longest runs, and how many legs came too late."""
        late = self.late_legs().groupBy("passenger_id").agg(F.count(F.lit(1)).alias("late_legs"))
        both = self.current().join(late, "passenger_id", "full")
        return both.select("passenger_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("longest_run", "longest_run_with_duplicates", "late_legs")])
