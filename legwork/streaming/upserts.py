"""Batch upserts: keep per-key results current as batches of new rows arrive.

* :func:`upsert_runs` applies the leg feed by date received. A late leg can land
  anywhere in a passenger's history, but only the summary of the day on which it
  departed is computed again. Summaries are kept with the date they stand for, so
  the table can be read as it stood after any day.
* :func:`upsert_prices` applies sales by month sold, rows without a date as one
  more batch. Comparable-price sums and counts are additive, so each month keeps
  its own sums and the table is their total.

Both note for every batch which rows it held, as a row count and a sum of row
hashes. A run applies the batches that are new or have changed since, in any
order: a restart goes on where the last run stopped, a late row brings its batch
back, and a batch that is the same is skipped.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legwork.operators.pricing import comparable_sums
from legwork.operators.run_summaries import merged, run_values, summarise
from legwork.operators.sequence_scan import heavy_entities
from legwork.operators.sequences import DEFAULT_RESET, LEG_ORDER
from legwork.sources import store
from legwork.streaming.tasks import tasks_for

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("passenger_id", T.LongType()),
        T.StructField("longest_run", T.LongType()),
        T.StructField("longest_run_with_duplicates", T.LongType()),
    ]
)

PRICE_SUMS_SCHEMA = T.StructType(
    [
        T.StructField("registration", T.StringType()),
        T.StructField("_sum", T.DoubleType()),
        T.StructField("_cnt", T.LongType()),
        T.StructField("_rows", T.LongType()),
    ]
)

# Label of the sales batch holding rows without a sale date.
UNDATED = "undated"


def batch_marks(df: DataFrame, label: Column) -> dict[str, str]:
    """For each batch, a mark that changes when rows are added to it, changed or removed."""
    content = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))
    rows = df.groupBy(label.alias("_label")).agg(F.count(F.lit(1)).alias("n"), content.alias("h")).collect()
    return {r["_label"]: f"{r.n}:{r.h}" for r in rows}


def summaries_as_of(legs: DataFrame, changed: Column, last: Column, tasks: int, reset: str = DEFAULT_RESET) -> DataFrame:
    """Run summaries per passenger_id, day of departure and date of arrival ``as_of``.

    Each covers the legs that departed on ``day`` and were received up to ``as_of``. There is
    one for every date up to ``last`` on which such a leg arrived, from the first on that is
    ``changed``. Neighbouring legs that arrived on the same date count or don't count together:
    they are summarised once, and what is copied for each of these dates is their summary. Legs
    are brought together by passenger and day once, in ``tasks`` tasks, and all further steps work there.
    """
    day = Window.partitionBy("passenger_id", "day")
    ordered = day.orderBy(*[F.col(c).asc_nulls_first() for c in LEG_ORDER])
    legs = legs.select("passenger_id", F.to_date("departs_at").alias("day"), *LEG_ORDER, F.to_date("received_at").alias("_received"))
    heavy = heavy_entities(legs, ["passenger_id", "day"])
    starts = ~F.col("_received").eqNullSafe(F.lag("_received").over(ordered))
    dealt = legs.repartition(tasks, "passenger_id", "day")
    cut = dealt.withColumn("_starts", starts.cast("int")).withColumn("_stretch", F.sum("_starts").over(ordered))
    stretches = summarise(cut, ["passenger_id", "day", "_stretch", "_received"], reset, heavy=heavy)
    dated = stretches.withColumns({"_dates": F.collect_set("_received").over(day), "_since": F.min(F.when(changed, F.col("_received"))).over(day)})
    wanted = F.filter("_dates", lambda d: (d >= F.col("_since")) & (d >= F.col("_received")) & (d <= last))
    copies = dated.select("passenger_id", "day", "_stretch", "summary", F.explode(wanted).alias("as_of"))
    return merged(copies, ["passenger_id", "day", "as_of"], "_stretch")


def upsert_runs(legs: DataFrame, root: str, reset: str = DEFAULT_RESET, days_per_job: int | None = None) -> DataFrame:
    """Apply every new or changed day of ``legs``; return the current table.

    The table can be read as of each day (see :func:`runs_after`). Every job reads all legs,
    so one values all days that are due; with ``days_per_job`` it takes so many in date order,
    and a run that is stopped keeps those that are done.
    """
    spark = legs.sparkSession
    marks = batch_marks(legs, F.to_date("received_at").cast("string"))
    known = {label: mark for label, (_, mark) in store.latest_by_label(spark, f"{root}/days").items()}
    pending = sorted(d for d in marks if marks[d] != known.get(d))
    tasks = tasks_for(spark, sum(int(mark.partition(":")[0]) for mark in marks.values()))
    step = days_per_job or max(1, len(pending))
    for i in range(0, len(pending), step):
        days = pending[i:i + step]
        # A batch that has changed also changes what later ones had found.
        last = F.lit(max([*days, *known])).cast("date")
        rows = summaries_as_of(legs, F.col("_received").cast("string").isin(days), last, tasks, reset)
        store.publish(rows.withColumn("version", F.lit(time.time_ns())), f"{root}/daily", tag=days[-1])
        applied = spark.createDataFrame([(d, marks[d]) for d in days], "day string, mark string")
        store.note(applied.select(F.concat_ws("|", "day", "mark").alias("tag")), f"{root}/days")
        known |= {d: marks[d] for d in days}
    return runs_after(spark, root, reset=reset)


def runs_after(spark: SparkSession, root: str, day: dt.date | None = None, reset: str = DEFAULT_RESET) -> DataFrame:
    """The runs table as it stood after the batch of ``day``, by default the last one."""
    if not store.has_commits(spark, f"{root}/daily"):
        return spark.createDataFrame([], RUNS_SCHEMA)
    daily = spark.read.parquet(*[r.path for r in store.commits(spark, f"{root}/daily").select("path").collect()])
    if day is not None:
        daily = daily.where(F.col("as_of") <= F.lit(day))
    newest = F.max_by("summary", F.struct("as_of", "version"))
    # A passenger's days are merged where they are found: summaries move once.
    days = daily.repartition(tasks_for(spark, daily.count()), "passenger_id").groupBy("passenger_id", "day").agg(newest.alias("summary"))
    return merged(days, ["passenger_id"], "day").select("passenger_id", *run_values(F.col("summary"), reset))


def upsert_prices(vehicles: DataFrame, sales: DataFrame, root: str, **options) -> DataFrame:
    """Apply every new or changed month of ``sales``, undated sales last; return the summed table."""
    spark = sales.sparkSession
    month = F.coalesce(F.date_format("sold_on", "yyyy-MM"), F.lit(UNDATED))
    marks, known = batch_marks(sales, month), store.latest_by_label(spark, root)
    for label in sorted(marks):
        if marks[label] != known.get(label, ("", ""))[1]:
            store.publish(comparable_sums(vehicles, sales.where(month == label), **options), root, tag=f"{label}|{marks[label]}")
    return price_sums(spark, root)


def price_sums(spark: SparkSession, root: str) -> DataFrame:
    """Comparable-price sums per registration over all applied months."""
    months = store.latest_by_label(spark, root)
    if not months:
        return spark.createDataFrame([], PRICE_SUMS_SCHEMA)
    rows = spark.read.schema(PRICE_SUMS_SCHEMA).parquet(*[path for path, _ in months.values()])
    return rows.groupBy("registration").agg(*[F.sum(c).alias(c) for c in ("_sum", "_cnt", "_rows")])


def prices_from_sums(sums: DataFrame) -> DataFrame:
    """``registration``, ``average_price`` from accumulated sums (rows with a pair only)."""
    return sums.where(F.col("_rows") > 0).select(
        "registration", (F.col("_sum") / F.nullif(F.col("_cnt"), F.lit(0))).alias("average_price")
    )
