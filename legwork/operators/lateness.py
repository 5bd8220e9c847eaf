"""Which legs arrive too late for a watermark, and what dropping them would cost.

The watermark of a calendar date of arrival is the latest departure among all legs received
on earlier dates, minus a delay. A leg that departed before the watermark of its date of
arrival is too late. The first date has no watermark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legwork.operators.sequence_scan import heavy_entities
from legwork.operators.sequences import DEFAULT_RESET, ENTITY, longest_runs


def latest_departures(legs: DataFrame) -> DataFrame:
    """(received_on, latest): the latest departure among the legs of each date of arrival."""
    return legs.groupBy(F.to_date("received_at").alias("received_on")).agg(F.max("departs_at").alias("latest"))


def latest_before(latest: DataFrame) -> DataFrame:
    """(received_on, latest_before): the latest departure received on earlier dates.

    The window has one partition, but only one row per calendar date.
    """
    earlier = Window.orderBy("received_on").rowsBetween(Window.unboundedPreceding, -1)
    return latest.groupBy("received_on").agg(F.max("latest").alias("latest")).select("received_on", F.max("latest").over(earlier).alias("latest_before"))


def is_late(delay_days: Column) -> Column:
    """For legs joined with :func:`latest_before`: departed before the watermark."""
    late = F.col("departs_at") < F.col("latest_before") - F.make_dt_interval(days=delay_days)
    return F.coalesce(late, F.lit(False))


def delay_impact(legs: DataFrame, delays: Sequence[int], reset: str = DEFAULT_RESET) -> DataFrame:
    """Per delay in days: late legs, passengers with one, and passengers whose runs would change.

    A passenger's legs are copied once for each delay that loses some of them, at most
    ``len(delays)`` times; all others are never scored.
    """
    delay = F.explode(F.array(*[F.lit(d).cast("bigint") for d in delays])).alias("delay_days")
    judged = legs.join(latest_before(latest_departures(legs)), F.to_date("received_at") == F.col("received_on"))
    late = judged.where(is_late(F.lit(min(delays)))).select("*", delay).where(is_late(F.col("delay_days").cast("int")))
    losing = late.groupBy("delay_days", "passenger_id").agg(F.count(F.lit(1)).alias("late_legs"))

    heavy = heavy_entities(legs, ENTITY)
    copies = judged.join(losing.select("delay_days", "passenger_id"), "passenger_id")
    kept = copies.where(~is_late(F.col("delay_days").cast("int")))
    runs = ["longest_run", "longest_run_with_duplicates"]
    left = longest_runs(kept, reset, entity=["passenger_id", "delay_days"], heavy=heavy).select("passenger_id", "delay_days", F.struct(*runs).alias("_left"))
    losers = legs.join(losing.select("passenger_id").distinct(), "passenger_id", "left_semi")
    whole = longest_runs(losers, reset, heavy=heavy).select("passenger_id", F.struct(*runs).alias("_whole"))
    none = F.struct(*[F.lit(0).cast("bigint").alias(c) for c in runs])
    changed = losing.join(left, ["passenger_id", "delay_days"], "left").join(whole, "passenger_id").withColumn("_changed", F.coalesce("_left", none) != F.col("_whole"))
    counts = changed.groupBy("delay_days").agg(
        F.sum("late_legs").alias("late_legs"), F.count(F.lit(1)).alias("passengers_late"), F.count_if("_changed").alias("passengers_changed")
    )
    asked = legs.sparkSession.range(1).select(delay)
    zero = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("late_legs", "passengers_late", "passengers_changed")]
    return asked.join(counts, "delay_days", "left").select("delay_days", *zero)
