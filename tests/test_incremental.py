"""Upserts and streams: final tables, restarts, and re-application."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frames import check_against_sql
from legwork.operators.sequences import longest_runs
from legwork.plans import following
from legwork.plans.flights import CONTINUITY_BREAKS_SQL, LONGEST_RUNS_SQL
from legwork.sources import store
from legwork.sources.tables import FLIGHT_LEGS, VEHICLE_SALES, VEHICLES, read_table
from legwork.streaming import streams, upserts


def _land(df, order: str, folder: str, slices: list[int], total: int) -> None:
    """Append the given 1-based slices of ``df`` (in ``order``) as one file each."""
    ranked = df.withColumn("_slice", F.ntile(total).over(Window.orderBy(order)))
    for i in slices:
        ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(folder)


def test_price_upsert_applies_late_and_new_months(spark, scratch_dir):
    # Made-up vehicle and sales.
    vehicles = spark.createDataFrame([("r1", "A", "M", Decimal("1.5"))], VEHICLES)

    def prices(rows):
        sales = spark.createDataFrame([(i, "A", "M", Decimal("1.5"), p, d) for i, (p, d) in enumerate(rows)], VEHICLE_SALES)
        table = upserts.prices_from_sums(upserts.upsert_prices(vehicles, sales, scratch_dir)).collect()
        return table[0].average_price, store.commits(spark, scratch_dir).count()

    rows = [(100.0, dt.date(2026, 12, 1)), (200.0, None)]
    assert prices(rows) == (150.0, 2)
    assert prices(rows) == (150.0, 2)
    rows.append((900.0, dt.date(2027, 1, 5)))  # a new month after the undated batch
    assert prices(rows) == (400.0, 3)
    rows.append((0.0, dt.date(2026, 12, 9)))  # a late sale in a month applied before
    assert prices(rows) == (300.0, 4)


def test_runs_upsert_after_every_day_and_late_legs(spark, scratch_dir):
    # Made-up legs of two passengers; the last one is received late on a day applied before.
    def leg(passenger, i, origin, destination, received):
        t = dt.datetime(2025, 1, 1) + dt.timedelta(hours=i)
        return (passenger, i, origin, destination, t.date(), t, dt.datetime(2025, 2, received, 12))

    legs = [leg(1, 5, "fr", "de", 1), leg(1, 6, "de", "it", 2), leg(2, 1, "fr", "fr", 2), leg(1, 2, "uk", "fr", 4)]

    def upsert(rows):
        upserts.upsert_runs(spark.createDataFrame(rows, FLIGHT_LEGS), scratch_dir, days_per_job=2)

    def check(rows):
        for day in range(1, 6):
            expected = [r for r in rows if r[-1].day <= day]
            runs = longest_runs(spark.createDataFrame(expected, FLIGHT_LEGS))
            assert sorted(upserts.runs_after(spark, scratch_dir, dt.date(2025, 2, day)).collect()) == sorted(runs.collect())

    upsert(legs[:3])  # stopped before the last day
    upsert(legs)
    check(legs)
    legs.append(leg(1, 4, "es", "fr", 1))
    upsert(legs)
    check(legs)
    jobs = store.commits(spark, f"{scratch_dir}/daily").count()
    upsert(legs)
    assert store.commits(spark, f"{scratch_dir}/daily").count() == jobs


def test_a_long_catch_up_reads_the_legs_once_and_keeps_every_day(spark, scratch_dir):
    # Made-up legs of one passenger, one received on each of 120 days.
    start = dt.datetime(2025, 1, 1, 9)
    days = [start + dt.timedelta(days=i) for i in range(120)]
    legs = spark.createDataFrame([(1, i, "fr", "de", t.date(), t, t) for i, t in enumerate(days)], FLIGHT_LEGS)
    assert upserts.upsert_runs(legs, scratch_dir).collect() == [(1, 2, 121)]
    assert store.commits(spark, f"{scratch_dir}/daily").count() == 1
    assert upserts.runs_after(spark, scratch_dir, days[9].date()).collect() == [(1, 2, 11)]


def _interleaved_legs(spark):
    """Made-up legs of 30 passengers on three days, neighbours among them received on different dates."""
    rng, rows = random.Random(5), []
    for i in range(900):
        t = dt.datetime(2025, 3, 1) + dt.timedelta(minutes=30 * rng.randrange(24 * 6))
        received = dt.datetime(2025, 3, 4 + rng.choice([0, 0, 0, 1, 3, 6]), 12)
        rows.append((rng.randrange(30), rng.randrange(3), rng.choice(["uk", "fr", "de", "it", None]), rng.choice(["uk", "fr", "es", None]), t.date(), t, received))
    odd = [(None, 1, "fr", "de", None, t, received), (1, 1, "fr", "de", None, t, None), (2, 1, "fr", "de", None, None, received)]
    return spark.createDataFrame(rows + rows[:50] + odd, FLIGHT_LEGS)


def test_runs_upsert_with_neighbouring_legs_received_on_different_dates(spark, scratch_dir):
    legs = _interleaved_legs(spark).where("received_at is not null").cache()
    upserts.upsert_runs(legs, scratch_dir)
    for day in [dt.date(2025, 3, d) for d in (4, 5, 6, 7, 10)]:
        expected = longest_runs(legs.where(F.to_date("received_at") <= F.lit(day)))
        assert set(upserts.runs_after(spark, scratch_dir, day).collect()) == set(expected.collect())


def test_runs_upsert_copies_summaries_for_later_dates_and_not_legs(spark):
    rows = upserts.summaries_as_of(_interleaved_legs(spark), F.lit(True), F.lit(dt.date(2025, 3, 31)), tasks=8)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    below_the_copies = plan[plan.rindex("Generate explode"):]
    assert "AS _own" in below_the_copies  # runs are gathered first


def test_runs_upsert_deals_more_legs_to_more_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr("legwork.streaming.tasks.ROWS_PER_TASK", 40)
    upserts.upsert_runs(_interleaved_legs(spark).where("received_at is not null"), scratch_dir)
    written = store.read_latest(spark, f"{scratch_dir}/daily")
    assert written.select(F.input_file_name()).distinct().count() > 15  # of 952 legs, on 8 cores


def test_runs_and_breaks_streams_restart_without_loss(spark, sf0001, scratch_dir):
    legs = read_table(spark, sf0001, "flight_legs")
    landing = os.path.join(scratch_dir, "landing")
    _land(legs, "received_at", landing, [1, 2], 4)
    runs_cp, breaks_cp = os.path.join(scratch_dir, "cp_runs"), os.path.join(scratch_dir, "cp_breaks")
    streams.runs_stream(streams.read_parquet_stream(spark, landing, FLIGHT_LEGS), scratch_dir + "/runs", runs_cp)
    _land(legs, "received_at", landing, [3, 4], 4)
    runs = streams.runs_stream(streams.read_parquet_stream(spark, landing, FLIGHT_LEGS), scratch_dir + "/runs", runs_cp)
    check_against_sql(runs.current(), sf0001, LONGEST_RUNS_SQL)
    breaks = streams.breaks_stream(
        streams.read_parquet_stream(spark, landing, FLIGHT_LEGS, files_per_batch=2), scratch_dir + "/breaks", breaks_cp
    )
    check_against_sql(breaks.current(), sf0001, CONTINUITY_BREAKS_SQL)
    last = runs.last_batch()
    again = streams.runs_stream(streams.read_parquet_stream(spark, landing, FLIGHT_LEGS), scratch_dir + "/runs", runs_cp)
    assert again.last_batch() == last


def test_more_legs_are_dealt_to_more_tasks(spark):
    # Made-up legs of 1,000 passengers, of whom every second one is wanted.
    legs = spark.range(4000).select((F.col("id") % 1000).alias("passenger_id"), F.col("id").alias("flight_id"))
    wanted = spark.range(0, 1000, 2).select(F.col("id").alias("passenger_id"))
    found = streams.legs_of(wanted, legs, rows_per_task=100).withColumn("task", F.spark_partition_id())
    last = F.lead("flight_id").over(Window.partitionBy("passenger_id").orderBy("flight_id"))
    rows = found.withColumn("next", last).collect()
    assert len(rows) == 2000 and all(r.passenger_id % 2 == 0 for r in rows)
    sizes = [sum(r.task == t for r in rows) for t in {r.task for r in rows}]
    assert len(sizes) > 8 and max(sizes) < 250


def test_keyed_table_replace_add_and_skip(spark, scratch_dir):
    from pyspark.sql import types as T

    from legwork.streaming.keyed_table import KeyedTable

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    table = KeyedTable(spark, scratch_dir, schema, ["k"])
    assert table.last_batch() is None and table.current().count() == 0
    first = spark.createDataFrame([(1, 10), (2, 20)], schema)
    assert table.add(first, ["v"], "0001")
    assert table.add(spark.createDataFrame([(2, 5), (3, 7)], schema), ["v"], "0002")
    assert not table.add(first, ["v"], "0001")
    assert sorted(table.current().collect()) == [(1, 10), (2, 25), (3, 7)]
    touched = spark.createDataFrame([(2, 0)], schema)
    assert table.replace_keys(touched, spark.createDataFrame([(2, 99)], schema), "0003")
    assert sorted(table.current().collect()) == [(1, 10), (2, 99), (3, 7)]
    reopened = KeyedTable(spark, scratch_dir, schema, ["k"])
    assert reopened.last_batch() == "0003" and reopened.is_applied("0002")
    assert store.commits(spark, scratch_dir).count() == 3


def test_followed_folder_goes_on_from_its_state(spark, sf0001, scratch_dir):
    legs = read_table(spark, sf0001, "flight_legs")
    landing, state = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "state")
    for part in ("received_at < '2025-09-01'", "received_at >= '2025-09-01'"):
        legs.where(part).coalesce(1).write.mode("append").parquet(landing)
        runs = following.follow_runs(spark, landing, state)
    check_against_sql(runs, sf0001, LONGEST_RUNS_SQL)
