"""The two-level sequence scan: heavy-key detection, chunk keys, path equality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from frames import rows_of_spark
from legwork.operators import sequences as seq
from legwork.operators.sequence_scan import heavy_entities, hour_chunk, scan
from legwork.plans.flights import FULL_ORDER
from legwork.sources.tables import FLIGHT_LEGS, read_table


def test_heavy_entities_are_counted_exactly(spark):
    # Made-up rows: key 7 and the null key hold 500 rows each, keys 0..99 hold 2 rows each.
    rows = [(7,), (None,)] * 500 + [(k,) for k in range(100)] * 2
    df = spark.createDataFrame(rows, "k long")
    assert {r[0] for r in heavy_entities(df, "k", 500).collect()} == {7, None}
    assert heavy_entities(df, "k", 503).count() == 0


def test_hour_chunk_never_decreases_across_clock_changes(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        start = dt.datetime(2025, 3, 9, 0, 0)
        stamps = [start + dt.timedelta(minutes=10 * i) for i in range(60)]
        stamps += [dt.datetime(2025, 11, 2, 0, 0) + dt.timedelta(minutes=10 * i) for i in range(60)]
        df = spark.createDataFrame([(s,) for s in stamps], "t timestamp_ntz").withColumn("c", hour_chunk("t"))
        ltz = df.withColumn("tl", F.col("t").cast("timestamp")).withColumn("cl", hour_chunk("tl"))
        rows = ltz.orderBy("t").collect()
        assert all(a.c <= b.c for a, b in zip(rows, rows[1:]))
        by_instant = ltz.orderBy("tl").collect()
        assert all(a.cl <= b.cl for a, b in zip(by_instant, by_instant[1:]))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_chunked_and_plain_paths_agree_on_odd_tables(spark, odd):
    legs = read_table(spark, odd, "flight_legs")
    assert legs.groupBy("passenger_id").count().where("count >= 50").count() > 0
    for fn in (seq.continuity_breaks, seq.leg_country_increment, seq.longest_runs, seq.running_origins):
        chunked = rows_of_spark(fn(legs, order=FULL_ORDER, chunk_rows=50))
        plain = rows_of_spark(fn(legs, order=FULL_ORDER, chunk_rows=10**9))
        assert sorted(chunked, key=repr) == sorted(plain, key=repr)


def test_running_last_value_crosses_chunks(spark):
    # Made-up legs of one passenger over several hours, destinations mostly null.
    base = dt.datetime(2025, 5, 1, 6, 0)
    dests = ["a", None, None, None, "b", None, None]
    rows = [(1, i, "o", d, base.date(), base + dt.timedelta(minutes=50 * i), base) for i, d in enumerate(dests)]
    legs = spark.createDataFrame(rows, FLIGHT_LEGS)
    order = ["departs_at", "flight_id"]
    out = scan(legs, "passenger_id", order, 1,
               lasts={"last_dest": "destination"}, last_row="is_last").orderBy("flight_id").collect()
    assert [r.last_dest for r in out] == ["a", "a", "a", "a", "b", "b", "b"]
    assert [r.is_last for r in out] == [False] * 6 + [True]


def test_legs_without_a_passenger_survive_on_both_paths(spark):
    # Made-up legs, some without a passenger.
    base = dt.datetime(2025, 5, 1, 6, 0)
    rows = [(p, i, "a", "b", base.date(), base + dt.timedelta(minutes=50 * i), base) for i in range(6) for p in (1, None)]
    legs = spark.createDataFrame(rows, FLIGHT_LEGS)
    for chunk_rows in (1, 10**9):
        numbered = seq.number_legs(legs, chunk_rows=chunk_rows).collect()
        assert sorted(r.leg_no for r in numbered if r.passenger_id is None) == [1, 2, 3, 4, 5, 6]
        assert seq.longest_runs(legs, chunk_rows=chunk_rows).count() == 2
        origins = seq.running_origins(legs, chunk_rows=chunk_rows, block=4).collect()
        assert sorted(len(r.origins_so_far) for r in origins) == sorted(2 * [1, 2, 3, 4, 5, 6])


def test_entities_of_several_columns_are_scored_apart(spark):
    # Made-up legs: passenger 1 and the legs without a passenger are many, the others few.
    base = dt.datetime(2025, 6, 30, 12)
    times = [base + dt.timedelta(minutes=20 * i) for i in range(72)]
    rows = [
        (p, i, ["fr", "uk", "de", "it", None][(i * i + (p or 0)) % 5], ["es", None, "uk"][i % 3], t.date(), t, t)
        for p, every in ((1, 1), (None, 1), (2, 9), (3, 10)) for i, t in enumerate(times) if i % every == 0
    ]
    legs = spark.createDataFrame(rows, FLIGHT_LEGS).withColumn("half", F.month("departs_at") > 6)
    whole = legs.withColumn("both", F.struct("passenger_id", "half"))
    wanted = sorted(seq.longest_runs(whole, entity="both").select("both.*", "longest_run", "longest_run_with_duplicates").collect(), key=repr)
    heavy = heavy_entities(legs, "passenger_id", 50)
    assert heavy.count() == 2
    for given in (None, heavy):
        assert sorted(seq.longest_runs(legs, entity=["passenger_id", "half"], heavy=given).collect(), key=repr) == wanted
