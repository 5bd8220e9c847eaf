"""Run summaries, the state kept from them, and watermarks."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from frames import check_against_sql
from legwork.operators.run_summaries import merged, run_values, summarise
from legwork.operators.sequences import longest_runs
from legwork.plans import flights
from legwork.sources import store
from legwork.sources.tables import FLIGHT_LEGS, read_table
from legwork.streaming.run_state import RunState


def _made_up_legs(spark, n: int = 900):
    """Short made-up histories over few countries, so that runs open, close and span days."""
    rng, start, rows = random.Random(2), dt.datetime(2025, 3, 1), []
    for i in range(n):
        t = start + dt.timedelta(hours=rng.randrange(24 * 12))
        late = dt.timedelta(hours=rng.choice([1, 2, 30, 24 * 5, 24 * 9]))
        rows.append((rng.randrange(60), rng.randrange(5), rng.choice(["uk", "fr", "de", "it", None]), rng.choice(["uk", "fr", "es", None]), t.date(), t, t + late))
    return spark.createDataFrame(rows + rows[:20], FLIGHT_LEGS)


@pytest.mark.parametrize("cut", ["date_trunc('day', departs_at)", "date_trunc('hour', departs_at)", "departs_at > '2025-03-05'", "1"])
def test_merged_summaries_equal_the_whole(spark, cut):
    legs = _made_up_legs(spark)
    parts = summarise(legs.withColumn("part", F.expr(cut)), ["passenger_id", "part"])
    found = merged(parts, ["passenger_id"], "part").select("passenger_id", *run_values(F.col("summary")))
    assert sorted(found.collect()) == sorted(longest_runs(legs).collect())


@pytest.mark.parametrize("delay", [None, 3])
def test_any_cut_into_batches_gives_the_same_state(spark, scratch_dir, delay):
    legs = _made_up_legs(spark, 500).withColumn("_n", F.row_number().over(Window.orderBy("received_at"))).cache()
    found = []
    for i, edges in enumerate([(0, 999), (0, 90, 91, 240, 400, 999)]):
        state = RunState(spark, f"{scratch_dir}/{i}", delay_days=delay, fold_every=2)
        for j, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
            batch = legs.where(f"_n > {a} and _n <= {b}").drop("_n")
            state.apply(batch, j)
            state.apply(batch, j)  # given again after a restart
        found.append(sorted(state.with_late_legs().collect()))
        assert state.late_legs().count() == sum(r.late_legs for r in found[-1])
    assert found[0] == found[1]
    if delay is None:
        assert [tuple(r)[:3] for r in found[0]] == sorted(map(tuple, longest_runs(legs.drop("_n")).collect()))
    else:
        assert sum(r.late_legs for r in found[0]) > 20


def test_interrupted_batch_leaves_no_trace(spark, scratch_dir, monkeypatch):
    legs, state = _made_up_legs(spark, 200), RunState(spark, scratch_dir)
    with monkeypatch.context() as broken:
        broken.setattr("legwork.streaming.run_state.store.publish", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            state.apply(legs, 0)
    state.apply(legs, 0)
    assert sorted(state.current().collect()) == sorted(longest_runs(legs).collect())


def test_state_holds_one_summary_per_passenger_and_month(spark, scratch_dir):
    legs = _made_up_legs(spark, 200)  # of twelve days in one month
    RunState(spark, scratch_dir).apply(legs, 0)
    kept = store.read_latest(spark, f"{scratch_dir}/state")
    assert kept.count() == 2 * legs.select("passenger_id").distinct().count()  # the month's and the whole


def test_state_with_watermark_equals_sql(spark, sf0001, scratch_dir):
    legs = read_table(spark, sf0001, "flight_legs")
    for delay in (7, 60):
        state = RunState(spark, f"{scratch_dir}/{delay}", delay_days=delay, fold_every=2)
        for i, part in enumerate(["< '2025-06-01'", "between '2025-06-01' and '2025-12-31 09:00'", "> '2025-12-31 09:00'"]):
            state.apply(legs.where(f"received_at {part}"), i)
        check_against_sql(state.with_late_legs(), sf0001, flights.runs_with_watermark_sql(delay))


def test_delay_impact_equals_sql(spark, sf0001):
    check_against_sql(flights.watermark_delay_impact(spark, sf0001), sf0001, flights.WATERMARK_DELAY_IMPACT_SQL)
