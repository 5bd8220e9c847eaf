"""Sequence analytics: hand-worked cases, laws, plan shape and SQL comparisons."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from frames import check_against_sql
from legwork.operators import sequences as seq
from legwork.plans import flights as fl
from legwork.sources.tables import FLIGHT_LEGS, read_table

BASE = dt.datetime(2025, 3, 1, 8, 0)


def legs_from_stops(spark, stops_by_passenger: dict[int, list[str | None]], shuffle: bool = False):
    """Legs joining consecutive stops, one per day; the last stop is the last destination."""
    rows = []
    for pid, stops in stops_by_passenger.items():
        for i in range(len(stops) - 1):
            when = BASE + dt.timedelta(days=i)
            rows.append((pid, 1000 + i, stops[i], stops[i + 1], when.date(), when, when + dt.timedelta(hours=2)))
    if shuffle:
        rows = rows[::-1]
    return spark.createDataFrame(rows, FLIGHT_LEGS)


def legs_from_pairs(spark, pid: int, pairs: list[tuple[str | None, str | None]]):
    rows = []
    for i, (o, d) in enumerate(pairs):
        when = BASE + dt.timedelta(days=i)
        rows.append((pid, 1000 + i, o, d, when.date(), when, when))
    return spark.createDataFrame(rows, FLIGHT_LEGS)


# Made-up passengers with "X" as the reset country: (stops in date order,
# longest_run, longest_run_with_duplicates).
WORKED = {
    11: (["pt", "es", "fr", "X", "X", "X", "it"], 3, 3),  # resets in a row
    12: (["X", "no", "se", "no", "fi", "X", "dk"], 3, 4),  # a country seen again
    13: (["X", "X"], 0, 0),  # nothing but resets
    14: (["gr", "gr", "gr", "X", "tr", "cy"], 2, 3),  # the longest run differs by measure
    15: (["br", "X", "cl", "pe", "ec", "co"], 4, 4),  # the last run is open
    16: (["nz", "au", "nz", "au", "nz", "au"], 2, 6),  # no reset at all
    17: (["ke", "tz"], 2, 2),  # a single leg
    18: (["ma", "tn", "X", "eg", "jo", "X"], 2, 2),  # equal runs
}


def _runs(df, **kw):
    return {r.passenger_id: (r.longest_run, r.longest_run_with_duplicates)
            for r in seq.longest_runs(df, reset="X", **kw).collect()}


@pytest.mark.parametrize("chunk_rows", [1, 10**9])
@pytest.mark.parametrize("shuffle", [False, True])
def test_worked_passengers(spark, chunk_rows, shuffle):
    legs = legs_from_stops(spark, {p: s for p, (s, _, _) in WORKED.items()}, shuffle)
    if shuffle:
        legs = legs.repartition(5)
    got = _runs(legs, chunk_rows=chunk_rows)
    assert got == {p: (a, b) for p, (_, a, b) in WORKED.items()}


def test_top_revisitors_order(spark):
    legs = legs_from_stops(spark, {p: s for p, (s, _, _) in WORKED.items()})
    top = seq.top_revisitors(seq.longest_runs(legs, reset="X")).collect()
    assert [r.passenger_id for r in top] == [16, 12, 14]
    assert [r.position for r in top] == [1, 2, 3]


def test_joined_stops_have_no_breaks(spark):
    legs = legs_from_stops(spark, {p: s for p, (s, _, _) in WORKED.items()})
    assert seq.continuity_breaks(legs).count() == 0


@pytest.mark.parametrize(
    "pairs, expected",
    [
        ([("X", "X")], (0, 0)),
        ([("a", "a"), ("a", "a"), ("a", "X"), ("X", "b"), ("b", "c")], (2, 3)),
        ([("a", "b"), ("b", "a"), ("a", "c"), ("c", "b"), ("b", "d")], (4, 6)),
        ([("a", "X"), ("b", "c")], (3, 3)),
        ([("a", None)], (1, 1)),
        ([(None, None)], (0, 0)),
        ([("a", "x"), ("x", "b")], (3, 3)),
        # Made-up dirty rows: padded and upper-case text are ordinary countries.
        ([(" X", "X "), ("X ", "x")], (3, 3)),
    ],
)
@pytest.mark.parametrize("chunk_rows", [1, 10**9])
def test_edge_cases(spark, pairs, expected, chunk_rows):
    assert _runs(legs_from_pairs(spark, 1, pairs), chunk_rows=chunk_rows) == {1: expected}


def test_break_on_disconnected_legs(spark):
    legs = legs_from_pairs(spark, 1, [("a", "X"), ("b", "c")])
    rows = seq.continuity_breaks(legs).collect()
    assert [(r.leg_no, r.destination, r.next_origin) for r in rows] == [(1, "X", "b")]


def test_country_increment_example(spark):
    legs = legs_from_stops(spark, {1: ["pt", "es", "X", "X", "fr", "it"]})
    rows = seq.leg_country_increment(legs, reset="X").orderBy("leg_no").collect()
    assert [r.increment for r in rows] == [2, 0, 0, 1, 1]


def test_same_hour_legs_chunked_like_plain(spark):
    # Made-up legs: many legs of one passenger inside one hour and across hours.
    rows = []
    for i in range(200):
        when = BASE + dt.timedelta(minutes=7 * i)
        rows.append((1, i % 3, ["a", "b", "X", "c"][i % 4], ["b", "X", "c", "a"][i % 4], when.date(), when, when))
    legs = spark.createDataFrame(rows, FLIGHT_LEGS)
    chunked = sorted(seq.number_legs(legs, chunk_rows=1).select("flight_id", "departs_at", "leg_no").collect())
    plain = sorted(seq.number_legs(legs, chunk_rows=10**9).select("flight_id", "departs_at", "leg_no").collect())
    assert chunked == plain
    assert _runs(legs, chunk_rows=1) == _runs(legs, chunk_rows=10**9)


def test_itinerary_keeps_only_last_destination(spark):
    legs = legs_from_pairs(spark, 1, [("a", "X"), ("b", "c")])
    r = seq.itinerary(legs).first()
    assert r.origins == ["a", "b"] and r.destinations == ["X", "c"]
    assert r.last_destination == "c" and r.itinerary == ["a", "b", "c"]
    empty = seq.itinerary(legs_from_pairs(spark, 2, [(None, None)])).first()
    assert empty.origins == [] and empty.last_destination is None and empty.itinerary == []


def test_law_distinct_at_most_repeats(spark, odd):
    runs = seq.longest_runs(read_table(spark, odd, "flight_legs"))
    assert runs.where(F.col("longest_run") > F.col("longest_run_with_duplicates")).count() == 0


def test_plan_has_no_python_and_no_cartesian(spark, sf0001):
    plan = seq.longest_runs(read_table(spark, sf0001, "flight_legs"), chunk_rows=1)._jdf.queryExecution().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize(
    "name",
    ["longest_runs", "itinerary", "leg_number", "last_leg", "continuity_breaks",
     "leg_country_increment", "top_revisitors", "passenger_count", "runs_with_names", "flight_report"],
)
def test_matches_sql_on_odd_tables(spark, odd, name):
    check_against_sql(getattr(fl, name)(spark, odd), odd, getattr(fl, f"{name.upper()}_SQL"))


def test_running_origins_matches_sql(spark, sf0001):
    check_against_sql(fl.running_origins(spark, sf0001), sf0001, fl.RUNNING_ORIGINS_SQL)


def test_approximate_counts_within_bounds(spark, odd):
    con_exact = {
        r.passenger_id: r.n
        for r in read_table(spark, odd, "flight_legs")
        .select("passenger_id", F.explode(F.array("origin", "destination")).alias("c"))
        .groupBy("passenger_id").agg(F.count_distinct("c").alias("n")).collect()
    }
    est = {r.passenger_id: r.countries_estimate for r in fl.approx_distinct_countries(spark, odd).collect()}
    assert est.keys() == con_exact.keys()
    for pid, exact in con_exact.items():
        assert abs(est[pid] - exact) <= -(-exact * 5 // 100)
    exact_n = read_table(spark, odd, "flight_legs").select("passenger_id").distinct().count()
    assert abs(fl.passenger_count_approx(spark, odd).first()[0] - exact_n) <= 0.02 * exact_n
