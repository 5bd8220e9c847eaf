"""Flight jobs: each takes a session and the folder holding ``flight_legs.parquet``
(and ``passengers.parquet``) and returns a DataFrame.

The ``*_SQL`` constants state the same results in plain SQL over tables named
``flight_legs`` and ``passengers``; the test suite runs them in DuckDB and
compares.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.operators import lateness
from legwork.operators import sequences as seq
from legwork.operators.ranking import number_rows
from legwork.sources.tables import FLIGHT_LEGS, read_table
from legwork.sources.text import read_typed_csv

log = logging.getLogger(__name__)

# Leg order plus the two columns that may differ between otherwise tied rows,
# so numbered outputs are fully determined.
FULL_ORDER = (*seq.LEG_ORDER, "flight_date", "received_at")


def _legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flight_legs")


def longest_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per passenger, the longest stretch without 'uk': distinct and with repeats."""
    return seq.longest_runs(_legs(spark, tables_dir))


def longest_distinct_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per passenger, the most distinct countries in one stretch without 'uk'."""
    return longest_runs(spark, tables_dir).select("passenger_id", "longest_run")


def longest_run_with_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per passenger, the most stops (repeats included) in one stretch without 'uk'."""
    return longest_runs(spark, tables_dir).select("passenger_id", "longest_run_with_duplicates")


def itinerary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per passenger: origins, destinations, last destination and stops in leg order."""
    return seq.itinerary(_legs(spark, tables_dir))


def leg_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every leg with its number 1..n in the passenger's flight order."""
    legs = _legs(spark, tables_dir)
    return seq.number_legs(legs, order=FULL_ORDER).select(*legs.columns, "leg_no")


def running_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every leg with the passenger's origins so far."""
    return seq.running_origins(_legs(spark, tables_dir), order=FULL_ORDER)


def last_leg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each passenger's final leg."""
    return seq.last_leg(_legs(spark, tables_dir), order=FULL_ORDER)


def continuity_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs that do not connect to the passenger's next leg."""
    return seq.continuity_breaks(_legs(spark, tables_dir), order=FULL_ORDER)


def leg_country_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per leg, the number of new non-'uk' countries it adds."""
    return seq.leg_country_increment(_legs(spark, tables_dir), order=FULL_ORDER)


def rank_runs(runs: DataFrame) -> DataFrame:
    """Runs ranked by longest_run_with_duplicates desc, then passenger_id, with positions."""
    ranked = number_rows(
        runs, [F.col("longest_run_with_duplicates").desc(), F.col("passenger_id").asc()]
    )
    return ranked.select("position", "passenger_id", "longest_run", "longest_run_with_duplicates")


def runs_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passenger's longest runs, ranked by runs with repeats (positions 1..n)."""
    return rank_runs(seq.longest_runs(_legs(spark, tables_dir)))


def report(legs: DataFrame, reset: str = seq.DEFAULT_RESET, top: int = 20, show: bool = True) -> DataFrame:
    """Score and rank all passengers of ``legs``, show top revisitors, count passengers.

    Returns the ranking. The top ``top`` revisitors (at most ``top`` rows reach the
    driver) and the passenger count are printed when ``show`` is set, and logged
    either way.
    """
    ranked = rank_runs(seq.longest_runs(legs, reset=reset))
    revisitors = seq.top_revisitors(ranked.drop("position"), k=top)
    passengers = ranked.count()
    if show:
        revisitors.show(top, truncate=False)
        print(f"passengers: {passengers}")
    log.info("top revisitors: %s", [r.asDict() for r in revisitors.collect()])
    log.info("passengers: %d", passengers)
    return ranked


def flight_report(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """The flight program: score, rank, show top revisitors, count passengers."""
    return report(_legs(spark, tables_dir), **options)


def flight_report_from_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """The flight program on comma-separated text whose header names the leg columns."""
    return report(read_typed_csv(spark, path, FLIGHT_LEGS), **options)


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stretch without 'uk' of each passenger, with its dates and countries."""
    return seq.run_history(_legs(spark, tables_dir))


def flights_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of passengers that shared a flight, with the number of flights shared."""
    return seq.shared_flights(_legs(spark, tables_dir))


def top_revisitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 passengers with most stops in a run among those who revisit a country."""
    return seq.top_revisitors(longest_runs(spark, tables_dir), k=20)


def passenger_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct passengers in the leg feed."""
    return seq.count_entities(_legs(spark, tables_dir))


def runs_with_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest runs per passenger with names from the passenger register."""
    names = read_table(spark, tables_dir, "passengers").select("passenger_id", "first_name", "last_name")
    return longest_runs(spark, tables_dir).join(names, "passenger_id", "left").select(
        "passenger_id", "first_name", "last_name", "longest_run", "longest_run_with_duplicates"
    )


def approx_distinct_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per passenger, an estimate of the distinct countries touched (within 5%)."""
    return seq.approx_distinct_countries(_legs(spark, tables_dir))


def passenger_count_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An estimate of the distinct passengers in the feed (within 2%)."""
    return seq.approx_entity_count(_legs(spark, tables_dir))


def heavy_passengers(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Passengers holding at least ``min_share`` of all legs, with leg count and share.

    These are the entities whose windows would dominate one task; the sequence
    scan splits entities of this kind into chunks.
    """
    from legwork.operators.skew import key_shares

    shares = key_shares({"flight_legs": _legs(spark, tables_dir)}, ["passenger_id"])
    return shares.where(F.col("share") >= min_share).select(
        "passenger_id", F.col("rows").alias("legs"), "share"
    )


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of rows of the leg feed."""
    return _legs(spark, tables_dir).agg(F.count(F.lit(1)).alias("rows"))


def watermark_delay_impact(spark: SparkSession, tables_dir: str, delays: Sequence[int] = (1, 7, 14, 30, 60)) -> DataFrame:
    """Per watermark delay in days: legs that would come too late, and passengers whose runs would change."""
    return lateness.delay_impact(_legs(spark, tables_dir), delays)


# --- The same results in SQL (DuckDB dialect), checked by the tests ---------

_WINDOW_ORDER = (
    "departs_at, flight_id, origin NULLS FIRST, destination NULLS FIRST, "
    "flight_date NULLS FIRST, received_at"
)

LONGEST_RUNS_SQL = """
WITH stops AS (
  SELECT passenger_id, 0 AS tail, departs_at, flight_id, origin AS o, destination AS d, origin AS stop
  FROM flight_legs WHERE origin IS NOT NULL
  UNION ALL
  SELECT passenger_id, 1, NULL, NULL, NULL, NULL, destination FROM (
    SELECT passenger_id, destination, row_number() OVER (
      PARTITION BY passenger_id
      ORDER BY departs_at DESC, flight_id DESC, origin DESC NULLS LAST, destination DESC NULLS LAST) AS rn
    FROM flight_legs WHERE destination IS NOT NULL) WHERE rn = 1
), numbered AS (
  SELECT passenger_id, stop, sum(CASE WHEN stop = 'uk' THEN 1 ELSE 0 END) OVER (
    PARTITION BY passenger_id
    ORDER BY tail, departs_at, flight_id, o NULLS FIRST, d NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM stops
), runs AS (
  SELECT passenger_id, run,
         count(DISTINCT CASE WHEN stop <> 'uk' THEN stop END) AS lr,
         count(CASE WHEN stop <> 'uk' THEN stop END) AS lrd
  FROM numbered GROUP BY passenger_id, run
)
SELECT p.passenger_id,
       CAST(coalesce(max(lr), 0) AS BIGINT) AS longest_run,
       CAST(coalesce(max(lrd), 0) AS BIGINT) AS longest_run_with_duplicates
FROM (SELECT DISTINCT passenger_id FROM flight_legs) p LEFT JOIN runs r USING (passenger_id)
GROUP BY p.passenger_id
"""

LONGEST_DISTINCT_RUN_SQL = f"SELECT passenger_id, longest_run FROM ({LONGEST_RUNS_SQL})"

LONGEST_RUN_WITH_REPEATS_SQL = (
    f"SELECT passenger_id, longest_run_with_duplicates FROM ({LONGEST_RUNS_SQL})"
)

RANKED_RUNS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY longest_run_with_duplicates DESC, passenger_id) AS BIGINT) AS position,
       passenger_id, longest_run, longest_run_with_duplicates
FROM ({LONGEST_RUNS_SQL})
"""

TOP_REVISITORS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY longest_run_with_duplicates DESC, passenger_id) AS BIGINT) AS position,
       passenger_id, longest_run, longest_run_with_duplicates
FROM ({LONGEST_RUNS_SQL})
WHERE longest_run <> longest_run_with_duplicates
ORDER BY longest_run_with_duplicates DESC, passenger_id
LIMIT 20
"""

PASSENGER_COUNT_SQL = "SELECT count(DISTINCT passenger_id) AS passengers FROM flight_legs"

ROW_COUNT_SQL = "SELECT count(*) AS rows FROM flight_legs"

HEAVY_PASSENGERS_SQL = """
SELECT passenger_id, legs, share FROM (
  SELECT passenger_id, count(*) AS legs, count(*) / sum(count(*)) OVER () AS share
  FROM flight_legs GROUP BY passenger_id)
WHERE share >= 0.01
"""

RUNS_WITH_NAMES_SQL = f"""
SELECT r.passenger_id, p.first_name, p.last_name, r.longest_run, r.longest_run_with_duplicates
FROM ({LONGEST_RUNS_SQL}) r LEFT JOIN passengers p USING (passenger_id)
"""

ITINERARY_SQL = """
WITH lists AS (
  SELECT passenger_id,
         coalesce(list(origin ORDER BY departs_at, flight_id, origin NULLS FIRST, destination NULLS FIRST)
                  FILTER (WHERE origin IS NOT NULL), []) AS origins,
         coalesce(list(destination ORDER BY departs_at, flight_id, origin NULLS FIRST, destination NULLS FIRST)
                  FILTER (WHERE destination IS NOT NULL), []) AS destinations
  FROM flight_legs GROUP BY passenger_id
)
SELECT passenger_id, origins, destinations, destinations[-1] AS last_destination,
       CASE WHEN destinations[-1] IS NULL THEN origins ELSE list_append(origins, destinations[-1]) END AS itinerary
FROM lists
"""

LEG_NUMBER_SQL = f"""
SELECT passenger_id, flight_id, origin, destination, flight_date, departs_at, received_at,
       CAST(row_number() OVER (PARTITION BY passenger_id ORDER BY {_WINDOW_ORDER}) AS BIGINT) AS leg_no
FROM flight_legs
"""

RUNNING_ORIGINS_SQL = f"""
SELECT passenger_id,
       CAST(row_number() OVER w AS BIGINT) AS leg_no,
       origin,
       list_filter(list(origin) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                   lambda x: x IS NOT NULL) AS origins_so_far
FROM flight_legs
WINDOW w AS (PARTITION BY passenger_id ORDER BY {_WINDOW_ORDER})
"""

LAST_LEG_SQL = f"""
SELECT passenger_id, flight_id, origin, destination, flight_date, departs_at, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY passenger_id ORDER BY {_WINDOW_ORDER} ) AS rn,
         count(*) OVER (PARTITION BY passenger_id) AS n
  FROM flight_legs) WHERE rn = n
"""

CONTINUITY_BREAKS_SQL = f"""
SELECT passenger_id, leg_no, flight_id, origin, destination, departs_at, next_origin FROM (
  SELECT passenger_id, CAST(row_number() OVER w AS BIGINT) AS leg_no, flight_id, origin, destination,
         departs_at, lead(origin) OVER w AS next_origin, lead(1) OVER w AS has_next
  FROM flight_legs
  WINDOW w AS (PARTITION BY passenger_id ORDER BY {_WINDOW_ORDER}))
WHERE has_next IS NOT NULL AND next_origin IS NOT NULL AND destination IS NOT NULL
  AND destination <> next_origin
"""

LEG_COUNTRY_INCREMENT_SQL = f"""
SELECT passenger_id, leg_no, origin, destination,
  CAST(CASE WHEN leg_no = 1 THEN
         (CASE WHEN origin IS NOT NULL AND origin <> 'uk' THEN 1 ELSE 0 END)
       + (CASE WHEN destination IS NOT NULL AND destination <> 'uk'
                    AND destination IS DISTINCT FROM origin THEN 1 ELSE 0 END)
       ELSE (CASE WHEN destination IS NOT NULL AND destination <> 'uk'
                    AND destination IS DISTINCT FROM origin THEN 1 ELSE 0 END)
       END AS INTEGER) AS increment
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY passenger_id ORDER BY {_WINDOW_ORDER}) AS BIGINT) AS leg_no
      FROM flight_legs)
"""

FLIGHT_REPORT_SQL = RANKED_RUNS_SQL

RUNS_RANKED_SQL = RANKED_RUNS_SQL

RUN_HISTORY_SQL = """
WITH legs AS (
  SELECT *, row_number() OVER (PARTITION BY passenger_id
    ORDER BY departs_at, flight_id, origin NULLS FIRST, destination NULLS FIRST) AS n
  FROM flight_legs
), stops AS (
  SELECT passenger_id, 2 * n AS place, departs_at AS moment, origin AS stop FROM legs WHERE origin IS NOT NULL
  UNION ALL
  SELECT passenger_id, 2 * max(n) + 1, max(departs_at), arg_max(destination, n) FILTER (WHERE destination IS NOT NULL)
  FROM legs GROUP BY passenger_id HAVING count(destination) > 0
), numbered AS (
  SELECT *, count(*) FILTER (WHERE stop = 'uk') OVER (PARTITION BY passenger_id ORDER BY place) AS run FROM stops
), runs AS (
  SELECT passenger_id, run, min(moment) AS first_departs_at, max(moment) AS last_departs_at, count(*) AS stops,
         count(DISTINCT stop) AS distinct_countries, list(stop ORDER BY place) AS countries
  FROM numbered WHERE stop <> 'uk' GROUP BY passenger_id, run
)
SELECT passenger_id, row_number() OVER (PARTITION BY passenger_id ORDER BY run) AS run_no,
       first_departs_at, last_departs_at, stops, distinct_countries, countries
FROM runs
"""

FLIGHTS_TOGETHER_SQL = """
WITH s AS (SELECT DISTINCT flight_id, passenger_id AS p FROM flight_legs)
SELECT a.p AS passenger_a, b.p AS passenger_b, count(*) AS flights_together
FROM s a JOIN s b ON a.flight_id = b.flight_id AND a.p < b.p GROUP BY a.p, b.p
"""


def _judged_sql(delay: str) -> str:
    """All legs with ``late``: departed before the watermark of their date of arrival."""
    return f"""
SELECT l.*, coalesce(l.departs_at < w.latest - {delay} * INTERVAL 1 DAY, false) AS late
FROM flight_legs l LEFT JOIN (
  SELECT received_on, max(latest) OVER (ORDER BY received_on ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM (SELECT CAST(received_at AS DATE) AS received_on, max(departs_at) AS latest FROM flight_legs GROUP BY ALL)
) w ON CAST(l.received_at AS DATE) = w.received_on
"""


def runs_with_watermark_sql(delay_days: int = 60) -> str:
    in_time = LONGEST_RUNS_SQL.replace("FROM flight_legs", f"FROM (SELECT * FROM ({_judged_sql(str(delay_days))}) WHERE NOT late)")
    return f"""
SELECT p.passenger_id, coalesce(longest_run, 0) AS longest_run, coalesce(longest_run_with_duplicates, 0) AS longest_run_with_duplicates, late_legs
FROM (SELECT passenger_id, count(*) FILTER (late) AS late_legs FROM ({_judged_sql(str(delay_days))}) GROUP BY passenger_id) p
LEFT JOIN ({in_time}) r USING (passenger_id)
"""


RUNS_WITH_WATERMARK_SQL = runs_with_watermark_sql()

WATERMARK_DELAY_IMPACT_SQL = " UNION ALL ".join(
    f"""
SELECT CAST({delay} AS BIGINT) AS delay_days, CAST(coalesce(sum(late_legs), 0) AS BIGINT) AS late_legs, count(*) FILTER (late_legs > 0) AS passengers_late,
  count(*) FILTER ((w.longest_run, w.longest_run_with_duplicates) <> (r.longest_run, r.longest_run_with_duplicates)) AS passengers_changed
FROM ({runs_with_watermark_sql(delay)}) w JOIN ({LONGEST_RUNS_SQL}) r USING (passenger_id)
"""
    for delay in (1, 7, 14, 30, 60)
)
