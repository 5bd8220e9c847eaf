"""Incremental jobs over the stored feeds: batch upserts of the runs and price tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from legwork.operators.pricing import HOT_KEYS
from legwork.plans.flights import LONGEST_RUNS_SQL
from legwork.plans.vehicles import COMPARABLE_PRICE_SQL
from legwork.session import job_folder
from legwork.sources.tables import read_table
from legwork.streaming import upserts


def longest_runs_upsert(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Apply the leg feed day by day (by date received) to a runs table; return the final table.

    ``state`` is the table's folder; a later run with the same one applies only what is new.
    """
    legs = read_table(spark, tables_dir, "flight_legs")
    return upserts.upsert_runs(legs, state or job_folder(spark, "longest_runs_upsert"))


def longest_runs_as_of(
    spark: SparkSession, tables_dir: str, day: dt.date = dt.date(2025, 12, 31), state: str | None = None
) -> DataFrame:
    """The runs table as it stood after the arrivals of ``day``."""
    state = state or job_folder(spark, "longest_runs_as_of")
    upserts.upsert_runs(read_table(spark, tables_dir, "flight_legs"), state)
    return upserts.runs_after(spark, state, day)


def comparable_price_upsert(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Apply sales month by month to a comparable-price table kept in ``state``; return the final prices."""
    vehicles = read_table(spark, tables_dir, "vehicles")
    sales = read_table(spark, tables_dir, "vehicle_sales")
    state = state or job_folder(spark, "comparable_price_upsert")
    return upserts.prices_from_sums(upserts.upsert_prices(vehicles, sales, state, hot_keys=HOT_KEYS))


# The tables after the last batch equal the whole-feed results.
LONGEST_RUNS_UPSERT_SQL = LONGEST_RUNS_SQL

COMPARABLE_PRICE_UPSERT_SQL = COMPARABLE_PRICE_SQL

LONGEST_RUNS_AS_OF_SQL = LONGEST_RUNS_SQL.replace(
    "FROM flight_legs", "FROM (SELECT * FROM flight_legs WHERE CAST(received_at AS DATE) <= DATE '2025-12-31')"
)
