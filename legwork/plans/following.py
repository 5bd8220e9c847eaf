"""Streaming jobs: keep a results table current with the files that arrive in a folder.

Each takes the landing folder of Parquet files and a state folder, applies what has
arrived since the last call with the same state, and returns the current results.
``files_per_batch`` files are applied at a time, oldest first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from legwork.sources.tables import FLIGHT_LEGS, VEHICLE_SALES
from legwork.streaming import streams
from legwork.streaming.upserts import prices_from_sums


def follow_runs(spark: SparkSession, landing: str, state: str, files_per_batch: int = 1) -> DataFrame:
    """Longest runs per passenger over all legs that have arrived in ``landing``."""
    legs = streams.read_parquet_stream(spark, landing, FLIGHT_LEGS, files_per_batch)
    return streams.runs_stream(legs, f"{state}/results", f"{state}/progress").current()


def follow_runs_with_watermark(spark: SparkSession, landing: str, state: str, delay_days: int = 60, files_per_batch: int = 1) -> DataFrame:
    """Longest runs per passenger over the legs in ``landing`` that came in time, and how many did not.

    A leg is too late when it departed more than ``delay_days`` before the latest departure
    received on earlier dates. Such legs are kept apart in ``state``.
    """
    legs = streams.read_parquet_stream(spark, landing, FLIGHT_LEGS, files_per_batch)
    return streams.runs_stream(legs, f"{state}/results", f"{state}/progress", delay_days=delay_days).with_late_legs()


def follow_breaks(spark: SparkSession, landing: str, state: str, files_per_batch: int = 1) -> DataFrame:
    """Legs that do not connect to the passenger's next leg, among those in ``landing``."""
    legs = streams.read_parquet_stream(spark, landing, FLIGHT_LEGS, files_per_batch)
    return streams.breaks_stream(legs, f"{state}/results", f"{state}/progress").current()


def follow_prices(vehicles: DataFrame, landing: str, state: str, files_per_batch: int = 1) -> DataFrame:
    """Comparable prices of ``vehicles`` over all sales that have arrived in ``landing``."""
    sales = streams.read_parquet_stream(vehicles.sparkSession, landing, VEHICLE_SALES, files_per_batch)
    return prices_from_sums(streams.prices_stream(vehicles, sales, f"{state}/results", f"{state}/progress").current())
