"""Ingest jobs: validate, normalise and de-duplicate a raw feed into a clean table.

Each run reads the feed with its declared schema, writes the clean table and a
quarantine table of rejected rows (with a reason) as new committed versions
(see :mod:`legwork.sources.store`), and counts the rows leaving each stage in
the same pass that writes the clean table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.operators import cleaning
from legwork.plans import flights as _flights
from legwork.operators.pipelines import audited
from legwork.operators.sequence_scan import heavy_entities
from legwork.session import job_folder
from legwork.sources.store import publish
from legwork.sources.tables import read_table

MONTH = "departure_month"


@dataclass
class IngestResult:
    clean_path: str
    quarantine_path: str
    stage_counts: list[tuple[int, str, int]]


def ingest_flight_legs(legs: DataFrame, root: str) -> IngestResult:
    """Write clean legs (partitioned by month of departure) and quarantined legs under ``root``."""
    audit = audited(
        legs,
        [
            ("read", lambda df: df),
            ("valid", cleaning.valid_legs),
            ("distinct", lambda df: df.distinct()),
        ],
    )
    # Rebalance by month so each month folder gets a few well-sized files
    # rather than one file per task.
    clean = audit.result.withColumn(MONTH, F.date_format("departs_at", "yyyy-MM")).hint("rebalance", MONTH)
    clean_path = publish(clean, f"{root}/clean", partition_by=[MONTH])
    quarantine_path = publish(cleaning.quarantined_legs(legs), f"{root}/quarantine")
    return IngestResult(clean_path, quarantine_path, audit.counts())


def ingest_vehicle_sales(sales: DataFrame, root: str) -> IngestResult:
    """Write clean sales and quarantined sales under ``root``."""
    audit = audited(
        sales,
        [
            ("read", lambda df: df),
            ("valid", cleaning.valid_sales),
            ("distinct", lambda df: df.distinct()),
        ],
    )
    clean_path = publish(audit.result, f"{root}/clean")
    quarantine_path = publish(cleaning.quarantined_sales(sales), f"{root}/quarantine")
    return IngestResult(clean_path, quarantine_path, audit.counts())


def _legs_run(spark: SparkSession, tables_dir: str) -> tuple[IngestResult, list[str]]:
    legs = read_table(spark, tables_dir, "flight_legs")
    return ingest_flight_legs(legs, job_folder(spark, "flight_legs_ingest")), legs.columns


def flight_legs_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the leg ingest and return the clean table it wrote."""
    result, columns = _legs_run(spark, tables_dir)
    return spark.read.parquet(result.clean_path).select(*columns)


def flight_legs_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the leg ingest and return the quarantined rows with their reasons."""
    result, _ = _legs_run(spark, tables_dir)
    return spark.read.parquet(result.quarantine_path)


def stage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the leg ingest and return the rows leaving each stage."""
    result, _ = _legs_run(spark, tables_dir)
    return spark.createDataFrame(result.stage_counts, "step long, stage string, row_count long")


def vehicle_sales_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the sales ingest and return the clean table it wrote."""
    sales = read_table(spark, tables_dir, "vehicle_sales")
    result = ingest_vehicle_sales(sales, job_folder(spark, "vehicle_sales_ingest"))
    return spark.read.parquet(result.clean_path)


def longest_runs_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest runs per passenger on validated, normalised, de-duplicated legs."""
    from legwork.operators.sequences import ENTITY, longest_runs

    legs = read_table(spark, tables_dir, "flight_legs")
    # Cleaning only takes rows away, so the raw feed tells which passengers may be heavy.
    return longest_runs(cleaning.clean_legs(legs), heavy=heavy_entities(legs, ENTITY))


# --- The same results in SQL (DuckDB dialect), checked by the tests ---------

FLIGHT_LEGS_INGEST_SQL = """
SELECT DISTINCT passenger_id, flight_id, lower(trim(origin)) AS origin, lower(trim(destination)) AS destination,
       flight_date, departs_at, received_at
FROM flight_legs
WHERE coalesce(trim(origin), '') <> '' AND coalesce(trim(destination), '') <> ''
"""

FLIGHT_LEGS_QUARANTINE_SQL = """
SELECT passenger_id, flight_id, origin, destination, flight_date, departs_at, received_at,
       CASE WHEN coalesce(trim(origin), '') = '' THEN 'origin_missing' ELSE 'destination_missing' END AS reason
FROM flight_legs
WHERE coalesce(trim(origin), '') = '' OR coalesce(trim(destination), '') = ''
"""

STAGE_AUDIT_SQL = f"""
SELECT 1::BIGINT AS step, 'read' AS stage, count(*)::BIGINT AS row_count FROM flight_legs
UNION ALL
SELECT 2, 'valid', count(*) FROM flight_legs
WHERE coalesce(trim(origin), '') <> '' AND coalesce(trim(destination), '') <> ''
UNION ALL
SELECT 3, 'distinct', count(*) FROM ({FLIGHT_LEGS_INGEST_SQL})
"""

VEHICLE_SALES_INGEST_SQL = """
SELECT DISTINCT sale_id, upper(trim(make)) AS make, upper(trim(model)) AS model, engine_size, sale_price, sold_on
FROM vehicle_sales
WHERE coalesce(trim(make), '') <> '' AND coalesce(trim(model), '') <> ''
  AND engine_size IS NOT NULL AND sale_price IS NOT NULL AND sale_price > 0
"""

LONGEST_RUNS_CLEAN_SQL = (
    f"WITH flight_legs AS ({FLIGHT_LEGS_INGEST_SQL}) SELECT * FROM ({_flights.LONGEST_RUNS_SQL})"
)
