"""Declared schemas of the input tables and readers that enforce them.

Reading with a declared schema means a file whose columns drifted fails at the
scan instead of producing wrongly typed results downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FLIGHT_LEGS = T.StructType(
    [
        T.StructField("passenger_id", T.LongType()),
        T.StructField("flight_id", T.LongType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("flight_date", T.DateType()),
        T.StructField("departs_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

PASSENGERS = T.StructType(
    [
        T.StructField("passenger_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("birth_ts", T.TimestampNTZType()),
        T.StructField("gender", T.StringType()),
        T.StructField("nationality", T.StringType()),
        T.StructField("loyalty_code", T.StringType()),
    ]
)

VEHICLES = T.StructType(
    [
        T.StructField("registration", T.StringType()),
        T.StructField("make", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("engine_size", T.DecimalType(3, 1)),
    ]
)

VEHICLE_SALES = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("make", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("engine_size", T.DecimalType(3, 1)),
        T.StructField("sale_price", T.DoubleType()),
        T.StructField("sold_on", T.DateType()),
    ]
)

CITY_PROFITS = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("population", T.DoubleType()),
        T.StructField("profit", T.DoubleType()),
    ]
)

HOUSE_LINES = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

EMBEDDINGS = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "flight_legs": FLIGHT_LEGS,
    "passengers": PASSENGERS,
    "vehicles": VEHICLES,
    "vehicle_sales": VEHICLE_SALES,
    "city_profits": CITY_PROFITS,
    "house_lines": HOUSE_LINES,
    "embeddings": EMBEDDINGS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def table_rows(spark: SparkSession, tables_dir: str, name: str) -> int:
    """Row count of a stored table (answered from Parquet footers)."""
    return spark.read.parquet(table_path(tables_dir, name)).count()
