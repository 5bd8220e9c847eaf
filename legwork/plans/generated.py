"""Generator jobs: synthetic tables sized by the row count of a stored table.

Each job reads one table only for its row count ``n`` (answered from Parquet
metadata) and generates exactly ``n`` rows on the executors with a fixed seed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from legwork.operators import generate as G
from legwork.operators.pricing import HOT_KEYS, comparable_prices
from legwork.session import job_folder
from legwork.sources.ranges import id_range as _id_range
from legwork.sources.store import publish
from legwork.sources.tables import table_rows

SEED = 20250101


def _single(spark: SparkSession, n: int, fn, seed: int = SEED, name: str = "value") -> DataFrame:
    return G.generate_table(spark, n, {name: fn}, seed=seed, keep_id="id")


def id_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0..n-1 in column ``value``, n being the leg feed's row count."""
    return _id_range(spark, table_rows(spark, tables_dir, "flight_legs"))


def generate_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A synthetic passenger register the size of the real one, from a column recipe."""
    n = table_rows(spark, tables_dir, "passengers")
    recipe = {
        "birth_ts": G.timestamps(),
        "gender": G.categories(),
        "nationality": G.categories(("fr", "de", "es", "it", "nl", "pl", "se", "uk", "us", "jp")),
        "loyalty_code": G.codes(10),
    }
    return G.generate_table(spark, n, recipe, seed=SEED, keep_id="passenger_id")


def gen_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uniform timestamps 1950-01-01 .. 2010-01-01 UTC, one per passenger row."""
    return _single(spark, table_rows(spark, tables_dir, "passengers"), G.timestamps(), name="ts")


def gen_alphanumeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-character codes over [A-Za-z0-9], one per passenger row."""
    return _single(spark, table_rows(spark, tables_dir, "passengers"), G.codes(10))


def gen_integer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uniform integers 500..50,499, one per sales row."""
    return _single(spark, table_rows(spark, tables_dir, "vehicle_sales"), G.integers())


def gen_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'M' or 'F' with equal probability, one per passenger row."""
    return _single(spark, table_rows(spark, tables_dir, "passengers"), G.categories())


def gen_random_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A timestamp, code, amount and category per passenger row."""
    return G.random_columns(spark, table_rows(spark, tables_dir, "passengers"), seed=SEED)


def gen_skewed_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skewed (make, model) pairs, one per vehicles row; the first pair takes about 5/9."""
    return G.skewed_keys(spark, table_rows(spark, tables_dir, "vehicles"), seed=SEED)


def gen_decimal_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact decimals 1.0..1.8, one per vehicles row."""
    return _single(spark, table_rows(spark, tables_dir, "vehicles"), G.decimals())


def gen_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A skewed synthetic vehicles table the size of the stored one."""
    return G.vehicles(spark, table_rows(spark, tables_dir, "vehicles"), seed=SEED)


def gen_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A skewed synthetic sales table the size of the stored one."""
    return G.sales(spark, table_rows(spark, tables_dir, "vehicle_sales"), seed=SEED)


def comparable_price_generated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate vehicles and sales of the stored sizes, write them, price them."""
    n_vehicles = table_rows(spark, tables_dir, "vehicles")
    n_sales = table_rows(spark, tables_dir, "vehicle_sales")
    root = job_folder(spark, "comparable_price_generated")
    v_path = publish(G.vehicles(spark, n_vehicles, seed=SEED), f"{root}/vehicles")
    s_path = publish(G.sales(spark, n_sales, seed=SEED + 1), f"{root}/sales")
    return comparable_prices(spark.read.parquet(v_path), spark.read.parquet(s_path), hot_keys=HOT_KEYS)


# --- The same results in SQL (DuckDB dialect), checked by the tests ---------

ID_RANGE_SQL = "SELECT range AS value FROM range((SELECT count(*) FROM flight_legs))"
