"""Synthetic tables generated on the executors from a record recipe.

A recipe maps each output column to a function ``(row_id, seed, name) ->
Column``. :func:`generate_table` evaluates it over ``spark.range``, so rows are
produced inside the tasks (nothing passes through the driver), the row count
is exactly ``n`` for any partition count, and the values only depend on the
seed and the row id.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.functions import random as R

Recipe = Mapping[str, Callable[[Column, int, str], Column]]

# The nine (make, model) pairs of the vehicle tables; the first is the hot one.
MAKE_MODELS = (
    ("ARDEN", "SPRITE"),
    ("TESSIRO", "700"),
    ("KOVALO", "TREKKA"),
    ("MELLOR", "ION 3"),
    ("ZEPHANE", "RUNNER"),
    ("HALVARD", "ESTATE"),
    ("ORINDA", "V CLASS"),
    ("BRACKLEY", "NOVA"),
    ("QUILL", "RIO"),
)
# Categories of the default categorical column.
GENDERS = ("M", "F")


def generate_table(
    spark: SparkSession,
    n: int,
    recipe: Recipe,
    partitions: int | None = None,
    seed: int = 0,
    keep_id: str | None = None,
) -> DataFrame:
    """``n`` rows built by ``recipe``; ``keep_id`` names the row id column, if kept."""
    p = max(1, partitions or spark.sparkContext.defaultParallelism)
    rid = F.col("id")
    cols = [fn(rid, seed, name).alias(name) for name, fn in recipe.items()]
    if keep_id:
        cols.insert(0, rid.alias(keep_id))
    return spark.range(0, n, 1, p).select(*cols)


def timestamps(low_ms: int = R.TS_LOW_MS, high_ms: int = R.TS_HIGH_MS):
    return lambda rid, seed, name: R.uniform_timestamp_ms(seed, name, rid, low_ms, high_ms)


def codes(length: int = 10, alphabet: str = R.ALPHANUMERIC):
    return lambda rid, seed, name: R.random_code(seed, name, rid, length, alphabet)


def integers(low: int = 500, high: int = 50_499, as_type: str = "int"):
    return lambda rid, seed, name: R.uniform_int(seed, name, rid, low, high).cast(as_type)


def categories(values: Sequence[str] = GENDERS):
    return lambda rid, seed, name: R.choice(seed, name, rid, values)


def decimals(start: Decimal = Decimal("1.0"), step: Decimal = Decimal("0.1"), count: int = 9):
    return lambda rid, seed, name: R.decimal_grid(seed, name, rid, start, step, count)


def random_columns(spark: SparkSession, n: int, partitions: int | None = None, seed: int = 0) -> DataFrame:
    """``id`` plus a timestamp, a 10-character code, an integer and a category per row."""
    recipe = {"ts": timestamps(), "code": codes(10), "amount": integers(), "category": categories()}
    return generate_table(spark, n, recipe, partitions, seed, keep_id="id")


def skewed_keys(spark: SparkSession, n: int, partitions: int | None = None, seed: int = 0,
                pairs: Sequence[tuple[str, str]] = MAKE_MODELS) -> DataFrame:
    """``id``, ``make``, ``model``: the first pair takes 1/2 + 1/(2k) of rows."""
    df = generate_table(
        spark, n, {"_mm": lambda rid, s, name: R.skewed_pair(s, name, rid, pairs)}, partitions, seed, "id"
    )
    return df.select("id", "_mm.make", "_mm.model")


def vehicles(spark: SparkSession, n: int, partitions: int | None = None, seed: int = 0,
             pairs: Sequence[tuple[str, str]] = MAKE_MODELS) -> DataFrame:
    """A skewed vehicles table: registration, make, model, engine_size."""
    recipe = {
        "registration": codes(7),
        "_mm": lambda rid, s, name: R.skewed_pair(s, name, rid, pairs),
        "engine_size": decimals(),
    }
    df = generate_table(spark, n, recipe, partitions, seed)
    return df.select("registration", "_mm.make", "_mm.model", "engine_size")


def sales(spark: SparkSession, n: int, partitions: int | None = None, seed: int = 0,
          pairs: Sequence[tuple[str, str]] = MAKE_MODELS) -> DataFrame:
    """A skewed sales table: make, model, engine_size, sale_price (whole 500..5,499)."""
    recipe = {
        "_mm": lambda rid, s, name: R.skewed_pair(s, name, rid, pairs),
        "engine_size": decimals(),
        "sale_price": integers(500, 5_499, "double"),
    }
    df = generate_table(spark, n, recipe, partitions, seed)
    return df.select("_mm.make", "_mm.model", "engine_size", "sale_price")
