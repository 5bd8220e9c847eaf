"""Generated tables: exact sizes, partition independence and distributions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from legwork.operators import generate as G
from legwork.sources.ranges import id_range

N = 120_000


@pytest.mark.parametrize("n, p", [(10, 3), (1, 4), (0, 2), (1001, 7)])
def test_exact_row_counts(spark, n, p):
    ids = id_range(spark, n, p)
    assert ids.count() == n
    assert ids.agg(F.count_distinct("value")).first()[0] == n
    if n:
        assert ids.agg(F.min("value"), F.max("value")).first() == (0, n - 1)
    assert G.vehicles(spark, n, p).count() == n


def test_same_rows_for_any_partitioning(spark):
    a = G.random_columns(spark, 5000, partitions=3, seed=9)
    b = G.random_columns(spark, 5000, partitions=11, seed=9)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = G.random_columns(spark, 5000, partitions=3, seed=10)
    assert a.exceptAll(c).count() > 0


def test_random_columns_domains_and_uniformity(spark):
    df = G.random_columns(spark, N, seed=3)
    lo = dt.datetime(1950, 1, 1, tzinfo=dt.timezone.utc)
    hi = dt.datetime(2010, 1, 1, tzinfo=dt.timezone.utc)
    r = df.agg(F.min(F.unix_millis("ts")), F.max(F.unix_millis("ts")), F.min("amount"), F.max("amount")).first()
    assert r[0] >= int(lo.timestamp() * 1000) and r[1] <= int(hi.timestamp() * 1000)
    assert 500 <= r[2] and r[3] <= 50_499
    decades = df.groupBy(F.floor((F.year(F.col("ts")) - 1950) / 10).alias("d")).count().collect()
    for row in decades:
        if row.d < 6:
            assert abs(row["count"] / N - 1 / 6) < 0.01
    cats = {row.category: row["count"] for row in df.groupBy("category").count().collect()}
    assert set(cats) == {"M", "F"} and all(abs(c / N - 0.5) < 0.01 for c in cats.values())
    bins = df.groupBy(F.floor((F.col("amount") - 500) / 5000).alias("b")).count().collect()
    assert len(bins) == 10 and all(abs(b["count"] / N - 0.1) < 0.01 for b in bins)


def test_skewed_keys_and_sizes(spark):
    keys = G.skewed_keys(spark, N, seed=4)
    shares = {(r.make, r.model): r["count"] / N for r in keys.groupBy("make", "model").count().collect()}
    assert abs(shares[G.MAKE_MODELS[0]] - 5 / 9) < 0.01
    assert all(abs(shares[p] - 1 / 18) < 0.01 for p in G.MAKE_MODELS[1:])
    sizes = {r.engine_size for r in G.vehicles(spark, 5000, seed=4).select("engine_size").distinct().collect()}
    assert sizes == {Decimal(f"1.{i}") for i in range(9)}
    prices = G.sales(spark, N, seed=4).agg(F.min("sale_price"), F.max("sale_price"), F.avg("sale_price")).first()
    assert prices[0] >= 500 and prices[1] <= 5499 and abs(prices[2] / 2999.5 - 1) < 0.01
