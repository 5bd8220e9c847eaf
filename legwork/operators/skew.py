"""Measure key skew: exact shares per key, and a sampled estimate of hot keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_shares(tables: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Rows and share of rows per distinct key in each named table.

    A null key value is a key of its own. One aggregate over the stacked
    tables gives the counts; the per-source totals are one number per source,
    read back to the driver and applied as literals.
    """
    stacked = None
    for name, df in tables.items():
        part = df.select(F.lit(name).alias("source"), *keys)
        stacked = part if stacked is None else stacked.unionByName(part)
    counts = stacked.groupBy("source", *keys).agg(F.count(F.lit(1)).alias("rows"))
    totals = {name: df.count() for name, df in tables.items()}
    total = F.lit(None).cast("long")
    for name, n in totals.items():
        total = F.when(F.col("source") == F.lit(name), F.lit(n)).otherwise(total)
    return counts.select("source", *keys, "rows", (F.col("rows") / total).alias("share"))


def hot_keys_sampled(
    df: DataFrame,
    keys: Sequence[str],
    threshold: float = 0.10,
    sample_rows: int = 200_000,
    seed: int = 17,
) -> DataFrame:
    """Keys whose estimated share of rows is at least ``threshold``.

    Shares are estimated on a Bernoulli sample of about ``sample_rows`` rows
    (the whole table when it is smaller), so the aggregate and the total are
    bounded by the sample size whatever the table size. With 200,000 sampled
    rows the standard error of a share is at most 0.12 percentage points.
    """
    n = df.count()
    fraction = min(1.0, sample_rows / max(n, 1))
    sample = df if fraction >= 1.0 else df.sample(fraction=fraction, seed=seed)
    counts = sample.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
    sampled = counts.agg(F.sum("_c")).first()[0] or 0
    share = F.col("_c") / F.lit(max(sampled, 1))
    return counts.select(*keys, share.alias("share_estimate")).where(F.col("share_estimate") >= threshold)
