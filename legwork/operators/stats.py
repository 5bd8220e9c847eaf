"""Column statistics and uncentred cosine similarity between columns.

Every statistic is one aggregate pass that combines partially in each task;
results are unpivoted on the one-row aggregate, so nothing is collected. The
wide vector similarity folds rows into per-task Gram matrices instead of one
aggregate expression per position pair.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STATS = ("count", "mean", "variance", "num_nonzeros", "min", "max", "norm_l1", "norm_l2")


def _summary_aggs(x: Column, prefix: str) -> list[Column]:
    return [
        F.count(x).alias(f"{prefix}count"),
        F.avg(x).alias(f"{prefix}mean"),
        F.var_samp(x).alias(f"{prefix}variance"),
        F.count_if(x != 0).alias(f"{prefix}num_nonzeros"),
        F.min(x).alias(f"{prefix}min"),
        F.max(x).alias(f"{prefix}max"),
        F.sum(F.abs(x)).alias(f"{prefix}norm_l1"),
        F.sqrt(F.sum(x * x)).alias(f"{prefix}norm_l2"),
    ]


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where every one of ``columns`` is non-null."""
    for c in columns:
        df = df.where(F.col(c).isNotNull())
    return df


def column_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: count, mean, sample variance, non-zeros, min, max, L1, L2.

    Counts are taken per column over the rows given; callers wanting complete
    rows only filter first (:func:`complete_rows`).
    """
    aggs = [a for i, c in enumerate(columns) for a in _summary_aggs(F.col(c).cast("double"), f"s{i}_")]
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column"), *[F.col(f"s{i}_{s}").alias(s) for s in _STATS])
            for i, c in enumerate(columns)
        ]
    )
    return one.select(F.inline(rows)).select(
        "column",
        F.col("count").cast("bigint"),
        "mean",
        "variance",
        F.col("num_nonzeros").cast("bigint"),
        F.col("min").cast("double"),
        F.col("max").cast("double"),
        F.coalesce(F.col("norm_l1"), F.lit(0.0)).alias("norm_l1"),
        F.coalesce(F.col("norm_l2"), F.lit(0.0)).alias("norm_l2"),
    )


def full_vectors(df: DataFrame, column: str, size: int) -> DataFrame:
    """Rows whose array ``column`` is non-null with exactly ``size`` non-null elements."""
    a = F.col(column)
    return df.where(a.isNotNull() & (F.size(a) == size) & ~F.exists(a, lambda x: x.isNull()))


def vector_summary(df: DataFrame, column: str, size: int) -> DataFrame:
    """The column summary of every position 0..size-1 of a fixed-length array column."""
    used = full_vectors(df, column, size).select(F.posexplode(F.col(column)).alias("position", "_x"))
    x = F.col("_x").cast("double")
    return (
        used.groupBy("position")
        .agg(*_summary_aggs(x, ""))
        .select(
            F.col("position").cast("int"),
            F.col("count").cast("bigint"),
            "mean",
            "variance",
            F.col("num_nonzeros").cast("bigint"),
            "min",
            "max",
            "norm_l1",
            "norm_l2",
        )
    )


def _cosine_rows(one: DataFrame, pairs: list[tuple[int, int]], names: Sequence, name_cols: tuple[str, str]) -> DataFrame:
    structs = []
    for i, j in pairs:
        sim = F.col(f"p_{i}_{j}") / F.sqrt(F.col(f"p_{i}_{i}") * F.col(f"p_{j}_{j}"))
        keep = (F.col(f"p_{i}_{i}") != 0) & (F.col(f"p_{j}_{j}") != 0)
        structs.append(
            F.struct(
                F.lit(names[i]).alias(name_cols[0]),
                F.lit(names[j]).alias(name_cols[1]),
                F.when(keep, sim).alias("similarity"),
                keep.alias("_keep"),
            )
        )
    return one.select(F.inline(F.array(*structs))).where("_keep").drop("_keep")


def column_cosine(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cosine similarity of every column pair i < j; pairs with an all-zero column are left out."""
    xs = [F.col(c).cast("double") for c in columns]
    k = len(columns)
    aggs = [F.sum(xs[i] * xs[j]).alias(f"p_{i}_{j}") for i in range(k) for j in range(i, k)]
    pairs = [(i, j) for i in range(k) for j in range(i + 1, k)]
    return _cosine_rows(df.agg(*aggs), pairs, list(columns), ("column_i", "column_j"))


def _gram_partials(column: str, size: int):
    """mapInPandas body: one partial Gram matrix (upper triangle) per task."""

    def partials(batches):
        gram = np.zeros((size, size))
        for pdf in batches:
            if len(pdf):
                x = np.stack(pdf[column].to_numpy()).astype(np.float64)
                gram += x.T @ x
        i, j = np.triu_indices(size)
        yield pd.DataFrame({"i": i.astype(np.int32), "j": j.astype(np.int32), "dot": gram[i, j]})

    return partials


def vector_cosine(df: DataFrame, column: str, size: int) -> DataFrame:
    """Cosine similarity of every position pair i < j of a fixed-length array column.

    Each task folds its rows into one ``size`` x ``size`` Gram matrix with
    NumPy (``mapInPandas``, Arrow batches) and emits its upper triangle; Spark
    then sums the partial matrices per (i, j). The work is linear in the rows
    and the shuffle carries ``size * (size + 1) / 2`` rows per task.
    """
    used = full_vectors(df, column, size).select(F.col(column).cast(f"array<double>").alias("v"))
    gram = (
        used.mapInPandas(_gram_partials("v", size), "i int, j int, dot double")
        .groupBy("i", "j")
        .agg(F.sum("dot").alias("dot"))
    )
    # size * (size + 1) / 2 sums, whatever the number of rows.
    dots = {(r.i, r.j): r.dot for r in gram.collect()}
    rows = [(i, j, dot / (dots[i, i] * dots[j, j]) ** 0.5) for (i, j), dot in dots.items() if i < j and dots[i, i] and dots[j, j]]
    return df.sparkSession.createDataFrame(sorted(rows), "i int, j int, similarity double")
