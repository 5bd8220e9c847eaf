"""Statistics, parsing, splits and the elastic-net fit."""

from __future__ import annotations

import numpy as np
import pytest
from legwork.operators import stats


def test_all_zero_column_has_no_similarity(spark):
    df = spark.createDataFrame([(1.0, 0.0, 2.0), (3.0, 0.0, -1.0)], "a double, z double, b double")
    pairs = {(r.column_i, r.column_j) for r in stats.column_cosine(df, ["a", "z", "b"]).collect()}
    assert pairs == {("a", "b")}
    vec = spark.createDataFrame([([1.0, 0.0, 2.0],), ([3.0, 0.0, -1.0],), (None,), ([1.0, None, 1.0],)], "v array<double>")
    assert {(r.i, r.j) for r in stats.vector_cosine(vec, "v", 3).collect()} == {(0, 2)}


def test_summary_single_row_has_null_variance(spark):
    df = spark.createDataFrame([(2.0, -3.0)], "x double, y double")
    rows = {r.column: r for r in stats.column_summary(df, ["x", "y"]).collect()}
    assert rows["x"].variance is None and rows["y"].norm_l1 == 3.0 and rows["x"].num_nonzeros == 1


def test_read_numeric_text_files(spark, scratch_dir):
    import os

    from legwork.sources.text import read_numeric_text

    # Made-up export: two concatenated files repeating the header, padded tokens.
    for i, body in enumerate(["size,price\n1, 2\n3,4.0\n", "size,price\n 5,6\n"]):
        with open(os.path.join(scratch_dir, f"part{i}.csv"), "w") as f:
            f.write(body)
    got = sorted(tuple(r["values"]) for r in read_numeric_text(spark, scratch_dir, "size,price").collect())
    assert got == [(1.0, 2.0), (3.0, 4.0), (5.0, 6.0)]
