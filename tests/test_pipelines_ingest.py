"""Pipelines, CSV round trips, ingest jobs and append-only outputs."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from frames import check_against_sql, rows_of_spark
from legwork.operators import pipelines as pl
from legwork.operators.cleaning import normalise_country
from legwork.plans import ingest as ig
from legwork.sources import store
from legwork.sources.ranges import id_range
from legwork.sources.tables import FLIGHT_LEGS, read_table
from legwork.sources.text import read_csv_with_header, read_typed_csv, write_csv_with_header


def test_audited_counts_in_one_action(spark):
    ids = id_range(spark, 10_000, 4, start=1, name="id")
    stages = [("project", pl.project_records), ("filter", lambda df: pl.filter_records(df, F.col("age") > 2000))]
    assert pl.run_audited(spark, ids, stages).collect() == [(1, "project", 10_000), (2, "filter", 8_000)]


def test_failing_stage_names_the_stages(spark):
    ids = id_range(spark, 10, 2, start=1, name="id")

    def broken(df):
        return df.select(F.col("missing"))

    with pytest.raises(pl.StageError) as err:
        pl.run_audited(spark, ids, [("project", pl.project_records), ("broken", broken)])
    assert err.value.stages == ["project", "broken"]


def test_failing_row_names_the_stages_reached(spark):
    ids = id_range(spark, 10, 2, start=1, name="id")
    stages = [
        ("first", lambda df: df.select(F.when(F.col("id") == 7, F.raise_error(F.lit("row 7"))).otherwise(F.col("id")).alias("id"))),
        ("second", lambda df: df.where("id > 2")),
        ("third", lambda df: df.select(F.when(F.col("id") == 9, F.raise_error(F.lit("row 9"))).otherwise(F.col("id")).alias("id"))),
    ]
    for chosen, reached in ((stages, ["first"]), (stages[1:], ["second", "third"])):
        with pytest.raises(pl.StageError) as err:
            pl.run_audited(spark, ids, chosen)
        assert err.value.stages == reached


def test_shared_result_released_after_consumers(spark):
    base = id_range(spark, 100, 2)
    with pl.shared(base) as cached:
        assert cached.storageLevel.useMemory
        outs = [d.agg(F.sum(d.columns[-1])).first()[0] for d in pl.with_constant_columns(cached, 4)]
    assert outs == [0, 100, 200, 300]
    assert not base.storageLevel.useMemory


def test_csv_round_trip_keeps_text(spark, odd, scratch_dir):
    passengers = read_table(spark, odd, "passengers").drop("birth_ts")
    path = os.path.join(scratch_dir, "passengers_csv")
    write_csv_with_header(passengers, path)
    back = read_csv_with_header(spark, path)
    assert back.columns == passengers.columns
    typed = back.withColumn("passenger_id", F.col("passenger_id").cast("bigint"))
    assert typed.exceptAll(passengers).count() == 0 and passengers.exceptAll(typed).count() == 0


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_one_large_csv_file_is_read_by_several_tasks(spark, scratch_dir, ending):
    """Made-up text with line breaks, quotes and separators inside values, over many file blocks."""
    rng = random.Random(4)
    texts = ["", None, "plain", 'say "hi"', "two\nlines", '"\n"\n\n"', "a,b", " ", "\n" * 5, "é\nü", '"']
    rows = [(str(i), rng.choice(texts), rng.choice(texts)) for i in range(4000)]
    path = os.path.join(scratch_dir, "made_up.csv")
    quoted = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.writelines(",".join(map(quoted, row)) + ending for row in [("id", "a b", "c`d"), *rows])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        back = read_csv_with_header(spark, path)
        assert back.columns == ["id", "a b", "c`d"]
        assert sorted(map(tuple, back.collect()), key=lambda r: int(r[0])) == rows
        assert spark.read.text(path).rdd.getNumPartitions() > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize(
    "name", ["flight_legs_ingest", "flight_legs_quarantine", "stage_audit", "vehicle_sales_ingest", "longest_runs_clean"]
)
def test_ingest_matches_sql_on_odd_tables(spark, odd, name):
    check_against_sql(getattr(ig, name)(spark, odd), odd, getattr(ig, f"{name.upper()}_SQL"))


def test_ingest_rerun_adds_a_version_and_keeps_rows_once(spark, odd, scratch_dir):
    legs = read_table(spark, odd, "flight_legs")
    first = ig.ingest_flight_legs(legs, scratch_dir)
    second = ig.ingest_flight_legs(legs, scratch_dir)
    assert first.clean_path != second.clean_path and os.path.exists(first.clean_path.replace("file:", ""))
    latest = store.read_latest(spark, f"{scratch_dir}/clean").drop(ig.MONTH)
    assert latest.count() == latest.distinct().count() == first.stage_counts[-1][2]
    counts = dict((stage, n) for _, stage, n in first.stage_counts)
    quarantined = spark.read.parquet(first.quarantine_path).count()
    assert counts["read"] == counts["valid"] + quarantined
    assert counts["read"] >= counts["valid"] >= counts["distinct"]
    months = {r[0] for r in spark.read.parquet(first.clean_path).select(ig.MONTH).distinct().collect()}
    assert all(len(m) == 7 for m in months)


def test_clean_sales_are_unique_and_normalised(spark, odd):
    clean = ig.vehicle_sales_ingest(spark, odd)
    assert clean.count() == clean.select("sale_id").distinct().count()
    assert clean.where((F.col("make") != F.upper(F.trim("make"))) | (F.col("sale_price") <= 0)).count() == 0
    assert rows_of_spark(clean.limit(1))


def test_positions_are_gap_free_across_partitions(spark):
    from legwork.operators.ranking import number_rows

    # Made-up scores with many ties, spread over 13 partitions.
    df = id_range(spark, 5000, 13).select(F.col("value").alias("k"), (F.col("value") % 7).alias("score"))
    ranked = number_rows(df.repartition(13), [F.col("score").desc(), F.col("k").asc()])
    rows = ranked.orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 5001))
    keys = [(-r.score, r.k) for r in rows]
    assert keys == sorted(keys)


def test_typed_csv_round_trip_keeps_empty_and_null_text(spark, odd, scratch_dir):
    legs = read_table(spark, odd, "flight_legs")
    legs = legs.union(legs.limit(3).withColumn("origin", F.lit("")).withColumn("destination", F.lit(' a "b",\n')))
    write_csv_with_header(legs.select(*[F.col(c).cast("string") for c in reversed(legs.columns)]), f"{scratch_dir}/csv")
    back = read_typed_csv(spark, f"{scratch_dir}/csv", FLIGHT_LEGS)
    assert back.schema == FLIGHT_LEGS
    assert legs.exceptAll(back).isEmpty() and back.exceptAll(legs).isEmpty()


def test_all_white_space_is_trimmed(spark):
    # Made-up countries with tabs, line breaks and a no-break space.
    texts = spark.createDataFrame([("\t UK\n",), (" fr",), (" \t\r\n",), ("a b",)], "c string")
    assert [r[0] for r in texts.select(normalise_country(F.col("c"))).collect()] == ["uk", "fr", "", "a b"]
