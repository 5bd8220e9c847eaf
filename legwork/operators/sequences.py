"""Sequence analytics over each passenger's legs in flight order.

A leg moves an entity from ``origin`` to ``destination``. Legs are ordered per
entity by ``departs_at, flight_id, origin, destination`` with nulls first; rows
equal in all four are interchangeable. The *stops* of an entity are its
non-null origins in that order followed by its last non-null destination. A
*run* is a maximal stretch of consecutive stops none of which is the reset
country; the reset country itself belongs to no run.

All operators here are skew-tolerant unless noted: ordering work goes through
:mod:`legwork.operators.sequence_scan`, which splits entities of at least
``chunk_rows`` rows into hour chunks, and per-entity results come from
aggregates that combine partially before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legwork.operators.sequence_scan import CHUNK_ROWS, entity_columns, scan

ENTITY = "passenger_id"
LEG_ORDER = ("departs_at", "flight_id", "origin", "destination")
ORIGIN = "origin"
DESTINATION = "destination"
# The reset country of the flight report.
DEFAULT_RESET = "uk"


def leg_order(cols: Sequence[str] = LEG_ORDER) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def number_legs(
    legs: DataFrame,
    entity: str = ENTITY,
    order: Sequence[str] = LEG_ORDER,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """All leg columns plus ``leg_no``: 1, 2, ... per entity in leg order."""
    return scan(legs, entity, order, chunk_rows, sums={"leg_no": F.lit(1).cast("bigint")})


def running_origins(
    legs: DataFrame,
    entity: str = ENTITY,
    order: Sequence[str] = LEG_ORDER,
    chunk_rows: int = CHUNK_ROWS,
    block: int = 1000,
) -> DataFrame:
    """Per leg, the entity's non-null origins so far, in leg order.

    The output is quadratic in an entity's leg count by definition. Legs are
    numbered first and then handled in blocks of ``block`` leg numbers: a block's
    lists are those of all earlier blocks, joined on once, and its own origins up
    to each leg. Every block hands its origins to each later block, so what comes
    before a block is put together apart from that of all others.
    """
    legs = number_legs(legs, entity, order, chunk_rows).select(
        F.col(entity).alias("_entity"), "leg_no", ORIGIN, F.floor((F.col("leg_no") - 1) / block).alias("_block")
    )
    own = F.array_sort(F.collect_list(F.when(F.col(ORIGIN).isNotNull(), F.struct("leg_no", ORIGIN))))
    blocks = legs.groupBy("_entity", "_block").agg(F.transform(own, lambda x: x[ORIGIN]).alias("_own"))
    last = blocks.groupBy(F.col("_entity").alias("_of")).agg(F.max("_block").alias("_last")).where("_last > 0")
    handed = blocks.join(last, F.col("_entity").eqNullSafe(F.col("_of"))).where(F.col("_block") < F.col("_last"))
    before = (
        handed.select("_of", F.explode(F.sequence(F.col("_block") + 1, F.col("_last"))).alias("_in"), F.struct("_block", "_own").alias("_part"))
        .groupBy("_of", "_in")
        .agg(F.flatten(F.transform(F.array_sort(F.collect_list("_part")), lambda x: x["_own"])).alias("_before"))
    )
    upto = Window.partitionBy("_entity", "_block").orderBy("leg_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = legs.withColumn("_inside", F.collect_list(ORIGIN).over(upto))
    same = F.col("_entity").eqNullSafe(F.col("_of")) & (F.col("_block") == F.col("_in"))
    so_far = F.concat(F.coalesce("_before", F.array().cast("array<string>")), "_inside")
    return inside.join(before, same, "left").select(F.col("_entity").alias(entity), "leg_no", ORIGIN, so_far.alias("origins_so_far"))


def last_leg(legs: DataFrame, entity: str = ENTITY, order: Sequence[str] = LEG_ORDER) -> DataFrame:
    """Each entity's final leg; an aggregate, so a large entity is combined map-side."""
    rest = [c for c in legs.columns if c != entity and c not in order]
    key = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    return (
        legs.groupBy(entity)
        .agg(F.max(key).alias("_last"))
        .select(entity, *[F.col(f"_last.{c}").alias(c) for c in legs.columns if c != entity])
    )


def continuity_breaks(
    legs: DataFrame,
    entity: str = ENTITY,
    order: Sequence[str] = LEG_ORDER,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Legs whose non-null destination differs from the next leg's non-null origin."""
    s = scan(
        legs,
        entity,
        order,
        chunk_rows,
        sums={"leg_no": F.lit(1).cast("bigint")},
        leads={"next_origin": ORIGIN},
    )
    dest, nxt = F.col(DESTINATION), F.col("next_origin")
    return s.where(F.col("next_origin_exists") & nxt.isNotNull() & dest.isNotNull() & (dest != nxt)).select(
        entity, "leg_no", "flight_id", ORIGIN, DESTINATION, "departs_at", "next_origin"
    )


def leg_country_increment(
    legs: DataFrame,
    reset: str = DEFAULT_RESET,
    entity: str = ENTITY,
    order: Sequence[str] = LEG_ORDER,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Per leg, how many countries it adds to the entity's count.

    The first leg adds its distinct non-null endpoints other than ``reset``;
    every later leg adds 1 when its destination is non-null, not ``reset`` and
    not its own origin.
    """
    o, d = F.col(ORIGIN), F.col(DESTINATION)
    first = F.size(
        F.array_distinct(F.filter(F.array(o, d), lambda x: x.isNotNull() & (x != F.lit(reset))))
    )
    later = F.when(d.isNotNull() & (d != F.lit(reset)) & ~d.eqNullSafe(o), 1).otherwise(0)
    return number_legs(legs, entity, order, chunk_rows).select(
        entity,
        "leg_no",
        ORIGIN,
        DESTINATION,
        F.when(F.col("leg_no") == 1, first).otherwise(later).cast("int").alias("increment"),
    )


def itinerary(legs: DataFrame, entity: str = ENTITY, order: Sequence[str] = LEG_ORDER) -> DataFrame:
    """Per entity: ordered origins, ordered destinations, last destination, stops.

    The result holds every leg of an entity in one row, so the collect is an
    unavoidable per-entity gather; it is a partial-then-final aggregate.
    """
    legs_sorted = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order])))
    agg = legs.groupBy(entity).agg(legs_sorted.alias("_legs"))
    origins = F.filter(F.transform("_legs", lambda x: x[ORIGIN]), lambda v: v.isNotNull())
    dests = F.filter(F.transform("_legs", lambda x: x[DESTINATION]), lambda v: v.isNotNull())
    out = agg.select(entity, origins.alias("origins"), dests.alias("destinations"))
    last = F.try_element_at(F.col("destinations"), F.lit(-1))
    return out.select(
        entity,
        "origins",
        "destinations",
        last.alias("last_destination"),
        F.when(last.isNotNull(), F.concat("origins", F.array(last)))
        .otherwise(F.col("origins"))
        .alias("itinerary"),
    )


def run_stops(
    legs: DataFrame,
    reset: str = DEFAULT_RESET,
    entity: str = ENTITY,
    order: Sequence[str] = LEG_ORDER,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Every stop that belongs to a run: entity, ``run``, ``place``, ``stop`` and ``at``.

    ``run`` tells an entity's runs apart and grows along them, ``place`` orders the
    stops, and ``at`` is the time of the leg that a stop comes from.
    """
    o = F.col(ORIGIN)
    numbered = scan(
        legs,
        entity,
        order,
        chunk_rows,
        sums={
            "_run": F.coalesce((o == F.lit(reset)).cast("bigint"), F.lit(0).cast("bigint")),
            "_leg": F.lit(1).cast("bigint"),
        },
        lasts={"_dest": DESTINATION},
        last_row="_final",
    )
    own, tail = (F.struct((2 * F.col("_leg") + i).alias("place"), c.alias("stop")) for i, c in ((0, o), (1, F.col("_dest"))))
    stops = numbered.select(
        entity, F.col("_run").alias("run"), F.col(order[0]).alias("at"),
        F.inline(F.when(F.col("_final"), F.array(own, tail)).otherwise(F.array(own))),
    )
    return stops.where(F.col("stop") != F.lit(reset))


def run_history(legs: DataFrame, reset: str = DEFAULT_RESET, entity: str = ENTITY, **options) -> DataFrame:
    """One row per run: its number, first and last time, stops and countries in order."""
    stop = F.struct("place", "stop", "at")
    runs = (
        run_stops(legs, reset, entity, **options)
        .groupBy(entity, "run")
        .agg(F.array_sort(F.collect_list(stop)).alias("_stops"), F.count_distinct("stop").alias("distinct_countries"))
    )
    return runs.select(
        entity,
        F.row_number().over(Window.partitionBy(entity).orderBy("run")).cast("bigint").alias("run_no"),
        F.col("_stops")[0]["at"].alias("first_departs_at"),
        F.element_at("_stops", -1)["at"].alias("last_departs_at"),
        F.size("_stops").cast("bigint").alias("stops"),
        "distinct_countries",
        F.transform("_stops", lambda x: x["stop"]).alias("countries"),
    )


def shared_flights(legs: DataFrame, entity: str = ENTITY, flight: str = "flight_id") -> DataFrame:
    """Pairs of entities that share flights: the smaller and the larger one, and how many."""
    seats = legs.where(F.col(flight).isNotNull() & F.col(entity).isNotNull()).select(flight, F.col(entity).alias("a")).distinct()
    pairs = seats.join(seats.withColumnRenamed("a", "b"), flight).where("a < b")
    return pairs.groupBy(F.col("a").alias("passenger_a"), F.col("b").alias("passenger_b")).agg(
        F.count(F.lit(1)).alias("flights_together")
    )


def longest_runs(
    legs: DataFrame,
    reset: str = DEFAULT_RESET,
    entity: str | Sequence[str] = ENTITY,
    order: Sequence[str] = LEG_ORDER,
    chunk_rows: int = CHUNK_ROWS,
    heavy: DataFrame | None = None,
) -> DataFrame:
    """Per entity, the longest run counted as distinct stops and as all stops.

    Columns: entity, ``longest_run`` (distinct stops) and
    ``longest_run_with_duplicates`` (all stops), both bigint and 0 when the
    entity has no run. The two maxima may come from different runs. ``heavy`` is
    as in :func:`~legwork.operators.sequence_scan.scan`.

    Plan: one scan over the legs numbers runs by the running count of reset
    origins and carries the last non-null destination; the entity's final leg
    emits that destination as the tail stop (an ``explode``, no second pass).
    Runs are scored by an (entity, run) aggregate, then the per-entity maximum is
    taken, both where the scan left the entity's rows.
    Null origins stay as null stops so every entity keeps a run (scoring 0).
    """
    o, keys = F.col(ORIGIN), entity_columns(entity)

    def score(numbered: DataFrame) -> DataFrame:
        tail = F.col("_dest")
        stop_list = F.when(F.col("_final") & tail.isNotNull(), F.array(o, tail)).otherwise(F.array(o))
        stops = numbered.select(*keys, "_run", F.explode(stop_list).alias("stop"))
        s = F.col("stop")
        member = F.when(s != F.lit(reset), s)
        runs = stops.groupBy(*keys, "_run").agg(
            F.count_distinct(member).alias("longest_run"),
            F.count(member).alias("longest_run_with_duplicates"),
        )
        return runs.groupBy(*keys).agg(
            F.max("longest_run").alias("longest_run"),
            F.max("longest_run_with_duplicates").alias("longest_run_with_duplicates"),
        )

    return scan(
        legs.select(*dict.fromkeys([*keys, *order, ORIGIN, DESTINATION])),
        keys,
        order,
        chunk_rows,
        sums={"_run": F.coalesce((o == F.lit(reset)).cast("bigint"), F.lit(0).cast("bigint"))},
        lasts={"_dest": DESTINATION},
        last_row="_final",
        heavy=heavy,
        then=score,
    )


def top_revisitors(runs: DataFrame, k: int = 20, entity: str = ENTITY) -> DataFrame:
    """The ``k`` entities with most stops in a run, among those revisiting a country in a run."""
    order = [F.col("longest_run_with_duplicates").desc(), F.col(entity).asc()]
    top = runs.where(F.col("longest_run") != F.col("longest_run_with_duplicates")).orderBy(*order).limit(k)
    # At most k rows reach this window, so one partition is fine.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"),
        entity,
        "longest_run",
        "longest_run_with_duplicates",
    )


def count_entities(legs: DataFrame, entity: str = ENTITY, name: str = "passengers") -> DataFrame:
    """One row: the number of distinct entities."""
    return legs.agg(F.count_distinct(entity).alias(name))


def approx_distinct_countries(legs: DataFrame, entity: str = ENTITY) -> DataFrame:
    """Per entity, the number of distinct origins and destinations.

    An entity touches few countries, so counting them exactly moves less than a
    sketch per entity would.
    """
    countries = F.array_distinct(F.array(ORIGIN, DESTINATION))
    return (
        legs.select(entity, F.explode(countries).alias("_c"))
        .groupBy(entity)
        .agg(F.count_distinct("_c").cast("bigint").alias("countries_estimate"))
    )


def approx_entity_count(
    legs: DataFrame, entity: str = ENTITY, rsd: float = 0.005, name: str = "passengers_estimate"
) -> DataFrame:
    """One row: a HyperLogLog++ estimate of distinct entities."""
    return legs.agg(F.approx_count_distinct(entity, rsd).cast("bigint").alias(name))
