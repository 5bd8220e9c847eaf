"""Running totals, next-row and last-seen values over each entity's ordered rows.

A window partitioned by the entity alone sends every row of an entity to one
task, so an entity holding a third of the table would stall the job. This scan
treats *heavy* entities, those with at least ``chunk_rows`` rows, apart:

* The rows of all other entities go through one plain window.
* Heavy entities are split by a coarse, order-compatible chunk key (the hour of
  the first order column). An aggregate, combined map-side, gives every chunk
  its row count, totals, first and last values; the small chunk table is
  windowed per entity to get, for every chunk, what all earlier chunks add up to
  and the first values of the next chunk; rows are joined to their chunk's
  offsets and windowed within the chunk.

Which entities are heavy is part of the query: an exact count whose result is
broadcast (at most one row per ``chunk_rows`` input rows). Where it is empty,
adaptive execution drops the chunked part before it reads anything. Null is an
entity like any other.

Rows of light entities come out grouped by entity. What is then counted per entity
needs no further shuffle, provided that it is done before the two parts are put
together: pass it as ``then``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = "_chunk"
# Entities with at least this many rows are split into chunks.
CHUNK_ROWS = 1_000_000


def hour_chunk(column: str) -> Column:
    """Hours since 1970-01-01 of a timestamp's wall-clock value; never null.

    Works on the wall clock (date and hour) so it never decreases along the
    column, whatever the session time zone and its daylight-saving shifts.
    """
    c = F.col(column)
    hours = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("bigint") * 24 + F.hour(c)
    return F.coalesce(hours, F.lit(0).cast("bigint"))


def entity_columns(entity: str | Sequence[str]) -> list[str]:
    """The columns that name an entity: one, or several together."""
    return [entity] if isinstance(entity, str) else list(entity)


def heavy_entities(df: DataFrame, entity: str | Sequence[str], chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """The entities with at least ``chunk_rows`` rows, in columns ``_heavy_<name>``."""
    keys = [F.col(c).alias(f"_heavy_{c}") for c in entity_columns(entity)]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") >= chunk_rows).drop("_rows")


def _same(pairs: Sequence[tuple[str, str]]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(a).eqNullSafe(F.col(b)) for a, b in pairs])


def scan(
    df: DataFrame,
    entity: str | Sequence[str],
    order: Sequence[str],
    chunk_rows: int = CHUNK_ROWS,
    sums: Mapping[str, Column] | None = None,
    leads: Mapping[str, str] | None = None,
    lasts: Mapping[str, str] | None = None,
    last_row: str | None = None,
    heavy: DataFrame | None = None,
    then: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Add running values per entity in ``order``.

    ``order`` names columns sorted ascending with nulls first, the first of them
    a time; it must be a total order up to interchangeable rows.

    * ``sums``: name -> numeric expression; inclusive running sum.
    * ``leads``: name -> column; the value on the entity's next row (null on the
      last row), plus ``<name>_exists``, false only on the last row.
    * ``lasts``: name -> column; the last non-null value up to this row.
    * ``last_row``: name of a boolean column marking the entity's last row.
    * ``heavy``: the entities to split, as :func:`heavy_entities` gives them, where they can
      be told from less than ``df``. It may name them by some of their columns only.
    * ``then``: what to do with the rows; it must treat every entity by itself.
    """
    values = (dict(sums or {}), dict(leads or {}), dict(lasts or {}), last_row)
    keys = entity_columns(entity)
    heavy = F.broadcast(heavy_entities(df, keys, chunk_rows) if heavy is None else heavy)
    same = _same([(c.removeprefix("_heavy_"), c) for c in heavy.columns])
    light = then(_plain(df.join(heavy, same, "left_anti"), keys, order, *values))
    return light.unionByName(then(_chunked(df.join(heavy, same, "left_semi"), keys, order, hour_chunk(order[0]), *values)))


def _plain(df: DataFrame, entity: list[str], order: Sequence[str], sums: Mapping[str, Column],
           leads: Mapping[str, str], lasts: Mapping[str, str], last_row: str | None) -> DataFrame:
    """The scan as one window per entity."""
    w = Window.partitionBy(*entity).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out: dict[str, Column] = {}
    for name, expr in sums.items():
        out[name] = F.sum(expr).over(upto)
    for name, src in leads.items():
        out[name] = F.lead(src).over(w)
        out[f"{name}_exists"] = F.lead(F.lit(1)).over(w).isNotNull()
    for name, src in lasts.items():
        out[name] = F.last(src, ignorenulls=True).over(upto)
    if last_row:
        out[last_row] = F.lead(F.lit(1)).over(w).isNull()
    return df.withColumns(out)


def _chunked(df: DataFrame, entity: list[str], order: Sequence[str], chunk: Column, sums: Mapping[str, Column],
             leads: Mapping[str, str], lasts: Mapping[str, str], last_row: str | None) -> DataFrame:
    """The scan by chunks; ``chunk`` must never decrease along ``order``."""
    ordered = [F.col(c).asc_nulls_first() for c in order]
    base = df.withColumn(_CHUNK, chunk)
    for name, expr in sums.items():
        base = base.withColumn(f"_m_{name}", expr)

    key = F.struct(*[F.col(c) for c in order])
    chunks = base.groupBy(*entity, _CHUNK).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(f"_m_{name}").alias(f"_tot_{name}") for name in sums],
        *[F.min_by(F.col(src), key).alias(f"_first_{name}") for name, src in leads.items()],
        *[
            F.max_by(F.col(src), F.when(F.col(src).isNotNull(), key)).alias(f"_clast_{name}")
            for name, src in lasts.items()
        ],
    )
    wc = Window.partitionBy(*entity).orderBy(_CHUNK)
    before = wc.rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select(
        *[F.col(c).alias(f"_of_{c}") for c in entity],
        F.col(_CHUNK).alias("_in"),
        "_n",
        *[F.coalesce(F.sum(f"_tot_{name}").over(before), F.lit(0)).alias(f"_off_{name}") for name in sums],
        *[F.lead(f"_first_{name}").over(wc).alias(f"_next_{name}") for name in leads],
        *[F.last(f"_clast_{name}", ignorenulls=True).over(before).alias(f"_prev_{name}") for name in lasts],
        F.lead(_CHUNK).over(wc).isNotNull().alias("_has_next_chunk"),
    )

    joined = base.join(offsets, _same([(c, f"_of_{c}") for c in entity]) & (F.col(_CHUNK) == F.col("_in")))
    w = Window.partitionBy(*entity, _CHUNK).orderBy(*ordered)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_in_chunk = F.row_number().over(w) == F.col("_n")
    out = {}
    for name in sums:
        out[name] = F.col(f"_off_{name}") + F.sum(f"_m_{name}").over(upto)
    for name, src in leads.items():
        out[name] = F.when(last_in_chunk, F.col(f"_next_{name}")).otherwise(F.lead(src).over(w))
        out[f"{name}_exists"] = ~last_in_chunk | F.col("_has_next_chunk")
    for name, src in lasts.items():
        out[name] = F.coalesce(F.last(src, ignorenulls=True).over(upto), F.col(f"_prev_{name}"))
    if last_row:
        out[last_row] = last_in_chunk & ~F.col("_has_next_chunk")
    helper = [c for c in joined.columns if c.startswith("_") and c not in df.columns]
    return joined.withColumns(out).drop(*helper)
