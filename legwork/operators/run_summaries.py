"""Runs of a stretch of legs, kept so that neighbouring stretches can be merged.

A summary holds what a stretch contributes to its entity's longest runs whatever comes
before and after it: the run that is open at its start (``head``), the run open at its end
(``tail``, if the reset country lies between them), the best run closed inside, and the last
destination. Summaries merge in leg order, so a leg that arrives late only needs its own
stretch to be summarised again, never the entity's whole history.

A summary's size is bounded by the number of countries, not of legs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.operators.sequence_scan import CHUNK_ROWS, scan
from legwork.operators.sequences import DEFAULT_RESET, DESTINATION, LEG_ORDER, ORIGIN

_RUN = "struct<stops:bigint,countries:array<string>>"
SUMMARY = f"struct<resets:boolean,head:{_RUN},tail:{_RUN},distinct:bigint,stops:bigint,last:string>"


def _run(stops: Column, countries: Column) -> Column:
    return F.struct(stops.cast("bigint").alias("stops"), countries.alias("countries"))


def _joined(a: Column, b: Column) -> Column:
    return _run(a["stops"] + b["stops"], F.array_union(a["countries"], b["countries"]))


def _merge(a: Column, b: Column) -> Column:
    """The summary of two neighbouring stretches, ``a`` first."""
    across = _joined(F.when(a["resets"], a["tail"]).otherwise(a["head"]), b["head"])
    closed = a["resets"] & b["resets"]
    return F.struct(
        (a["resets"] | b["resets"]).alias("resets"),
        F.when(a["resets"], a["head"]).otherwise(across).alias("head"),
        F.when(b["resets"], b["tail"]).when(a["resets"], across).otherwise(a["tail"]).alias("tail"),
        F.greatest(a["distinct"], b["distinct"], F.when(closed, F.size(across["countries"]).cast("bigint"))).alias("distinct"),
        F.greatest(a["stops"], b["stops"], F.when(closed, across["stops"])).alias("stops"),
        F.coalesce(b["last"], a["last"]).alias("last"),
    ).cast(SUMMARY)


def merged(summaries: DataFrame, by: Sequence[str], at: str) -> DataFrame:
    """One ``summary`` per ``by``, from those of its stretches in the order of ``at``."""
    parts = summaries.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct(at, "summary"))).alias("_parts"))
    rest = F.expr("slice(_parts, 2, size(_parts))")
    return parts.select(*by, F.aggregate(rest, F.col("_parts")[0]["summary"], lambda a, b: _merge(a, b["summary"])).alias("summary"))


def summarise(
    legs: DataFrame,
    by: Sequence[str],
    reset: str = DEFAULT_RESET,
    order: Sequence[str] = LEG_ORDER,
    chunk_rows: int = CHUNK_ROWS,
    heavy: DataFrame | None = None,
) -> DataFrame:
    """One ``summary`` of the legs that are equal in ``by``, such as an entity and a day.

    ``heavy`` is as in :func:`~legwork.operators.sequence_scan.scan`.
    """
    o = F.col(ORIGIN)
    stop, none, first = F.when(o != F.lit(reset), o), F.lit(0).cast("bigint"), F.col("_run") == 0
    empty = _run(none, F.array().cast("array<string>"))
    summary = F.struct(
        ~first, F.when(first, F.col("_own")).otherwise(empty), F.when(first, empty).otherwise(F.col("_own")), none, none, F.col("_last")
    )

    def value(numbered: DataFrame) -> DataFrame:
        runs = numbered.groupBy(*by, "_run").agg(
            _run(F.count(stop), F.collect_set(stop)).alias("_own"), F.max(F.when(F.col("_final"), F.col("_dest"))).alias("_last")
        )
        return merged(runs.select(*by, "_run", summary.cast(SUMMARY).alias("summary")), by, "_run")

    return scan(
        legs.select(*dict.fromkeys([*by, *order, ORIGIN, DESTINATION])),
        by,
        order,
        chunk_rows,
        sums={"_run": F.coalesce((o == F.lit(reset)).cast("bigint"), F.lit(0).cast("bigint"))},
        lasts={"_dest": DESTINATION},
        last_row="_final",
        heavy=heavy,
        then=value,
    )


def run_values(summary: Column, reset: str = DEFAULT_RESET) -> list[Column]:
    """``longest_run`` and ``longest_run_with_duplicates`` of an entity's whole summary."""
    last = summary["last"]
    ends = F.when(last != F.lit(reset), _run(F.lit(1), F.array(last))).otherwise(_run(F.lit(0), F.array().cast("array<string>")))
    final = _joined(F.when(summary["resets"], summary["tail"]).otherwise(summary["head"]), ends)
    head = summary["head"]
    return [
        F.greatest(summary["distinct"], F.size(head["countries"]), F.size(final["countries"])).cast("bigint").alias("longest_run"),
        F.greatest(summary["stops"], head["stops"], final["stops"]).alias("longest_run_with_duplicates"),
    ]
