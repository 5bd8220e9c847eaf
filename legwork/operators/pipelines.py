"""Pipelines: a shared cached result with several consumers, and stage audits.

* :func:`shared` persists a result for the consumers run inside the ``with``
  block and releases it afterwards (a lazy result used after release would
  silently be recomputed, so consumers act inside the block).
* :func:`audited` chains named stages and counts the rows leaving each one
  with :class:`pyspark.sql.Observation`, so every count comes from the one
  action that produces the final result; a failing stage is re-raised with the
  names of the stages reached, whether it fails as it is built or on a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


@contextmanager
def shared(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Persist ``df`` for the block's consumers, then release it."""
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist(blocking=True)


def with_constant_columns(df: DataFrame, count: int = 4, prefix: str = "random") -> list[DataFrame]:
    """``count`` tables, the i-th adding column ``<prefix><i>`` holding i."""
    return [df.withColumn(f"{prefix}{i}", F.lit(i)) for i in range(count)]


def run_action(df: DataFrame) -> None:
    """Evaluate every row of ``df`` without keeping any."""
    df.write.format("noop").mode("overwrite").save()


class StageError(RuntimeError):
    """A pipeline stage failed; ``stages`` names those reached, the failing one last."""

    def __init__(self, stages: Sequence[str], cause: BaseException):
        super().__init__(f"pipeline failed after stages {list(stages)}: {cause}")
        self.stages = list(stages)


Stage = tuple[str, Callable[[DataFrame], DataFrame]]


@dataclass
class Audit:
    result: DataFrame
    observations: list[tuple[str, Observation]]

    def counts(self) -> list[tuple[int, str, int]]:
        """(step, stage, row_count) per stage; available after an action on ``result``."""
        return [(i + 1, name, int(obs.get["rows"])) for i, (name, obs) in enumerate(self.observations)]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.counts(), "step long, stage string, row_count long")


def audited(df: DataFrame, stages: Sequence[Stage]) -> Audit:
    """Apply ``stages`` in order, counting the rows leaving each one."""
    done: list[str] = []
    observations: list[tuple[str, Observation]] = []
    try:
        for name, fn in stages:
            obs = Observation(name)
            df = fn(df).observe(obs, F.count(F.lit(1)).alias("rows"))
            observations.append((name, obs))
            done.append(name)
    except Exception as exc:
        raise StageError(done + [name], exc) from exc
    return Audit(df, observations)


def _reached(df: DataFrame, stages: Sequence[Stage]) -> list[str]:
    """The stages up to the first whose rows can't be computed; all if the sink is to blame.

    Stages run as one job, so after a failure they are run again one by one to find out.
    """
    for i, (_, fn) in enumerate(stages):
        df = fn(df)
        try:
            run_action(df)
        except Exception:
            return [name for name, _ in stages[: i + 1]]
    return [name for name, _ in stages]


def run_audited(spark: SparkSession, df: DataFrame, stages: Sequence[Stage],
                sink: Callable[[DataFrame], object] = run_action) -> DataFrame:
    """Run the pipeline once through ``sink`` and return its stage counts."""
    audit = audited(df, stages)
    try:
        sink(audit.result)
    except Exception as exc:
        raise StageError(_reached(df, stages), exc) from exc
    return audit.to_frame(spark)


def project_records(df: DataFrame, source: str = "id", target: str = "age") -> DataFrame:
    """Map each id record to an age record (``age`` = ``id``)."""
    return df.select(F.col(source).cast("bigint").alias(target))


def filter_records(df: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Keep records passing ``predicate``; by default ``age > 2000``."""
    return df.where(predicate if predicate is not None else F.col("age") > 2000)


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row: the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))
