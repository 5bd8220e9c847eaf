"""Structured Streaming jobs that keep per-key results current.

Each job reads its feed with ``readStream`` and applies every micro-batch with
``foreachBatch``. The query's checkpoint records which input files each batch
covered; the results table records the last applied batch id (see
:class:`~legwork.streaming.keyed_table.KeyedTable`). A restart therefore
replays at most the batch that was in flight, and that replay is skipped if
its results were already committed: nothing is lost or counted twice.

* :func:`runs_stream` keeps a summary per passenger and month of departure, and
  summarises again only the months that a batch touches (see
  :class:`~legwork.streaming.run_state.RunState`).
* :func:`breaks_stream` keeps every received leg in a leg store (one committed
  version per batch); touched passengers are recomputed from the store and their
  rows replaced, which also retracts breaks a late leg disproves.
* :func:`prices_stream` adds each batch's comparable-price sums, which are
  additive, so sales need not be kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legwork.operators.pricing import comparable_sums
from legwork.operators.sequences import DEFAULT_RESET, continuity_breaks
from legwork.sources import store
from legwork.streaming.keyed_table import KeyedTable
from legwork.streaming.run_state import RunState
from legwork.streaming.upserts import PRICE_SUMS_SCHEMA

# A task sorts about so many legs, however many are stored.
ROWS_PER_TASK = 500_000

BREAKS_SCHEMA = T.StructType(
    [
        T.StructField("passenger_id", T.LongType()),
        T.StructField("leg_no", T.LongType()),
        T.StructField("flight_id", T.LongType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("departs_at", T.TimestampNTZType()),
        T.StructField("next_origin", T.StringType()),
    ]
)


def read_parquet_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """A stream over the Parquet files arriving in ``folder``, oldest first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _label(batch_id: int) -> str:
    return f"{batch_id:012d}"


def _run(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _store_batch(batch: DataFrame, leg_store: str, label: str) -> DataFrame:
    """Commit the batch's legs once, then return every leg stored up to ``label``."""
    spark = batch.sparkSession
    done = store.has_commits(spark, leg_store) and (
        store.commits(spark, leg_store).where(F.col("tag") == label).limit(1).count() > 0
    )
    if not done:
        store.publish(batch, leg_store, tag=label)
    paths = [r.path for r in store.commits(spark, leg_store).where(F.col("tag") <= label).collect()]
    return spark.read.schema(batch.schema).parquet(*paths)


def legs_of(passengers: DataFrame, legs: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The legs of some passengers, dealt by passenger to more tasks the more legs there are."""
    tasks = max(int(legs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-legs.count() // rows_per_task))
    # The join deals the legs as the passengers are dealt; what follows works where they lie.
    return legs.join(passengers.repartition(tasks, "passenger_id").hint("merge"), "passenger_id", "left_semi")


def _recomputing_apply(root: str, schema: T.StructType, keys: list[str],
                       compute: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        label = _label(batch_id)
        table = KeyedTable(spark, f"{root}/table", schema, keys)
        if table.is_applied(label):
            return
        legs = _store_batch(batch, f"{root}/legs", label)
        touched = batch.select("passenger_id").distinct()
        rows = compute(legs_of(touched, legs))
        table.replace_keys(touched, rows, label, on=["passenger_id"])

    return apply


def runs_stream(stream: DataFrame, root: str, checkpoint: str, reset: str = DEFAULT_RESET, delay_days: int | None = None) -> RunState:
    """Keep longest runs per passenger current while legs stream in; returns their state.

    With ``delay_days``, legs that departed before the watermark are set apart as too late.
    """
    state = RunState(stream.sparkSession, root, reset, delay_days)
    _run(stream, state.apply, checkpoint)
    return state


def breaks_stream(stream: DataFrame, root: str, checkpoint: str, order=None) -> KeyedTable:
    """Keep continuity breaks current while legs stream in; returns the table."""
    from legwork.plans.flights import FULL_ORDER

    apply = _recomputing_apply(
        root, BREAKS_SCHEMA, ["passenger_id", "leg_no"],
        lambda legs: continuity_breaks(legs, order=order or FULL_ORDER),
    )
    _run(stream, apply, checkpoint)
    return KeyedTable(stream.sparkSession, f"{root}/table", BREAKS_SCHEMA, ["passenger_id", "leg_no"])


def prices_stream(vehicles: DataFrame, stream: DataFrame, root: str, checkpoint: str, **options) -> KeyedTable:
    """Keep comparable-price sums per registration current while sales stream in."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        table = KeyedTable(batch.sparkSession, f"{root}/table", PRICE_SUMS_SCHEMA, ["registration"])
        table.add(comparable_sums(vehicles, batch, **options), ["_sum", "_cnt", "_rows"], _label(batch_id))

    _run(stream, apply, checkpoint)
    return KeyedTable(stream.sparkSession, f"{root}/table", PRICE_SUMS_SCHEMA, ["registration"])
