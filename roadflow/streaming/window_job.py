"""The live window job and the earlier append-mode job.

Both decode the readings topic, put a 10-minute watermark on event time and keep
per-sensor 5-minute windows in streaming state. The live job runs in update
mode and fans each micro-batch out to several sinks; the earlier job runs in
append mode and writes each window once, when the watermark has passed it, to
Parquet files with a commit log.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Sequence

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from roadflow.operators.decode import decode_messages
from roadflow.operators.windows import window_stats
from roadflow.schemas import WINDOW_COLUMNS
from roadflow.streaming.control import start_query
from roadflow.streaming.sinks import BatchSink

LATENESS = "10 minutes"
WINDOW = "5 minutes"
TRIGGER = "30 seconds"


#: Keeps streaming state on local disk instead of the JVM heap, for more sensors than fit into it.
ROCKSDB_STATE = {"spark.sql.streaming.stateStore.providerClass":
                 "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def readings_stream(messages: DataFrame) -> DataFrame:
    """Decode a stream of messages into readings, dropping those without an event time."""
    return decode_messages(messages, keep=()).where(F.col("timestamp").isNotNull())


Messages = DataFrame | Sequence[DataFrame]


#: Per-partition streams need the query's watermark to follow the slowest of them.
MIN_WATERMARK = {"spark.sql.streaming.multipleWatermarkPolicy": "min"}


def _session(messages: Messages):
    return (messages if isinstance(messages, DataFrame) else list(messages)[0]).sparkSession


def windowed(messages: Messages, measure: str = "count", lateness: str = LATENESS, size: str = WINDOW) -> DataFrame:
    """Per-sensor windows of a message stream with a watermark of ``lateness`` on event time.

    A reading whose window has already closed under the watermark is dropped;
    ``measure`` is ``count`` (readings with a vehicle count, the live job) or
    ``sum`` (vehicles summed, the earlier job).

    ``messages`` is one stream, or one stream per topic partition. Each
    partition stream then carries its own watermark and Spark advances the
    query's watermark to the minimum of them (the default
    ``spark.sql.streaming.multipleWatermarkPolicy``), so a partition that lags
    the others, after a restart for example, does not see its readings
    dropped because other partitions have moved on.
    """
    streams = [messages] if isinstance(messages, DataFrame) else list(messages)
    readings = reduce(DataFrame.unionByName,
                      [readings_stream(m).withWatermark("timestamp", lateness) for m in streams])
    return window_stats(readings, size, measure=measure)


def fan_out(sinks: Iterable[BatchSink]):
    """A ``foreachBatch`` function writing each non-empty batch, stamped with ``batch_id``, to every sink in turn.

    The batch is persisted once: counting it runs every state partition, and the
    sinks then read the cached rows instead of recomputing the aggregate. An
    empty batch writes nothing. The writes are not atomic across sinks; a
    failed batch is replayed with the same rows and batch_id.
    """
    sinks = list(sinks)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.count() == 0:
                return
            stamped = batch.select(*WINDOW_COLUMNS, F.lit(batch_id).cast("bigint").alias("batch_id"))
            for sink in sinks:
                sink(stamped, batch_id)
        finally:
            batch.unpersist()
    return write


def start_window_job(messages: Messages, checkpoint: str, sinks: Iterable[BatchSink], measure: str = "count",
                     trigger: str = TRIGGER, available_now: bool = False, lateness: str = LATENESS,
                     size: str = WINDOW, name: str | None = None, state_partitions: int | None = None,
                     settings: dict[str, str] | None = None) -> StreamingQuery:
    """Start the live window job: update-mode windows fanned out to ``sinks`` each micro-batch.

    ``checkpoint`` belongs to this query alone and holds its offsets and window
    state; restarting on it resumes where the query stopped. ``available_now``
    processes what is available and stops (backfill, replay and tests);
    otherwise a micro-batch starts every ``trigger``. ``state_partitions`` sets
    the number of state partitions for a new checkpoint (an existing checkpoint
    keeps the number it was created with); by default it is the session's
    ``spark.sql.shuffle.partitions``. ``settings`` are further ones of this query,
    such as :data:`ROCKSDB_STATE`.
    """
    writer = (windowed(messages, measure, lateness, size).writeStream
              .outputMode("update")
              .foreachBatch(fan_out(sinks))
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return start_query(writer, _session(messages), state_partitions, {**(settings or {}), **MIN_WATERMARK})


def start_append_job(messages: Messages, path: str, checkpoint: str, measure: str = "sum",
                     available_now: bool = False, trigger: str | None = None, lateness: str = LATENESS,
                     size: str = WINDOW, name: str | None = None, state_partitions: int | None = None,
                     settings: dict[str, str] | None = None) -> StreamingQuery:
    """Start the earlier job: each window written once, when final, to Parquet files with a commit log.

    A window is final when the watermark (latest event time minus ``lateness``)
    reaches its end. The file sink's commit log under ``path`` makes each batch
    appear exactly once to readers of ``path``.
    """
    writer = (windowed(messages, measure, lateness, size).writeStream
              .outputMode("append")
              .format("parquet")
              .option("path", path)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return start_query(writer, _session(messages), state_partitions, {**(settings or {}), **MIN_WATERMARK})
