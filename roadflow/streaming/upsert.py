"""A keyed window table from a stream of window revisions.

A merge only appends its revisions, each with the ``batch_id`` that wrote it, in a
folder per day. The newest revision of a window is found when the table is read: the
largest ``batch_id`` wins, whatever the order of arrival, so late or replayed batches
and clock changes do no harm, and a micro-batch costs no more than its own rows.
:func:`compact_window_table` writes a table without old revisions from time to time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from roadflow.operators.windows import current_windows
from roadflow.schemas import WINDOW_LOG_COLUMNS, WINDOW_LOG_SCHEMA
from roadflow.streaming.control import start_query

DATE_PARTITION = "window_date"


def read_window_table(spark: SparkSession, path: str) -> DataFrame:
    """The keyed window table, one row per (sensor_id, window_start): its newest revision."""
    return current_windows(spark.read.schema(WINDOW_LOG_SCHEMA).parquet(path)).select(*WINDOW_LOG_COLUMNS)


def merge_batch(batch: DataFrame, path: str) -> None:
    """Add one batch of revisions to the table at ``path``."""
    (batch.select(*WINDOW_LOG_COLUMNS, F.to_date("window_start").alias(DATE_PARTITION))
     .write.mode("append").partitionBy(DATE_PARTITION).parquet(path))


def compact_window_table(spark: SparkSession, path: str, target: str) -> None:
    """Write the table at ``path``, without its old revisions, to the new path ``target``."""
    current = read_window_table(spark, path).withColumn(DATE_PARTITION, F.to_date("window_start"))
    current.write.mode("errorifexists").partitionBy(DATE_PARTITION).parquet(target)


def start_upsert(revisions: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                 name: str | None = None, partitions: int | None = None) -> StreamingQuery:
    """Start merging a stream of window-log rows into the keyed table at ``path``.

    ``partitions`` sets the shuffle partitions of this query (by default the session's).
    """
    writer = (revisions.writeStream.foreachBatch(lambda batch, batch_id: merge_batch(batch, path))
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_query(writer, revisions.sparkSession, partitions)
