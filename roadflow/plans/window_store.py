"""Upkeep of the stored window log: compaction, and comparison with the readings topic and repair from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadflow import operators as ops
from roadflow.plans.messages import rebuilt_windows
from roadflow.schemas import WINDOW_LOG_COLUMNS, WINDOW_LOG_SCHEMA
from roadflow.session import scratch_path, use_utc
from roadflow.sources import files
from roadflow.sources.tables import WINDOW_LOG, read_table


def compact_window_store(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the window log with only the newest revision of each sensor and window, to a new ``output``.

    Reports current windows alike, with fewer rows to read. The old log is left as it is:
    switch readers over once this has ended. Returns what was removed per day: ``rows_before``,
    ``repeats``, ``superseded`` and ``rows_after``.
    """
    use_utc(spark)
    # The counts are stored beside the rows once, so that the log is shuffled for both together.
    counted = scratch_path(spark, "compacted_with_counts")
    ops.compact_revisions(read_table(spark, root, WINDOW_LOG)).write.parquet(counted)
    compacted = spark.read.parquet(counted)
    (compacted.select(*[c for c in compacted.columns if c not in ("repeats", "superseded")])
     .write.mode(files.NEW_OUTPUT).parquet(output or scratch_path(spark, "compacted_windows")))
    return ops.removed_per_day(compacted)


def reconcile_window_store(spark: SparkSession, root: str) -> DataFrame:
    """Sensors and windows that the log or the topic lacks, or whose vehicle totals differ.

    The log counts by its current windows; the topic's windows are rebuilt from all messages,
    without a lateness cut.
    """
    use_utc(spark)
    found = ops.compare_with_rebuilt(read_table(spark, root, WINDOW_LOG), rebuilt_windows(spark, root))
    return found.select("sensor_id", "window_start", "problem", "stored_vehicles", "topic_vehicles")


def repair_window_store(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Add a revision to the stored log for every window that the topic knows otherwise; returns those added.

    Run it while the live job is stopped, for example after an outage. ``store`` is the log to
    repair, to which the revisions are appended with a ``batch_id`` above all others; without it,
    the log in ``root`` is copied to the shared checkpoint folder and the copy is repaired. Stored
    rows never change, windows that only the store has stay, and a second run adds nothing.
    """
    use_utc(spark)
    if store is None:
        store = scratch_path(spark, "repaired_windows")
        read_table(spark, root, WINDOW_LOG).write.parquet(store)
    log = spark.read.schema(WINDOW_LOG_SCHEMA).parquet(store)
    batch = log.agg(F.coalesce(F.max("batch_id") + 1, F.lit(0)).alias("batch")).first()["batch"]
    revisions = (ops.compare_with_rebuilt(log, rebuilt_windows(spark, root)).where(F.col("problem") != "missing_in_topic")
                 .withColumn("total_vehicles", F.col("topic_vehicles")).withColumn("batch_id", F.lit(batch).cast("bigint")))
    # Stored before they are appended, because they are found by reading the store itself.
    added = scratch_path(spark, "added_revisions")
    revisions.select(*WINDOW_LOG_COLUMNS).write.parquet(added)
    added_revisions = spark.read.schema(WINDOW_LOG_SCHEMA).parquet(added)
    added_revisions.write.mode("append").parquet(store)
    return added_revisions
