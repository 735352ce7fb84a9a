"""Per-sensor event-time windows and the resolution of their revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

WINDOW_KEY = ("sensor_id", "window_start")


def window_stats(readings: DataFrame, size: str = "5 minutes", measure: str = "sum",
                 time_col: str = "timestamp") -> DataFrame:
    """Aggregate readings into epoch-aligned tumbling windows per sensor.

    ``measure="sum"`` sums vehicles (null when every count is null);
    ``measure="count"`` counts readings that carry a vehicle count, as the live
    job does. ``avg_speed`` is the mean of non-null speeds (NaN if one is NaN).
    Readings without a time are dropped; a null sensor is a group of its own.
    Works on batch DataFrames and, after ``withWatermark``, on streams.
    """
    if measure == "sum":
        vehicles = F.sum("vehicle_count")
    elif measure == "count":
        vehicles = F.count("vehicle_count")
    else:
        raise ValueError(f"measure must be 'sum' or 'count', not {measure!r}")
    return flatten_window(readings
                          .where(F.col(time_col).isNotNull())
                          .groupBy(F.window(time_col, size).alias("window"), F.col("sensor_id"))
                          .agg(vehicles.cast("bigint").alias("total_vehicles"), F.avg("avg_speed").alias("avg_speed")))


def flatten_window(aggregated: DataFrame) -> DataFrame:
    """Unpack the ``window`` struct of a time-window aggregate into ``window_start`` and ``window_end``."""
    return aggregated.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                             *[c for c in aggregated.columns if c != "window"])


def current_windows(log: DataFrame, version: str = "batch_id") -> DataFrame:
    """Resolve an update log to one row per (sensor_id, window_start): the newest revision.

    The newest revision is the row with the largest ``version``. A null sensor is a
    key of its own. Rows equal in key and version are copies, so any one of them
    is the answer. ``row_number() == 1`` lets Spark keep only the best row per key
    in each map task before the shuffle, so revisions and repeats never cross it.
    """
    newest_first = Window.partitionBy(*WINDOW_KEY).orderBy(F.col(version).desc())
    return (log.withColumn("_revision", F.row_number().over(newest_first))
            .where(F.col("_revision") == 1)
            .drop("_revision"))


def compact_revisions(log: DataFrame) -> DataFrame:
    """One row per (sensor_id, window_start): its newest revision, with what it stands for.

    The log's columns are followed by ``repeats`` (copies beyond the first of each revision)
    and ``superseded`` (older revisions). Copies are counted before the first shuffle, and
    only distinct revisions reach the second.
    """
    newest = [F.max_by(c, "batch_id").alias(c) for c in log.columns if c not in (*WINDOW_KEY, "batch_id")]
    counted = (log.groupBy(*log.columns).agg(F.count("*").alias("_copies"))
               .groupBy(*WINDOW_KEY).agg(*newest, F.max("batch_id").alias("batch_id"), F.sum("_copies").alias("_rows"), F.count("*").alias("_revisions")))
    return counted.select(*log.columns, (F.col("_rows") - F.col("_revisions")).alias("repeats"), (F.col("_revisions") - 1).alias("superseded"))


def removed_per_day(compacted: DataFrame) -> DataFrame:
    """What :func:`compact_revisions` removed, per UTC day of ``window_start``."""
    return (compacted.groupBy(F.to_date("window_start").alias("day"))
            .agg((F.count("*") + F.sum("repeats") + F.sum("superseded")).alias("rows_before"), F.sum("repeats").alias("repeats"),
                 F.sum("superseded").alias("superseded"), F.count("*").alias("rows_after")))


def compare_with_rebuilt(log: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Every sensor and window whose newest revision in ``log`` and whose ``rebuilt`` window disagree.

    ``problem`` is ``missing_in_store``, ``missing_in_topic`` or ``different`` (totals; a null
    total equals only a null total). The row has both totals, and the rebuilt window's end and
    mean speed. Both sides meet in one aggregation, in which a null sensor is a key like any other.
    """
    stored = log.select(*WINDOW_KEY, "batch_id", F.col("total_vehicles").alias("stored_vehicles"))
    topic = rebuilt.select(*WINDOW_KEY, F.lit(1).alias("_topic"), "window_end", F.col("total_vehicles").alias("topic_vehicles"), "avg_speed")
    both = stored.unionByName(topic, allowMissingColumns=True).groupBy(*WINDOW_KEY).agg(
        F.max("batch_id").alias("_stored"), F.max("_topic").alias("_topic"), F.max_by("stored_vehicles", "batch_id").alias("stored_vehicles"),
        *[F.max(c).alias(c) for c in ("topic_vehicles", "window_end", "avg_speed")])
    problem = (F.when(F.col("_stored").isNull(), "missing_in_store").when(F.col("_topic").isNull(), "missing_in_topic")
               .when(~F.col("stored_vehicles").eqNullSafe(F.col("topic_vehicles")), "different"))
    return (both.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select(*WINDOW_KEY, "problem", "stored_vehicles", "topic_vehicles", "window_end", "avg_speed"))
