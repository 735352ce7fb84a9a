"""Jobs over the raw message log of the readings topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadflow import operators as ops
from roadflow.functions.json import ALERT_TIME_FORMAT, to_json_object
from roadflow.operators.messages import ARRIVAL_ORDER
from roadflow.schemas import READING_SCHEMA, WINDOW_SCHEMA
from roadflow.session import scratch_path, use_utc
from roadflow.sources import files
from roadflow.sources.tables import ROAD_MESSAGES, read_table, spread, table_path


def _messages(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return spread(read_table(spark, root, ROAD_MESSAGES), table_path(root, ROAD_MESSAGES))


def _readings(spark: SparkSession, root: str, keep=("msg_id",)) -> DataFrame:
    return ops.decode_messages(_messages(spark, root), keep=keep)


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every message as a typed reading keyed by ``msg_id``; bad input becomes nulls."""
    return _readings(spark, root)


def message_validation(spark: SparkSession, root: str, readings_path: str | None = None,
                       quarantine_path: str | None = None) -> DataFrame:
    """Check every message; write good readings and quarantine bad messages with their reason.

    Valid messages go, typed, to ``readings_path``; failing messages go unchanged
    with their ``reason`` to ``quarantine_path``; both must be new paths. Each write
    decodes the log for itself, which costs less than storing it in between.
    Returns one row per message: ``msg_id``, ``valid``, ``reason``, read back from the
    two tables.
    """
    messages = _messages(spark, root)
    checked = ops.validate_messages(messages)
    readings_path = readings_path or scratch_path(spark, "valid_readings")
    quarantine_path = quarantine_path or scratch_path(spark, "quarantine")
    (checked.where("valid").select("msg_id", *READING_SCHEMA.fieldNames())
     .write.mode(files.NEW_OUTPUT).parquet(readings_path))
    (checked.where(~F.col("valid")).select(*messages.columns, "reason")
     .write.mode(files.NEW_OUTPUT).parquet(quarantine_path))
    good = spark.read.parquet(readings_path).select("msg_id", F.lit(True).alias("valid"),
                                                    F.lit(None).cast("string").alias("reason"))
    bad = spark.read.parquet(quarantine_path).select("msg_id", F.lit(False).alias("valid"), "reason")
    return good.unionByName(bad)


def late_reading_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: readings, and readings arriving after the 10-minute allowance has passed their window."""
    return ops.late_reading_audit(_readings(spark, root, keep=("msg_id", *ARRIVAL_ORDER)))


def approx_active_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct reporting sensors per UTC hour over the whole topic."""
    return ops.active_sensors_per_hour(_readings(spark, root))


def message_peak_hour(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor's busiest hour of day straight from the topic, every delivered message counted."""
    readings = _readings(spark, root).where(F.col("timestamp").isNotNull())
    return ops.peak_hour(ops.hourly_volume(readings, time_col="timestamp", value_col="vehicle_count"))


def rebuilt_windows(spark: SparkSession, root: str) -> DataFrame:
    """5-minute vehicle sums per sensor over every message with an event time, however late."""
    return ops.window_stats(_readings(spark, root), "5 minutes", measure="sum")


def backfill_window_sums(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Rebuild the 5-minute window table for the whole topic in one batch run, with no lateness cut.

    Writes the windows as Parquet partitioned by ``sensor_id`` to a new ``output``
    and returns them read back.
    """
    windows = rebuilt_windows(spark, root)
    output = output or scratch_path(spark, "backfill_windows")
    # One row per sensor and window: a busy sensor has more readings, not more
    # windows, so clustering by sensor alone cannot make a task hot.
    files.append_windows(windows, output, cluster="hash", mode=files.NEW_OUTPUT)
    return files.read_written_windows(spark, output, WINDOW_SCHEMA)


def duplicate_payloads(spark: SparkSession, root: str, seconds: int = 3, output: str | None = None) -> DataFrame:
    """What producer retries add to the volumes, per sensor and day.

    Writes the messages that are not repeats, unchanged, to a new ``output`` for volume reports.
    """
    messages = _messages(spark, root)
    output = output or scratch_path(spark, "messages_without_repeats")
    ops.without_repeats(messages, seconds).write.mode(files.NEW_OUTPUT).parquet(output)
    kept = spark.read.schema(messages.schema).parquet(output)
    return ops.repeats_per_day(ops.decode_messages(messages), ops.decode_messages(kept))


def encode_alerts(readings: DataFrame) -> DataFrame:
    """Critical readings as alert messages: keys ``sensor_id``, ``vehicle_count``, ``avg_speed``, ``timestamp``.

    Null fields are left out; the time is an ISO-8601 UTC instant with its zone.
    """
    return ops.critical_readings(readings).select(to_json_object(
        [F.col("sensor_id"), F.col("vehicle_count"), F.col("avg_speed"), F.col("timestamp")],
        ALERT_TIME_FORMAT, numbers=("avg_speed",)).alias("value"))
