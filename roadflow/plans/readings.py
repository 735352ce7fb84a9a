"""Jobs over landed wire readings (line-delimited JSON already read with the wire schema)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadflow import operators as ops
from roadflow.functions.json import WIRE_TIME_FORMAT, to_json_object
from roadflow.session import use_utc
from roadflow.sources.tables import WIRE_READINGS, read_table


def _readings(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return ops.with_event_time(read_table(spark, root, WIRE_READINGS))


def parse_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Landed wire rows as readings: event time text parsed in place; bad text becomes null."""
    return _readings(spark, root)


def window_sums(spark: SparkSession, root: str) -> DataFrame:
    """Batch 5-minute windows per sensor: vehicles summed and mean speed."""
    return ops.window_stats(_readings(spark, root), "5 minutes", measure="sum")


def window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Batch 5-minute windows per sensor as the live job measures them: readings with a count, mean speed."""
    return ops.window_stats(_readings(spark, root), "5 minutes", measure="count")


def critical_readings(spark: SparkSession, root: str) -> DataFrame:
    """Landed readings slower than 10 km/h, with parsed event time."""
    return ops.critical_readings(_readings(spark, root))


def readings_peak_hour(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor's busiest hour of day from landed readings (readings without time or sensor dropped)."""
    readings = _readings(spark, root).where(F.col("timestamp").isNotNull())
    return ops.peak_hour(ops.hourly_volume(readings, time_col="timestamp", value_col="vehicle_count"))


def encode_readings(readings: DataFrame) -> DataFrame:
    """Readings as wire messages: one JSON object per row in ``value``.

    Keys ``sensor_id``, ``timestamp``, ``vehicle_count``, ``avg_speed`` in that
    order; null fields are left out; a NaN speed is a bare ``NaN``; the time is
    zone-less UTC with six fraction digits, so decoding a message gives the
    reading back.
    """
    return readings.select(to_json_object(
        [F.col("sensor_id"), F.col("timestamp"), F.col("vehicle_count"), F.col("avg_speed")],
        WIRE_TIME_FORMAT, numbers=("avg_speed",)).alias("value"))


def publish_readings(spark: SparkSession, root: str, servers: str | None = None) -> DataFrame:
    """Landed readings as readings-topic messages; with ``servers``, also sends them to the topic.

    Sending uses acks from all replicas, 5 retries and 50 ms linger
    (``roadflow.sources.kafka.PRODUCER_OPTIONS``).
    """
    messages = encode_readings(_readings(spark, root))
    if servers:
        from roadflow.sources.kafka import READINGS_TOPIC, publish
        publish(messages, servers, READINGS_TOPIC)
    return messages
