"""Checks over the raw message log: validation, lateness and sensor activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from roadflow.operators.decode import decoded_fields, evaluate_once, parse_messages
from roadflow.session import scratch_path

#: Message arrival order on the topic.
ARRIVAL_ORDER = ("kafka_ts", "kafka_partition", "kafka_offset")

#: Validation reasons, in the order the checks run.
REASONS = ("not_object", "sensor_id", "timestamp", "vehicle_count", "avg_speed")


def validate_messages(messages: DataFrame) -> DataFrame:
    """Check every message; add the decoded reading, ``valid`` and the first failing ``reason``.

    Checks, in order: ``not_object`` (null value or not one JSON object),
    ``sensor_id`` (null or only white space), ``timestamp`` (missing or not an
    ISO date-time), ``vehicle_count`` (null or negative) and ``avg_speed`` (null,
    NaN or negative). There are no upper limits. A message's columns are kept
    unchanged; ``reason`` is null for valid messages.
    """
    columns = messages.columns
    decoded = evaluate_once(parse_messages(messages, columns), columns, [*decoded_fields(), F.col("_r").isNull().alias("_junk")])
    sensor, vehicles, speed = F.col("sensor_id"), F.col("vehicle_count"), F.col("avg_speed")
    reason = (F.when(F.col("_junk"), "not_object")
              .when(sensor.isNull() | sensor.rlike(r"(?U)^\s*$"), "sensor_id")
              .when(F.col("timestamp").isNull(), "timestamp")
              .when(vehicles.isNull() | (vehicles < 0), "vehicle_count")
              .when(speed.isNull() | F.isnan(speed) | (speed < 0), "avg_speed"))
    return decoded.withColumn("reason", reason).drop("_junk").withColumn("valid", F.col("reason").isNull())


def late_reading_audit(readings: DataFrame, lateness: str = "10 minutes", size: str = "5 minutes",
                       arrival=ARRIVAL_ORDER) -> DataFrame:
    """Per sensor: readings, and readings that arrive after the lateness allowance has passed their window.

    ``M`` is the latest event time among readings that arrived strictly earlier; a
    reading is late when its window ends at or before ``M - lateness``. ``M`` only
    grows, so each window closes once: with the first arrival whose event time is at
    least ``lateness`` past its end. That arrival is found for every window from the
    first arrival per stretch of event time, a table of one row per stretch, and each
    reading is then compared with it, without ordering the readings.
    """
    timed = readings.where(F.col("timestamp").isNotNull()).select(
        "sensor_id", F.window("timestamp", size).end.alias("window_end"), F.struct(*arrival).alias("arrived"),
        F.window(F.col("timestamp") - F.expr(f"INTERVAL {lateness}"), size).start.alias("closes"))
    # An arrival closes the windows that end at ``closes`` or before.
    first = timed.groupBy("window_end", "closes").agg(F.min("arrived").alias("first"))
    either = first.select(F.explode(F.array(F.struct(F.col("closes").alias("at"), "first", F.lit(None).cast("timestamp").alias("window_end")),
                                            F.struct(F.col("window_end").alias("at"), F.lit(None).cast(first.schema["first"].dataType).alias("first"), "window_end"))).alias("e")).select("e.*")
    later = Window.orderBy(F.col("at").desc())  # with all rows of equal ``at``
    closing = (either.groupBy("at", "window_end").agg(F.min("first").alias("first"))
               .withColumn("closed", F.min("first").over(later)).where(F.col("window_end").isNotNull()).select("window_end", "closed"))
    # Stored, so that its true size decides whether the join can do without a shuffle of the readings.
    path = scratch_path(readings.sparkSession, "window_closings")
    closing.write.parquet(path)
    closing = readings.sparkSession.read.parquet(path)
    late = F.coalesce(F.col("arrived") > F.col("closed"), F.lit(False))
    return timed.join(closing, "window_end").groupBy("sensor_id").agg(F.count("*").alias("readings"), F.count_if(late).alias("late_readings"))


def active_sensors_per_hour(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting sensors per UTC hour (HyperLogLog++, relative standard error ``rsd``).

    Each hour keeps a fixed-size sketch (4096 registers at the default), so the
    shuffle carries one small sketch per hour and map task however many sensors
    report; 5% is three standard errors at the default.
    """
    return (readings.where(F.col("timestamp").isNotNull() & F.col("sensor_id").isNotNull())
            .groupBy(F.date_trunc("hour", "timestamp").alias("hour_start"))
            .agg(F.approx_count_distinct("sensor_id", rsd).alias("active_sensors")))


def without_repeats(messages: DataFrame, seconds: int = 3) -> DataFrame:
    """The messages that do not repeat an equal payload published at most ``seconds`` before.

    Time is cut into slots of that length. Of equal payloads in one slot only the first can
    stay, and it does unless the slot before ends with one close enough. Each slot is reduced
    before the shuffle, so a payload that makes up much of the topic is spread over its slots.
    Messages without a payload or a publishing time are never repeats.
    """
    length = seconds * 1_000_000
    known = F.col("value").isNotNull() & F.col("kafka_ts").isNotNull()
    others = [c for c in messages.columns if c not in ("kafka_ts", "value")]
    slots = (messages.where(known)
             .groupBy("value", F.floor(F.unix_micros("kafka_ts") / F.lit(length)).alias("slot"))
             .agg(F.min(F.struct("kafka_ts", *others)).alias("first"), F.max("kafka_ts").alias("last")))
    before = slots.select("value", (F.col("slot") + 1).alias("slot"), F.col("last").alias("previous"))
    apart = F.unix_micros("first.kafka_ts") - F.unix_micros("previous") > length
    first = slots.join(before, ["value", "slot"], "left").where(F.col("previous").isNull() | apart)
    return first.select("value", "first.*").select(messages.columns).unionByName(messages.where(~known))


def repeats_per_day(readings: DataFrame, kept: DataFrame) -> DataFrame:
    """Messages, repeats and vehicles per sensor and day, from all readings and those ``kept``."""
    vehicles = F.coalesce(F.col("vehicle_count").cast("long"), F.lit(0))

    def counted(rows: DataFrame, every: int) -> DataFrame:
        return rows.select("sensor_id", F.to_date("timestamp").alias("day"), F.lit(every).alias("every"), vehicles.alias("vehicles"))

    def total(column, every: int):
        return F.sum(F.when(F.col("every") == every, column).otherwise(0)).cast("long")

    return (counted(readings, 1).unionByName(counted(kept, 0)).groupBy("sensor_id", "day").agg(
        total(F.lit(1), 1).alias("messages"),
        (total(F.lit(1), 1) - total(F.lit(1), 0)).alias("repeats"),
        total(F.col("vehicles"), 1).alias("total_vehicles"),
        total(F.col("vehicles"), 0).alias("vehicles_without_repeats")))
