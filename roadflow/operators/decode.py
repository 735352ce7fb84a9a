"""From messages and wire rows to typed readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from roadflow.functions.json import parse_wire, wire_reading, wire_sensor_id, wire_speed
from roadflow.functions.labels import CRITICAL_BELOW, is_critical
from roadflow.functions.time import parse_event_time

READING_COLUMNS = ("sensor_id", "timestamp", "vehicle_count", "avg_speed")


def evaluate_once(df: DataFrame, keep: list[str], fields: list[Column]) -> DataFrame:
    """Select ``keep`` and the named ``fields``, computing the fields once per row.

    Catalyst pushes a filter below a projection by inlining the projected
    expressions into it, so a filter on a parsed field would parse every row a
    second time. Emitting the fields from a generator over a one-element array
    keeps later filters above the parse; the parse runs once.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*fields))))


def parse_messages(messages: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns, ``value`` and its parsed reading ``_r``, null unless it is one JSON object."""
    columns = list(dict.fromkeys([*keep, "value"]))
    return (messages.select(*columns, parse_wire("value").alias("_parsed"))
            .select(*columns, wire_reading("_parsed", "value").alias("_r")))


def decoded_fields() -> list[Column]:
    """The four fields of a reading, typed, from the columns of :func:`parse_messages`."""
    return [
        wire_sensor_id("_r", "value").alias("sensor_id"),
        parse_event_time(F.col("_r.timestamp")).alias("timestamp"),
        F.col("_r.vehicle_count").alias("vehicle_count"),
        wire_speed("_r", "value").alias("avg_speed"),
    ]


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """Decode every message ``value`` into a typed reading; bad input gives nulls.

    One row per message: the ``keep`` columns, then ``sensor_id`` (text kept
    exactly), ``timestamp`` (parsed, UTC), ``vehicle_count`` (a JSON integer within
    32 bits) and ``avg_speed`` (any JSON number, NaN kept). Works on batch and
    streaming DataFrames.
    """
    keep = [c for c in keep if c in messages.columns]
    return evaluate_once(parse_messages(messages, keep), keep, decoded_fields())


def with_event_time(wire: DataFrame) -> DataFrame:
    """Wire rows to readings: parse ``timestamp`` text in place, keep the reading columns."""
    return evaluate_once(wire, [], [
        F.col("sensor_id"),
        parse_event_time(F.col("timestamp")).alias("timestamp"),
        F.col("vehicle_count"),
        F.col("avg_speed"),
    ])


def critical_readings(readings: DataFrame, below: float = CRITICAL_BELOW) -> DataFrame:
    """Readings slower than ``below`` km/h (null and NaN speeds are never below). Stateless."""
    return readings.where(is_critical(F.col("avg_speed"), below))
