"""Critical-traffic alerts and final vehicle sums, side by side from one topic.

Each output is a query of its own that reads the whole topic, with its own offsets, so neither
takes messages from the other and a slow sink holds up only itself.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from roadflow.operators.decode import decode_messages
from roadflow.schemas import WINDOW_SCHEMA
from roadflow.streaming.window_job import Messages, start_append_job


def start_alerts_and_sums(read_messages: Callable[[], Messages], start_alerts: Callable[[Messages, str], StreamingQuery],
                          windows: str, checkpoint: str, **window_options) -> tuple[StreamingQuery, StreamingQuery]:
    """Start both outputs; give the queries to :func:`roadflow.streaming.run` to keep them together.

    ``read_messages`` opens the topic and is called once for each output. ``start_alerts`` takes the
    messages and a checkpoint folder and starts the alerts, without a lateness rule. The sums go to
    Parquet files under ``windows``, each 5-minute window once, when it is final;
    ``window_options`` are those of :func:`start_append_job`. ``checkpoint`` gets a folder for each.
    """
    sums = start_append_job(read_messages(), windows, f"{checkpoint}/windows", **window_options)
    try:
        return start_alerts(read_messages(), f"{checkpoint}/alerts"), sums
    except BaseException:
        sums.stop()
        raise


def read_outputs(spark: SparkSession, alerts: str, windows: str) -> DataFrame:
    """Both outputs as one table, told apart by ``output`` (``alert`` or ``window``).

    ``alerts`` is a folder of alerts as text lines. Alerts have an ``event_time``, to the
    millisecond, and no window; windows have their bounds and no event time.
    """
    sent = decode_messages(spark.read.text(alerts), keep=())
    stored = spark.read.schema(WINDOW_SCHEMA).parquet(windows)
    bounds = [F.lit(None).cast("timestamp").alias(c) for c in ("window_start", "window_end")]
    return (sent.select(F.lit("alert").alias("output"), "sensor_id", F.date_trunc("millisecond", "timestamp").alias("event_time"), *bounds,
                        F.col("vehicle_count").cast("long").alias("vehicles"), "avg_speed")
            .unionByName(stored.select(F.lit("window").alias("output"), "sensor_id", F.lit(None).cast("timestamp").alias("event_time"),
                                       "window_start", "window_end", F.col("total_vehicles").alias("vehicles"), "avg_speed")))
