"""Critical-traffic alerts: every reading slower than 10 km/h as a JSON message. Stateless, no watermark."""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roadflow.operators.decode import decode_messages
from roadflow.plans.messages import encode_alerts
from roadflow.sources.kafka import ALERTS_TOPIC, publish_stream


def alerts(messages: DataFrame | Sequence[DataFrame]) -> DataFrame:
    """Alert messages (``value``) for every critical reading of a message stream or table, with or without a time.

    ``messages`` may be one stream per topic partition.
    """
    if not isinstance(messages, DataFrame):
        messages = reduce(DataFrame.unionByName, messages)
    return encode_alerts(decode_messages(messages, keep=()))


def start_alerts_to_topic(messages: DataFrame | Sequence[DataFrame], servers: str, checkpoint: str,
                          topic: str = ALERTS_TOPIC, available_now: bool = False) -> StreamingQuery:
    """Publish alerts to the critical-traffic topic with the query's own checkpoint."""
    writer = publish_stream(alerts(messages), servers, topic, checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_alerts_to_files(messages: DataFrame | Sequence[DataFrame], path: str, checkpoint: str, available_now: bool = False,
                          name: str | None = None) -> StreamingQuery:
    """Write alerts as text lines (one JSON object each) with a commit log, e.g. where no broker is reachable."""
    writer = (alerts(messages).writeStream.format("text").option("path", path)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
