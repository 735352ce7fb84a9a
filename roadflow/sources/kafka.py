"""The readings and alerts topics through Spark's Kafka source and sink."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

#: Topic the sensors publish readings to.
READINGS_TOPIC = "road_readings_raw"
#: Topic critical-traffic alerts are published to.
ALERTS_TOPIC = "critical_traffic"

#: Producer settings for readings: acknowledged by all replicas, 5 retries, 50 ms linger.
PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "5", "kafka.linger.ms": "50"}


def read_topic(spark: SparkSession, servers: str, topic: str = READINGS_TOPIC, offsets: str = "earliest",
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to one topic as a stream of messages (``value`` bytes plus Kafka metadata)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def topic_partitions(spark: SparkSession, servers: str, topic: str = READINGS_TOPIC) -> list[int]:
    """The partitions that a topic has now, asked from the broker."""
    jvm = spark.sparkContext._jvm
    text = "org.apache.kafka.common.serialization.ByteArrayDeserializer"
    settings = jvm.java.util.HashMap()
    for key, value in {"bootstrap.servers": servers, "key.deserializer": text, "value.deserializer": text}.items():
        settings.put(key, value)
    consumer = jvm.org.apache.kafka.clients.consumer.KafkaConsumer(settings)
    try:
        return sorted(p.partition() for p in consumer.partitionsFor(topic))
    finally:
        consumer.close()


def read_topic_partitions(spark: SparkSession, servers: str, partitions: list[int], topic: str = READINGS_TOPIC,
                          offsets: str = "earliest") -> list[DataFrame]:
    """One stream per topic partition (``assign``), for jobs that keep a watermark per partition.

    A checkpoint belongs to the partitions that its job started with: once a topic has got more,
    start the job with a new checkpoint.
    """
    streams = []
    for p in partitions:
        streams.append(spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
                       .option("assign", json.dumps({topic: [p]})).option("startingOffsets", offsets).load())
    return streams


def publish(messages: DataFrame, servers: str, topic: str, options: dict[str, str] | None = None) -> None:
    """Send a table of messages (a ``value`` column, no key) to a topic in one batch write."""
    (messages.select("value").write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).options(**{**PRODUCER_OPTIONS, **(options or {})}).save())


def publish_stream(messages: DataFrame, servers: str, topic: str, checkpoint: str) -> DataStreamWriter:
    """A stream writer that publishes ``value`` to a topic with its own checkpoint; call ``start()``."""
    return (messages.select("value").writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", topic).option("checkpointLocation", checkpoint).options(**PRODUCER_OPTIONS))
