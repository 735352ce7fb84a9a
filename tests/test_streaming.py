"""Streaming jobs on scripted message files: lateness, update and append output, restart, upsert."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadflow.operators.decode import decode_messages
from roadflow.operators.windows import current_windows
from roadflow.schemas import WINDOW_LOG_SCHEMA
from roadflow.sources.files import read_windows
from roadflow.streaming import (alerts, fan_out, read_window_table, start_upsert,
                                )
from roadflow.streaming.upsert import merge_batch

# Made-up readings for the test: one sensor; each inner list is one micro-batch of
# (time, vehicles, speed), times on 2025-01-01.
SCRIPT = [
    [("00:01", 10, 40.0), ("00:02", 20, 20.0)],
    [("00:03", 30, 30.0), ("00:06", 5, 8.0)],
    [("00:21", 1, 50.0)],
    [("00:22", 2, 50.0)],
    [("00:04", 100, 1.0), ("00:11", 4, 12.0)],
    [("01:00", 9, 35.0)],
]
EPOCH = 1_900_000_000


def write_batch(folder, index, rows, offset=0):
    os.makedirs(folder, exist_ok=True)
    values = [json.dumps({"sensor_id": "A", "timestamp": f"2025-01-01T{t}:00", "vehicle_count": n,
                          "avg_speed": s}).encode() for t, n, s in rows]
    table = pa.table({
        "msg_id": pa.array([index * 100 + i for i in range(len(rows))], pa.int64()),
        "topic": pa.array(["road_readings_raw"] * len(rows)),
        "kafka_partition": pa.array([0] * len(rows), pa.int32()),
        "kafka_offset": pa.array([index * 100 + i for i in range(len(rows))], pa.int64()),
        "kafka_ts": pa.array([dt.datetime(2025, 1, 1)] * len(rows), pa.timestamp("us", tz="UTC")),
        "value": pa.array(values, pa.binary()),
    })
    path = os.path.join(folder, f"batch-{index:03d}.parquet")
    pq.write_table(table, path)
    os.utime(path, (EPOCH + index + offset, EPOCH + index + offset))


def stored_windows(spark, folder):
    return read_windows(spark, folder, WINDOW_LOG_SCHEMA)


def test_fan_out_skips_empty_batches_and_stamps_batch_id(spark, scratch):
    seen = []
    write = fan_out([lambda batch, batch_id: seen.append((batch_id, batch.columns, batch.count()))])
    empty = spark.createDataFrame([], WINDOW_LOG_SCHEMA).drop("batch_id")
    write(empty, 0)
    one = spark.createDataFrame([(dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1, 0, 5), "A", 1, 2.0)],
                                "window_start timestamp, window_end timestamp, sensor_id string, "
                                "total_vehicles bigint, avg_speed double")
    write(one, 7)
    assert seen == [(7, [f.name for f in WINDOW_LOG_SCHEMA.fields], 1)]


def test_alerts_decode_back_to_their_readings(spark, scratch):
    archive = os.path.join(scratch, "archive")
    for i, rows in enumerate(SCRIPT):
        write_batch(archive, i, rows)
    messages = spark.read.parquet(archive)
    got = alerts(messages)
    assert got.count() == 2
    first = json.loads(got.orderBy("value").first().value)
    assert list(first) == ["sensor_id", "vehicle_count", "avg_speed", "timestamp"]
    back = decode_messages(got.selectExpr("CAST(value AS BINARY) AS value"), keep=())
    speeds = sorted((r.vehicle_count, r.avg_speed, r.timestamp.strftime("%H:%M")) for r in back.collect())
    assert speeds == [(5, 8.0, "00:06"), (100, 1.0, "00:04")]


def _log_rows(batch, rows):
    return [(dt.datetime(2025, 1, d, h), dt.datetime(2025, 1, d, h, 5), s, t, 1.0, batch) for d, h, s, t in rows]


def test_upsert_keeps_the_newest_revision_whatever_the_order(spark, scratch):
    batches = [
        _log_rows(5, [(1, 0, "A", 50), (2, 0, None, 7)]),
        _log_rows(2, [(1, 0, "A", 20), (1, 1, "A", 1), (3, 0, "a", 9)]),
        _log_rows(9, [(1, 1, "A", 4), (2, 0, None, 8)]),
    ]
    table = os.path.join(scratch, "table")
    for rows in batches + [batches[2]]:
        merge_batch(spark.createDataFrame(rows, WINDOW_LOG_SCHEMA), table)
    got = sorted((r.sensor_id or "", r.window_start.day, r.window_start.hour, r.total_vehicles, r.batch_id)
                 for r in read_window_table(spark, table).collect())
    assert got == [("", 2, 0, 8, 9), ("A", 1, 0, 50, 5), ("A", 1, 1, 4, 9), ("a", 3, 0, 9, 2)]


def test_upsert_stream_and_restart(spark, scratch):
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    table, ck = os.path.join(scratch, "table"), os.path.join(scratch, "ck")
    spark.createDataFrame(_log_rows(3, [(1, 0, "A", 30)]), WINDOW_LOG_SCHEMA).write.mode("append").parquet(source)
    revisions = spark.readStream.schema(WINDOW_LOG_SCHEMA).parquet(source)
    start_upsert(revisions, table, ck, available_now=True).awaitTermination()
    spark.createDataFrame(_log_rows(1, [(1, 0, "A", 10), (1, 2, "B", 2)]), WINDOW_LOG_SCHEMA) \
        .write.mode("append").parquet(source)
    revisions = spark.readStream.schema(WINDOW_LOG_SCHEMA).parquet(source)
    start_upsert(revisions, table, ck, available_now=True).awaitTermination()
    got = sorted((r.sensor_id, r.total_vehicles, r.batch_id) for r in read_window_table(spark, table).collect())
    assert got == [("A", 30, 3), ("B", 2, 1)]


def test_compacted_window_table_takes_further_revisions(spark, scratch):
    from roadflow.streaming.upsert import compact_window_table

    table, compacted = os.path.join(scratch, "table"), os.path.join(scratch, "compacted")
    merge_batch(spark.createDataFrame(_log_rows(1, [(1, 0, "A", 5), (1, 1, None, 7)]), WINDOW_LOG_SCHEMA), table)
    merge_batch(spark.createDataFrame(_log_rows(2, [(1, 0, "A", 6)]), WINDOW_LOG_SCHEMA), table)
    compact_window_table(spark, table, compacted)
    assert spark.read.parquet(compacted).count() == 2
    merge_batch(spark.createDataFrame(_log_rows(3, [(1, 1, None, 8)]), WINDOW_LOG_SCHEMA), compacted)
    assert {(r.sensor_id, r.total_vehicles) for r in read_window_table(spark, compacted).collect()} == {("A", 6), (None, 8)}


def test_alerts_without_a_time_are_sent(spark):
    value = '{"sensor_id": "A", "timestamp": "soon", "vehicle_count": 3, "avg_speed": 4.5}'
    sent = alerts(spark.createDataFrame([(value,)], "value string")).collect()
    assert [json.loads(r.value) for r in sent] == [{"sensor_id": "A", "vehicle_count": 3, "avg_speed": 4.5}]
