"""Jobs whose result is not stated by a statement: estimates, exports and messages."""

from __future__ import annotations

import datetime as dt
import json
import math

from roadflow.plans import messages, readings, duckdb_statement, window_log
from roadflow.operators.decode import decode_messages
from tests.conftest import data_dir


def _instant(text):
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)


def _key(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else repr(v) for v in row)


def test_status_export_parses_back_to_the_log(spark):
    root = data_dir("odd")
    records = window_log.status_export_records(spark, root).collect()
    parsed = []
    for r in records:
        o = json.loads(r.record)
        parsed.append((_instant(o["window_start"]), _instant(o["window_end"]), o.get("sensor_id"),
                       o.get("total_vehicles"), o.get("avg_speed"), o["batch_id"]))
    log = spark.read.parquet(f"{root}/window_log.parquet").collect()
    assert sorted(map(_key, parsed)) == sorted(map(_key, map(tuple, log)))


def test_published_readings_decode_back(spark):
    root = data_dir("odd")
    messages_df = readings.publish_readings(spark, root)
    back = decode_messages(messages_df.selectExpr("CAST(value AS BINARY) AS value"), keep=())
    want = readings.parse_event_time(spark, root)
    assert sorted(map(_key, back.collect())) == sorted(map(_key, want.collect()))
    first = json.loads(messages_df.first().value)
    assert list(first)[:2] == ["sensor_id", "timestamp"] or "sensor_id" not in first


def test_validation_writes_typed_readings_and_unchanged_bad_messages(spark, scratch):
    root = data_dir("odd")
    good, bad = f"{scratch}/readings", f"{scratch}/quarantine"
    checked = messages.message_validation(spark, root, readings_path=good, quarantine_path=bad)
    source = spark.read.parquet(f"{root}/road_messages.parquet")
    quarantined = spark.read.parquet(bad)
    assert quarantined.columns == source.columns + ["reason"]
    assert quarantined.drop("reason").exceptAll(source).count() == 0
    readings_table = spark.read.parquet(good)
    assert readings_table.columns == ["msg_id", "sensor_id", "timestamp", "vehicle_count", "avg_speed"]
    assert readings_table.count() + quarantined.count() == source.count() == checked.count()
    assert readings_table.where("timestamp IS NULL OR vehicle_count < 0 OR isnan(avg_speed)").count() == 0
