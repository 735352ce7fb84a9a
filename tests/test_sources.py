"""Readers and writers: partitioned Parquet, file globs, input checks, CSV reports and JSON lines."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import json
import os

import pytest

from roadflow import operators as ops
from roadflow.plans.readings import encode_readings
from roadflow.schemas import HOURLY_SCHEMA, WINDOW_LOG_SCHEMA, WINDOW_SCHEMA
from roadflow.sources import files
from roadflow.sources.jdbc import window_extract_sql

D = dt.datetime
#: Made-up ids that look like numbers, folder names, nulls or CSV, and one longer than a folder name may be.
ODD_IDS = ["007", "8", "  jx-00-0009  ", "\tjx-00-0026\t", "JX-CENTRAL-01", "Süd/Å-gate", None, "", "null", "\\N", "a\nb", "a\r\nb", "c\\",
           'd"e,\\"f', "=id-7/*:?", "__HIVE_DEFAULT_PARTITION__", "#x", '"', "long " * 60]


def window_log(spark, ids=ODD_IDS):
    # Made-up window rows for the test, with ids that look like folder names, padding and Unicode.
    rows = [(D(2025, 1, 1, i % 24), D(2025, 1, 1, i % 24, 5), sid, i, float(i) / 3, i)
            for i, sid in enumerate(ids * 3)]
    rows.append(rows[0])
    return spark.createDataFrame(rows, WINDOW_LOG_SCHEMA)


def test_partitioned_roundtrip_keeps_ids_as_text(spark, scratch):
    log = window_log(spark)
    folder = os.path.join(scratch, "windows")
    files.append_windows(log, folder)
    back = files.read_windows(spark, folder, WINDOW_LOG_SCHEMA)
    assert back.schema == WINDOW_LOG_SCHEMA
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, log.collect()), key=repr)


def test_dataset_checks(spark, scratch):
    with pytest.raises(FileNotFoundError):
        files.require_dataset(spark, os.path.join(scratch, "missing"))
    os.makedirs(os.path.join(scratch, "empty"))
    with pytest.raises(ValueError):
        files.require_dataset(spark, os.path.join(scratch, "empty"))
    folder = os.path.join(scratch, "no_totals")
    window_log(spark).drop("total_vehicles").write.parquet(folder)
    with pytest.raises(ValueError, match="total_vehicles"):
        files.read_windows(spark, folder)


def test_read_window_files_combines_by_name(spark, scratch):
    folder = os.path.join(scratch, "flat")
    os.makedirs(folder)
    log = window_log(spark)
    old = log.where("window_start < '2025-01-01 03:00:00'").drop("batch_id")
    new = log.where("window_start >= '2025-01-01 03:00:00'")
    old.coalesce(1).write.parquet(os.path.join(scratch, "old"))
    new.coalesce(1).write.parquet(os.path.join(scratch, "new"))
    for name in ("old", "new"):
        [part] = glob.glob(os.path.join(scratch, name, "*.parquet"))
        os.rename(part, os.path.join(folder, f"{name}.parquet"))
    back = files.read_window_files(spark, os.path.join(folder, "*.parquet"))
    assert back.count() == log.count()
    assert back.where("batch_id IS NULL").count() == old.count()
    empty = files.read_window_files(spark, os.path.join(folder, "nothing-*.parquet"))
    assert empty.count() == 0 and empty.schema == WINDOW_LOG_SCHEMA


def test_csv_report_keeps_white_space_and_order(spark, scratch):
    report = ops.hourly_volume(window_log(spark))
    path = os.path.join(scratch, "report")
    files.write_csv_report(report, path, order_by=("sensor_id", "hour"))
    [part] = glob.glob(os.path.join(path, "*", "*.csv"))
    with open(part, newline="") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["sensor_id", "hour", "total_vehicles"]
    body = [(r[0], int(r[1]), int(r[2])) for r in rows[1:]]
    assert body == sorted(body)
    assert {r[0] for r in body} == {i for i in ODD_IDS if i is not None}
    back = files.read_csv_report(spark, path, HOURLY_SCHEMA).collect()
    assert [tuple(r) for r in back] == body


def test_csv_report_tells_null_from_empty_text(spark, scratch):
    rows = [(None, None), ("", 1), ("a", None)]
    report = spark.createDataFrame(rows, "sensor_id string, hour int")
    files.write_csv_report(report, scratch, order_by=("sensor_id",))
    assert sorted(map(tuple, files.read_csv_report(spark, scratch, report.schema).collect()), key=repr) == sorted(rows, key=repr)


def test_readers_see_the_newest_complete_run_of_a_report(spark, scratch):
    path = os.path.join(scratch, "report")
    with pytest.raises(FileNotFoundError):
        files.read_csv_report(spark, path, HOURLY_SCHEMA)
    for run in (1, 2):
        files.write_csv_report(spark.createDataFrame([("A", run, 5)], HOURLY_SCHEMA), path, order_by=("sensor_id",))
    os.makedirs(os.path.join(path, "run-000003"))  # as left by a run that failed
    assert [r.hour for r in files.read_csv_report(spark, path, HOURLY_SCHEMA).collect()] == [2]
    assert files.write_csv_report(spark.createDataFrame([("A", 4, 5)], HOURLY_SCHEMA), path, order_by=("sensor_id",)).endswith("run-000004")
    assert [r.hour for r in files.read_csv_report(spark, path, HOURLY_SCHEMA).collect()] == [4]


def test_json_records_parse_back_to_the_table(spark, scratch):
    log = window_log(spark)
    records = ops.export_records(log)
    path = os.path.join(scratch, "export")
    files.write_json_lines(records, path)
    parsed = []
    for part in glob.glob(os.path.join(path, "part-*")):
        with open(part) as fh:
            for line in fh:
                o = json.loads(line)
                parsed.append((dt.datetime.fromisoformat(o["window_start"]).replace(tzinfo=None),
                               o.get("sensor_id"), o["total_vehicles"], o["batch_id"]))
    want = [(r.window_start, r.sensor_id, r.total_vehicles, r.batch_id) for r in log.collect()]
    assert sorted(parsed, key=repr) == sorted(want, key=repr)


def test_encoded_readings_decode_back(spark):
    rows = [("A", D(2025, 1, 1, 0, 0, 0, 123456), 5, 12.5), ("\tb ", D(2025, 1, 1), None, None),
            (None, None, 7, 3.0)]
    readings = spark.createDataFrame(rows, "sensor_id string, timestamp timestamp, vehicle_count int, avg_speed double")
    messages = encode_readings(readings)
    first = messages.first().value
    assert first == '{"sensor_id":"A","timestamp":"2025-01-01T00:00:00.123456","vehicle_count":5,"avg_speed":12.5}'
    decoded = ops.decode_messages(messages.selectExpr("CAST(value AS BINARY) AS value"), keep=())
    assert sorted(map(tuple, decoded.collect()), key=repr) == sorted(rows, key=repr)


def test_window_extract_statement():
    sql = window_extract_sql("traffic_aggregates")
    assert sql.startswith('SELECT "window_start", "window_end", "sensor_id", "total_vehicles", "avg_speed", "batch_id"')
    assert sql.endswith('ORDER BY "sensor_id"')
    assert '"batch_id"' not in window_extract_sql("t", with_batch_id=False)


def test_window_schema_columns():
    assert [f.name for f in WINDOW_SCHEMA.fields] == ["window_start", "window_end", "sensor_id",
                                                      "total_vehicles", "avg_speed"]


def test_hourly_report_of_no_files_is_empty(spark, scratch):
    from roadflow.plans import window_log as jobs

    out = os.path.join(scratch, "report")
    report = jobs.hourly_volume_report(spark, scratch, output=out, pattern=os.path.join(scratch, "none-*.parquet"))
    assert report.count() == 0 and report.columns == ["sensor_id", "hour", "total_vehicles"]
    assert os.path.isdir(out)


def test_non_finite_speeds_are_bare_json_numbers(spark):
    rows = [("A", D(2025, 1, 1), 1, float("nan")), ("B", D(2025, 1, 1), 2, float("-inf")), ("C", None, None, 2.5)]
    readings = spark.createDataFrame(rows, "sensor_id string, timestamp timestamp, vehicle_count int, avg_speed double")
    values = [r.value for r in encode_readings(readings).collect()]
    assert values[0].endswith('"avg_speed":NaN}') and values[1].endswith('"avg_speed":-Infinity}')
    parsed = [json.loads(v) for v in values]
    assert parsed[0]["avg_speed"] != parsed[0]["avg_speed"] and parsed[2] == {"sensor_id": "C", "avg_speed": 2.5}
    decoded = ops.decode_messages(encode_readings(readings).selectExpr("CAST(value AS BINARY) AS value"), keep=())
    back = decoded.orderBy("sensor_id").collect()
    assert back[0].avg_speed != back[0].avg_speed and back[1].avg_speed == float("-inf")
    log = spark.createDataFrame([(D(2025, 1, 1), D(2025, 1, 1, 0, 5), "x", 1, float("nan"), 1)], WINDOW_LOG_SCHEMA)
    record = json.loads(ops.export_records(log).first().record)
    assert record["avg_speed"] != record["avg_speed"]
