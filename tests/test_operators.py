"""Operators on small tables built here, with odd rows: window edges, ties, nulls, paging, search."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import Row, functions as F, types as T

from roadflow import operators as ops
from roadflow.schemas import READING_SCHEMA, WINDOW_LOG_SCHEMA

D = dt.datetime


def readings(spark, rows):
    """Readings built from rows made up for the test."""
    return spark.createDataFrame(rows, READING_SCHEMA)


def log(spark, rows):
    """Window-log rows, made up for the test, from (sensor, start, total, speed, batch)."""
    full = [(start, start + dt.timedelta(minutes=5), sid, tot, spd, b) for sid, start, tot, spd, b in rows]
    return spark.createDataFrame(full, WINDOW_LOG_SCHEMA)


def test_window_edges_and_nulls(spark):
    day = D(2025, 1, 1)
    rows = [
        ("A", day, 10, 40.0), ("A", D(2025, 1, 1, 0, 4, 59, 999999), 20, 20.0),
        ("A", D(2025, 1, 1, 0, 5), 30, 8.0), ("A", D(2025, 1, 1, 0, 6), None, 10.0),
        ("B", D(2025, 1, 1, 0, 1), 5, None), ("B", D(2025, 1, 1, 0, 7), None, None),
        (None, D(2025, 1, 1, 0, 2), 7, 30.0), ("A", None, 9, 5.0),
    ]
    df = readings(spark, rows)
    sums = {(r.sensor_id, r.window_start.minute): (r.total_vehicles, r.avg_speed)
            for r in ops.window_stats(df, measure="sum").collect()}
    counts = {(r.sensor_id, r.window_start.minute): r.total_vehicles
              for r in ops.window_stats(df, measure="count").collect()}
    assert sums == {("A", 0): (30, 30.0), ("A", 5): (30, 9.0), ("B", 0): (5, None), ("B", 5): (None, None),
                    (None, 0): (7, 30.0)}
    assert counts == {("A", 0): 2, ("A", 5): 1, ("B", 0): 1, ("B", 5): 0, (None, 0): 1}


def test_window_mean_keeps_nan(spark):
    df = readings(spark, [("A", D(2025, 1, 1), 1, float("nan")), ("A", D(2025, 1, 1, 0, 1), 1, 10.0)])
    r = ops.window_stats(df).first()
    assert r.avg_speed != r.avg_speed


def test_current_windows_keeps_newest_revision_and_collapses_repeats(spark):
    t = D(2025, 1, 1)
    df = log(spark, [("A", t, 1, 10.0, 1), ("A", t, 3, 12.0, 3), ("A", t, 3, 12.0, 3), ("A", t, 2, 11.0, 2),
                     (None, t, 5, 5.0, 1), (None, t, 6, 6.0, 4), ("a", t, 9, 9.0, 1), (" A", t, 8, 8.0, 1)])
    got = sorted((r.sensor_id or "", r.total_vehicles, r.batch_id) for r in ops.current_windows(df).collect())
    assert got == [("", 6, 4), (" A", 8, 1), ("A", 3, 3), ("a", 9, 1)]


def test_peak_hour_ties_pooled_days_null_sums_and_null_keys(spark):
    df = log(spark, [
        ("A", D(2025, 1, 1, 8), 60, 30.0, 1), ("A", D(2025, 1, 1, 8, 55), 40, 30.0, 1),
        ("A", D(2025, 1, 1, 17), 100, 30.0, 1),
        ("B", D(2025, 1, 1, 9), 30, 30.0, 1), ("B", D(2025, 1, 2, 9, 5), 30, 30.0, 1),
        ("B", D(2025, 1, 1, 23, 55), 50, 30.0, 1),
        ("C", D(2025, 1, 1, 3), None, 30.0, 1), ("C", D(2025, 1, 1, 7), None, 30.0, 1),
        (None, D(2025, 1, 1, 4), 999, 30.0, 1),
    ])
    got = {r.sensor_id: (r.hour, r.total_vehicles) for r in ops.peak_hour(ops.hourly_volume(df)).collect()}
    assert got == {"A": (8, 100), "B": (9, 60), "C": (3, 0)}


def test_board_kpis_example(spark):
    df = log(spark, [("A", D(2025, 1, 1, 0), 1, 8.0, 1), ("A", D(2025, 1, 1, 0, 5), 1, 35.0, 1),
                     ("B", D(2025, 1, 1, 0), 1, 9.0, 1), ("B", D(2025, 1, 1, 0, 5), 1, 7.0, 1)])
    r = ops.board_kpis(df).first()
    assert (r.window_rows, r.active_sensors, r.critical_rows, r.has_alert, r.critical_now) == (4, 2, 3, True, 1)


def test_board_kpis_on_an_empty_table(spark):
    r = ops.board_kpis(log(spark, [])).first()
    assert (r.window_rows, r.active_sensors, r.critical_rows, r.has_alert, r.critical_now) == (0, 0, 0, False, 0)


def test_critical_details_and_names(spark):
    df = log(spark, [("B", D(2025, 1, 1, 0, 5), 1, 9.95, 1), ("A", D(2025, 1, 1, 0, 5), 1, 0.25, 1),
                     (None, D(2025, 1, 1, 0, 5), 1, 1.0, 1), ("C", D(2025, 1, 3), 1, 5.0, 1),
                     ("Z", D(2024, 12, 31), 1, 50.0, 1), ("D", D(2025, 1, 1), 1, float("nan"), 1)])
    assert ops.critical_details(df).first().details == \
        "A (0.3 km/h), B (9.9 km/h), null (1.0 km/h), C (5.0 km/h)"
    assert ops.sensor_names(df).first().names == "Z, D, A, B, C"
    calm = log(spark, [("A", D(2025, 1, 1), 1, 50.0, 1)])
    assert ops.critical_details(calm).first().details == "No critical traffic"
    assert ops.sensor_names(log(spark, [])).first().names == ""


def test_histogram_bins(spark):
    df = spark.createDataFrame([(float(v),) for v in (0, 5, 10, 55, 99, 100)] + [(None,), (float("nan"),)], "x double")
    got = [r.frequency for r in ops.histogram(df, "x").orderBy("bin").collect()]
    assert got == [2, 1, 0, 0, 0, 1, 0, 0, 0, 2]
    flat = spark.createDataFrame([(5.0,), (5.0,), (5.0,)], "x double")
    rows = ops.histogram(flat, "x").orderBy("bin").collect()
    assert [r.frequency for r in rows] == [3] + [0] * 9
    assert rows[0].label == "5.0-5.0"
    assert ops.histogram(spark.createDataFrame([(None,)], "x double"), "x").count() == 0


def _numbered_brute(rows):
    return sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or "", r[2]))


def test_number_rows_matches_a_global_sort(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 30), rng.choice(["a", "b", "c", None]), i) for i in range(500)]
    df = spark.createDataFrame(rows, "w int, s string, b int")
    got = ops.number_rows(df, "w", [F.col("s").asc_nulls_last(), F.col("b")]).orderBy("row_no").collect()
    assert [r.row_no for r in got] == list(range(1, 501))
    assert [(r.w, r.s, r.b) for r in got] == _numbered_brute(rows)


@pytest.mark.parametrize("number,expected_page", [(0, 1), (1, 1), (2, 2), (3, 3), (9, 3)])
def test_page_clamps_the_page_number(spark, number, expected_page):
    rows = [(i // 4, "s", i) for i in range(45)]
    df = spark.createDataFrame(rows, "w int, s string, b int")
    got = ops.page(df, "w", [F.col("s").asc_nulls_last(), F.col("b")], number, 20).orderBy("row_no").collect()
    size = 5 if expected_page == 3 else 20
    assert [r.row_no for r in got] == list(range(1, size + 1))
    assert {r.page for r in got} == {expected_page}
    assert [r.b for r in got] == list(range((expected_page - 1) * 20, (expected_page - 1) * 20 + size))


def test_page_of_an_empty_table(spark):
    df = spark.createDataFrame([], "w int, s string, b int")
    assert ops.page(df, "w", [F.col("b")], 1, 20).count() == 0


def test_search_is_literal_and_case_free(spark):
    df = log(spark, [("JUNCTION_1", D(2025, 1, 1), 1, 35.0, 1), ("JX-CENTRAL-01", D(2025, 1, 1), 7, 12.5, 2),
                     ("50%", D(2025, 1, 1), 3, 1.0, 3), (None, D(2025, 1, 1), None, None, 4)])
    assert [r.sensor_id for r in ops.search(df, "junction_1").collect()] == ["JUNCTION_1"]
    assert [r.sensor_id for r in ops.search(df, "%").collect()] == ["50%"]
    assert [r.sensor_id for r in ops.search(df, "Central").collect()] == ["JX-CENTRAL-01"]
    assert ops.search(df, "").count() == 4
    assert [r.sensor_id for r in ops.search(df, "12.5").collect()] == ["JX-CENTRAL-01"]
    assert [r.sensor_id for r in ops.search(df, "35.0").collect()] == ["JUNCTION_1"]
    assert ops.search(df, "null").count() == 0


def test_column_roles_reads_every_row(spark):
    df = spark.createDataFrame(
        [("a", " 1.5e3 ", "2025-01-01 00:00:00", 1, D(2025, 1, 1), "x"),
         ("b", "-2", "2025-01-01T00:00:00Z", 2, None, None),
         ("c", None, None, 3, None, None)],
        "name string, num_text string, time_text string, n int, t timestamp, empty string")
    roles = {r.column_name: (r.position, r.role, r.is_default) for r in ops.column_roles(df).collect()}
    assert roles == {"name": (1, "other", False), "num_text": (2, "numeric", True),
                     "time_text": (3, "time", True), "n": (4, "numeric", False), "t": (5, "time", False),
                     "empty": (6, "other", False)}
    assert ops.numeric_columns(df) == ["num_text", "n"] and ops.time_columns(df) == ["time_text", "t"]
    junk = spark.createDataFrame([("2025-01-01 00:00:00",), ("soon",)], "t string")
    assert ops.column_roles(junk).first().role == "other"


def test_profile_and_format_cells(spark):
    df = log(spark, [("A", D(2025, 1, 1), 3, 9.95, 1), ("A", D(2025, 1, 1), None, float("nan"), 2),
                     (None, D(2025, 1, 1, 0, 0, 1), 4, None, 3)])
    p = ops.profile(df, "total_vehicles").first()
    assert (p.records, p.data_points, p.mean, p.peak) == (3, 18, 3.5, 4.0)
    cells = ops.format_cells(df).orderBy("batch_id").collect()
    assert tuple(cells[0]) == ("2025-01-01 00:00:00", "2025-01-01 00:05:00", "A", "3.00", "9.95", "1.00")
    assert tuple(cells[1])[3:] == ("-", "NaN", "2.00")
    assert tuple(cells[2])[:5] == ("2025-01-01 00:00:01", "2025-01-01 00:05:01", "-", "4.00", "-")


def test_time_series_takes_the_earliest_points(spark):
    rows = [("S%d" % (i % 3), D(2025, 1, 1) + dt.timedelta(minutes=5 * (i // 3)), i, 1.0, i) for i in range(30)]
    df = log(spark, rows)
    got = ops.time_series(df, "window_start", "total_vehicles", 7,
                          tie_break=(F.col("sensor_id").asc_nulls_last(), F.col("batch_id"))).orderBy("point").collect()
    assert [r.point for r in got] == list(range(1, 8))
    assert [r.value for r in got] == [0, 1, 2, 3, 4, 5, 6]


def _brute_late(rows):
    """rows: (arrival, event time, sensor); returns {sensor: (readings, late)}."""
    out, m = {}, None
    for arrival, ts, sensor in sorted(rows):
        end = ts - dt.timedelta(minutes=ts.minute % 5, seconds=ts.second, microseconds=ts.microsecond) \
            + dt.timedelta(minutes=5)
        late = m is not None and end <= m - dt.timedelta(minutes=10)
        n, k = out.get(sensor, (0, 0))
        out[sensor] = (n + 1, k + late)
        m = ts if m is None else max(m, ts)
    return out


def test_late_reading_audit_matches_a_sequential_scan(spark):
    rng = random.Random(11)
    base = D(2025, 1, 1)
    rows, arrival = [], base
    for i in range(400):
        arrival += dt.timedelta(seconds=rng.randint(1, 40))
        lag = rng.choice([0, 1, 2, 30, 600, 700, 1200, 5000])
        rows.append((arrival, arrival - dt.timedelta(seconds=lag), rng.choice(["A", "B", None])))
    df = spark.createDataFrame(
        [(a, 0, i, s, t, 1, 1.0) for i, (a, t, s) in enumerate(rows)] + [(base, 0, 999, "A", None, 1, 1.0)],
        "kafka_ts timestamp, kafka_partition int, kafka_offset bigint, sensor_id string, timestamp timestamp, "
        "vehicle_count int, avg_speed double")
    got = {r.sensor_id: (r.readings, r.late_readings) for r in ops.late_reading_audit(df).collect()}
    want = _brute_late(rows)
    assert got == want
    assert sum(k for _, k in want.values()) > 0


def test_validation_reasons_in_order(spark):
    # Made-up messages for the test, including malformed ones.
    values = {
        1: '{"sensor_id": "A", "timestamp": "2025-01-01T00:00:00", "vehicle_count": 3, "avg_speed": 4.5}',
        2: "not json", 3: "[]", 4: "null", 5: "", 6: "﻿{}", 7: '{"sensor_id": "A",',
        8: '{}', 9: '{"sensor_id": " \\t ", "timestamp": "2025-01-01T00:00:00"}',
        10: '{"sensor_id": "A", "timestamp": "soon", "vehicle_count": 1, "avg_speed": 1}',
        11: '{"sensor_id": "A", "timestamp": "2025-01-01T00:00:00", "vehicle_count": -1, "avg_speed": 1}',
        12: '{"sensor_id": "A", "timestamp": "2025-01-01T00:00:00", "vehicle_count": "7", "avg_speed": 1}',
        13: '{"sensor_id": "A", "timestamp": "2025-01-01T00:00:00", "vehicle_count": 1, "avg_speed": NaN}',
        14: '{"sensor_id": "A", "timestamp": "2025-01-01T00:00:00", "vehicle_count": 1, "avg_speed": -1.0}',
        15: '{"sensor_id": "\tjx\t", "timestamp": "2025-01-01 00:00:00", "vehicle_count": 0, "avg_speed": 0}',
        16: None,
    }
    df = spark.createDataFrame([(k, None if v is None else bytearray(v.encode())) for k, v in values.items()],
                               "msg_id bigint, value binary")
    got = {r.msg_id: r.reason for r in ops.validate_messages(df).collect()}
    assert got == {1: None, 2: "not_object", 3: "not_object", 4: "not_object", 5: "not_object", 6: "not_object",
                   7: "not_object", 8: "sensor_id", 9: "sensor_id", 10: "timestamp", 11: "vehicle_count",
                   12: "vehicle_count", 13: "avg_speed", 14: "avg_speed", 15: None, 16: "not_object"}


def test_decode_keeps_good_fields_and_ids_exactly(spark):
    # Made-up messages for the test.
    values = ['{"sensor_id": "\tjx-01\t", "timestamp": "2025-01-01T05:30:00+05:30", "vehicle_count": 3000000000,'
              ' "avg_speed": 5, "lane": 2}',
              '{"sensor_id":"B","vehicle_count":"7","avg_speed":NaN,"diag":"' + "x" * 5000 + '"}']
    df = spark.createDataFrame([(i, bytearray(v.encode())) for i, v in enumerate(values)], "msg_id bigint, value binary")
    a, b = ops.decode_messages(df).orderBy("msg_id").collect()
    assert (a.sensor_id, a.timestamp, a.vehicle_count, a.avg_speed) == ("\tjx-01\t", D(2025, 1, 1), None, 5.0)
    assert (b.sensor_id, b.timestamp, b.vehicle_count) == ("B", None, None) and b.avg_speed != b.avg_speed


def test_active_sensors_per_hour_is_close_to_exact(spark):
    rows = [(f"S{i % 137}", D(2025, 1, 1, i % 3), 1, 1.0) for i in range(3000)] + [(None, D(2025, 1, 1), 1, 1.0)]
    got = {r.hour_start.hour: r.active_sensors for r in ops.active_sensors_per_hour(readings(spark, rows)).collect()}
    exact = {h: len({i % 137 for i in range(3000) if i % 3 == h}) for h in range(3)}
    for h, n in exact.items():
        assert abs(got[h] - n) <= max(1, 0.05 * n)


def test_summaries_count_nan_and_null_speeds_as_not_critical(spark):
    df = log(spark, [("A", D(2025, 1, 1), 5, 9.0, 1), ("A", D(2025, 1, 1, 0, 5), None, None, 1),
                     ("A", D(2025, 1, 2), 5, float("nan"), 1), (None, D(2025, 1, 1), 5, 1.0, 1)])
    s = ops.sensor_summary(df, dt.date(2025, 2, 1)).collect()
    assert len(s) == 1 and s[0].total_vehicles == 10 and s[0].critical_count == 1
    assert s[0].report_date == dt.date(2025, 2, 1) and s[0].avg_speed != s[0].avg_speed
    daily = {r.report_day.day: (r.windows, r.total_vehicles, r.critical_count)
             for r in ops.sensor_daily_summary(df).collect()}
    assert daily == {1: (2, 5, 1), 2: (1, 5, 0)}


def test_report_helpers(spark):
    a = spark.createDataFrame([("B", 1, 5), ("A", 2, 7), (None, 0, 1)], "sensor_id string, hour int, total_vehicles bigint")
    b = spark.createDataFrame([("C", 3)], "sensor_id string, hour int")
    both = ops.concat(a, b, a)
    assert both.count() == 7 and both.where("total_vehicles IS NULL").count() == 1
    assert [r.sensor_id for r in ops.report_head(both, 3).collect()] == ["A", "A", "B"]
    flat = ops.flatten_window(spark.createDataFrame(
        [((D(2025, 1, 1), D(2025, 1, 1, 0, 5)), "A")], "window struct<start:timestamp,end:timestamp>, sensor_id string"))
    assert flat.columns == ["window_start", "window_end", "sensor_id"]


@pytest.mark.parametrize("number", [1, 2, 3, 4])
def test_page_through_a_bucket_of_copies(spark, number):
    rows = [(0, "a", 1)] * 3 + [(1, "b", 2)] * 50 + [(1, "a", 9)] + [(2, None, 3), (2, "c", 4)]
    df = spark.createDataFrame(rows, "w int, s string, b int")
    ordered = sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or "", r[2]))
    got = ops.page(df, "w", [F.col("s").asc_nulls_last(), F.col("b")], number, 20).orderBy("row_no").collect()
    shown = min(number, 3)
    want = ordered[(shown - 1) * 20:shown * 20]
    assert [(r.w, r.s, r.b) for r in got] == want
    assert {r.page for r in got} == {shown}
    assert [r.row_no for r in got] == list(range(1, len(want) + 1))


def test_late_reading_audit_of_an_arrival_burst(spark):
    burst = D(2025, 1, 1, 1)
    rows = [(burst, D(2025, 1, 1, 0, 0, 30) + dt.timedelta(seconds=7 * i), "A" if i % 3 else "B") for i in range(600)]
    df = spark.createDataFrame(
        [(a, 0, i, s, t, 1, 1.0) for i, (a, t, s) in enumerate(rows)],
        "kafka_ts timestamp, kafka_partition int, kafka_offset bigint, sensor_id string, timestamp timestamp, "
        "vehicle_count int, avg_speed double")
    got = {r.sensor_id: (r.readings, r.late_readings) for r in ops.late_reading_audit(df).collect()}
    out, m = {}, None
    for i, (_, ts, sensor) in enumerate(rows):
        end = ts.replace(second=0, microsecond=0) - dt.timedelta(minutes=ts.minute % 5) + dt.timedelta(minutes=5)
        late = m is not None and end <= m - dt.timedelta(minutes=10)
        n, k = out.get(sensor, (0, 0))
        out[sensor] = (n + 1, k + late)
        m = ts if m is None else max(m, ts)
    assert got == out


def test_decode_nulls_fields_of_the_wrong_json_type(spark):
    # Made-up messages for the test.
    values = ['{"sensor_id": 12, "avg_speed": "NaN"}', '{"sensor_id": "007", "avg_speed": "3.5"}',
              '{"sensor_id": true, "avg_speed": "Infinity"}', '{"sensor_id": {"a": 1}, "avg_speed": NaN}',
              '{"sensor_id": [1], "avg_speed": -Infinity}', '{"sensor_id": "12", "avg_speed": 1e3}']
    df = spark.createDataFrame([(i, bytearray(v.encode())) for i, v in enumerate(values)], "msg_id bigint, value binary")
    got = [(r.sensor_id, r.avg_speed) for r in ops.decode_messages(df).orderBy("msg_id").collect()]
    assert [g[0] for g in got] == [None, "007", None, None, None, "12"]
    speeds = [g[1] for g in got]
    assert speeds[0] is None and speeds[1] is None and speeds[2] is None
    assert speeds[3] != speeds[3] and speeds[4] == float("-inf") and speeds[5] == 1000.0
    reasons = {r.msg_id: r.reason for r in ops.validate_messages(df).collect()}
    assert reasons[0] == "sensor_id" and reasons[1] == "timestamp"


def test_messages_that_are_not_one_object_have_no_reading(spark):
    # Made-up messages for the test: an object with something behind it, before it or around it.
    whole = '{"sensor_id": "A}, {", "timestamp": "2025-01-01T00:00:00", "vehicle_count": 3, "avg_speed": 4.5}'
    broken = [whole + tail for tail in ("] junk", " junk", whole, "," + whole, ',"x":2', ',"x":{}', '],"x":[2', "}", ',"end":1}', "}}}")]
    broken += ["[" + whole + "]", "x" + whole, '{"reading":' + whole, whole[:-1]]
    good = [whole, f"\t {whole} \n", whole[:-1] + ', "n": {"m": {}}}']
    df = spark.createDataFrame([(i, bytearray(v.encode())) for i, v in enumerate(good + broken)], "msg_id bigint, value binary")
    decoded = ops.decode_messages(df).orderBy("msg_id").collect()
    assert [tuple(r)[1:] for r in decoded] == [("A}, {", D(2025, 1, 1), 3, 4.5)] * len(good) + [(None,) * 4] * len(broken)
    reasons = [r.reason for r in ops.validate_messages(df).orderBy("msg_id").collect()]
    assert reasons == [None] * len(good) + ["not_object"] * len(broken)


def test_field_types_are_those_of_the_message_not_of_nested_objects(spark):
    # Made-up messages for the test.
    values = ['{"sensor_id": 12, "avg_speed": "NaN", "last": {"sensor_id": "A", "avg_speed": NaN}}',
              '{"last": {"sensor_id": 12, "avg_speed": "NaN"}, "sensor_id": "12", "avg_speed": NaN}']
    df = spark.createDataFrame([(i, bytearray(v.encode())) for i, v in enumerate(values)], "msg_id bigint, value binary")
    nested, own = ops.decode_messages(df).orderBy("msg_id").collect()
    assert (nested.sensor_id, nested.avg_speed) == (None, None)
    assert own.sensor_id == "12" and own.avg_speed != own.avg_speed


def test_status_history_with_counted_starts(spark):
    t = D(2025, 1, 1)
    df = log(spark, [("B", t, 1, 5.0, 1), ("B", t, 2, 6.0, 2), ("A", t, 3, 7.0, 1), (None, t, 4, 8.0, 1),
                     ("A", t + dt.timedelta(minutes=5), 5, 9.0, 3), ("A", t + dt.timedelta(minutes=5), 5, 9.0, 3)])
    current = ops.current_windows(df)
    plain = [tuple(r) for r in ops.status_history(current).orderBy("row_no").collect()]
    counted = [tuple(r) for r in ops.status_history(current, ops.windows_per_start(df)).orderBy("row_no").collect()]
    assert plain == counted and [r[0] for r in plain] == [1, 2, 3, 4]
    assert [r[3] for r in plain] == ["A", "B", None, "A"]


def test_chains_of_retries_keep_their_first_message(spark):
    # payloads and times made up for the test
    sent = [("a", 0.0), ("a", 2.5), ("a", 5.5), ("a", 8.6), ("b", 2.5), (None, 1.0), (None, 1.0), ("c", None), ("c", None), ("d", 7.0), ("d", 7.0)]
    rows = spark.createDataFrame([(i, v, t) for i, (v, t) in enumerate(sent)], "msg_id long, value string, t double").select(
        "msg_id", F.encode("value", "utf-8").alias("value"), F.timestamp_micros((F.col("t") * 1_000_000).cast("long")).alias("kafka_ts"))
    assert sorted(r.msg_id for r in ops.without_repeats(rows, 3).collect()) == [0, 3, 4, 5, 6, 7, 8, 9]
    assert ops.without_repeats(rows.limit(0), 3).count() == 0


def test_a_gap_lasts_longer_than_the_threshold(spark):
    rows = spark.sql("""SELECT sensor_id, TIMESTAMP'2026-03-05 08:00:00' + make_interval(0, 0, 0, 0, 0, m) AS window_start
                        FROM VALUES ('a', 0), ('a', 20), ('a', 35), ('b', 45), ('b', 45), (NULL, 50), ('c', NULL) AS t(sensor_id, m)""")
    got = {(r.sensor_id, r.gap_start.minute, r.missing_windows, r.silent_now) for r in ops.sensor_gaps(rows).collect()}
    assert got == {("a", 5, 3, False), ("a", 40, 3, True)}
