"""Column helpers: time parsing, number text and labels."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F, types as T

from roadflow.functions import congestion_level, fixed, is_critical, parse_event_time, status_label


def _one_col(spark, values, dtype):
    """A one-column table of values made up for the test."""
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", dtype)]))


def test_parse_event_time_accepts_iso_forms_and_nulls_the_rest(spark):
    cases = {
        "2025-01-01T00:00:00": dt.datetime(2025, 1, 1),
        "2025-01-01 00:00:00": dt.datetime(2025, 1, 1),
        "2025-01-01T00:00:00.123456": dt.datetime(2025, 1, 1, 0, 0, 0, 123456),
        "2025-01-01T00:00:00.5": dt.datetime(2025, 1, 1, 0, 0, 0, 500000),
        "2025-01-01T05:30:00+05:30": dt.datetime(2025, 1, 1),
        "2024-12-31T20:00:00-04:00": dt.datetime(2025, 1, 1),
        "2025-01-01T00:00:00Z": dt.datetime(2025, 1, 1),
        "2025-01-01 00:00:00.25Z": dt.datetime(2025, 1, 1, 0, 0, 0, 250000),
        "soon": None, "": None, "n/a": None, "1772409600": None, "03/02/2026 08:15": None,
        "2025-02-30T00:00:00": None, "2025-13-01T00:00:00": None, "2025-01-01T24:00:00": None,
        "2025-01-01T00:00:00.1234567": None, "2025-01-01": None, "2025-01-01T00:00": None,
        "2025-01-01T00:00:00+0530": None, " 2025-01-01T00:00:00": None,
    }
    df = _one_col(spark, list(cases) + [None], T.StringType())
    got = {r["x"]: r["t"] for r in df.select("x", parse_event_time("x").alias("t")).collect()}
    for text, want in cases.items():
        assert got[text] == want, text
    assert got[None] is None


def test_parse_event_time_does_not_depend_on_the_session_zone(spark):
    df = _one_col(spark, ["2025-01-01T00:00:00"], T.StringType())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        micros = df.select(F.unix_micros(parse_event_time("x")).alias("m")).first()["m"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def _exact_fixed(x: float, digits: int) -> str:
    q = Decimal(1).scaleb(-digits)
    return str(Decimal(x).quantize(q, rounding=ROUND_HALF_UP))


def test_fixed_rounds_the_exact_binary_value_halves_away_from_zero(spark):
    rng = random.Random(7)
    values = [i / 1000 for i in range(0, 60001, 7)]
    values += [-v for v in values[:500]]
    values += [i / 4 for i in range(-40, 400)] + [i / 8 for i in range(-40, 400)]
    values += [round(rng.uniform(-1, 600), rng.randint(0, 4)) for _ in range(3000)]
    values += [9.95, 0.25, 9.96, 29.96, 0.35, 0.45, 1.005, 2.675, 1234567.25, 1e15 + 0.5]
    df = _one_col(spark, values, T.DoubleType())
    rows = df.select("x", fixed("x", 1).alias("one"), fixed("x", 2).alias("two")).collect()
    for r in rows:
        assert r["one"] == _exact_fixed(r["x"], 1), (r["x"], r["one"])
        assert r["two"] == _exact_fixed(r["x"], 2), (r["x"], r["two"])


def test_fixed_special_values(spark):
    df = _one_col(spark, [float("nan"), None, 9.95, 0.25, 35.0], T.DoubleType())
    got = [r[0] for r in df.select(fixed("x", 1)).collect()]
    assert got == ["NaN", None, "9.9", "0.3", "35.0"]


def test_labels_at_the_thresholds(spark):
    # speed, alert, status, level, status of the speed rounded to one decimal
    cases = [
        (0.25, True, "Critical", "CRITICAL", "Critical"),
        (9.95, True, "Critical", "CRITICAL", "Critical"),
        (9.96, True, "Critical", "CRITICAL", "Congested"),
        (10.0, False, "Congested", "MODERATE", "Congested"),
        (20.0, False, "Congested", "NORMAL", "Congested"),
        (29.96, False, "Congested", "NORMAL", "Normal"),
        (30.0, False, "Normal", "NORMAL", "Normal"),
        (-1.0, True, "Critical", "CRITICAL", "Critical"),
        (None, False, None, None, None),
        (float("nan"), False, None, None, None),
    ]
    df = _one_col(spark, [c[0] for c in cases], T.DoubleType())
    rows = df.select(is_critical("x").alias("a"), status_label("x").alias("s"), congestion_level("x").alias("c"),
                     status_label(fixed("x", 1).try_cast("double")).alias("r")).collect()
    for case, row in zip(cases, rows):
        assert (row["a"], row["s"], row["c"], row["r"]) == case[1:], case


def test_only_one_whole_object_is_a_reading(spark):
    from roadflow.operators.decode import decode_messages

    good = '{"sensor_id": "A", "timestamp": "2026-03-02T08:15:00", "vehicle_count": 3, "avg_speed": 35}'
    values = [good, good + " junk", good + good, good + "," + good, '{"sensor_id": NaN}', '{"timestamp": "2026-03-02T08:15:00\\n"}',
              ' {"sensor_id": "B", "vehicle_count": "7", "avg_speed": NaN} ', "[]", "", None]
    rows = decode_messages(spark.createDataFrame(list(enumerate(values)), "msg_id long, value string")).orderBy("msg_id").collect()
    assert (rows[0].sensor_id, rows[0].vehicle_count, rows[0].avg_speed) == ("A", 3, 35.0) and rows[0].timestamp is not None
    assert (rows[6].sensor_id, rows[6].vehicle_count) == ("B", None) and rows[6].avg_speed != rows[6].avg_speed
    for i in (1, 2, 3, 4, 5, 7, 8, 9):
        assert rows[i][1:] == (None,) * 4


def test_doubles_are_searched_without_exponents(spark):
    from roadflow.functions.text import search_text

    values = [0.0005, 12345678.5, 10000000.0, 35.0, -0.00025, 1.25e-12, -2e-300, 1e19, -1.5e21, 12345678901.25, float("inf"), float("nan"), None]
    rows = spark.createDataFrame(list(enumerate(values)), "i int, x double").orderBy("i").select(search_text("x", True).alias("t")).collect()
    assert [r.t for r in rows] == ["0.0005", "12345678.5", "10000000.0", "35.0", "-0.00025", "0.00000000000125", "-0." + "0" * 299 + "2",
                                   "1" + "0" * 19 + ".0", "-15" + "0" * 20 + ".0", "12345678901.25", "Infinity", "NaN", None]
