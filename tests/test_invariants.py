"""Laws that tie the jobs together, checked on the test tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from roadflow import operators as ops
from roadflow.plans import window_log
from roadflow.sources.files import read_windows
from tests.conftest import data_dir


def test_hourly_totals_add_up_to_current_window_totals(spark):
    root = data_dir("odd")
    hourly = window_log.hourly_volume_all_revisions(spark, root).agg(F.sum("total_vehicles")).first()[0]
    log = spark.read.parquet(f"{root}/window_log.parquet").where("sensor_id IS NOT NULL")
    assert hourly == log.agg(F.sum("total_vehicles")).first()[0]
    current = ops.current_windows(spark.read.parquet(f"{root}/window_log.parquet")).where("sensor_id IS NOT NULL")
    resolved = ops.hourly_volume(current).agg(F.sum("total_vehicles")).first()[0]
    assert resolved == current.agg(F.sum("total_vehicles")).first()[0]


def test_histogram_counts_every_value(spark):
    root = data_dir("odd")
    log = spark.read.parquet(f"{root}/window_log.parquet")
    total = window_log.value_histogram(spark, root).agg(F.sum("frequency")).first()[0]
    assert total == ops.numeric_values(log, "avg_speed").count()


def test_congestion_counts_add_up_per_sensor(spark):
    root = data_dir("odd")
    by_hour = window_log.congestion_by_hour(spark, root).groupBy("sensor_id").agg(F.sum("windows").alias("n"))
    current = window_log.current_windows(spark, root).where("sensor_id IS NOT NULL").groupBy("sensor_id").count()
    assert by_hour.join(current, "sensor_id").where("n != count").count() == 0
    assert by_hour.count() == current.count()
