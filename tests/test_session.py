"""Session conventions and connector options that need no running service."""

from __future__ import annotations

import datetime as dt

from roadflow.session import checkpoint_root, scratch_path, use_utc
from roadflow.sources.jdbc import table_read_options
from roadflow.sources.kafka import PRODUCER_OPTIONS


def test_scratch_paths_live_under_the_session_checkpoint_folder(spark):
    setting = spark.conf.get("spark.checkpoint.dir")
    root = checkpoint_root(spark)
    assert root.replace("file:", "").startswith(setting.replace("file:", ""))
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b and a.startswith(setting.replace("file:", "")) and "/roadflow/job-" in a


def test_use_utc_sets_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    use_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_table_reads_split_by_window_start():
    lo, hi = dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 5)
    opts = table_read_options("jdbc:postgresql://db/traffic", "traffic_aggregates", "window_start", lo, hi, 16)
    assert opts == {"url": "jdbc:postgresql://db/traffic", "dbtable": "traffic_aggregates",
                    "partitionColumn": "window_start", "lowerBound": "2026-03-02 00:00:00",
                    "upperBound": "2026-03-05 00:00:00", "numPartitions": "16"}
    assert "partitionColumn" not in table_read_options("u", "t", "window_start", None, None, 16)
    assert "partitionColumn" not in table_read_options("u", "t", "window_start", lo, lo, 16)


def test_producer_settings():
    assert PRODUCER_OPTIONS == {"kafka.acks": "all", "kafka.retries": "5", "kafka.linger.ms": "50"}
