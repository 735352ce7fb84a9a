"""Structured Streaming jobs: the live window job, the append job, alerts and the window-log upsert."""

from roadflow.streaming.alerts import alerts, start_alerts_to_files, start_alerts_to_topic
from roadflow.streaming.alerts_and_sums import read_outputs, start_alerts_and_sums
from roadflow.streaming.upsert import merge_batch, read_window_table, start_upsert
from roadflow.streaming.window_job import (ROCKSDB_STATE, fan_out, readings_stream, start_append_job, start_window_job,
                                           windowed)

__all__ = [
    "alerts", "start_alerts_to_files", "start_alerts_to_topic",
    "merge_batch", "read_window_table", "start_upsert", "fan_out", "readings_stream",
    "start_append_job", "start_window_job", "windowed", "start_alerts_and_sums", "read_outputs", "ROCKSDB_STATE",
]
