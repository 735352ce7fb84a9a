"""Physical plans: no Python evaluation, pruned scans, and limits before shuffles."""

from __future__ import annotations

import pytest

from roadflow.plans import messages, readings, window_log
from tests.conftest import data_dir

LAZY_JOBS = {
    **{n: getattr(window_log, n) for n in (
        "current_windows", "peak_hour_all_revisions", "hourly_volume_all_revisions", "sensor_summary_all_revisions",
        "daily_peak_hours", "sensor_daily_summary", "congestion_by_hour", "congestion_levels", "status_kpis_all_rows",
        "latest_status", "latest_status_cards", "status_history", "critical_windows", "sensor_first_seen",
        "sensor_names", "critical_details", "search_rows", "column_roles", "column_profile", "value_histogram",
        "earliest_time_series", "page_rows", "format_cells")},
    **{n: getattr(readings, n) for n in (
        "parse_event_time", "window_sums", "window_counts", "critical_readings", "readings_peak_hour",
        "publish_readings")},
    **{n: getattr(messages, n) for n in ("decode_messages", "approx_active_sensors", "message_peak_hour")},
}

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(LAZY_JOBS))
def test_no_python_in_the_plan(spark, name):
    plan = plan_of(LAZY_JOBS[name](spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scans_read_only_the_columns_used(spark):
    plan = plan_of(window_log.peak_hour_all_revisions(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<window_start:timestamp,sensor_id:string,total_vehicles:bigint>" in plan
    assert "PushedFilters: [IsNotNull(sensor_id)]" in plan
    plan = plan_of(window_log.column_profile(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<total_vehicles:bigint>" in plan


def test_top_one_per_group_is_limited_before_the_shuffle(spark):
    plan = plan_of(window_log.current_windows(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_decoding_runs_once_per_message(spark):
    plan = plan_of(messages.message_peak_hour(spark, data_dir("sf0.001")))
    assert plan.count("from_json(ArrayType") == 1, plan
