"""DataFrame -> DataFrame building blocks."""

from roadflow.operators.decode import critical_readings, decode_messages, with_event_time
from roadflow.operators.explore import (column_roles, format_cells, histogram, numeric_columns, numeric_values,
                                        profile, search, time_columns, time_series)
from roadflow.operators.messages import (active_sensors_per_hour, late_reading_audit, repeats_per_day, validate_messages,
                                         without_repeats)
from roadflow.operators.ordering import first_rows, number_rows, page
from roadflow.operators.reports import (by_sensor, concat, congestion_by_hour, congestion_levels, daily_peak_hours,
                                        hourly_volume, peak_hour, report_head, sensor_daily_summary, sensor_summary)
from roadflow.operators.status import (board_kpis, congestion_episodes, critical_details, critical_details_per_day,
                                       critical_windows, export_records,
                                       latest_per_sensor, latest_status, sensor_first_seen, sensor_gaps, sensor_names,
                                       status_history, windows_per_start)
from roadflow.operators.windows import (compact_revisions, compare_with_rebuilt, current_windows, flatten_window,
                                         removed_per_day, window_stats)

__all__ = [
    "critical_readings", "decode_messages", "with_event_time", "column_roles", "format_cells", "histogram",
    "numeric_values", "profile", "search", "time_series", "numeric_columns", "time_columns",
    "active_sensors_per_hour", "late_reading_audit", "validate_messages", "first_rows", "number_rows", "page",
    "congestion_by_hour", "congestion_levels", "daily_peak_hours", "hourly_volume", "peak_hour",
    "sensor_daily_summary", "sensor_summary", "board_kpis", "congestion_episodes", "critical_details",
    "critical_details_per_day", "critical_windows",
    "export_records", "latest_per_sensor", "latest_status", "sensor_first_seen", "sensor_names", "status_history",
    "windows_per_start", "current_windows", "window_stats", "flatten_window", "by_sensor", "concat", "report_head",
    "compact_revisions", "compare_with_rebuilt", "removed_per_day", "repeats_per_day", "sensor_gaps", "without_repeats",
]
