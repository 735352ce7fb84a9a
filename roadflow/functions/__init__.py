"""Column helpers: time parsing, labels, number text and JSON."""

from roadflow.functions.json import (ALERT_TIME_FORMAT, WIRE_JSON_OPTIONS, WIRE_TIME_FORMAT, bare_non_finite,
                                     message_text, parse_wire, to_json_object, wire_reading, wire_sensor_id, wire_speed)
from roadflow.functions.labels import (CONGESTED_BELOW, CRITICAL_BELOW, MODERATE_BELOW, congestion_level,
                                       is_critical, status_label)
from roadflow.functions.text import fixed, fixed_integer, search_text
from roadflow.functions.time import (ISO_DATETIME_PATTERN, clock_text, day_label, day_of, hour_of_day,
                                     parse_event_time, period, seconds_text)

__all__ = [
    "ALERT_TIME_FORMAT", "WIRE_JSON_OPTIONS", "WIRE_TIME_FORMAT", "bare_non_finite",
    "message_text", "parse_wire", "wire_reading", "wire_sensor_id", "wire_speed", "to_json_object",
    "CONGESTED_BELOW", "CRITICAL_BELOW", "MODERATE_BELOW", "congestion_level", "is_critical", "status_label",
    "fixed", "fixed_integer", "search_text", "ISO_DATETIME_PATTERN", "clock_text", "day_label", "day_of",
    "hour_of_day", "parse_event_time", "period", "seconds_text",
]
