"""Event-time parsing and time text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: ISO-8601 date-time accepted on the wire: date, ``T`` or a space, time, an
#: optional fraction of up to six digits and an optional zone (``Z`` or ``+hh:mm``).
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
ZONE_SUFFIX_PATTERN = r"(Z|[+-]\d{2}:\d{2})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text) -> Column:
    """Parse wire time text into a TIMESTAMP, or null.

    Accepts ``2026-03-02T08:15:00``, a space instead of ``T``, a fraction of up to
    six digits and an optional zone, which is converted to UTC; text without a
    zone is UTC. Anything else (``soon``, empty text, bare epoch digits, other
    layouts, impossible dates) gives null and never an error.
    """
    text = _col(text)
    zoned = F.when(text.rlike(ZONE_SUFFIX_PATTERN), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATETIME_PATTERN), zoned.try_cast("timestamp"))


def hour_of_day(ts) -> Column:
    """Hour of day 0-23 of a timestamp in the session zone (UTC in roadflow jobs)."""
    return F.hour(_col(ts)).cast("int")


def day_of(ts) -> Column:
    """Calendar date of a timestamp in the session zone (UTC in roadflow jobs)."""
    return F.to_date(_col(ts))


def clock_text(ts) -> Column:
    """``HH:mm:ss`` of a timestamp."""
    return F.date_format(_col(ts), "HH:mm:ss")


def period(start, end) -> Column:
    """Label of a window: ``start time - end time``."""
    return F.concat_ws(" - ", clock_text(start), clock_text(end))


def day_label(ts) -> Column:
    """Date-only label of a timestamp, ``yyyy-MM-dd``."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def seconds_text(ts) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")
