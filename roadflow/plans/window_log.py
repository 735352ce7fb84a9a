"""Jobs over the stored window log: reports, the status board and the table explorer.

The log is the append-only store of an update-mode window aggregate, so a
window appears once per micro-batch that changed it. Jobs that report on
windows first resolve it to current windows (the newest revision of each
sensor and window); the ``*_all_revisions`` jobs add up every stored row,
revisions and repeats included, as reports that skip the resolution do.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadflow import operators as ops
from roadflow.schemas import HOURLY_SCHEMA, SUMMARY_SCHEMA, WINDOW_LOG_COLUMNS, WINDOW_LOG_SCHEMA
from roadflow.session import checkpoint_root, scratch_path, use_utc
from roadflow.sources import files
from roadflow.sources.tables import WINDOW_LOG, WIRE_READINGS, read_table, table_path

#: Table explorer defaults.
SEARCH_TERM = "central"
PAGE_NUMBER = 3
PAGE_SIZE = 20
SERIES_POINTS = 100
HISTOGRAM_BINS = 10


def _log(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, WINDOW_LOG)


def _current(spark: SparkSession, root: str) -> DataFrame:
    return ops.current_windows(_log(spark, root))


# --- revisions -------------------------------------------------------------

def current_windows(spark: SparkSession, root: str) -> DataFrame:
    """One current row per (sensor_id, window_start): the revision with the largest batch_id."""
    return _current(spark, root)


# --- reports ---------------------------------------------------------------

def peak_hour_report(spark: SparkSession, root: str, output: str | None = None, show: bool = True) -> DataFrame:
    """Daily report job: each sensor's busiest hour of day, written as one CSV report.

    Checks the dataset (exists, holds Parquet, has ``sensor_id``, ``window_start``
    and ``total_vehicles``), reads sensor ids as text even from partition
    folders, resolves revisions, finds each sensor's peak hour (earliest hour on
    a tie), writes the CSV ordered by sensor as the newest run under ``output``
    and shows its first five rows. Returns the written report.
    """
    use_utc(spark)
    windows = files.read_windows(spark, table_path(root, WINDOW_LOG))
    report = ops.peak_hour(ops.hourly_volume(ops.current_windows(windows)))
    output = output or scratch_path(spark, "peak_hour_report")
    files.write_csv_report(report, output, order_by=("sensor_id",))
    written = files.read_csv_report(spark, output, HOURLY_SCHEMA)
    if show:
        ops.report_head(written).show(truncate=False)
    return written


def hourly_volume_report(spark: SparkSession, root: str, output: str | None = None,
                         pattern: str | None = None) -> DataFrame:
    """Report job: vehicles per sensor and hour of day over all current windows, as one CSV report.

    Reads every top-level Parquet file matching ``pattern`` (no match gives an
    empty report), resolves revisions, and writes the CSV ordered by sensor and
    hour as the newest run under ``output``. Returns the written report.
    """
    use_utc(spark)
    windows = files.read_window_files(spark, pattern or table_path(root, WINDOW_LOG))
    report = ops.hourly_volume(ops.current_windows(windows))
    output = output or scratch_path(spark, "hourly_volume_report")
    files.write_csv_report(report, output, order_by=("sensor_id", "hour"))
    return files.read_csv_report(spark, output, HOURLY_SCHEMA)


def sensor_summary_report(spark: SparkSession, root: str, report_date: _dt.date | None = None,
                          output: str | None = None, extract: DataFrame | None = None) -> DataFrame:
    """Summary report job: per sensor, vehicles, mean window speed and critical windows, dated.

    ``extract`` is the window columns with ``batch_id`` read from the window
    table (see ``roadflow.sources.jdbc.window_extract_sql``); by default the
    stored log.
    Fails on an empty extract; writes one CSV report, the newest run under ``output``.
    Returns the written report.
    """
    use_utc(spark)
    if extract is None:
        extract = _log(spark, root)
    files.require_rows(extract)
    report = ops.sensor_summary(ops.current_windows(extract), report_date)
    output = output or scratch_path(spark, "sensor_summary_report")
    files.write_csv_report(report, output, order_by=("sensor_id",))
    return files.read_csv_report(spark, output, SUMMARY_SCHEMA)


def peak_hour_all_revisions(spark: SparkSession, root: str) -> DataFrame:
    """The peak-hour report without resolving revisions: every stored row counts, revisions and repeats included."""
    return ops.peak_hour(ops.hourly_volume(_log(spark, root)))


def hourly_volume_all_revisions(spark: SparkSession, root: str) -> DataFrame:
    """The hourly volume report without resolving revisions: over every stored row."""
    return ops.hourly_volume(_log(spark, root))


def sensor_summary_all_revisions(spark: SparkSession, root: str, report_date: _dt.date | None = None) -> DataFrame:
    """The sensor summary without resolving revisions: over every stored row."""
    return ops.sensor_summary(_log(spark, root), report_date)


def daily_peak_hours(spark: SparkSession, root: str) -> DataFrame:
    """Busiest hour of each sensor on each UTC day, over current windows."""
    return ops.daily_peak_hours(_current(spark, root))


def sensor_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and UTC day: windows, vehicles, mean window speed and critical windows."""
    return ops.sensor_daily_summary(_current(spark, root))


def congestion_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Current windows per sensor, hour of day and congestion level."""
    return ops.congestion_by_hour(_current(spark, root))


def congestion_levels(spark: SparkSession, root: str) -> DataFrame:
    """Each current window with the summary report's congestion level."""
    return ops.congestion_levels(_current(spark, root))


# --- status board ----------------------------------------------------------

def status_board(spark: SparkSession, root: str, export: str | None = None,
                 table: DataFrame | None = None) -> dict[str, DataFrame]:
    """Status board job: read the window table once, export it, and derive the board.

    ``table`` is the whole window table (for example ``roadflow.sources.jdbc.read_table``);
    by default the stored log. A table passed in is read once into the shared checkpoint
    folder; the stored log is read column by column where it lies. It feeds the JSON-lines export and every board view: ``kpis``,
    ``latest_status``, ``status_history``, ``sensor_names`` and ``critical_details``.
    """
    use_utc(spark)
    if table is None:
        table = _log(spark, root)
    else:
        checkpoint_root(spark)
        table = table.checkpoint()
    export = export or scratch_path(spark, "status_export")
    files.write_json_lines(ops.export_records(table), export)
    current = ops.current_windows(table)
    return {
        "table": table,
        "kpis": ops.board_kpis(current),
        "latest_status": ops.latest_status(table),
        "status_history": ops.status_history(current, ops.windows_per_start(table)),
        "sensor_names": ops.sensor_names(table),
        "critical_details": ops.critical_details(current),
    }


def status_board_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The board's headline figures over current windows, with the alert flag (runs the board job)."""
    return status_board(spark, root)["kpis"]


def status_kpis_all_rows(spark: SparkSession, root: str) -> DataFrame:
    """The headline figures counted over every stored row, revisions included (the board's first count)."""
    return ops.board_kpis(_log(spark, root))


def latest_status(spark: SparkSession, root: str) -> DataFrame:
    """Current status per sensor: latest window, vehicles, speed text and status of the raw speed."""
    return ops.latest_status(_log(spark, root))


def latest_status_cards(spark: SparkSession, root: str) -> DataFrame:
    """Status cards as shown: the status comes from the speed rounded to one decimal."""
    return ops.latest_status(_log(spark, root), rounded=True)


def status_history(spark: SparkSession, root: str) -> DataFrame:
    """Every current window, oldest first and numbered, with speed text, status and period."""
    log = _log(spark, root)
    return ops.status_history(ops.current_windows(log), ops.windows_per_start(log))


def critical_windows(spark: SparkSession, root: str) -> DataFrame:
    """Current windows slower than 10 km/h with sensor, start and speed text."""
    return ops.critical_windows(_current(spark, root))


def sensor_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sensors with the start of their first window."""
    return ops.sensor_first_seen(_log(spark, root))


def sensor_names(spark: SparkSession, root: str) -> DataFrame:
    """All sensor names in order of first appearance, as one text."""
    return ops.sensor_names(_log(spark, root))


def critical_details(spark: SparkSession, root: str) -> DataFrame:
    """Every critical current window as ``NAME (S km/h)``, or ``No critical traffic``."""
    return ops.critical_details(_current(spark, root))


def critical_details_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Each day's critical current windows as ``NAME (S km/h)``, or ``No critical traffic``."""
    return ops.critical_details_per_day(_current(spark, root))


def congestion_episodes(spark: SparkSession, root: str) -> DataFrame:
    """How long critical traffic lasts: each unbroken run of critical current windows per sensor."""
    return ops.congestion_episodes(_current(spark, root))


def sensor_gaps(spark: SparkSession, root: str, minutes: int = 10) -> DataFrame:
    """Silent sensors: runs of missing windows longer than the stream's lateness allowance."""
    return ops.sensor_gaps(_log(spark, root), minutes)


def status_export_records(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The whole window table as JSON records, written as JSON lines; returns the written records."""
    log = _log(spark, root)
    output = output or scratch_path(spark, "status_export_records")
    files.write_json_lines(ops.export_records(log), output)
    return spark.read.text(output).withColumnRenamed("value", "record")


# --- table explorer --------------------------------------------------------

def _log_order():
    """Explorer order after window_start: sensor (nulls last), then batch."""
    return [F.col("sensor_id").asc_nulls_last(), F.col("batch_id").asc()]


def search_rows(spark: SparkSession, root: str, term: str = SEARCH_TERM) -> DataFrame:
    """Stored rows where any column's text contains ``term``, ignoring case."""
    return ops.search(_log(spark, root), term)


def column_roles(spark: SparkSession, root: str) -> DataFrame:
    """Measure and time columns of the landed readings, with the default of each."""
    use_utc(spark)
    return ops.column_roles(read_table(spark, root, WIRE_READINGS))


def column_profile(spark: SparkSession, root: str, column: str = "total_vehicles") -> DataFrame:
    """Summary cards over the stored log: records, data points, mean and peak of ``column``."""
    return ops.profile(_log(spark, root), column)


def value_histogram(spark: SparkSession, root: str, column: str = "avg_speed",
                    bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of ``column`` over the stored log."""
    return ops.histogram(_log(spark, root), column, bins)


def earliest_time_series(spark: SparkSession, root: str, n: int = SERIES_POINTS) -> DataFrame:
    """The earliest ``n`` vehicle totals over time, across all sensors."""
    series = ops.time_series(_log(spark, root), "window_start", "total_vehicles", n,
                             tie_break=(*_log_order(), F.col("total_vehicles").asc_nulls_last()))
    return series.select("point", "window_start", "sensor_id", "value")


def page_rows(spark: SparkSession, root: str, number: int = PAGE_NUMBER, size: int = PAGE_SIZE) -> DataFrame:
    """One page of stored rows ordered by window start, sensor and batch; the page number is clamped."""
    shown = ops.page(_log(spark, root), "window_start", _log_order(), number, size)
    return shown.select("row_no", "page", *WINDOW_LOG_COLUMNS)


def format_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every stored row with each cell as display text."""
    return ops.format_cells(_log(spark, root))


# --- storage round trips ---------------------------------------------------

def partitioned_windows_roundtrip(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Append the log to Parquet partitioned by sensor, then read it back with the log schema imposed."""
    log = _log(spark, root)
    folder = folder or scratch_path(spark, "partitioned_windows")
    files.append_windows(log, folder)
    return files.read_windows(spark, folder, WINDOW_LOG_SCHEMA)
