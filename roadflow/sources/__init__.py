"""Readers and writers: table folders, window datasets, reports, a database, and topics."""

from roadflow.sources.files import (append_windows, read_csv_report, read_window_files, read_windows,
                                    read_written_windows,
                                    require_columns, require_dataset, require_rows, write_csv_report,
                                    write_json_lines)
from roadflow.sources.tables import ROAD_MESSAGES, WINDOW_LOG, WIRE_READINGS, read_table, table_path

__all__ = [
    "append_windows", "read_csv_report", "read_window_files", "read_windows", "read_written_windows", "require_columns",
    "require_dataset", "require_rows", "write_csv_report", "write_json_lines", "ROAD_MESSAGES", "WINDOW_LOG",
    "WIRE_READINGS", "read_table", "table_path",
]
