"""The command line runs the report jobs."""

from __future__ import annotations

import csv
import glob
import os

from roadflow.jobs import main, parser
from roadflow.schemas import HOURLY_SCHEMA, SUMMARY_SCHEMA
from roadflow.sources.files import read_csv_report
from tests.conftest import data_dir


def test_parser_knows_every_job():
    for argv in (["peak-hour-report", "--root", "r", "--output", "o"],
                 ["live-window-job", "--servers", "b:9092", "--checkpoint", "c", "--windows", "w"],
                 ["validate-messages", "--root", "r", "--readings", "a", "--quarantine", "q"]):
        assert parser().parse_args(argv).command == argv[0]


def test_peak_hour_report_from_the_command_line(spark, scratch):
    out = os.path.join(scratch, "peak")
    command = ["peak-hour-report", "--root", data_dir("sf0.001"), "--output", out]
    main(command)
    [part] = glob.glob(os.path.join(out, "*", "*.csv"))
    with open(part, newline="") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["sensor_id", "hour", "total_vehicles"] and len(rows) > 1
    # A second run succeeds, leaves the first one alone, and is the one that readers see.
    main(command)
    assert len(glob.glob(os.path.join(out, "*", "*.csv"))) == 2 and os.path.exists(part)
    assert read_csv_report(spark, out, HOURLY_SCHEMA).count() == len(rows) - 1


def test_status_export_and_validation_from_the_command_line(spark, scratch):
    root = data_dir("sf0.001")
    export = os.path.join(scratch, "export")
    main(["status-export", "--root", root, "--output", export])
    lines = sum(1 for part in glob.glob(os.path.join(export, "part-*")) for _ in open(part))
    assert lines == spark.read.parquet(os.path.join(root, "window_log.parquet")).count()
    good, bad = os.path.join(scratch, "good"), os.path.join(scratch, "bad")
    main(["validate-messages", "--root", root, "--readings", good, "--quarantine", bad])
    total = spark.read.parquet(good).count() + spark.read.parquet(bad).count()
    assert total == spark.read.parquet(os.path.join(root, "road_messages.parquet")).count()


def test_summary_report_and_board_from_a_database_table(spark, scratch, monkeypatch):
    from roadflow.sources import jdbc

    asked = []
    password = os.path.join(scratch, "password")
    with open(password, "w") as fh:
        fh.write("made-up-password\n")

    def read_table(session, url, table, properties):  # stands in for the database
        asked.append((url, table, properties))
        return session.read.parquet(os.path.join(data_dir("odd"), "window_log.parquet"))

    monkeypatch.setattr(jdbc, "read_table", read_table)
    login = ["--jdbc-url", "jdbc:postgresql://db/traffic", "--jdbc-user", "reports", "--jdbc-password-file", password]
    out, export = os.path.join(scratch, "summary"), os.path.join(scratch, "export")
    main(["sensor-summary-report", "--root", "unused", "--output", out, "--report-date", "2026-03-05", *login])
    main(["status-export", "--root", "unused", "--output", export, *login])
    assert asked == [("jdbc:postgresql://db/traffic", "traffic_aggregates", {"user": "reports", "password": "made-up-password"})] * 2
    report = read_csv_report(spark, out, SUMMARY_SCHEMA)
    assert report.count() > 1 and spark.read.text(export).count() == read_table(spark, "", "", {}).count()
