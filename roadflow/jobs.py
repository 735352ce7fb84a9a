"""Command-line entry for the scheduled and long-running jobs.

Run through spark-submit with the package shipped alongside, or with
``python -m roadflow`` where pyspark is installed, e.g.::

    spark-submit --py-files roadflow.zip roadflow/jobs.py peak-hour-report --root /data/road --output /reports/peak
    python -m roadflow live-window-job --servers broker:9092 --checkpoint /ckpt/windows \\
        --windows /store/windows --jdbc-url jdbc:postgresql://db/traffic --jdbc-table traffic_aggregates

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings (including ``spark.checkpoint.dir``) are those given to spark-submit.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession


def _database(args) -> tuple[str, str, dict[str, str]]:
    """Address, table and login of the window table in a database."""
    password = ""
    if args.jdbc_password_file:
        with open(args.jdbc_password_file, encoding="utf-8") as file:
            password = file.read().strip()
    return args.jdbc_url, args.jdbc_table, {"user": args.jdbc_user or "", "password": password}


def _stored_table(args, spark):
    """The window table of the database named by the arguments, or None to use the stored log."""
    from roadflow.sources import jdbc
    return jdbc.read_table(spark, *_database(args)) if args.jdbc_url else None


def _report(args, spark):
    from roadflow.plans import window_log
    if args.command == "peak-hour-report":
        window_log.peak_hour_report(spark, args.root, output=args.output)
    elif args.command == "hourly-volume-report":
        window_log.hourly_volume_report(spark, args.root, output=args.output, pattern=args.pattern)
    else:
        date = dt.date.fromisoformat(args.report_date) if args.report_date else None
        window_log.sensor_summary_report(spark, args.root, report_date=date, output=args.output, extract=_stored_table(args, spark))


def _status_export(args, spark):
    from roadflow.plans import window_log
    board = window_log.status_board(spark, args.root, export=args.output, table=_stored_table(args, spark))
    board["kpis"].show(truncate=False)
    latest = args.output.rstrip("/") + "-latest-status"
    board["latest_status"].write.parquet(latest)
    print(f"latest status of every sensor: {latest}")


def _validate(args, spark):
    from roadflow.plans import messages
    (messages.message_validation(spark, args.root, readings_path=args.readings, quarantine_path=args.quarantine)
     .groupBy("valid", "reason").count().show(truncate=False))


def _backfill(args, spark):
    from roadflow.plans import messages
    messages.backfill_window_sums(spark, args.root, output=args.output)


def _upkeep(args, spark):
    from roadflow.plans import window_store
    if args.command == "compact-window-store":
        window_store.compact_window_store(spark, args.root, args.output).orderBy("day").show(truncate=False)
    elif args.command == "repair-window-store":
        print(f"revisions added: {window_store.repair_window_store(spark, args.root, args.store).count()}")
    else:
        window_store.reconcile_window_store(spark, args.root).write.mode("errorifexists").parquet(args.output)
        spark.read.parquet(args.output).groupBy("problem").count().show(truncate=False)


def _messages(args, spark):
    """One stream per partition of the topic, so that each keeps its own watermark."""
    from roadflow.sources import kafka
    return kafka.read_topic_partitions(spark, args.servers, kafka.topic_partitions(spark, args.servers, args.topic), args.topic)


def _live(args, spark):
    from roadflow.streaming import ROCKSDB_STATE, jdbc_sink, parquet_sink, preview_sink, run, start_window_job
    sinks = []
    if args.jdbc_url:
        sinks.append(jdbc_sink(*_database(args)))
    sinks.append(parquet_sink(args.windows))
    sinks.append(preview_sink(args.windows.rstrip("/") + "-listing"))
    run(start_window_job(_messages(args, spark), args.checkpoint, sinks, measure=args.measure, trigger=args.trigger,
                         available_now=args.available_now, settings=ROCKSDB_STATE))


def _alerts(args, spark):
    from roadflow.sources.kafka import read_topic
    from roadflow.streaming import run, start_alerts_to_topic
    run(start_alerts_to_topic(read_topic(spark, args.servers, args.topic), args.servers, args.checkpoint))


def _alerts_and_sums(args, spark):
    from roadflow.streaming import ROCKSDB_STATE, run, start_alerts_and_sums, start_alerts_to_files, start_alerts_to_topic

    def start_alerts(messages, checkpoint):
        if args.alerts:
            return start_alerts_to_files(messages, args.alerts, checkpoint, available_now=args.available_now)
        return start_alerts_to_topic(messages, args.servers, checkpoint, available_now=args.available_now)

    run(*start_alerts_and_sums(lambda: _messages(args, spark), start_alerts, args.windows, args.checkpoint,
                               available_now=args.available_now, settings=ROCKSDB_STATE))


def _database_arguments(s: argparse.ArgumentParser) -> None:
    s.add_argument("--jdbc-url", help="database that holds the window table")
    s.add_argument("--jdbc-table", default="traffic_aggregates")
    s.add_argument("--jdbc-user")
    s.add_argument("--jdbc-password-file", help="file that holds the password")


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="roadflow", description="Road-sensor analytics jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)
    for name, helptext in [("peak-hour-report", "each sensor's busiest hour, as one CSV"),
                           ("hourly-volume-report", "vehicles per sensor and hour, as one CSV"),
                           ("sensor-summary-report", "per-sensor totals, mean speed and critical windows")]:
        s = sub.add_parser(name, help=helptext)
        s.add_argument("--root", required=True, help="folder holding window_log.parquet")
        s.add_argument("--output", required=True, help="the report's folder; each run adds a numbered one to it")
        if name == "hourly-volume-report":
            s.add_argument("--pattern", help="glob of window files (default: the window log)")
        if name == "sensor-summary-report":
            s.add_argument("--report-date", help="yyyy-mm-dd (default: today in UTC)")
            _database_arguments(s)
        s.set_defaults(run=_report)
    s = sub.add_parser("status-export", help="export the window table as JSON lines and show the board")
    s.add_argument("--root", required=True)
    s.add_argument("--output", required=True)
    _database_arguments(s)
    s.set_defaults(run=_status_export)
    s = sub.add_parser("validate-messages", help="split the message log into readings and quarantine")
    s.add_argument("--root", required=True)
    s.add_argument("--readings", required=True)
    s.add_argument("--quarantine", required=True)
    s.set_defaults(run=_validate)
    s = sub.add_parser("backfill-windows", help="rebuild 5-minute windows of the whole message log")
    s.add_argument("--root", required=True)
    s.add_argument("--output", required=True)
    s.set_defaults(run=_backfill)
    for name, helptext in [("compact-window-store", "write the window log with only the newest revision of each window"),
                           ("reconcile-window-store", "list the windows that the log and the topic do not agree on"),
                           ("repair-window-store", "add revisions to a stored log where the topic says otherwise")]:
        s = sub.add_parser(name, help=helptext)
        s.add_argument("--root", required=True, help="folder holding window_log.parquet and road_messages.parquet")
        if name == "repair-window-store":
            s.add_argument("--store", required=True, help="the window log to which the revisions are appended")
        else:
            s.add_argument("--output", required=True, help="a new path")
        s.set_defaults(run=_upkeep)
    for name, fn, helptext in [
            ("live-window-job", _live, "stream 5-minute windows per sensor from the readings topic to the sinks"),
            ("alerts-job", _alerts, "publish readings slower than 10 km/h to the critical traffic topic"),
            ("alerts-and-sums-job", _alerts_and_sums, "the alerts, and final 5-minute vehicle sums per sensor beside them")]:
        s = sub.add_parser(name, help=helptext)
        s.add_argument("--servers", required=True, help="Kafka bootstrap servers")
        s.add_argument("--topic", default="road_readings_raw")
        s.add_argument("--checkpoint", required=True, help="this job's own checkpoint folder")
        if name != "alerts-job":
            s.add_argument("--windows", required=True, help="Parquet folder of the windows")
            s.add_argument("--available-now", action="store_true", help="take what the topic holds now, then end")
        if name == "alerts-and-sums-job":
            s.add_argument("--alerts", help="folder for the alerts as text lines (default: the critical traffic topic)")
        if name == "live-window-job":
            _database_arguments(s)
            s.add_argument("--measure", choices=("count", "sum"), default="count")
            s.add_argument("--trigger", default="30 seconds")
        s.set_defaults(run=fn)
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"roadflow {args.command}").getOrCreate()
    args.run(args, spark)


if __name__ == "__main__":
    main(sys.argv[1:])
