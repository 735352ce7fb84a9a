"""Window datasets on a file system: Parquet in, Parquet/CSV/JSON lines out, with input checks."""

from __future__ import annotations

import re
from typing import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from roadflow.schemas import REPORT_REQUIRED_COLUMNS, WINDOW_LOG_SCHEMA


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def require_dataset(spark: SparkSession, path: str) -> None:
    """Fail unless ``path`` is a Parquet file, or a folder holding at least one Parquet file.

    Raises ``FileNotFoundError`` for a missing path and ``ValueError`` for a folder
    without Parquet files. Files in partition sub-folders (``sensor=…/``) count,
    so both flat and partitioned layouts pass. Checks file names only.
    """
    hpath, fs = _jvm_path(spark, path)
    if not fs.exists(hpath):
        raise FileNotFoundError(f"dataset not found: {path}")
    if fs.getFileStatus(hpath).isFile():
        return
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if name.endswith(".parquet") and not name.startswith(("_", ".")):
            return
    raise ValueError(f"no Parquet file in {path}")


def require_columns(df: DataFrame, names: Iterable[str] = REPORT_REQUIRED_COLUMNS) -> None:
    """Fail with ``ValueError`` naming every column of ``names`` that ``df`` lacks."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def require_rows(df: DataFrame) -> None:
    """Fail with ``ValueError`` when ``df`` has no row."""
    if df.isEmpty():
        raise ValueError("the extract is empty")


def read_windows(spark: SparkSession, path: str, schema: T.StructType = WINDOW_LOG_SCHEMA,
                 required: Iterable[str] = REPORT_REQUIRED_COLUMNS) -> DataFrame:
    """Read a window dataset (flat files or partition folders) with ``schema`` imposed.

    Checks first that the dataset exists and that its own schema has the
    ``required`` columns; then reads only the columns of ``schema`` the dataset
    has, so ids such as ``007`` stay text even where folders ``sensor_id=…/`` hold them.
    """
    require_dataset(spark, path)
    found = spark.read.parquet(path)
    require_columns(found, required)
    present = T.StructType([f for f in schema.fields if f.name in found.columns])
    return spark.read.schema(present).parquet(path).select(*present.fieldNames())


def read_written_windows(spark: SparkSession, path: str, schema: T.StructType = WINDOW_LOG_SCHEMA) -> DataFrame:
    """Read back a window dataset this job has just written, with ``schema`` imposed (ids stay text)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_window_files(spark: SparkSession, pattern: str, schema: T.StructType = WINDOW_LOG_SCHEMA) -> DataFrame:
    """Read every Parquet file matching a glob and combine them by column name, in one scan.

    Files lacking a column of ``schema`` (older files) give null for it;
    duplicates are kept. A pattern matching no file gives an empty DataFrame
    with ``schema``, not an error.
    """
    try:
        return spark.read.schema(schema).parquet(pattern).select(*schema.fieldNames())
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


#: Folder column of stored windows. The files hold the sensor id itself.
SENSOR_FOLDER = "sensor"


def sensor_folder(sensor_id, shared: int | None = None) -> Column:
    """The folder value of a sensor id: ``id-`` and the id, or a hash of ids too long for a folder name.

    The prefix tells an empty id from a missing one, and keeps ``007`` from being read as a number.
    With ``shared``, sensors are dealt to that many folders (``group-…``) by a hash of the id.
    """
    sensor_id = F.col(sensor_id) if isinstance(sensor_id, str) else sensor_id
    if shared:
        return F.concat(F.lit("group-"), F.pmod(F.xxhash64(sensor_id), F.lit(shared)).cast("string"))
    return (F.when(F.octet_length(sensor_id) > 80, F.concat(F.lit("sha-"), F.sha2(sensor_id, 256)))
            .otherwise(F.concat(F.lit("id-"), sensor_id)))


def append_windows(df: DataFrame, path: str, cluster: str | None = "range", mode: str = "append",
                   shared: int | None = None) -> None:
    """Append windows to a Parquet dataset with a folder per sensor (``sensor=id-…/``; null goes to the default folder).

    Filter on :func:`sensor_folder` to read some sensors only. ``mode`` is the save mode;
    ``append`` adds to the dataset.

    Rows are grouped before writing so each task writes a few folders instead of
    one file per folder and task. ``cluster="range"`` range-partitions on the
    sensor, ``window_start`` and a row number taken at the scan, so a sensor or
    a group of copies holding much of the data is still split across tasks.
    ``cluster="hash"`` hashes on the sensor; it suits a micro-batch of windows,
    which holds at most one row per sensor and window. ``None`` writes as the rows come.

    With ``shared``, sensors share that many folders, one file for each, sorted by sensor so that
    readers of one sensor skip the others. Use it for many small appends: a folder per sensor
    would get a file per sensor each time. One dataset may hold both kinds of folders.
    """
    if shared:
        (df.withColumn(SENSOR_FOLDER, sensor_folder("sensor_id", shared)).repartition(SENSOR_FOLDER)
         .sortWithinPartitions(SENSOR_FOLDER, "sensor_id").write.mode(mode).partitionBy(SENSOR_FOLDER).parquet(path))
        return
    if cluster == "range":
        order = ["sensor_id", *(["window_start"] if "window_start" in df.columns else [])]
        df = (df.withColumn("_tie", F.monotonically_increasing_id())
              .repartitionByRange(*order, "_tie").drop("_tie"))
    elif cluster == "hash":
        df = df.repartition("sensor_id")
    elif cluster is not None:
        raise ValueError(f"cluster must be 'range', 'hash' or None, not {cluster!r}")
    df.withColumn(SENSOR_FOLDER, sensor_folder("sensor_id")).write.mode(mode).partitionBy(SENSOR_FOLDER).parquet(path)


#: Save mode of roadflow's writers: an existing output is an error, never deleted.
NEW_OUTPUT = "errorifexists"


#: CSV options that keep text exactly: white space, quotes, backslashes and line breaks.
CSV_TEXT_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}
#: When reading, an empty field is null and a quoted empty one is empty text. Spark would take both
#: for null if null were read as empty text, so null gets a text here that no report holds.
CSV_READ_OPTIONS = {**CSV_TEXT_OPTIONS, "multiLine": "true", "nullValue": "\0null"}
RUN_FOLDER = "run-"


def report_runs(spark: SparkSession, path: str, complete: bool = True) -> list[str]:
    """The run folders under a report's ``path``, oldest first; by default only those written to the end."""
    folder, fs = _jvm_path(spark, path)
    runs = [s.getPath() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    runs = [r for r in runs if re.fullmatch(RUN_FOLDER + r"\d+", r.getName())]
    if complete:
        runs = [r for r in runs if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(r, "_SUCCESS"))]
    return [r.toString() for r in sorted(runs, key=lambda r: int(r.getName()[len(RUN_FOLDER):]))]


def write_csv_report(report: DataFrame, path: str, order_by: Iterable[str]) -> str:
    """Write a report as the newest run under ``path``: one CSV file with header, rows in ``order_by`` order.

    Reports are small (a row per sensor, or per sensor and hour), so they are gathered
    into one ordered file. Each run gets the next numbered folder, whose path is
    returned; earlier runs stay, and readers keep seeing the last one until this one
    is complete.
    """
    runs = report_runs(report.sparkSession, path, complete=False)
    number = int(runs[-1].rpartition(RUN_FOLDER)[2]) + 1 if runs else 1
    run = f"{path.rstrip('/')}/{RUN_FOLDER}{number:06d}"
    order = [F.col(c).asc_nulls_last() for c in order_by]
    (report.repartition(1).sortWithinPartitions(*order)
     .write.mode(NEW_OUTPUT).options(**CSV_TEXT_OPTIONS).csv(run))
    return run


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the newest complete run of a report written by :func:`write_csv_report`."""
    runs = report_runs(spark, path)
    if not runs:
        raise FileNotFoundError(f"no complete report in {path}")
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(runs[-1])


def write_json_lines(records: DataFrame, path: str, column: str = "record") -> None:
    """Write a column of JSON text as JSON lines (one object per line) at a new ``path``."""
    records.select(column).write.mode(NEW_OUTPUT).text(path)
