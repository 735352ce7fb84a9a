"""Window tables in a database through Spark's JDBC source and sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append rows to a database table; the table is created without a primary key if missing."""
    df.write.jdbc(url, table, mode="append", properties=dict(properties or {}))


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
               split_by: str = "window_start", partitions: int = 8) -> DataFrame:
    """Read a whole database table, split into ``partitions`` parallel reads by ranges of ``split_by``.

    The bounds come from one ``min``/``max`` query; every row is read whatever the
    bounds, since the first and last ranges are open.
    """
    props = dict(properties or {})
    bounds = (spark.read.format("jdbc").option("url", url)
              .option("query", f'SELECT MIN("{split_by}") AS lo, MAX("{split_by}") AS hi FROM {table}')
              .options(**props).load().first())
    lo, hi = (bounds["lo"], bounds["hi"]) if bounds is not None else (None, None)
    options = table_read_options(url, table, split_by, lo, hi, partitions)
    return spark.read.format("jdbc").options(**options).options(**props).load()


def table_read_options(url: str, table: str, split_by: str, lo, hi, partitions: int) -> dict[str, str]:
    """JDBC options to read a whole table, split into ``partitions`` ranges of ``split_by`` between ``lo`` and ``hi``.

    Without two distinct bounds (an empty or one-valued table) the table is read
    in one piece.
    """
    options = {"url": url, "dbtable": table}
    if lo is not None and hi is not None and lo != hi:
        options.update({"partitionColumn": split_by, "lowerBound": str(lo), "upperBound": str(hi),
                        "numPartitions": str(partitions)})
    return options


def read_query(spark: SparkSession, url: str, sql: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read the result of a SELECT, in one task; read a large table with :func:`read_table` instead."""
    return spark.read.format("jdbc").option("url", url).option("query", sql).options(**dict(properties or {})).load()


def window_extract_sql(table: str, with_batch_id: bool = True) -> str:
    """The summary report's extract: the window columns, ordered by sensor.

    ``batch_id`` is included by default, since resolving revisions needs it.
    """
    names = ["window_start", "window_end", "sensor_id", "total_vehicles", "avg_speed"]
    if with_batch_id:
        names.append("batch_id")
    cols = ", ".join(f'"{c}"' for c in names)
    return f"SELECT {cols} FROM {table} ORDER BY \"sensor_id\""


__all__ = ["append_table", "read_table", "read_query", "window_extract_sql"]
