"""Input tables kept as Parquet under one root folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

#: The raw message log of the readings topic.
ROAD_MESSAGES = "road_messages"
#: Wire readings landed from line-delimited JSON files.
WIRE_READINGS = "wire_readings"
#: The stored 5-minute window log (update-mode revisions, stamped with batch_id).
WINDOW_LOG = "window_log"


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


#: Usual size of a Parquet row group, the least that a task can read.
ROW_GROUP_BYTES = 128 << 20


def spread(df: DataFrame, path: str) -> DataFrame:
    """Deal the rows of the table at ``path`` to all cores if it has fewer row groups than there are cores.

    For CPU-heavy work on rows: a row group is read by one task, so a small table would keep
    the other cores idle. Larger tables keep their splits and are not shuffled.
    """
    spark = df.sparkSession
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stored = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(folder)
    cores = spark.sparkContext.defaultParallelism
    groups = max(stored.getFileCount(), stored.getLength() // ROW_GROUP_BYTES)
    return df.repartition(cores) if groups < cores else df
