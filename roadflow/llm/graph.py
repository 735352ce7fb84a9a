"""Connected components of a link table, for any group size."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.session import checkpoint_root, scratch_path


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write a large intermediate table as Parquet to the shared folder and read it back.

    Later steps then read it column by column, and a lost executor does not
    recompute what led to it.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def saved_by(frame: DataFrame, name: str, key: str) -> DataFrame:
    """As ``saved``, in buckets of ``key``: later joins on it do not shuffle this table again.

    Spark keeps buckets for catalog tables only, so an entry is made and removed once the
    table is open; its files stay.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, name)
    entry = re.sub(r"\W", "_", path.rpartition("/")[2])
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    frame.repartition(buckets, key).write.bucketBy(buckets, key).saveAsTable(entry, format="parquet", path=path)
    table = spark.table(entry)
    spark.sql(f"DROP TABLE {entry}")
    return table


def components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (columns a, b) its smallest reachable node.

    Returns one row (node, component) per node that occurs in a link between two
    different nodes. Each round points the larger neighbours of a node, then its
    smaller ones, at the smallest node around it. Minima are aggregated before the
    shuffle, so a node with very many links is no bottleneck, and the number of
    rounds grows with the logarithm of the longest path.
    """
    checkpoint_root(links.sparkSession)
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = pairs.union(pairs.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.union(least.where("m < u")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = small.union(least).distinct().checkpoint()
    roots = pairs.select(F.col("v").alias("node")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
