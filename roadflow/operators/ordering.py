"""Positions in a total order without moving all rows into one task.

A global ``row_number()`` sends every row to a single partition. Here the order
is split on a leading *bucket* column (for windows, ``window_start``): rows are
numbered inside their bucket in parallel, and each bucket's offset is the
running total of the bucket sizes before it. Only the per-bucket counts -- one
row per distinct bucket value -- are ever ordered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def _bucket_offsets(df: DataFrame, bucket: str, sizes: DataFrame | None = None) -> DataFrame:
    """One row per bucket: its size ``_n`` and the number of rows before it, ``_before``."""
    counts = sizes if sizes is not None else df.groupBy(bucket).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy(F.col(bucket).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).cast("bigint"))


def _position_in_bucket(df: DataFrame, bucket: str, order: list[Column]) -> DataFrame:
    return df.withColumn("_pos", F.row_number().over(Window.partitionBy(bucket).orderBy(*order)))


def number_rows(df: DataFrame, bucket: str, order: list[Column], name: str = "row_no",
                sizes: DataFrame | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in the order ``bucket`` (nulls last), then ``order``.

    Rows equal in the whole order get distinct but arbitrary positions among
    themselves. Bucket sizes come from a partial count per bucket, so only one
    row per bucket and map task crosses that branch's shuffle; a caller that
    can count the buckets more cheaply passes ``sizes`` (``bucket``, ``_n``).
    """
    offsets = _bucket_offsets(df, bucket, sizes).select(F.col(bucket).alias("_bucket"), "_before")
    numbered = _position_in_bucket(df, bucket, order)
    joined = numbered.join(offsets, numbered[bucket].eqNullSafe(offsets["_bucket"]))
    return (joined.withColumn(name, F.col("_before") + F.col("_pos"))
            .drop("_bucket", "_before", "_pos"))


def page(df: DataFrame, bucket: str, order: list[Column], number: int, size: int = 20) -> DataFrame:
    """One page of ``size`` rows in the order ``bucket`` (nulls last), then ``order``.

    Pages are numbered from 1 and ``number`` is clamped into ``1..pages``, so 0 gives
    the first page and a number past the end the last. Adds ``row_no`` (1..size,
    position within the page) and ``page`` (the page shown). An empty input gives
    no rows; rows equal in the whole order must be identical.

    Only per-bucket counts cover the whole input. At most ``size`` buckets overlap
    the page, which bounds the broadcast side of the join that keeps their rows;
    copies of a row are then counted map-side and numbered as one row, so even a
    bucket made mostly of copies of one row is numbered cheaply.
    """
    if size < 1:
        raise ValueError("page size must be at least 1")
    offsets = _bucket_offsets(df, bucket)
    shown = (offsets.agg(F.sum("_n").alias("_rows"))
             .where(F.col("_rows") > 0)
             .select(F.least(F.greatest(F.lit(int(number)), F.lit(1)),
                             F.ceil(F.col("_rows") / F.lit(size))).cast("int").alias("page")))
    # ``shown`` has at most one row; the overlap filter keeps at most ``size`` buckets.
    target = (offsets.join(F.broadcast(shown), how="inner")
              .withColumn("_lo", (F.col("page") - 1).cast("bigint") * F.lit(size))
              .where((F.col("_before") < F.col("_lo") + F.lit(size))
                     & (F.col("_before") + F.col("_n") > F.col("_lo")))
              .select(F.col(bucket).alias("_bucket"), "_before", "_lo", "page"))
    rows = df.join(F.broadcast(target), df[bucket].eqNullSafe(target["_bucket"]))
    distinct = rows.groupBy(*df.columns, "_before", "_lo", "page").agg(F.count(F.lit(1)).alias("_copies"))
    upto = Window.partitionBy(bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = distinct.withColumn("_last", F.col("_before") + F.sum("_copies").over(upto))
    first_pos = F.greatest(F.col("_last") - F.col("_copies") + 1, F.col("_lo") + 1)
    last_pos = F.least(F.col("_last"), F.col("_lo") + F.lit(size))
    return (placed.where(first_pos <= last_pos)
            .select(*df.columns, "page", F.explode(F.sequence(first_pos, last_pos)).alias("_position"))
            .withColumn("row_no", (F.col("_position") - (F.col("page") - 1) * F.lit(size)).cast("int"))
            .drop("_position"))


def first_rows(df: DataFrame, order: list[Column], n: int, name: str = "row_no") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1..n. A top-k: each task keeps only its best ``n``."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
