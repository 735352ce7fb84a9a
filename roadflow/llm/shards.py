"""Shards within a byte limit, by extendible hashing.

A directory maps the leading bits of a row's hash to a shard. It starts with as many bits
as evenly filled shards would need; only a bucket over the limit is split on the next bit,
until each fits. Bytes are summed once for fine buckets, and the levels above are added up
from these few rows, so the splits need no further pass over the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.graph import saved

#: Bits by which a pass looks ahead.
AHEAD = 5
HASH_BITS = 60


def _prefix(bits: Column | int) -> Column:
    return F.shiftrightunsigned("_hash", 64 - bits) if isinstance(bits, int) else F.expr("shiftrightunsigned(_hash, 64 - _depth)")


def assign_shards(documents: DataFrame, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Give each document a shard of at most ``limit`` bytes of text: (key, n_bytes, shard).

    ``shard`` is the string of hash bits that its documents share. Null texts have no bytes.
    A document over the limit gets a shard of its own. Rows that repeat a key and text share all
    bits of the hash; if together they pass the limit, they are dealt by their place in the table
    instead, and their shards' names go on after a hyphen. Other columns are ignored.
    """
    rows = documents.select(F.col(key).alias("_key"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                            F.xxhash64(key, text).alias("_hash"), F.lit("").alias("_start"))
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    depth, placed = max(0, math.floor(math.log2(max(1, total) / limit)) - 1), []
    while True:
        fine = min(HASH_BITS, depth + AHEAD)
        cells = rows.groupBy("_start", _prefix(fine).alias("_cell")).agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("n"))
        levels = cells.withColumn("_depth", F.explode(F.sequence(F.lit(depth), F.lit(fine)))).withColumn(
            "_bucket", F.expr(f"shiftrightunsigned(_cell, {fine} - _depth)"))
        fits = levels.groupBy("_start", "_depth", "_bucket").agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n")).where(
            (F.col("bytes") <= limit) | (F.col("n") == 1)).select("_start", "_depth", "_bucket")
        directory = (levels.select("_start", "_cell", "_depth", "_bucket").join(fits, ["_start", "_depth", "_bucket"], "left_semi")
                     .groupBy("_start", "_cell").agg(F.min("_depth").alias("_depth")).checkpoint())
        with_cell = rows.withColumn("_cell", _prefix(fine))
        placed.append(with_cell.join(directory, ["_start", "_cell"]).select(
            F.col("_key").alias(key), "n_bytes",
            F.concat("_start", F.expr("lpad(bin(shiftrightunsigned(_hash, 64 - _depth)), _depth, '0')")).alias("shard")))
        if cells.join(directory, ["_start", "_cell"], "left_anti").isEmpty():
            break
        rows = with_cell.join(directory, ["_start", "_cell"], "left_anti")
        depth = fine + 1
        if fine == HASH_BITS:
            # equal rows are told apart by their place, which the written table fixes
            rows, depth = saved(rows.select("_key", "n_bytes", F.xxhash64("_hash", F.monotonically_increasing_id()).alias("_hash"),
                                            F.concat("_start", F.lpad(F.bin("_cell"), HASH_BITS, "0"), F.lit("-")).alias("_start")), "equal-rows"), 0
        else:
            rows = rows.drop("_cell")
    out = placed[0]
    for more in placed[1:]:
        out = out.union(more)
    return out
