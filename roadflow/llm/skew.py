"""Joins on a key that may hold much of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than this part of all rows is joined where its rows lie; there are fewer than this many.
PARTS = 1000


def join_facts(rows: DataFrame, facts: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``facts``, which hold at most one row per ``key``, both already stored tables.

    The facts of keys with more than a thousandth of all rows, fewer than a thousand facts, are
    broadcast, so that such a key never gathers in one task; all other rows are shuffled.
    ``how`` is ``inner`` or ``left``. A null key finds no facts.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n"))
    frequent = F.broadcast(counts.where(F.col("_n") * PARTS > rows.count()).select(key))
    few = F.broadcast(facts.join(frequent, key, "left_semi"))
    return (rows.join(frequent, key, "left_semi").join(few, key, how)
            .unionByName(rows.join(frequent, key, "left_anti").join(facts, key, how)))
