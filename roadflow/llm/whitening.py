"""Whitened vectors: uncorrelated components of unit variance.

Equal vectors are grouped first. The mean and the covariance are fitted on the distinct vectors,
each counted once or as often as it occurs; every distinct vector is whitened once, and the rows
take the result of theirs. Tasks add up their part of each sum, so only matrices of the vectors'
dimension reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.graph import saved
from roadflow.llm.skew import join_facts

#: Entries from here on count as not finite: squares of sums over them would not fit a long.
LARGEST = 2.0**34


def whole_steps(vector: str, steps: int = 64, offset: int = 1_000_000) -> Column:
    """The entries in whole steps of 1/``steps``, rounded down, plus ``offset``.

    Null where the vector is null or has an entry that is null or not finite.
    """
    usable = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < LARGEST))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + offset))


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _added_up(frame: DataFrame, column: str, part: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part(vectors, weights)``, a matrix, over all rows of ``frame``."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(b, column), b.column("weight").to_numpy()) for b in batches if b.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(list(total))], ["row", "cells"])

    cells = (frame.select(column, "weight").mapInArrow(per_task, f"row int, cells array<{kind}>")
             .select("row", F.posexplode("cells")).groupBy("row", "pos").agg(F.sum("col").alias("cell")).toPandas())
    return cells.sort_values(["row", "pos"])["cell"].to_numpy().reshape(cells["row"].max() + 1, -1)


def _mean(frame: DataFrame, column: str, kind: str) -> tuple[int, np.ndarray, np.ndarray]:
    """The total weight n, and the mean as a whole part and a rest in n-ths, both exact for whole numbers."""
    sums = _added_up(frame, column, lambda x, w: np.append(w.sum(), w @ x)[None].astype(x.dtype), kind)[0]
    n = int(sums[0])
    return n, *np.divmod(sums[1:], n)


def _covariance(frame: DataFrame, column: str, n: int, centre: np.ndarray, rest: np.ndarray) -> np.ndarray:
    def part(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = (x - centre) - rest / n
        return (centred * weights[:, None]).T @ centred

    return _added_up(frame, column, part, "double") / n


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "vector", components: int = 16, by_count: bool = False) -> DataFrame:
    """Whiten whole-numbered vectors: one row per row of ``vectors`` and component.

    Components are the covariance's unit eigenvectors by falling eigenvalue, numbered from 1, at
    most ``components`` and only those along which the vectors differ. ``by_count`` fits on each
    distinct vector as often as it occurs, otherwise once.

    Returns (key, component, n, deviation, whitened, explained, identity_error): n is the total
    weight, deviation the exact sum of (n * x - sum of all x)**2 over the dimensions (null if it
    does not fit a long), explained the component's part of the variance, and identity_error how
    far the covariance of all whitened vectors is from the identity at most.

    Null vectors are left out, and so are those of another length than most (of equally frequent
    lengths, the longest stays). Repeated rows and keys are returned each for itself; without
    usable vectors, or if all are equal, the result is empty. Other columns are ignored.
    """
    given = vectors.select(F.col(key).alias("_key"), F.col(vector).alias("x")).where(F.size("x") > 0)
    length = given.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if length is None:
        return given.select(F.col("_key").alias(key), F.lit(0).alias("component"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("deviation"),
                            *[F.lit(0.0).alias(c) for c in ("whitened", "explained", "identity_error")])
    given = given.where(F.size("x") == length["length"]).withColumn("same", F.unhex(F.sha2(F.col("x").cast("string"), 256)))
    weight = F.count("*") if by_count else F.lit(1).cast("long")
    distinct = saved(given.groupBy("same", "x").agg(weight.alias("weight")), "distinct-vectors")

    n, centre, rest = _mean(distinct, "x", "long")
    values, axes = np.linalg.eigh(_covariance(distinct, "x", n, centre, rest))
    spread = values > max(values[-1], 0) * len(values) * np.finfo(float).eps
    order = [i for i in np.argsort(-values) if spread[i]][:components]
    explained, axes = values[order] / values.sum(), axes[:, order] / np.sqrt(values[order])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch, "x") - centre
                fits = (n * (np.abs(x) + 1.0)) ** 2 @ np.ones(x.shape[1]) < 2.0**63
                deviation = pa.array(((n * x - rest) ** 2).sum(1), mask=~fits)
                whitened = pa.array(list((x - rest / n) @ axes), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column("same"), batch.column("weight"), deviation, whitened], ["same", "weight", "deviation", "whitened"])

    facts = saved(distinct.mapInArrow(project, "same binary, weight long, deviation long, whitened array<double>"), "whitened-vectors")
    error = 0.0
    if order:
        error = float(np.abs(_covariance(facts, "whitened", *_mean(facts, "whitened", "double")) - np.eye(len(order))).max())
    rows = saved(given.select("_key", "same"), "vector-rows")
    return (join_facts(rows, facts.drop("weight"), "same")
            .select(F.col("_key").alias(key), "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select(key, (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(F.array(*map(F.lit, explained.tolist() or [0.0])), "place").alias("explained"), F.lit(error).alias("identity_error")))
