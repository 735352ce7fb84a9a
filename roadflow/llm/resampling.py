"""A sample of documents that resembles a target set, by importance resampling.

Words and short runs of words are hashed into buckets. A bucket's gain says how much more frequent
it is in the target than in the documents, and a document weighs the mean gain of its features.
Gumbel noise from a hash of its key turns weights into a weighted draw without replacement: the
highest scores win. Their cutoff is found without a sort of all scores, by weighted medians of
each task's median: every round discards at least a quarter of the rows that are left.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.graph import saved
from roadflow.operators.ordering import number_rows

#: A word in lower-cased UTF-8: digits, the letters a to z and everything beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Order of the draw: the highest score, then the smallest key, then the place in the table.
ORDER = ("negative", "_id", "place")
#: So few keys are sorted at once.
FEW = 10_000


def features(text: bytes | None, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of 1 to ``longest`` words."""
    words = WORD.findall(text.lower()) if text else []
    runs = found = list(map(zlib.crc32, words))
    for size in range(1, longest):
        runs = [zlib.crc32(b" " + word, run) for run, word in zip(runs, words[size:])]
        found = found + runs
    return len(words), np.array(found, np.int64) % buckets


def bucket_counts(documents: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for t in batch["text"]:
                total += np.bincount(features(t, longest, buckets)[1], minlength=buckets)
        yield pd.DataFrame({"bucket": np.arange(buckets), "n": total})

    out = np.zeros(buckets, np.int64)
    counts = documents.select(F.col(text).cast("binary").alias("text")).mapInPandas(count, "bucket int, n long")
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier the target is to hold each bucket, rounded down."""
    all_documents, all_target = float(documents.sum() + len(documents)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * all_documents / ((s + 1) * all_target)))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def _medians(rows: DataFrame, side: Column) -> pd.DataFrame:
    """Of each task's rows on each side: their number and the median key."""

    def middle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b for b in batches if len(b)]
        if parts:
            for side, part in pd.concat(parts).groupby("side"):
                at = np.lexsort([part[c] for c in reversed(ORDER)])[(len(part) - 1) // 2]
                yield part.iloc[[at]].assign(n=len(part))

    kinds = ", ".join(f"{c} long" for c in ORDER)
    return rows.select(side.alias("side"), *ORDER).where("side is not null").mapInPandas(middle, f"side int, {kinds}, n long").toPandas()


def cutoff(rows: DataFrame, k: int, few: int = FEW) -> tuple[int, ...]:
    """The ``k``-th key in the order of the draw, counted from 1; keys differ, as places do."""

    def key_struct(values) -> Column:
        return F.struct(*[v.alias(c) for c, v in zip(ORDER, values)])

    here, left = key_struct(map(F.col, ORDER)), rows
    medians = _medians(rows, F.lit(0))
    while medians["n"].sum() > few:
        medians = medians.sort_values(list(ORDER))
        reached = medians["n"].cumsum().to_numpy()
        pivot = tuple(int(medians[c].iloc[np.searchsorted(reached, reached[-1] / 2)]) for c in ORDER)
        point = key_struct(F.lit(v).cast("long") for v in pivot)
        sides = _medians(left, F.when(here < point, 0).when(here > point, 1))
        before = int(sides.loc[sides["side"] == 0, "n"].sum())
        if k == before + 1:
            return pivot
        after = k > before
        k -= before + 1 if after else 0
        left = left.where(here > point if after else here < point)
        medians = sides[sides["side"] == int(after)]
    keys = left.select(*ORDER).toPandas().sort_values(list(ORDER))
    return tuple(int(v) for v in keys.iloc[k - 1])


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 2, buckets: int = 10_000,
             seed: int = 2024, key: str = "doc_id", text: str = "text", few: int = FEW) -> DataFrame:
    """Draw ``percent`` of the documents of ``least_words`` words or more, so that they resemble ``target``.

    Returns (key, n_features, weight, score, rank) for every document; rank is 1 for the highest
    score and null for documents not drawn. Of equal scores the smaller key wins.

    ``key`` is a column of whole numbers; rows without one come last among equal scores. Null and
    empty texts have no features and weigh 0. Rows with the same key share their noise, and each
    can be drawn. An empty target makes frequent words weigh less; without documents the result
    is empty. Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(documents, text, longest, buckets), bucket_counts(target, text, longest, buckets))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        found = [features(t, longest, buckets) for t in texts]
        return pd.DataFrame([(n, len(at), int(gains[at].sum()) // max(1, len(at))) for n, at in found], columns=["n_words", "n_features", "weight"])

    drawn_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("_key").cast("string"), F.lit(""))), 256)
    part = (F.conv(F.substring(drawn_hash, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(part)))
    scored = saved(documents.select(F.col(key).alias("_key"), weigh(F.col(text).cast("binary")).alias("found")).select("_key", "found.*")
                   .select("*", score.alias("score"), (-score).alias("negative"), F.coalesce(F.col("_key").cast("long"), F.lit(2**63 - 1)).alias("_id"),
                           F.monotonically_increasing_id().alias("place")), "document-scores")
    able = F.col("n_words") >= least_words
    k = scored.where(able).count() * percent // 100
    drawn = F.lit(False)
    if k:
        last = cutoff(scored.where(able), k, few)
        drawn = able & (F.struct(*ORDER) <= F.struct(*[F.lit(v).cast("long").alias(c) for c, v in zip(ORDER, last)]))
    winners = number_rows(scored.where(drawn), "negative", [F.col("_id"), F.col("place")], "rank")
    others = scored.where(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return winners.unionByName(others).select(F.col("_key").alias(key), "n_features", "weight", "score", "rank")
