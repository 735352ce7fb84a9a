"""Text quality from weak labels.

Simple rules each vote good, poor or nothing on a document. Expectation-maximisation over the
counts of their vote patterns estimates how far each rule can be trusted and how likely each
pattern is good. With these posteriors as labels, a linear scorer learns from hashed word
shapes, and so also judges documents on which the rules are silent or at odds.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.graph import saved

#: Hash buckets of the scorer, and documents that it is fitted on, at most about this many.
BUCKETS, FIT_DOCUMENTS = 512, 16_000
#: Short words that running text in the supported languages is full of.
FUNCTION_WORDS = frozenset("""
the of and to a in is it that for on with as was be by this are or an at from not have
der die das und zu den von mit ist ein eine nicht des dem für auf im sich als auch
le la les des de et un une du que qui en dans pour pas est par sur au avec
el los las y del una que se por con para su es lo como más
""".split())

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[list(b"abcdefghijklmnopqrstuvwxyz")] = ord("a")
_SHAPE[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = ord("A")
_SHAPE[list(b"0123456789")] = ord("0")
_SHAPE[128:] = ord("a")
_SHAPE = _SHAPE.tobytes()


def votes(text: str, shapes: Counter) -> list[int]:
    """One vote for each rule: 1 good, 0 poor, -1 nothing."""
    words = text.split()
    if len(words) < 3:
        return [-1] * 7
    n, size = len(words), sum(map(len, words))

    def rule(value, good, poor):
        return 1 if value <= good else 0 if value >= poor else -1

    symbols = sum(k * sum(c in b"#$%&*+=<>@\\^_|~{}[]!" for c in s) for s, k in shapes.items())
    capitals = sum(k for s, k in shapes.items() if b"A" in s and b"a" not in s and len(s) > 1 or s == b"A")
    lines = [x.strip() for x in text.split("\n") if x.strip()]
    known = sum(w.lower() in FUNCTION_WORDS for w in words)
    return [
        rule(symbols / n, 0.02, 0.15),
        rule(capitals / n, 0.05, 0.3),
        rule(1 - len(set(lines)) / len(lines), 0.1, 0.3) if len(lines) > 2 else -1,
        rule(1 - len(set(words)) / n, 0.6, 0.8) if n > 30 else -1,
        rule(sum(map(str.__eq__, words, words[1:])) / n, 0.02, 0.2),
        rule(abs(size / n - 6.5), 3.0, 6.0),
        rule(-known / n, -0.12, -0.04) if n > 15 else -1,
    ]


def features(text: str | None) -> tuple[list[int], list[int], list[float]]:
    """(votes, buckets, values): the rules' votes, and the share of words in each hashed shape."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    whole = data.split()
    shapes: Counter = Counter()
    for run, k in Counter(data.translate(_SHAPE).split()).items():
        a = np.frombuffer(run, np.uint8)
        keep = np.r_[True, a[1:] != a[:-1]]
        shapes[a[keep].tobytes()] += k
    total = sum(shapes.values())
    lines = text.split("\n")
    hashed: Counter = Counter({0: 1.0, 1: 1 - len(set(lines)) / len(lines), 2: sum(map(bytes.__eq__, whole, whole[1:])) / max(1, total)})
    for s, k in shapes.items():
        hashed[3 + zlib.crc32(s) % (BUCKETS - 3)] += k / total
    return votes(text, shapes), list(hashed), list(hashed.values())


def trusted(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """EM over vote patterns: each pattern's chance to be good, and each rule's table P(vote | poor or good)."""
    voted = np.stack([patterns == v for v in (0, 1)], 2).astype(float)  # a silent rule says nothing
    good = ((patterns == 1).sum(1) + 0.5) / ((patterns >= 0).sum(1) + 1)
    good = np.where((patterns == 0).any(1), good * 0.6, good)
    for _ in range(rounds):
        chance = np.stack([1 - good, good])
        weight = chance * counts
        table = np.einsum("cp,prv->crv", weight, voted) + 1.0
        table /= table.sum(2, keepdims=True)
        log = np.einsum("prv,crv->cp", voted, np.log(table)) + np.log((weight.sum(1) + 1) / (counts.sum() + 2))[:, None]
        good = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return good, table


def fit(x: np.ndarray, y: np.ndarray, steps: int = 400, rate: float = 4.0, decay: float = 1e-4) -> np.ndarray:
    """Logistic regression on soft labels by accelerated gradient descent."""
    w = before = np.zeros(x.shape[1])
    for i in range(steps):
        ahead = w + i / (i + 3) * (w - before)
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - y) / len(y) + decay * ahead
        before, w = w, ahead - rate * slope
    return w


def quality_scores(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every document: (key, score, rules, good), score from 0 to 1 and good at 0.5 or more.

    ``rules`` is the posterior of the document's votes alone. Null and empty texts are scored
    like any other, by what short documents get. Without documents the result is empty. Rows
    with repeated or null keys are scored each for itself; other columns are ignored.
    """
    spark = documents.sparkSession

    @F.pandas_udf("votes array<int>, buckets array<int>, vals array<double>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([features(t) for t in texts], columns=["votes", "buckets", "vals"])

    judged = saved(documents.select(F.col(key).alias("id"), judge(text).alias("found")).select("id", "found.*"), "votes")
    patterns = judged.groupBy("votes").agg(F.count("*").alias("n")).orderBy("votes").toPandas()  # 3 ** rules rows at most
    good = trusted(np.array(patterns["votes"].tolist()), patterns["n"].to_numpy(float))[0] if len(patterns) else []
    posterior = {tuple(v): float(p) for v, p in zip(patterns["votes"], good)}

    def dense(frame):
        x = np.zeros((len(frame), BUCKETS))
        for row, b, v in zip(x, frame["buckets"], frame["vals"]):
            row[b] = v
        return x

    part = min(1.0, FIT_DOCUMENTS / max(1, int(patterns["n"].sum())))
    sample = judged.where(F.pmod(F.xxhash64("id", "buckets"), F.lit(1_000_000)) < int(part * 1_000_000)).toPandas()
    weights = fit(dense(sample), np.array([posterior[tuple(v)] for v in sample["votes"]])) if len(sample) else np.zeros(BUCKETS)
    model = spark.sparkContext.broadcast((posterior, weights))

    @F.pandas_udf("score double, rules double")
    def score(votes: pd.Series, buckets: pd.Series, values: pd.Series) -> pd.DataFrame:
        posterior, weights = model.value
        return pd.DataFrame({"score": [1 / (1 + np.exp(-np.clip(weights[b] @ v, -30, 30))) for b, v in zip(buckets, values)],
                             "rules": [posterior[tuple(v)] for v in votes]})

    return judged.select(F.col("id").alias(key), score("votes", "buckets", "vals").alias("found")).select(
        key, "found.*", (F.col("found.score") >= 0.5).alias("good"))
