"""Toxicity of documents from their nearest labelled examples.

Documents and examples are TF-IDF vectors over all words of the examples, and over word beginnings
of four letters, which find inflected forms. IDF counts all documents. Words that toxic examples
use more often than others weigh more, but none is left out. The examples with the largest cosine
are found exactly by an inverted index: it knows the largest weight of each word in each block of
examples, and skips blocks that cannot hold a nearer one. The examples vote with their cosines, and
a monotone fit on the examples' own votes, each without itself, turns a vote into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.graph import saved

#: Labelled documents to learn from, at most this many of each label.
EXAMPLES = 2_000
#: Weight of a word that does not tell the labels apart, and examples assumed of each label before counting.
PLAIN, ASSUMED = 0.05, 5
#: Examples that vote, examples in a block of the index, and texts compared at once.
NEAREST, BLOCK, TOGETHER = 16, 16, 256
#: A word is common if more than one in this many examples has it.
COMMON = 24
#: Cosines closer than this are equal; sums over common words are in single precision.
NOISE = 1e-6
TOKEN = re.compile(r"\w+")
#: Letters of a word beginning; it is written with a hyphen, which no word holds.
STEM = 4


def _ranges(first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers from each ``first`` up to its ``end``, one range after the other."""
    sizes = end - first
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


class Index:
    """Examples as sparse vectors (terms, values) in an inverted index with block maxima.

    The few words that many examples have are kept as a matrix instead, whose product with many
    texts at once costs less than their long lists.
    """

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], size: int):
        self.n, self.blocks = len(vectors), max(1, -(-len(vectors) // BLOCK))
        # numbers of terms and examples are kept in 32 bits, and each table only as long as it is needed
        terms = np.concatenate([np.zeros(0, np.int32), *(t.astype(np.int32) for t, _ in vectors)])
        values = np.concatenate([np.zeros(0), *(v for _, v in vectors)])
        example = np.repeat(np.arange(self.n, dtype=np.int32), np.array([len(t) for t, _ in vectors], int))
        common = np.flatnonzero(np.bincount(terms, minlength=size) * COMMON > self.n)
        self.column = np.full(size, -1)
        self.column[common] = np.arange(len(common))
        dense = self.column[terms] >= 0
        self.matrix = np.zeros((len(common), self.n), np.float32)
        self.matrix[self.column[terms[dense]], example[dense]] = values[dense]

        terms, values, example = terms[~dense], values[~dense], example[~dense]
        place = terms.astype(np.int64) * self.blocks + example // BLOCK
        del terms, dense
        order = np.argsort(place, kind="stable")
        self.example, self.value, place = example[order], values[order], place[order]
        del example, values, order
        first = np.flatnonzero(np.diff(place, prepend=-1))
        pairs = place[first]
        self.first = np.append(first, len(place))
        self.most = np.maximum.reduceat(self.value, first) if len(first) else np.zeros(0)
        self.block = (pairs % self.blocks).astype(np.int32)
        self.postings = np.searchsorted(pairs, np.arange(size + 1) * self.blocks)

    def nearest(self, texts: list[tuple[np.ndarray, np.ndarray]], without: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text, places and cosines of the nearest examples that share a word; of equally near ones, the first.

        ``without`` names an example to leave out for each text, or -1.
        """
        known = np.zeros((len(texts), len(self.matrix)), np.float32)
        for row, (terms, values) in zip(known, texts):
            column = self.column[terms]
            row[column[column >= 0]] = values[column >= 0]
        used = known.any(0)
        for scores, (terms, values), left_out in zip((known[:, used] @ self.matrix[used]).astype(float), texts, without):
            if left_out >= 0:
                scores[left_out] = -np.inf
            rare = self.column[terms] < 0
            first, end = self.postings[terms[rare]], self.postings[terms[rare] + 1]
            pairs, values = _ranges(first, end), np.repeat(values[rare], end - first)
            # what a block's examples can reach at most, against what the nearest ones have already
            bound = np.maximum.reduceat(scores, np.arange(0, self.n, BLOCK)) + np.bincount(self.block[pairs], values * self.most[pairs], self.blocks)
            reached = np.partition(scores, -NEAREST)[-NEAREST] if self.n > NEAREST else -np.inf
            useful = bound[self.block[pairs]] >= reached - NOISE
            first, end = self.first[pairs[useful]], self.first[pairs[useful] + 1]
            at = _ranges(first, end)
            scores += np.bincount(self.example[at], np.repeat(values[useful], end - first) * self.value[at], self.n)
            reached = np.partition(scores, -NEAREST)[-NEAREST] if self.n > NEAREST else 0
            near = np.flatnonzero((scores > 0) & (scores >= reached - NOISE))
            near = near[np.lexsort([near, -np.round(scores[near], 6)])][:NEAREST]
            yield near, scores[near]


def monotone(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares rising steps through (x, y): (left ends, values)."""
    steps: list[list[float]] = []
    for a, b, c in sorted(zip(x, y, w)):
        if steps and steps[-1][0] == a:
            a0, b0, c0 = steps.pop()
            b, c = (b0 * c0 + b * c) / (c0 + c), c0 + c
        steps.append([a, b, c])
        while len(steps) > 1 and steps[-2][1] >= steps[-1][1]:
            _, b1, c1 = steps.pop()
            a0, b0, c0 = steps.pop()
            steps.append([a0, (b0 * c0 + b1 * c1) / (c0 + c1), c0 + c1])
    return np.array([s[0] for s in steps]), np.array([s[1] for s in steps])


def words_of(text: str | None) -> Counter:
    """Words of a whole text and beginnings of the longer ones, counted."""
    counts = Counter(TOKEN.findall((text or "").lower()))
    for word, n in list(counts.items()):
        if len(word) > STEM:
            counts[word[:STEM] + "-"] += n
    return counts


def weighted(terms, counts, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A text's terms and their TF-IDF weights as a unit vector."""
    terms = np.asarray(terms, int)
    values = (1 + np.log(np.asarray(counts, float))) * weights[terms]
    return terms, values / np.sqrt(values @ values) if len(terms) else values


def votes(index: Index, weights: np.ndarray, truth: np.ndarray, share: np.ndarray, terms, counts, without=None) -> list[tuple[float, int, float]]:
    """For each text, the share of label 1 among its nearest examples, and the nearest one's place and cosine; NaN and -1 without any."""
    out = [(np.nan, -1, np.nan)] * len(terms)
    # texts with the same most frequent word are mostly in one language and share their common words
    order = sorted((c[0][c[1].index(max(c[1]))], i) for i, c in enumerate(zip(terms, counts)) if len(c[0]) and index.n)
    for start in range(0, len(order), TOGETHER):
        part = [i for _, i in order[start : start + TOGETHER]]
        texts = [weighted(terms[i], counts[i], weights) for i in part]
        for i, (places, cosines) in zip(part, index.nearest(texts, [without[i] if without else -1 for i in part])):
            if len(places):
                near = cosines * share[places]
                out[i] = round(float(near @ truth[places] / near.sum()), 6), int(places[0]), float(cosines[0])
    return out


def toxicity_scores(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> DataFrame:
    """Score every whole text: (key, score, nearest, cosine), score from 0 to 1, higher if likelier toxic.

    ``labels`` (key, label 0 or 1) are learned from, up to EXAMPLES of each label and copies of a
    text once; rows with a null key or label are left out, and labels for keys that ``documents``
    lacks do nothing. ``nearest`` is the key of the nearest example and ``cosine`` how near it is.
    Texts that share no word with any example, null and empty ones included, get the rate of
    label 1 among such examples, or else among all labels, and no ``nearest``; without labels the
    score is 0. Rows with repeated keys are scored each for itself; other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(key).alias("id"), F.col(text).alias("t"))
    known = labels.select(F.col(key).alias("id"), F.col(label).cast("int").alias("label")).where("id is not null and label in (0, 1)").dropDuplicates(["id"])
    sizes = {r.label: r.n for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    rate = sizes.get(1, 0) / max(1, sum(sizes.values()))
    first = [known.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(EXAMPLES) for k in (0, 1)]
    chosen = F.broadcast(first[0].union(first[1]))  # at most 2 * EXAMPLES ids, so no text is shuffled to find them
    examples = saved(texts.join(chosen, "id").dropDuplicates(["t"]), "labelled-examples")

    def vocabulary_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        toxic, n = Counter(), Counter()
        for batch in batches:
            for t, k in zip(batch["t"], batch["label"]):
                found = words_of(t).keys()
                n.update(found)
                toxic.update(found if k else ())
        if n:
            yield pd.DataFrame({"word": list(n), "toxic": [toxic[w] for w in n], "n": list(n.values())})

    words = (examples.select("t", "label").mapInPandas(vocabulary_of, "word string, toxic long, n long")
             .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")).orderBy("word").toPandas())
    shared = spark.sparkContext.broadcast({w: i for i, w in enumerate(words["word"])})

    def known_words(text: str | None) -> dict[int, int]:
        """As ``words_of``, but by their place in the examples' vocabulary."""
        place, out = shared.value.get, {}
        for word, n in Counter(TOKEN.findall((text or "").lower())).items():
            if (i := place(word)) is not None:
                out[i] = n
            if len(word) > STEM and (i := place(word[:STEM] + "-")) is not None:
                out[i] = out.get(i, 0) + n
        return out

    def documents_with_each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(shared.value), int)
        for batch in batches:
            copies, different = pd.factorize(batch["t"].fillna(""))
            for t, n in zip(different, np.bincount(copies)):
                total[list(known_words(t))] += n
        yield pd.DataFrame({"term": np.flatnonzero(total), "n": total[total > 0]})

    held = texts.select("t").mapInPandas(documents_with_each, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    documents_with = np.zeros(len(words))
    documents_with[held["term"].to_numpy(int)] = held["n"]

    @F.pandas_udf("terms array<int>, counts array<int>")
    def count(texts: pd.Series) -> pd.DataFrame:
        found = [known_words(t) for t in texts]
        return pd.DataFrame({"terms": [list(c) for c in found], "counts": [list(c.values()) for c in found]})

    given = examples.select("id", "label", count("t").alias("c")).select("id", "label", "c.*").orderBy(F.xxhash64("id"), "id").toPandas()
    truth = given["label"].to_numpy(float)
    used = np.array([max(1, (truth == k).sum()) for k in (0, 1)])
    toxic, clean = words["toxic"].to_numpy(float), (words["n"] - words["toxic"]).to_numpy(float)
    telling = np.log((toxic + ASSUMED) / (used[1] + 2 * ASSUMED)) - np.log((clean + ASSUMED) / (used[0] + 2 * ASSUMED))
    weights = (np.log((1 + texts.count()) / (1 + documents_with)) + 1) * (PLAIN + np.maximum(0, telling) ** 2)

    size = len(words)
    del words, held, toxic, clean, telling, documents_with  # the driver needs their memory for the index
    index = Index([weighted(t, c, weights) for t, c in zip(given["terms"], given["counts"])], size)
    # a label that was sampled more thinly counts for more
    share = np.array([sizes.get(k, 0) for k in (0, 1)])[truth.astype(int)] / used[truth.astype(int)]
    voters = spark.sparkContext.broadcast((index, weights, truth, share))

    @F.pandas_udf("double")
    def own_vote(terms: pd.Series, counts: pd.Series, place: pd.Series) -> pd.Series:
        return pd.Series([v for v, *_ in votes(*voters.value, [t.tolist() for t in terms], [c.tolist() for c in counts], place.tolist())], dtype=float)

    own = spark.createDataFrame(given[["terms", "counts"]].assign(place=range(len(given))), "terms array<int>, counts array<int>, place int")
    own_votes = own.repartition(spark.sparkContext.defaultParallelism).select("place", own_vote("terms", "counts", "place").alias("v")).toPandas()
    own_votes = own_votes.sort_values("place")["v"].to_numpy(float)
    silent = np.isnan(own_votes)
    base = float(share[silent] @ truth[silent] / share[silent].sum()) if silent.any() else rate
    fitted = spark.sparkContext.broadcast((*monotone(own_votes[~silent], truth[~silent], share[~silent]), given["id"].tolist()))

    @F.pandas_udf(f"score double, nearest {examples.schema['id'].dataType.simpleString()}, cosine double")
    def score(texts: pd.Series) -> pd.DataFrame:
        (ends, values, ids), out = fitted.value, []
        copies, different = pd.factorize(texts.fillna(""))  # equal texts are scored once
        counts = [known_words(t) for t in different]
        for found, place, cosine in votes(*voters.value, [list(c) for c in counts], [list(c.values()) for c in counts]):
            # the score rises a little between the fitted steps, so that scores order finely
            step = values[max(0, np.searchsorted(ends, found, "right") - 1)] if place >= 0 and len(ends) else base
            out.append((0.98 * step + 0.02 * found, ids[place], cosine) if place >= 0 else (base, None, None))
        columns = zip(*out) if out else ((), (), ())
        found = {name: pd.Series(list(values), dtype=kind) for name, values, kind in zip(("score", "nearest", "cosine"), columns, (float, object, float))}
        return pd.DataFrame(found).iloc[copies].reset_index(drop=True)

    return texts.select(F.col("id").alias(key), score("t").alias("v")).select(key, "v.*")
