"""Passages that repeat within and across documents, by a sparse suffix array.

Only suffixes near a *minimiser* are kept: of every 31 successive runs of 20 words, the
run with the smallest hash. Two copies of a passage of 50 words choose the same runs, as
the choice depends on nothing outside it. How far the passage reaches before a chosen run
is not known yet, so suffixes that start 0, 10 and 20 words before it are kept; the first
40 words of one of them lie in the passage. The suffixes are sorted over the cluster by
these words, then by place; each is compared with its neighbour, and the match is extended
left and right on the words themselves. A passage held by very many documents thus gives
one match per copy, and the sort splits it among tasks.

The neighbour may share less of what surrounds the 40 words than an earlier text does. Where it
leaves part of a run of 50 words around them open, all suffixes with these 40 words are compared
once more, sorted by each run of 50 words that contains them.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.graph import saved
from roadflow.llm.text import grams, mix, words

#: Words of a repeated passage, and of the run by which suffixes are chosen; they are sorted by two runs.
LEAST, RUN = 50, 20
#: Words before a chosen run at which suffixes start.
STARTS = (0, 10, 20)
ROWS_OUT = 400_000


def suffixes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the first 40 words, and position, of the suffixes kept of a text's word hashes."""
    runs = grams(hashes, RUN)
    reach = LEAST - RUN + 1
    if len(runs) < reach:
        return runs[:0], np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(runs, reach)
    chosen = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    at = np.unique(np.concatenate([chosen - s for s in STARTS]))
    at = at[(at >= 0) & (at + RUN < len(runs))]
    return mix(runs[at] * np.uint64(3) + runs[at + RUN]), at


def _suffixes(texts: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            found, held = [], 0
            for i, t in zip(batch["id"], batch["t"]):
                keys, at = suffixes(words(t)[0])
                found.append((keys, np.full(len(at), i), at))
                held += len(at)
                if held > ROWS_OUT:
                    yield frame(found)
                    found, held = [], 0
            if found:
                yield frame(found)

    def frame(found):
        keys, ids, at = map(np.concatenate, zip(*found))
        return pd.DataFrame({"run": keys.view(np.int64), "id": ids, "at": at.astype(np.int32)})

    return texts.mapInPandas(run, "run long, id long, at int")


def _neighbours(suffixes: DataFrame) -> DataFrame:
    """(run, id, at, before, before_at) of suffixes that follow one with an equal first run."""
    order = ["run", "id", "at"]

    def run(batches):
        last = None
        for batch in batches:
            if len(batch):
                joined = batch if last is None else pd.concat([last, batch])
                before = joined.shift(1)
                out = joined.assign(before=before["id"], before_at=before["at"], edge=False)
                same = joined["run"].eq(before["run"])
                if last is None:
                    same.iloc[0] = True
                    out.iloc[0, out.columns.get_loc("edge")] = True
                yield out[same.to_numpy()]
                last = batch.tail(1)
        if last is not None:
            yield last.assign(before=None, before_at=None, edge=True)

    found = saved(suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        run, "run long, id long, at int, before long, before_at int, edge boolean"), "suffix-neighbours")
    # the first and the last suffix of each range, two for a task, meet the neighbours in the next range
    edge = Window.orderBy(*order)
    edges = (found.where("edge").select(*order).distinct()
             .select(*order, F.lag("run").over(edge).alias("r"), F.lag("id").over(edge).alias("before"), F.lag("at").over(edge).alias("before_at"))
             .where("run = r").select(*order, "before", "before_at"))
    return found.where("not edge").select(*order, "before", "before_at").union(edges).where("id <> before or at <> before_at")


def _whole_runs(texts: DataFrame, pairs: DataFrame, unsettled: DataFrame) -> DataFrame:
    """(run, id, at) of every run of 50 words around the suffixes whose first words are in ``unsettled``.

    A suffix that only one other equals has been compared with all there are.
    """
    shared = pairs.groupBy("run").agg(F.count("*").alias("n")).where("n > 1").join(unsettled, "run", "left_semi").select("run")
    again = pairs.join(shared, "run", "left_semi")
    starts = again.select("id", "at").union(again.select("before", "before_at")).groupBy("id").agg(F.collect_set("at").alias("starts"))

    def run(batches):
        for batch in batches:
            for i, t, starts in zip(batch["id"], batch["t"], batch["starts"]):
                halves = grams(words(t)[0], LEAST // 2)
                at = np.unique(np.asarray(starts)[:, None] - np.arange(LEAST - 2 * RUN + 1))
                at = at[(at >= 0) & (at + LEAST // 2 < len(halves))]
                yield pd.DataFrame({"run": mix(halves[at] * np.uint64(3) + halves[at + LEAST // 2]).view(np.int64), "id": i, "at": at.astype(np.int32)})

    return texts.join(starts, "id").mapInPandas(run, "run long, id long, at int")


def repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of 50 words or more that also occur earlier.

    Returns (key, first_word, n_words, earlier_<key>, earlier_word), at least one row for
    each repeated passage of each document but the first that holds it; word numbers start
    at 0. Earlier means a smaller key, or an earlier place in the same document. Words are
    compared without regard to the case of A-Z or to white space. ``key`` must be an
    integer. Documents with a null key, null text or fewer than 50 words have no repeats;
    of rows that repeat a key, one counts. Other columns are ignored.
    """
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("t")).where("id is not null")
    pairs = saved(_neighbours(saved(_suffixes(texts), "suffixes")), "suffix-pairs")
    matches = _matches(pairs)
    found = _compared(texts, matches)
    whole = _neighbours(saved(_whole_runs(texts, pairs, found.select("run").where("run is not null").distinct()), "whole-runs"))
    # what the first comparison has covered needs no other
    done = matches.select("id", "before", "shift", "low", "high")
    more = whole.withColumn("shift", F.col("at") - F.col("before_at")).join(done, ["id", "before", "shift"], "left")
    more = more.groupBy("run", "id", "at", "before", "before_at").agg(F.max(F.expr("coalesce(low <= at and at + %d <= high, false)" % LEAST)).alias("done"))
    found = found.where("run is null").union(_compared(texts, _matches(more.where("not done"))).where("run is null")).drop("run")
    return found.withColumnsRenamed({"id": key, "before": f"earlier_{key}"})


def _matches(pairs: DataFrame) -> DataFrame:
    """Neighbours at equal distance belong to one match: where to compare the words around them."""
    matches = (pairs.groupBy("id", "before", (F.col("at") - F.col("before_at")).alias("shift"))
               .agg(F.min("at").alias("low"), F.max("at").alias("high"), F.collect_list(F.struct("at", "run")).alias("keys"))
               .select("id", "before", "shift", F.greatest(F.col("low") - LEAST, F.lit(0), "shift").alias("low"),
                       (F.col("high") + LEAST + LEAST).alias("high"), F.col("keys.at").alias("ats"), F.col("keys.run").alias("runs")))
    return saved(matches, "suffix-matches")


def _compared(texts: DataFrame, matches: DataFrame) -> DataFrame:
    """The repeated passages of ``matches``, and with only ``run`` set, suffixes with more around them than their match holds."""

    @F.pandas_udf("binary")
    def word_codes(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: words(t)[0].astype(np.uint32).tobytes())

    places = matches.select("*", F.col("id").alias("k"), F.lit(0).alias("side"), F.col("low").alias("start")).union(
        matches.withColumns({"ats": F.lit(None).cast("array<int>"), "runs": F.lit(None).cast("array<long>")})
        .select("*", F.col("before").alias("k"), F.lit(1).alias("side"), (F.col("low") - F.col("shift")).alias("start")))
    wanted = places.select(F.col("k").alias("id")).distinct()
    held = texts.join(wanted, "id", "left_semi").dropDuplicates(["id"]).select(F.col("id").alias("k"), word_codes("t").alias("codes"))
    cut = places.join(held, "k").select(
        "id", "before", "shift", "low", "side", "ats", "runs", F.expr("substring(codes, 4 * start + 1, 4 * (high - low))").alias("codes"))
    sides = cut.groupBy("id", "before", "shift", "low").agg(
        F.first(F.when(F.col("side") == 0, F.col("codes")), True).alias("own"),
        F.first(F.when(F.col("side") == 1, F.col("codes")), True).alias("other"),
        F.first("ats", True).alias("ats"), F.first("runs", True).alias("runs"))

    def extend(batches):
        for batch in batches:
            rows, unsettled = [], [np.zeros(0, np.int64)]
            for i, before, shift, low, own, other, ats, runs in batch.itertuples(index=False):
                own, other = np.frombuffer(own, np.uint32), np.frombuffer(other, np.uint32)
                n = min(len(own), len(other))
                equal = np.zeros(n + 2, np.int8)
                equal[1:-1] = own[:n] == other[:n]
                edges = np.flatnonzero(np.diff(equal))
                rows += [(i, low + a, b - a, before, low + a - shift) for a, b in zip(edges[::2], edges[1::2]) if b - a >= LEAST]
                # equal words up to each place tell whether all from the first to the last run of 50 words are equal
                at, equals = ats - low, np.r_[0, np.cumsum(equal[1:-1])]
                first, end = np.maximum(at - (LEAST - 2 * RUN), -low), np.minimum(at + LEAST, len(own))
                held = (first >= 0) & (end <= n)
                held[held] = equals[end[held]] - equals[first[held]] == end[held] - first[held]
                unsettled.append(runs[~held])
            yield pd.DataFrame(rows, columns=["id", "first_word", "n_words", "before", "earlier_word"]).astype("Int64").assign(run=pd.Series(dtype="Int64"))
            yield pd.DataFrame({"run": np.unique(np.concatenate(unsettled))}).reindex(columns=["id", "first_word", "n_words", "before", "earlier_word", "run"]).astype("Int64")

    return saved(sides.mapInPandas(extend, "id long, first_word int, n_words int, before long, earlier_word int, run long"), "suffix-found")


def without_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with every repeated passage cut from all but its first place.

    Rows and columns stay; a text of which nothing is left becomes empty.
    """
    found = repeated_passages(documents, key, text)
    spans = found.groupBy(key).agg(F.collect_set(F.struct("first_word", "n_words")).alias("spans"))
    spans = spans.select(F.col(key).alias("_id"), F.to_json("spans").alias("_spans"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if s is None or t is None else cut_words(t, [(x["first_word"], x["n_words"]) for x in json.loads(s)])
                          for t, s in zip(texts, spans)], dtype=object)

    joined = documents.join(spans, documents[key].cast("long") == F.col("_id"), "left")
    return joined.withColumn(text, F.when(F.col("_spans").isNull(), F.col(text)).otherwise(cut(text, "_spans"))).drop("_id", "_spans")


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of ``spans`` (first word, number) and the space after them."""
    data = text.encode("utf-8", "replace")
    first = np.r_[words(text)[1], len(data)]
    keep, at = [], 0
    for a, n in sorted(spans):
        start, end = int(first[a]), int(first[min(a + n, len(first) - 1)])
        if start > at:
            keep.append(data[at:start])
        at = max(at, end)
    return b"".join([*keep, data[at:]]).decode("utf-8", "replace")
