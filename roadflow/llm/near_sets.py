"""Exact Jaccard join of documents on word shingles, by universe partition.

Two sets with a Jaccard similarity of at least t and sizes a <= b differ in at most
(1 - t) / (1 + t) * (a + b) elements. If a hash deals the elements of all sets into
more segments than that, the two sets agree in at least one segment. Documents are
therefore joined on the hash of what they hold in a segment, and each pair found is
verified on its whole sets.

* *Size bands.* The number of segments follows the size band of the larger set; a set
  that can be the smaller one of a pair with the next band is dealt by that band too.
* *Allocation.* Where segments would hold few elements, it is cheaper to let fewer and
  larger segments differ by one element. Such a segment is also indexed under each of
  its subsets that lack one element, and counts twice. A cost estimate chooses between
  the two for each band.
* *Empty segments* would match everywhere, so they are not indexed. A set indexes further
  segments, and if need be a further deal of all, until those that count exceed the
  largest possible difference.
* *Frequent parts.* A part held by very many documents, such as a shared passage, is left
  out for those documents whose other parts already suffice by the same count.

Documents with equal sets are joined as one before. Links of the rest are tested first
with the first document of each part; what this leaves in different groups is then tested
pair by pair. Groups are thus exact without listing all pairs of a large group. Documents that
share many parts without being near copies are listed as a pair once, not once for each part.

Before the texts of a pair are fetched, the parities of their elements in hashed positions
are compared: sets differ in at least as many elements as these bits do. A short form of them
travels with the parts, so that most chance pairs already end in the join that finds them.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.graph import components, saved, saved_by
from roadflow.llm.text import mix, shingles

#: Sizes of a band reach from its first size to this many times it.
BAND = 1.5
#: Segments indexed beyond the least number, as a share of it, so that frequent parts can be left out.
SPARE = 0.25
#: Documents with the same part from which on it counts as frequent.
FREQUENT = 48
#: In the cost estimate: the cost of a chance match in entries, and the share that two documents with a common passage share.
MATCH_COST, SHARED = 40.0, 0.25

ROWS_OUT = 400_000


@functools.cache
def _band(size: int) -> tuple[int, int]:
    """First size of the band that holds ``size``, and of the next band."""
    first = 1
    while True:
        following = max(first + 1, int(first * BAND))
        if size < following:
            return first, following
        first = following


def largest_difference(size: int, most: int, percent: int) -> int:
    """Elements by which a set can differ from a linked one of at most ``most`` elements."""
    other = min(most, size * 100 // percent)
    return (100 - percent) * (size + other) // (100 + percent)


@functools.cache
def allocation(end: int, percent: int) -> tuple[int, int]:
    """Segments of a band that end below ``end``: (those that may differ by one element, all)."""
    needed = int((largest_difference(end - 1, end - 1, percent) + 1) * (1 + 2 * SPARE)) + 1
    best = None
    for loose in {0, needed // 4, needed // 2}:
        strict = max(0, needed - 2 * loose)
        held = (end - 1) / (2 * loose + strict)  # a loose segment gets a double share
        entries = strict + loose * (1 + 2 * held)
        matches = strict * SHARED**held + loose * (1 + 2 * held) * SHARED ** max(0.0, 2 * held - 1)
        cost = entries + MATCH_COST * matches
        if best is None or cost < best[0]:
            best = cost, loose, loose + strict
    return best[1:]


def parts(elements: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, int, int]]:
    """Index entries of a set: for each deal the hashes of its parts, the deal's number, and twice the parts that it can do without."""
    size = len(elements)
    first, following = _band(size)
    for first, end in ((first, following), _band(following)):
        if size * 100 < first * percent:
            break  # no linked set is so large
        loose, number = allocation(end, percent)
        need = largest_difference(size, end - 1, percent) + 1
        wanted, counted, deal = need + int(SPARE * need), 0, 0
        while counted < need:
            salt = np.uint64((first * 64 + deal) * 0x9E3779B97F4A7C15 % 2**64)
            dealt = mix(elements ^ salt)
            slot = (dealt % np.uint64(number + loose)).astype(np.int64)
            segment = np.where(slot < 2 * loose, slot // 2, slot - loose)
            order = np.argsort(segment, kind="stable")
            segment, dealt = segment[order], mix(dealt[order])
            starts = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
            sums, held = np.add.reduceat(dealt, starts), np.diff(np.r_[starts, size])
            counts = np.cumsum(np.where((segment[starts] < loose) & (held > 1), 2, 1))
            used = min(len(starts), int(np.searchsorted(counts, wanted)) + 1)
            keys, at = sums[:used], segment[starts[:used]]
            less = np.repeat(np.arange(used), held[:used])
            one = ((at < loose) & (held[:used] > 1))[less]
            keys = np.r_[keys, (sums[less] - dealt[: len(less)])[one]]
            at = np.r_[at, at[less][one]]
            counted = int(counts[used - 1])
            yield mix(keys ^ mix(at.astype(np.uint64) + salt)), first * 64 + deal, (counted - need) * (1 if loose else 2)
            deal += 1


def parities(elements: np.ndarray, width: int = 0) -> bytes:
    """One bit for each hashed position: whether an odd number of elements falls there."""
    width = width or max(64, 1 << int(2 * len(elements)).bit_length())
    counts = np.bincount((elements % np.uint64(width)).astype(np.int64), minlength=width)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def fewest_differences(one: bytes, other: bytes) -> int:
    """A lower bound of the number of elements in which two sets differ, from their parities."""
    short, long = sorted((one, other), key=len)
    bits, width = int.from_bytes(long, "little"), 8 * len(long)
    while width > 8 * len(short):  # positions modulo half the width
        width //= 2
        bits = bits >> width ^ bits & (1 << width) - 1
    return (bits ^ int.from_bytes(short, "little")).bit_count()


def shingle_sets(documents: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """(id, n_shingles, print, bits, low, high): a 128-bit print of each document's set, null where it is empty, and its parities, also in 128 positions."""

    @F.pandas_udf("n_shingles long, print binary, bits binary, low long, high long")
    def summed(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            s = shingles(t, size)
            hashed = np.array([mix(s).sum(), mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum()]).tobytes() if len(s) else None
            rows.append((len(s), hashed, parities(s) if len(s) else None, *np.frombuffer(parities(s, 128), np.int64).tolist()))
        return pd.DataFrame(rows, columns=["n_shingles", "print", "bits", "low", "high"])

    return documents.select(F.col(key).cast("long").alias("id"), summed(text).alias("set")).select("id", "set.*")


def _entries(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(part, id, deal, spare) of each text."""

    def run(batches):
        for batch in batches:
            found, held = [], 0
            for i, t in zip(batch["id"], batch["t"]):
                for keys, deal, spare in parts(shingles(t, size), percent):
                    found.append((keys, i, deal, spare))
                    held += len(keys)
                if held > ROWS_OUT:
                    yield frame(found)
                    found, held = [], 0
            if found:
                yield frame(found)

    def frame(found):
        times = [len(f[0]) for f in found]
        return pd.DataFrame({"part": np.concatenate([f[0] for f in found]).view(np.int64)} | {
            name: np.repeat(np.array([f[k] for f in found], kind), times) for k, name, kind in ((1, "id", np.int64), (2, "deal", np.int32), (3, "spare", np.int32))})

    return texts.mapInPandas(run, "part long, id long, deal int, spare int")


def _verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose whole sets are similar enough."""

    @F.pandas_udf("boolean")
    def possible(n: pd.Series, one: pd.Series, m: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([100 * min(x, y) >= percent * max(x, y) and fewest_differences(a, b) * (100 + percent) <= (100 - percent) * (x + y)
                          for x, a, y, b in zip(n, one, m, other)], dtype=bool)

    @F.pandas_udf("boolean")
    def similar(one: pd.Series, other: pd.Series) -> pd.Series:
        last, known, out = None, None, []
        for a, b in zip(one, other):
            if a != last:
                last, known = a, shingles(a, size)
            s = shingles(b, size)
            both = len(np.intersect1d(known, s, assume_unique=True))
            out.append(100 * both >= percent * (len(known) + len(s) - both))
        return pd.Series(out, dtype=bool)

    def of(side):
        return sets.select(F.col("id").alias(side), F.col("n_shingles").alias(f"n{side}"), F.col("bits").alias(f"bits{side}"))

    pairs = pairs.join(of("b"), "b").join(of("a"), "a").where(possible("na", "bitsa", "nb", "bitsb")).select("a", "b").checkpoint()
    return (pairs.join(texts.select(F.col("id").alias("b"), F.col("t").alias("tb")), "b")
            .join(texts.select(F.col("id").alias("a"), F.col("t").alias("ta")), "a")
            .where(similar("ta", "tb")).select("a", "b"))


def _meetings(placed: DataFrame) -> DataFrame:
    """(hub, part, id, group) of the parts whose documents are still in different groups.

    Documents with most of a text in common share many parts, nearly always with the same
    first document, their hub. Where fewer pairs result from taking the documents of all parts
    of a hub together, and these are hardly more than in its largest part, they become one part, 0.
    """
    still_open = (placed.groupBy("hub", "part").agg(F.min("group").alias("least"), F.max("group").alias("most"), F.count("*").alias("n"))
                  .where("least < most").select("hub", "part", "n"))
    placed = saved(placed.join(still_open, ["hub", "part"]), "open-parts")
    members = placed.groupBy("hub", "id").agg(F.min("group").alias("group"), F.sum("n").alias("pairs"), F.max("n").alias("largest"))
    together = (members.groupBy("hub").agg(F.count("*").alias("all"), F.sum("pairs").alias("pairs"), F.max("largest").alias("largest"))
                .where("all * all < pairs and all <= 2 * largest").select("hub"))
    # chosen from the list of parts, as all rows of a hub could be too many for one task
    others = placed.select("hub", "part").distinct().join(together, "hub", "left_anti")
    return (members.join(together, "hub").select("hub", F.lit(0).cast("long").alias("part"), "id", "group")
            .union(placed.join(others, ["hub", "part"]).select("hub", "part", "id", "group")))


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per document: (key, n_shingles, component_id), where component_id is
    the smallest key reachable over links. ``key`` must be an integer; rows that repeat a
    key are one document with several texts only if their texts are equal. Documents
    without words (null, empty or blank text) have no shingles and stand alone.
    Other columns are ignored.
    """
    prints = saved(shingle_sets(documents, key, text, size), "shingle-prints")
    first = prints.where("print is not null").groupBy("print").agg(F.min("id").alias("first"))
    # the texts that stand for all with the same set
    chosen = first.select(F.col("first").alias("id")).distinct()
    sets = prints.join(chosen, "id", "left_semi").dropDuplicates(["id"])
    texts = saved_by(documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("t")).join(chosen, "id").dropDuplicates(["id"]), "distinct-texts", "id")
    same = Window.partitionBy("part")
    shared = (_entries(texts, size, percent).withColumn("n", F.count("*").over(same)).withColumn("hub", F.min("id").over(same))
              .where("n > 1"))
    shared = saved(shared, "shared-parts")
    # a frequent part goes where the document has enough others in the same deal
    frequent = (shared.where(F.col("n") > FREQUENT).groupBy("id", "deal").agg((2 * F.count("*")).alias("count"), F.first("spare").alias("spare"))
                .where("count <= spare").select("id", "deal", F.lit(True).alias("enough")))
    shared = shared.join(frequent, ["id", "deal"], "left").where((F.col("n") <= FREQUENT) | F.col("enough").isNull())
    hubs = shared.where("hub < id").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct().checkpoint()
    links = _verified(hubs, sets, texts, size, percent).checkpoint()
    groups = components(links)
    placed = (shared.join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("hub", "part", "id", F.coalesce("component", "id").alias("group")))
    placed = (_meetings(placed).join(sets.select("id", "n_shingles", "low", "high"), "id")
              .select("hub", "part", F.struct("id", "group", F.col("n_shingles").cast("int").alias("n"), "low", "high").alias("x")))
    differing = F.bit_count(F.col("a.low").bitwiseXOR(F.col("b.low"))) + F.bit_count(F.col("a.high").bitwiseXOR(F.col("b.high")))
    rest = (placed.withColumnRenamed("x", "a").join(placed.withColumnRenamed("x", "b"), ["hub", "part"])
            .where((F.col("a.id") < F.col("b.id")) & (F.col("a.group") != F.col("b.group"))
                   & (differing * (100 + percent) <= (F.col("a.n") + F.col("b.n")) * (100 - percent)))
            .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct().join(hubs, ["a", "b"], "left_anti"))
    links = links.union(_verified(rest, sets, texts, size, percent))
    groups = components(links)
    found = (first.join(groups, F.col("first") == F.col("node"), "left")
             .select("print", F.coalesce("component", "first").alias("component_id")))
    return (prints.join(found, "print", "left")
            .select(F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))
