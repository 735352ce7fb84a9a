"""Documents that hold benchmark items, word for word or paraphrased, by latent semantic retrieval.

Passages are overlapping runs of words, weighted by TF-IDF with document frequencies over
the whole corpus. A randomised singular value decomposition of the items' passages gives a
latent space in which little of unrelated text remains. Every passage of every document is
projected into it and compared by cosine with the items. Rare words around a copy can hide it
from the cosine, so places that hold enough of an item's rarest words count as near too: no copy
can do without them. What comes near is checked on the words themselves: the longest common
subsequence with the item, and whether the item's answer, its last sentence, is there.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.text import words

#: Words of a passage, and between the starts of two.
PASSAGE, STEP = 24, 8
#: Hash buckets for words, and latent dimensions.
BUCKETS, LATENT = 16_384, 64
#: Benchmark items that share a latent space; more are taken in further blocks.
ITEMS_AT_ONCE = 256
#: Cosine from which on a passage is checked, as a share of the item's own.
NEAR = 0.6
#: Share of an item's words found in order: enough alone, and enough if the answer is there too.
ALONE, WITH_ANSWER = 0.75, 0.6
#: Rare words of an item that must stand close together for a place to be checked.
RARE = 3


def _buckets(text: str | None) -> np.ndarray:
    return (words(text)[0] % np.uint64(BUCKETS)).astype(np.int64)


def inverse_frequencies(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Squared inverse document frequency of each bucket over all documents: common words hardly count."""

    def count(batches):
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for t in batch["t"]:
                total[np.unique(_buckets(t))] += 1
            total[-1] += len(batch)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    counted = documents.select(F.col(text).alias("t")).mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    held = np.zeros(BUCKETS + 1)
    held[counted["bucket"]] = counted["n"]
    return (np.log((1 + held[-1]) / (1 + held[:-1])) ** 2).astype(np.float32) + np.float32(0.01)


def latent_space(items: DataFrame, weights: np.ndarray, seed: int = 7) -> np.ndarray:
    """Randomised SVD of the TF-IDF passages of ``items`` (column t): a weighted (bucket, dimension) projection.

    Each round multiplies a block of random directions by the passages and back, in
    parallel over the items, and makes the sums orthogonal again.
    """

    def multiply(directions):
        def run(batches):
            out = np.zeros_like(directions)
            for batch in batches:
                for t in batch["t"]:
                    b = _buckets(t)
                    for i in range(0, max(1, len(b) - PASSAGE + 1), PASSAGE):
                        part = b[i : i + PASSAGE]
                        x = weights[part]
                        x = x / max(1e-9, np.sqrt(x @ x))
                        y = x @ directions[part]
                        np.add.at(out, part, x[:, None] * y)
            yield pd.DataFrame({"sums": [out.astype(np.float32).tobytes()]})

        parts = items.mapInPandas(run, "sums binary").collect()
        return sum((np.frombuffer(p.sums, np.float32).reshape(directions.shape) for p in parts), np.zeros_like(directions))

    directions = np.linalg.qr(np.random.default_rng(seed).standard_normal((BUCKETS, LATENT)))[0].astype(np.float32)
    for _ in range(3):
        directions = np.linalg.qr(multiply(directions) + 1e-6 * directions)[0].astype(np.float32)
    return directions * weights[:, None]


class Sequence:
    """A word sequence prepared for comparison with many others."""

    def __init__(self, hashes: np.ndarray):
        self.size, self.places = len(hashes), {}
        for i, w in enumerate(hashes.tolist()):
            self.places[w] = self.places.get(w, 0) | 1 << i

    def share(self, other: list[int], least: float) -> float:
        """Share of the sequence that ``other`` holds in order: the longest common subsequence.

        Works on all places at once, as the bits of a number. 0 if too few words are there for ``least``.
        """
        found = [self.places[w] for w in other if w in self.places]
        if len(found) < least * self.size:
            return 0.0
        row = every = (1 << self.size) - 1
        for places in found:
            hit = row & places
            row = (row + hit | row - hit) & every
        return 1 - row.bit_count() / self.size


def _answer(text: str) -> np.ndarray:
    """Word hashes of the last sentence."""
    hashes, first, end = words(text)
    data = text.encode("utf-8", "replace")
    stops = [i for i, e in enumerate(end[:-1]) if data[e - 1] in b".?!:"]
    return hashes[stops[-1] + 1 if stops else 0 :]


class Items:
    """A block of benchmark items with their latent passages."""

    def __init__(self, rows: list[tuple[int, str]], weights: np.ndarray, space: np.ndarray):
        # the bucket after the last one fills up the last step
        self.squares, self.space = np.r_[weights**2, np.float32(0)], np.r_[space, np.zeros((1, space.shape[1]), np.float32)]
        self.ids = [i for i, _ in rows]
        item_words = [words(t)[0] for _, t in rows]
        self.items = [Sequence(w) for w in item_words]
        self.answers = [Sequence(_answer(t)) for _, t in rows]
        owner, latent = [], []
        for k, w in enumerate(item_words):
            b = (w % np.uint64(BUCKETS)).astype(np.int64)
            for i in sorted({0, max(0, len(b) - PASSAGE), *range(0, max(1, len(b) - PASSAGE), PASSAGE)}):
                owner.append(k)
                part = b[i : i + PASSAGE]
                y = space[part].sum(0)
                # a passage equal to this one then has a product of 1
                latent.append(y * np.sqrt((weights[part] ** 2).sum()) / max(1e-9, y @ y))
        self.owner = np.array(owner, np.int64)
        self.latent = np.array(latent, np.float32).reshape(-1, space.shape[1]).T.copy()
        self._index_rare_words(item_words, weights)

    def _index_rare_words(self, item_words: list[np.ndarray], weights: np.ndarray) -> None:
        """Postings of each item's rarest words: so many that any sufficient share of the item holds RARE of them."""
        rare, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for k, w in enumerate(item_words):
            spared = len(w) - int(np.ceil(WITH_ANSWER * len(w) - 1e-9))
            order = np.argsort(-weights[(w % np.uint64(BUCKETS)).astype(np.int64)], kind="stable")
            rare.append(np.unique(w[order[: spared + RARE]]))
            owners.append(np.full(len(rare[-1]), k))
        rare, owners = np.concatenate(rare), np.concatenate(owners)
        order = np.argsort(rare, kind="stable")
        self.rare, self.first, self.held = np.unique(rare[order], return_index=True, return_counts=True)
        self.holders = owners[order]
        self.reach = np.array([max(len(w), PASSAGE) for w in item_words], np.int64)

    def _rare_places(self, hashes: np.ndarray) -> list[tuple[int, int]]:
        """(start of a passage, item) where RARE of an item's rarest words stand within its length."""
        slot = np.minimum(np.searchsorted(self.rare, hashes), len(self.rare) - 1)
        at = np.flatnonzero(self.rare[slot] == hashes)
        slot = slot[at]
        held = self.held[slot]
        ends = np.cumsum(held)
        if not len(at) or ends[-1] < RARE:
            return []
        items = self.holders[np.arange(ends[-1]) + np.repeat(self.first[slot] - ends + held, held)]
        order = np.argsort(items, kind="stable")
        items, places = items[order], np.repeat(at, held)[order]
        last = RARE - 1
        close = (items[last:] == items[: len(items) - last]) & (places[last:] - places[: len(items) - last] < self.reach[items[last:]])
        # one passage earlier, so that what is checked reaches an item's length to either side
        starts = np.maximum(0, places[: len(items) - last][close] // STEP - 1) * STEP
        return list(zip(starts.tolist(), items[last:][close].tolist()))

    def found(self, hashes: np.ndarray) -> list[tuple[int, int, float, bool]]:
        """(item, first word, share of the item's words in order, whether its answer is there) for a document."""
        if not len(hashes) or not len(self.owner):
            return []
        start = np.arange(0, max(1, len(hashes) - PASSAGE + STEP), STEP)
        steps = -(-len(hashes) // STEP)
        buckets = np.full(steps * STEP, BUCKETS)
        buckets[: len(hashes)] = hashes % np.uint64(BUCKETS)
        # sums over steps first, then over the steps of a passage
        sums = np.ones(STEP, np.float32) @ self.space[buckets].reshape(steps, STEP, -1)
        norm = self.squares[buckets].reshape(steps, STEP).sum(1)
        latent, size = sums[: len(start)].copy(), norm[: len(start)].copy()
        for i in range(1, PASSAGE // STEP):
            latent[: steps - i] += sums[i : i + len(start)]
            size[: steps - i] += norm[i : i + len(start)]
        # a passage that repeats words is longer than the sum of its squares says, at least as long as its projection
        latent /= np.sqrt(np.maximum(np.maximum(1e-9, size), np.einsum("ij,ij->i", latent, latent)))[:, None]
        at, which = np.nonzero(latent @ self.latent >= NEAR)
        best: dict[int, tuple[float, int, bool]] = {}
        for a, k in sorted({*zip(start[at].tolist(), self.owner[which].tolist()), *self._rare_places(hashes)}):
            item = self.items[k]
            low = max(0, a - max(item.size, PASSAGE) + STEP)
            region = hashes[low : a + PASSAGE + item.size].tolist()
            share = item.share(region, WITH_ANSWER)
            if share >= WITH_ANSWER and share > best.get(k, (0,))[0]:
                best[k] = share, low, self.answers[k].share(region, 0.8) >= 0.8
        return [(self.ids[k], low, share, answer) for k, (share, low, answer) in best.items() if share >= ALONE or answer]


def contaminated(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                 item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Every benchmark item found in a document: (key, item, first_word, share, answer_found).

    ``share`` is the part of the item's words found in order near ``first_word``. Documents
    and items without words or with a null key match nothing; items with equal texts are each reported. An item
    needs at least five words. ``key`` and ``item`` must be integers; other columns are ignored.
    """
    weights = inverse_frequencies(documents, text)
    items = benchmark.select(F.col(item).cast("long").alias("item"), F.col(item_text).alias("t")).where("item is not null and t is not null").distinct()
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("t")).where("id is not null")
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    context = documents.sparkSession.sparkContext

    def search(block: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item", "t"), F.lit(blocks)) == block)
        rows = [(r.item, r.t) for r in own.collect() if len(words(r.t)[0]) >= 5]
        held = context.broadcast(Items(rows, weights, latent_space(own.coalesce(8), weights)))

        def run(batches):
            for batch in batches:
                rows = [(i, *hit) for i, t in zip(batch["id"], batch["t"]) for hit in held.value.found(words(t)[0])]
                yield pd.DataFrame(rows, columns=["id", "item", "first_word", "share", "answer_found"])

        return texts.mapInPandas(run, "id long, item long, first_word int, share double, answer_found boolean")

    found = reduce(DataFrame.union, map(search, range(blocks)))
    return found.withColumnsRenamed({"id": key, "item": item})
