"""Near-duplicate vectors by sorted projection passes.

Each pass gives every vector the signs of its projections on random directions as a bit
string and sorts the vectors by label and string over the cluster. Near vectors tend to share
a long beginning and so to stand close together; each vector is compared with the next ones
in the order. Pairs that are near enough are united over all passes. The label's mean is taken
off before projecting, as the vectors of a label may all lie in a narrow cone, and the number
of passes follows from how many vectors the labels have and how wide they are spread.

How many vectors each one is linked to is then counted within its group. Two vectors whose
angles to the group's centre add up to no more than the angle of a link are linked without
comparing them, so a large group of near copies costs no more than its number of vectors; only
vectors far from the centre are compared with the rest of their group, in blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.graph import components, saved
from roadflow.llm.skew import join_facts

#: Bits of a string, and following vectors that each one is compared with.
BITS, AHEAD = 30, 32
#: Chance, by estimate, that no pass brings together two vectors that are just near enough; and the fewest passes.
MISSED, FEWEST = 1e-2, 24
#: Vectors far from their group's centre that are compared at once.
BLOCK = 256


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, float) for v in vectors])


def passes_needed(size: float, spread: float, least: float) -> int:
    """Passes for a label of ``size`` vectors whose mean squared distance from their mean is ``spread``.

    Two vectors at the cosine ``least`` must agree in about as many bits as it takes to
    leave AHEAD of ``size`` vectors.
    """
    # their cosine as seen from the mean; in a spread hardly wider than a link, other vectors connect them
    cosine = max(0.5, 1 - (1 - least) / max(spread, 1e-9))
    together = (1 - np.arccos(cosine) / np.pi) ** max(0.0, np.log2(size / AHEAD))
    return max(FEWEST, int(np.ceil(np.log(MISSED) / np.log1p(-min(together, 0.999)))))


def _sorted_pass_links(vectors: DataFrame, dimensions: int, least: float) -> DataFrame:
    # copies would pull the mean to themselves
    means = saved(vectors.select("label", "v").distinct().groupBy("label").agg(F.count("*").alias("size"), F.array(*[F.avg(F.col("v")[i]) for i in range(dimensions)]).alias("mean")), "label-means")
    spread = F.expr("1 - aggregate(mean, 0D, (s, x) -> s + x * x)")  # of unit vectors
    # one row for each power of two of sizes and twentieth of spreads
    kinds = means.groupBy(F.ceil(F.log2("size")).alias("size"), F.floor(spread * 20).alias("spread")).count().collect()
    passes = max([FEWEST, *(passes_needed(2.0**k["size"], k["spread"] / 20, least) for k in kinds)])
    directions = np.random.default_rng(11).standard_normal((passes * BITS, dimensions))
    vectors = join_facts(vectors, means.drop("size"), "label")

    def project(batches):
        for batch in batches:
            if not len(batch):
                continue
            bits = ((_matrix(batch["v"]) - _matrix(batch["mean"])) @ directions.T > 0).reshape(len(batch), passes, BITS)
            codes = bits @ (1 << np.arange(BITS)[::-1])
            yield pd.DataFrame({"codes": list(codes), "id": batch["id"], "label": batch["label"], "v": batch["v"]})

    def compare(batches):
        held = None
        for batch in batches:
            batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if len(batch):
                yield from links(batch)
                held = batch.tail(AHEAD)

    def links(batch):
        v, ids = _matrix(batch["v"]), batch["id"].to_numpy()
        passes, labels = batch["pass"].to_numpy(), batch["label"].to_numpy()
        root = np.arange(len(ids))

        def find(i):
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        for step in range(1, min(AHEAD, len(ids) - 1) + 1):
            near = (np.einsum("ij,ij->i", v[:-step], v[step:]) >= least) & (passes[:-step] == passes[step:]) & (labels[:-step] == labels[step:])
            for i in np.flatnonzero(near).tolist():
                a, b = find(i), find(i + step)
                if a != b:
                    root[b] = a
        found = np.array([find(i) for i in range(len(ids))])
        other = found != np.arange(len(ids))
        yield pd.DataFrame({"a": ids[found[other]], "b": ids[other]})

    kinds = "id long, label long, v array<double>"
    coded = vectors.mapInPandas(project, f"codes array<long>, {kinds}").select(F.posexplode("codes").alias("pass", "code"), "id", "label", "v")
    order = ["pass", "label", "code", "id"]
    return coded.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(compare, "a long, b long")


def _link_counts(members: DataFrame, dimensions: int, least: float) -> DataFrame:
    """(id, n_links) of vectors (id, component, v) within their components."""
    centre = members.groupBy("component").agg(F.array(*[F.avg(F.col("v")[i]) for i in range(dimensions)]).alias("centre"))
    half = float(np.cos(np.arccos(least) / 2)) + 1e-9
    dot = "aggregate(zip_with(v, centre, (x, y) -> x * y), 0D, (s, x) -> s + x)"
    size = "sqrt(aggregate(centre, 0D, (s, x) -> s + x * x))"
    placed = saved(members.join(centre, "component").select("id", "component", "v", F.expr(f"{dot} >= {half} * {size}").alias("inner")), "placed-vectors")
    inner = placed.where("inner").groupBy("component").agg(F.count("*").alias("inner_size"))
    sure = placed.where("inner").join(inner, "component").select("id", (F.col("inner_size") - 1).alias("n"))
    # the far ones, in blocks, against all of their group
    far = placed.where("not inner")
    sizes = far.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    blocks = (far.join(sizes, "component").groupBy("component", F.pmod(F.xxhash64("id"), "blocks").alias("block"))
              .agg(F.collect_list(F.struct("id", "v")).alias("far"))
              .select("component", "block", F.col("far.id").alias("ids"), F.flatten("far.v").alias("vs")))

    def compare(batches):
        for batch in batches:
            for _, group in batch.groupby(["component", "block"], sort=False):
                ids = np.asarray(group["ids"].iloc[0])
                other = np.asarray(group["vs"].iloc[0], float).reshape(len(ids), -1)
                own, inner = group["id"].to_numpy(), group["inner"].to_numpy(bool)
                near = (_matrix(group["v"]) @ other.T >= least) & (own[:, None] != ids[None, :])
                yield pd.DataFrame({"id": np.r_[own, ids], "n": np.r_[near.sum(1), near[inner].sum(0)]})

    compared = placed.join(blocks, "component").select("component", "block", "id", "inner", "v", "ids", "vs").mapInPandas(compare, "id long, n long")
    return sure.union(compared).groupBy("id").agg(F.sum("n").alias("n_links"))


def near_duplicate_vectors(embeddings: DataFrame, least: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Link vectors of the same label with a cosine of ``least`` or more.

    Returns one row per row of ``embeddings``: (key, n_links, component_id, kept), where
    component_id is the smallest key reachable over links and kept marks the row that has it.
    Vectors that are null, empty or zero, that hold null or non-finite components or another
    number of components than most, and those with a null label or key, link with nothing. Rows
    that repeat a key count once. ``key`` and ``label`` must be integers. Each pair found has
    the cosine; a pair near the limit is missed if no pass brings it or its group together.
    """
    rows = embeddings.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("v"))
    sized = rows.where("size(v) > 0").groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    every = rows.select("id")
    if sized is None:
        return every.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    top = "array_max(transform(v, x -> abs(x)))"  # scaled first, so that squares neither vanish nor overflow
    sound = (rows.where(f"id is not null and label is not null and size(v) = {sized.n} and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('Infinity')) and {top} > 0")
             .dropDuplicates(["id"]).withColumn("v", F.expr(f"transform(v, x -> x / {top})"))
             .withColumn("norm", F.expr("sqrt(aggregate(v, 0D, (s, x) -> s + x * x))"))
             .select("id", "label", F.expr("transform(v, x -> x / norm)").alias("v")))
    sound = saved(sound, "unit-vectors")
    groups = components(_sorted_pass_links(sound, sized.n, least))
    members = groups.withColumnRenamed("node", "id").join(sound, "id")
    counts = _link_counts(members, sized.n, least)
    return (every.join(groups, F.col("id") == F.col("node"), "left").drop("node").join(counts, "id", "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))))
