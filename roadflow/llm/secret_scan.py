"""Secrets in texts, found with a ledger of what has been scanned.

A text is known by its SHA-256. The ledger, a Parquet folder, has a row for each text and rule
version that was ever scanned, with the places found but never the secrets. A run scans only the
pairs that the ledger lacks, each distinct text once, and joins the findings back to all rows that
hold the text. A new rule version scans old texts again for that rule alone.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.llm.graph import saved
from roadflow.llm.skew import join_facts
from roadflow.sources.files import read_window_files


class Rule(NamedTuple):
    """A kind of secret; raise ``version`` whenever the rest changes."""

    kind: str
    version: int
    pattern: str
    #: Group whose length decides, and its least length.
    group: int
    least: int


#: Values assigned to telling names, access key ids, and long hexadecimal runs.
RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", 1, r"[0-9a-f]{24,}", 0, 24),
)

SPAN = T.StructType().add("start", "long").add("end", "long")
LEDGER = T.StructType().add("blob", "binary").add("kind", "string").add("version", "integer").add("spans", T.ArrayType(SPAN))


def _lengths(text: Column, rule: Rule) -> Column:
    """For every match in turn: the characters since the last one, its own, and whether it counts."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    lengths = F.transform(parts, lambda p: F.struct(F.length(p["gap"]).alias("gap"), F.length(p["match"]).alias("match"),
                                                    (F.length(p["value"]) >= rule.least).alias("counts")))
    return F.when(text.rlike(rule.pattern), lengths)


def _scanned(blobs: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows for all pairs of a text and a rule version that the ledger lacks."""
    name = F.concat_ws(":", "kind", "version")
    known = ledger.groupBy("blob").agg(F.collect_set(name).alias("known"))
    due = [F.when(F.col("known").isNull() | ~F.array_contains("known", f"{r.kind}:{r.version}"),
                  F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), _lengths(F.col("text"), r).alias("lengths")))
           for r in rules]
    scans = blobs.join(known, "blob", "left").select("blob", F.explode(F.array(*due)).alias("scan")).where("scan is not null")
    matches = scans.select("blob", "scan.kind", "scan.version", F.posexplode_outer("scan.lengths").alias("place", "found"))
    pair = ["blob", "kind", "version"]
    so_far = Window.partitionBy(*pair).orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("found.gap").cast("long") + F.col("found.match")).over(so_far)
    span = F.struct((F.col("end") - F.col("found.match")).alias("start"), "end")
    return matches.withColumn("end", end).groupBy(*pair).agg(F.sort_array(F.collect_list(F.when(F.col("found.counts"), span))).alias("spans"))


def find_secrets(documents: DataFrame, ledger: str, key: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Find the secrets of every document: (key, secrets), and add what was scanned to the folder ``ledger``.

    ``secrets`` is a list of (start, rule, end, kind) in this order: code points from 0, the end
    excluded, and the rule's place in ``rules``. Matches of a rule never overlap; those of two
    rules can. The ledger may not exist yet.

    Null texts are scanned as empty ones and have no secrets. Repeated rows and keys are returned
    each for itself; without documents the result is empty. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("blob", F.unhex(F.sha2("text", 256)))
    rows = saved(texts.select("_key", "blob"), "document-blobs")
    distinct = texts.groupBy("blob").agg(F.first("text").alias("text"))
    _scanned(distinct, read_window_files(spark, ledger, LEDGER), rules).write.mode("append").parquet(ledger)

    order = F.create_map(*[F.lit(v) for i, r in enumerate(rules) for v in (f"{r.kind}:{r.version}", i)])
    found = (spark.read.schema(LEDGER).parquet(ledger).where(F.size("spans") > 0)
             .withColumn("rule", order[F.concat_ws(":", "kind", "version")]).where("rule is not null"))
    spans = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), F.col("rule"), s["end"].alias("end"), F.col("kind")))
    facts = found.groupBy("blob").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list(spans)))).alias("secrets"))
    secrets = F.coalesce("secrets", F.array().cast(facts.schema["secrets"].dataType))
    return join_facts(rows, facts, "blob", "left").select(F.col("_key").alias(key), secrets.alias("secrets"))
