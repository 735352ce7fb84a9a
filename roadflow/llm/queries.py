"""The corpus operators applied to whole table folders, each ``query(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import bpe, contamination, near_sets, near_vectors, repeats, resampling, secret_scan, whitening, word_pieces
from roadflow.llm import quality as quality_rules
from roadflow.llm import shards as sharding
from roadflow.llm import toxicity as toxic
from roadflow.session import scratch_path


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = bpe.encode_texts(_read(spark, root, "documents"), ranks)
    return bpe.decode_texts(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "utf-8"), 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies of every document: 80% or more of their five-word shingles."""
    return near_sets.near_duplicates(_read(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of 50 words or more that an earlier document, or the same one, already holds."""
    return repeats.repeated_passages(_read(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document holds, word for word or paraphrased."""
    return contamination.contaminated(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def held_out(key: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing: a quarter of all, by its id."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(4)) == 2


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    scores = toxic.toxicity_scores(_read(spark, root, "documents"), _read(spark, root, "labels").where(~held_out()))
    return scores.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"), "nearest", "cosine")


def shards(spark: SparkSession, root: str) -> DataFrame:
    """A shard of at most 64 MiB of text for every document."""
    return sharding.assign_shards(_read(spark, root, "documents"), 64 << 20)


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under greedy longest-match word pieces."""
    vocabulary = word_pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return word_pieces.count_tokens(_read(spark, root, "documents"), vocabulary)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all vectors of the same label with a cosine of 0.93 or more."""
    return near_vectors.near_duplicate_vectors(_read(spark, root, "embeddings"))


def quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from rules without labels."""
    return quality_rules.quality_scores(_read(spark, root, "documents"))


def benchmark_like_sample(spark: SparkSession, root: str) -> DataFrame:
    """Draw a tenth of the documents with 20 words or more, weighted towards the benchmark's words."""
    return resampling.resample(_read(spark, root, "documents"), _read(spark, root, "benchmark"), percent=10, longest=1)


def _span_text(secrets: Column) -> Column:
    """``kind:start:end`` of each secret, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Number and places of the secrets in every document, scanned into a new ledger."""
    found = secret_scan.find_secrets(_read(spark, root, "documents"), scratch_path(spark, "secret-ledger"))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}") for rule in secret_scan.RULES]
    spans = _span_text(F.col("secrets"))
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The first 16 whitened components of all vectors, in steps of 1/64, fitted on the distinct ones."""
    vectors = _read(spark, root, "embeddings").select("vec_id", whitening.whole_steps("embedding").alias("vector"))
    return whitening.whiten(vectors)
