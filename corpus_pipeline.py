"""Clean a document table for language-model training, in stages.

``run(spark, folder)`` takes the documents of a table folder through all stages. Each stage
is written as Parquet to the shared checkpoint folder and read again, so that a later failure
does not repeat it. Stages keep the columns of the documents; the last returns token ids.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import bpe, contamination, near_sets, repeats
from roadflow.llm.graph import saved
from roadflow.llm.queries import held_out
from roadflow.llm.toxicity import toxicity_scores

#: Score from which on a document is toxic.
TOXIC = 0.3
#: Documents that a Python worker takes at once. They are long, and workers keep their memory from stage to stage.
BATCH = "1000"


def in_small_batches(stage):
    """Have the session hand documents to Python workers in batches of BATCH, from this stage on."""

    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH)
        return stage(spark, docs, folder)

    return run_stage


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not in ``rejected``; those without an id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score as toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    return _without(docs, toxicity_scores(docs, labels).where(F.col("score") >= TOXIC))


@in_small_batches
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return _without(docs, near_sets.near_duplicates(docs).where("doc_id <> component_id"))


@in_small_batches
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document, or the same one, already holds."""
    cut = repeats.without_repeats(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


@in_small_batches
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, contamination.contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


@in_small_batches
def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return bpe.decode_texts(bpe.encode_texts(docs, ranks), ranks)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take all documents of the folder through the stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
