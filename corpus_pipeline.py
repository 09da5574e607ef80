"""Prepares a corpus for training: from raw documents to tokens, in five stages.

Each stage reads what the one before it wrote. ``run`` keeps every stage's table in the shared
folder, so a lost executor costs part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import byte_bpe, decontamination, line_dedup, simhash, toxicity
from marketlake.llm.shared import new_folder


def _with_length(documents: DataFrame) -> DataFrame:
    """``n_chars`` as the length of the text as it is now."""
    return documents.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else documents


def _as_before(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The columns of ``docs`` from ``row`` and ``text`` of an operator's result."""
    return found.select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that a classifier, trained on the labels, calls toxic."""
    model = toxicity.fit_on(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _as_before(docs, toxicity.with_toxicity(docs, model).where("score < 0.5"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deletes passages that an earlier document has; documents stay, even if left empty."""
    kept = line_dedup.without_repeated_lines(docs)
    return _with_length(_as_before(docs, kept))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages of the benchmark, and documents that mostly consist of them."""
    return _with_length(decontamination.without_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, and its text as decoded from them."""
    vocabulary = byte_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    found = byte_bpe.with_ids(docs.select("doc_id", "lang", "source", "text"), vocabulary)
    return found.select("row.*", "ids", F.size("ids").cast("long").alias("n_tokens"), F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
