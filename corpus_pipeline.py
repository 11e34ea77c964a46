"""Turn raw documents into training tokens, one filtering stage after the other.

Each stage gets all documents that the one before it kept. Its result is written
as Parquet in the shared folder of the session and read again, so a lost executor
costs one stage at most. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.llm import bpe, decontamination, jaccard_join, quality, substring_dedup
from marketstar.session import shared_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    weights = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.keep_good(docs, weights)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-equal documents (five-word shingles, similarity 0.8) the one with the smallest id."""
    return jaccard_join.keep_first(docs, shingle=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that stand earlier in the corpus; those with nothing else go."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cut = substring_dedup.remove_repeats(docs, carried=others).where("n_removed = 0 or n_removed < n_words")
    texts = cut.select("doc_id", F.col("rest").alias("text"), "carried.*").withColumn(
        "n_chars", F.length("text").cast("long"))
    return texts.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, packed as unsigned 32-bit integers, and their number."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode(docs, vocabulary).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of all documents of ``folder`` that pass every stage."""
    work = shared_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
