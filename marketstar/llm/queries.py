"""The corpus operators over a folder of tables, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.llm import (bpe, decontamination, fill_in_middle, jaccard_join, largest_products, licences,
                            lm_scoring, neighbours, periodic_runs, quality, substring_dedup, toxicity, url_filter)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats 20 words or more from earlier in the corpus, and a digest of the rest."""
    found = substring_dedup.remove_repeats(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document's words are under an n-gram model of all other documents."""
    return lm_scoring.score(_table(spark, folder, "documents"))


def _held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part of the labels that is kept for measuring a model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is of good quality; a third of the labels is never learned from."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    weights = quality.train(docs, labels.where(~_held_out(3, 1)))
    return (quality.score(docs, weights)
            .select("doc_id", _held_out(3, 1).alias("held_out"), "score",
                    F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is toxic; a fifth of the labels is never learned from."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.train(docs, labels.where(~_held_out(5, 0)))
    return (toxicity.score(docs, model)
            .select("doc_id", _held_out(5, 0).alias("held_out"), "score",
                    F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of tokens, and digests of its token ids and of the text they decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = bpe.encode(_table(spark, folder, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-equal documents that each document belongs to."""
    return jaccard_join.link(_table(spark, folder, "documents"))


#: Rules for pages of the crawl: host, path and verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow")]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be used, by rule or by what the link graph says about their host."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge(_table(spark, folder, "pages"), rules)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's licence: its own notice or, where the documents have a ``path``, that of the nearest directory."""
    docs = _table(spark, folder, "documents")
    return licences.scan(docs, path_column="path" if "path" in docs.columns else None)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.search(vectors, vectors.where("vec_id % 50 = 0"))


def largest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty largest inner products of every twentieth vector, in steps of 1/64 for each component."""
    vectors = _table(spark, folder, "embeddings").where(largest_products.whole(F.col("embedding")))
    steps = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))).alias("vector"))
    return largest_products.search(steps, steps.where("vec_id % 20 = 0"))


def middle_last_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document rearranged for learning to fill in its middle: digests of the new text and of the restored one."""
    rearranged = fill_in_middle.rearrange(_table(spark, folder, "documents"))
    return fill_in_middle.restore(rearranged).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"))


def repetition_report(docs: DataFrame) -> DataFrame:
    """How often each document repeats itself with a fixed period, its most repetitive run, and digests.

    The most repetitive run has the greatest length by period; of several, the first, and of those the one with
    the smallest period.
    """
    most = F.array_max(F.transform("runs", lambda run: F.struct(
        (run.length / run.period).alias("repeats"), (-run.start).alias("before"), (-run.period).alias("shorter"),
        run.alias("run")))).run
    line = F.array_join(F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run.start, run.length, run.period), F.lit("\n"))), "")
    return (periodic_runs.find_runs(docs).withColumn("most", most)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"),
                    *(F.col(f"most.{name}").cast("long").alias(name) for name in ("start", "length", "period")),
                    F.expr("1000L * most.length div most.period").alias("exponent_milli"),
                    F.sha2(line, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
