"""The corpus operators as jobs over a folder of tables: ``job(spark, source_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import (decontamination, fill_in_middle, filter_audit, language_model, linededup, neardup, packing, passages, quality,
                          secrets, sharding)


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def find_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document, by shape and by randomness."""
    return secrets.secret_report(_documents(spark, source_dir))


def judge_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality measures and whether the rules keep it."""
    return quality.judge(_documents(spark, source_dir))


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes, equal texts together."""
    return sharding.shard_by_bytes(_documents(spark, source_dir), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "group_id")


def tokenizer_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's JSON from a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 1024 tokens."""
    return packing.pack(_documents(spark, source_dir), tokenizer_definition(), with_ids=False)


def find_benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the number of edits."""
    return decontamination.find_leaks(_documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def drop_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, small edits included."""
    return linededup.drop_repeated_lines(_documents(spark, source_dir))


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of near copies, over pairs of words, and whether it is the one to keep."""
    return neardup.near_duplicates(_documents(spark, source_dir), percent=80, size=2).select(
        "*", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def drop_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that remain once passages of 20 or more repeated words are gone."""
    return passages.drop_repeated_passages(_documents(spark, source_dir), length=20).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them; the rest is held out."""
    docs = _documents(spark, source_dir).withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
    model = language_model.train(docs.filter(~F.col("held_out")))
    return language_model.score(docs, model).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 7 == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
        language_model.perplexity(F.col("score"), F.col("n_tokens")).alias("perplexity"))


def audit_filters(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five text filters remove from every language in each of their 120 orders, step by step."""
    return filter_audit.audit_filters(_documents(spark, source_dir), spark.read.parquet(f"{source_dir}/labels.parquet"))


def make_fill_in_middle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fill-in-the-middle example by digest, with the digest of the text restored from it."""
    examples = fill_in_middle.fill_in_middle(_documents(spark, source_dir))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
