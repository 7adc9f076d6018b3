"""The corpus operators applied to a folder of tables: each function takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import (
    bpe, chat, decontamination, exact_dedup, jaccard_join, packing, ppm, quality, repeated_spans, resampling, sharding, toxicity,
)
from kestrel.sources import read_table


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt uniformly into 24 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = _documents(spark, tables_dir).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return sharding.shuffle_into_shards(rows, n_shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which one of its equal texts stays."""
    return exact_dedup.exact_duplicates(_documents(spark, tables_dir)).withColumnRenamed("id", "doc_id")


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered from each participant's point of view."""
    return chat.rotate_perspectives(read_table(spark, tables_dir, "conversations"))


def toxicity_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document; a third of the ids is held out of training."""
    documents = _documents(spark, tables_dir)
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    labels = read_table(spark, tables_dir, "labels").where(fold != 1)
    scored = toxicity.score_toxicity(documents, toxicity.train(documents, labels))
    return scored.select(
        "doc_id", (fold == 1).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with how much of each item they hold."""
    return decontamination.find_leaks(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as byte-token training sequences of 2048 ids."""
    return packing.pack_documents(_documents(spark, tables_dir))


def bpe_round_trip(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again; digests of the ids and of the decoded bytes.

    ``ranks_path`` defaults to the multilingual rank file in the folder that TOKENIZER_DIR names.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return bpe.encode_texts(_documents(spark, tables_dir), path, decoded_col="text").select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the smallest id in its group of near duplicates."""
    return jaccard_join.near_duplicates(_documents(spark, tables_dir))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier documents have."""
    return repeated_spans.remove_repeats(_documents(spark, tables_dir)).select(
        "doc_id",
        "n_bytes",
        F.aggregate("spans", F.lit(0).cast("long"), lambda s, r: s + r["end"] - r["start"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability; a seventh of the ids is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = ppm.score_corpus(_documents(spark, tables_dir).withColumn("training", ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of the benchmark."""
    return resampling.resample(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; a quarter of the ids is held out of training."""
    documents = _documents(spark, tables_dir)
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    labels = read_table(spark, tables_dir, "labels").where(fold != 2)
    scored = quality.score_quality(documents, quality.train(documents, labels))
    return scored.select(
        "doc_id", (fold == 2).alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.7).cast("int").alias("predicted")
    )
