"""From raw documents to token ids: clean, deduplicate, decontaminate and encode a corpus.

Each stage takes (spark, documents, tables_dir) and returns the documents it keeps, all columns
unchanged; the last returns them encoded. Stages are written between each other, so a stage reads
what its predecessor kept and nothing is computed twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import bpe, decontamination, exact_dedup, jaccard_join, toxicity
from kestrel.session import materialize
from kestrel.sources import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, gives less than 0.7.

    A null or empty text is scored like one without any telling word.
    """
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    score = "score" + "_" * max(map(len, docs.columns))
    return toxicity.score_toxicity(docs, model, score_col=score).where(F.col(score) < 0.7).drop(score)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text; a null text counts as empty.

    Rows with the same id and text are one document delivered again and stay together.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by 0.8 or more.

    A text without words is like no other. Different texts under one id are different documents.
    """
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of benchmark items; null and empty texts have none."""
    return decontamination.drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document with its token ids in ``token_ids``, and its text decoded from them again; a null
    text becomes an empty one.

    The rank file is the multilingual one in the folder that TOKENIZER_DIR names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = bpe.encode_texts(docs, path, decoded_col="text")
    return encoded.withColumn("text", F.decode("text", "UTF-8"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
