"""The toxicity classifier: accuracy on documents it has not seen, and odd texts."""

from pyspark.sql import functions as F

from kestrel.llm.toxicity import score_toxicity, train
from kestrel.sources import read_table


def test_held_out_accuracy(spark, tables_mid):
    documents, labels = (read_table(spark, tables_mid, t) for t in ("documents", "labels"))
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    model = train(documents, labels.where(fold != 1))
    scored = score_toxicity(documents.select("doc_id", "text"), model).join(labels.where(fold == 1), "doc_id")
    rows = [(r.toxicity, r.toxic) for r in scored.collect() if r.toxic is not None]
    assert len(rows) > 20 and sum((s >= 0.7) == bool(t) for s, t in rows) / len(rows) >= 0.9


def test_odd_texts_and_columns(spark):
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(60, None)], "doc_id bigint, toxic int")
    made_up = [(i, f"you are a vile grumpet {i}" if i % 2 else f"a calm walk by the lake {i}", "x") for i in range(61)]
    documents = spark.createDataFrame(made_up, "doc_id bigint, text string, toxicity string")
    odd = [(1, None, "a"), (2, "", "b"), (3, "VILE GRUMPET", None), (None, "a calm walk " * 20000, "d"), (3, "VILE GRUMPET", None)]
    scored = score_toxicity(spark.createDataFrame(odd, "doc_id bigint, text string, label string"), train(documents, labels)).collect()
    scores = [r.toxicity for r in scored]
    assert len(scores) == 5 and scores[0] == scores[1] and scores[2] == scores[4]
    assert scores[2] > 0.5 > scores[3] and all(0 <= s <= 1 for s in scores)


def test_one_class_or_none(spark):
    documents = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id bigint, text string")
    clean = spark.createDataFrame([(1, 0), (2, 0)], "doc_id bigint, toxic int")
    assert all(r.toxicity < 0.5 for r in score_toxicity(documents, train(documents, clean)).collect())
    assert [r.toxicity for r in score_toxicity(documents, train(documents, clean.limit(0))).collect()] == [0.5, 0.5]
