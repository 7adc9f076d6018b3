"""The quality classifier: accuracy on documents it has not seen, its statistics and odd texts."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kestrel.llm.quality import STATISTICS, score_quality, text_statistics, train
from kestrel.sources import read_table


def test_held_out_accuracy(spark, tables_mid):
    documents, labels = (read_table(spark, tables_mid, t) for t in ("documents", "labels"))
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    model = train(documents, labels.where(fold != 2))
    scored = score_quality(documents.select("doc_id", "text"), model).withColumnRenamed("quality", "score")
    rows = [(r.score, r.quality) for r in scored.join(labels.where(fold == 2), "doc_id").collect() if r.quality is not None]
    assert len(rows) > 20 and sum((s >= 0.7) == bool(q) for s, q in rows) / len(rows) >= 0.95


def test_statistics_of_one_text():
    text = "One two two!! THREE!! 44 --\nOne two\ntwo One é"
    found = dict(zip(STATISTICS, text_statistics(pa.array([None, text, ""]))[1].tolist(), strict=True))
    words = 11
    assert found["lines"] == pytest.approx(3 / words) and found["same_as_last"] == pytest.approx(1 / words)
    assert found["symbol_words"] == pytest.approx(1 / words) and found["symbol_endings"] == pytest.approx(2 / words)
    assert found["shouted_words"] == pytest.approx(1 / words) and found["distinct_words"] == pytest.approx(7 / words)
    assert found["distinct_lines"] == pytest.approx(1) and found["distinct_triples"] == pytest.approx(1)
    assert found["capitals"] == pytest.approx(8 / len(text.encode())) and found["digits"] == pytest.approx(2 / len(text.encode()))
    assert not text_statistics(pa.array([None, text, ""]))[[0, 2]].any()


def test_odd_texts_and_columns(spark):
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(80, None), (None, 1)], "doc_id bigint, quality int")
    made_up = [(i, f"a calm walk by lake number {i} with some friends" if i % 2 else f"BUY!! NOW!! {i}!! " * 9, "x") for i in range(81)]
    documents = spark.createDataFrame(made_up, "doc_id bigint, text string, quality string")
    odd = [(1, None, "a"), (2, "", "b"), (3, "NOW!! BUY!! " * 9, None), (None, "we walked along the river " * 20_000, "d"), (3, "NOW!! BUY!! " * 9, None)]
    model = train(documents, labels)
    scores = [r.quality for r in score_quality(spark.createDataFrame(odd, "doc_id bigint, text string, label string"), model).collect()]
    assert len(scores) == 5 and scores[0] == scores[1] and scores[2] == scores[4]
    assert scores[2] < 0.5 and all(0 <= s <= 1 for s in scores)
    assert score_quality(documents.limit(0), model).collect() == []


def test_one_class_or_none(spark):
    documents = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id bigint, text string")
    good = spark.createDataFrame([(1, 1), (2, 1)], "doc_id bigint, quality int")
    assert all(0.5 < r.quality < 1 for r in score_quality(documents, train(documents, good)).collect())
    assert [r.quality for r in score_quality(documents, train(documents, good.limit(0))).collect()] == [0.5, 0.5]
