"""The corpus pipeline: what each stage keeps and drops."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kestrel.sources import read_table


@pytest.mark.parametrize("tables", ["tables_small", "tables_odd"])
def test_stages_narrow_the_corpus_and_encode_the_rest(spark, request, tables):
    folder = request.getfixturevalue(tables)
    documents = read_table(spark, folder, "documents")
    out = corpus_pipeline.run(spark, folder).cache()
    texts = out.groupBy("text").count()
    assert 0 < out.count() < documents.count()
    assert out.columns == [*[c for c in documents.columns if c != "text"], "token_ids", "text"]
    assert out.join(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), ["doc_id", "text"], "left_anti").count() == 0
    assert tables == "tables_odd" or texts.where("count > 1").count() == 0


def test_no_document_or_column_is_lost(spark, tables_small, tmp_path):
    """Different texts under one id, ids that are missing, and columns named like intermediate ones."""
    def words(letter, n=40):
        return " ".join(f"{letter}{i}" for i in range(n))

    item = read_table(spark, tables_small, "benchmark").first()["text"]
    rows = [
        (1, words("a")), (5, words("a") + " more"), (5, words("b")), (None, words("c")), (None, words("d")), (None, words("c") + " x"),
        (7, f"{words('f', 9)} {item}"), (7, words("g")), (8, None), (9, ""), (1, words("a")),
    ]
    columns = "doc_id bigint, text string, toxicity string, decoded string, score double"
    documents = spark.createDataFrame([(*r, "kept", "too", 0.5) for r in rows], columns)
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    for table in ("labels", "benchmark"):
        read_table(spark, tables_small, table).write.parquet(f"{tmp_path}/{table}.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == ["doc_id", "toxicity", "decoded", "score", "token_ids", "text"]
    kept = out.collect()
    assert {(r.toxicity, r.decoded, r.score) for r in kept} == {("kept", "too", 0.5)}
    texts = sorted((r.doc_id or 0, r.text) for r in kept if r.text)
    copy = next(text for _, text in texts if text.startswith("c0"))
    assert copy in (words("c"), words("c") + " x") and len(kept) == len(texts) + 1
    assert texts == sorted([(0, copy), (0, words("d")), (1, words("a")), (1, words("a")), (5, words("b")), (7, words("g"))])


def test_empty_documents_table(spark, tables_small, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        found = read_table(spark, tables_small, table)
        (found.limit(0) if table == "documents" else found).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
