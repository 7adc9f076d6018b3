"""Exact duplicates against a dictionary of the texts."""

import hashlib

from kestrel.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

LONG = "é block " * 90
ROWS = [
    (1, "a"), (2, "a"), (3, "a "), (4, None), (5, ""), (6, LONG), (7, LONG), (8, LONG + "x"), (9, "x" + LONG),
    (10, "0123456789abcdef"), (11, "0123456789abcdef" * 2), (12, "0123456789abcdef" * 3), (13, "0123456789abcdef" * 2),
]


def test_same_groups_as_a_dictionary(spark):
    groups = {}
    for doc, text in ROWS:
        groups.setdefault(text or "", []).append(doc)
    got = {r.id: r for r in exact_duplicates(spark.createDataFrame(ROWS, "doc_id bigint, text string"), block_bytes=16).collect()}
    assert len(got) == len(ROWS)
    for doc, text in ROWS:
        same, r = groups[text or ""], got[doc]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), doc == max(same))
        assert r.text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_the_largest_id_stays_with_all_its_columns(spark):
    rows = [(1, "a", "p", 1), (2, "a", "q", None), (None, "a", "r", 3), (3, "b", None, 4), (3, "b", None, 5)]
    kept = drop_exact_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string, id string, text_sha256 int"))
    assert kept.columns == ["doc_id", "text", "id", "text_sha256"]
    assert {tuple(r) for r in kept.collect()} == {rows[1], rows[3], rows[4]}


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
