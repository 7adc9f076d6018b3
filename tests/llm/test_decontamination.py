"""Benchmark items found in documents, and the alignment against a plain one."""

import random

import numpy as np
import pytest

from kestrel.llm.decontamination import GAP, MATCH, OTHER, drop_leaks, find_leaks, highest_score, smith_waterman


def plain_alignment(item, passage):
    table = np.zeros((len(item) + 1, len(passage) + 1))
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            table[i, j] = max(0, table[i - 1, j - 1] + (MATCH if a == b else OTHER), table[i - 1, j] + GAP, table[i, j - 1] + GAP)
    return table.max() / (MATCH * len(item))


def test_alignment_scores():
    rng = np.random.default_rng(2)
    for _ in range(60):
        item, passage = rng.integers(0, 4, rng.integers(1, 15)), rng.integers(0, 4, rng.integers(1, 40))
        assert smith_waterman(item, passage)[0] == pytest.approx(plain_alignment(item, passage))


def made_up_tables(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(900)]
    items = [rng.choices(vocabulary, k=30) for _ in range(5)]
    edited = items[1][:9] + ["new"] + items[1][9:20] + items[1][22:]
    noise = [" ".join(rng.choices(vocabulary, k=200)) for _ in range(30)]
    rows = list(enumerate([None, "", f"{noise[0]} {' '.join(items[0]).upper()} {noise[1]}", f"{noise[2]}\n{' '.join(edited)}", *noise[3:]]))
    rows += [(100 + i, f"{noise[i]} {' '.join(items[2])}") for i in range(12)] + [(100, "again")]
    documents = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id bigint, text string, item_id string")
    benchmark = [(i, " ".join(words)) for i, words in enumerate(items)] + [(9, None), (10, " ")]
    return documents, spark.createDataFrame(benchmark, "item_id bigint, text string")


def test_whole_and_edited_items_are_found(spark):
    documents, benchmark = made_up_tables(spark)
    got = {(r.doc_id, r.item_id): r for r in find_leaks(documents, benchmark).collect()}
    assert set(got) == {(2, 0), (3, 1), *((100 + i, 2) for i in range(12))}
    assert got[2, 0].score == 1 and got[2, 0].end_word == 230 and 0.8 < got[3, 1].score < 1


def test_clean_documents_stay(spark):
    documents, benchmark = made_up_tables(spark)
    kept = drop_leaks(documents, benchmark)
    assert kept.columns == documents.columns
    rows = kept.collect()
    assert {r.doc_id for r in rows} == {0, 1, *range(4, 31), 100}
    # Of the rows with this id only the clean one stays.
    assert [r.text for r in rows if r.doc_id == 100] == ["again"]
    assert drop_leaks(documents, benchmark.limit(0)).count() == documents.count()
    assert find_leaks(documents.limit(0), benchmark).collect() == []


@pytest.mark.parametrize("step", [4, 5])
def test_heavily_edited_items_are_found(spark, step):
    # Made-up benchmark items and documents.
    rng = random.Random(step)
    vocabulary = [f"w{i}" for i in range(900)]
    items = [["which", "of", "the", *rng.choices(vocabulary, k=37)] for _ in range(3)]
    rows = []
    for i, (words, verbatim) in enumerate(zip(items, (0, 1, 20), strict=True)):
        edited = [f"new{at}" if at % step == step - 1 else word for at, word in enumerate(words)]
        for copy in [edited] + [words] * verbatim:
            rows.append((100 * i + len(rows), " ".join([*rng.choices(vocabulary, k=80), *copy, *rng.choices(vocabulary, k=80)]), i))
    phrases = [(1000 + i, " ".join([*rng.choices(vocabulary, k=50), "which of the", *rng.choices(vocabulary, k=50)])) for i in range(30)]
    documents = spark.createDataFrame([row[:2] for row in rows] + phrases, "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(documents, benchmark).collect()} == {(doc, item) for doc, _, item in rows}


def test_the_bound_is_never_below_the_score():
    rng = np.random.default_rng(5)
    for _ in range(200):
        item, passage = rng.integers(0, 12, rng.integers(1, 15)), rng.integers(0, 12, rng.integers(1, 20))
        assert highest_score(item, passage) >= smith_waterman(item, passage)[0]
    assert highest_score(np.array([1, 2, 3, 4]), np.array([9, 2, 8])) == 0.25
