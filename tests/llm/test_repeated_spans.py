"""Removal of repeated passages against a direct search of all 50-byte strings."""

import os
import random

import numpy as np

from kestrel.llm.repeated_spans import remove_repeats, suffix_order


def expected(rows):
    first = {}
    for doc, text in sorted(rows):
        raw = (text or "").encode()
        for i in range(len(raw) - 49):
            first.setdefault(raw[i : i + 50], doc)
    out = {}
    for doc, text in rows:
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - 49):
            if first[raw[i : i + 50]] < doc:
                gone[i : i + 50] = True
        out[doc] = (len(raw), int(gone.sum()), int((np.diff(np.concatenate([[0], gone])) == 1).sum()), np.frombuffer(raw, np.uint8)[~gone].tobytes())
    return out


def made_up_rows():
    rng = random.Random(3)

    def prose(n):
        return "".join(rng.choice(["ab", "é", "the ", "tion ", "x", "q "]) for _ in range(n))

    passages = [prose(rng.randint(20, 60)) for _ in range(6)] + ["a" * 90, "ab" * 45]
    rows = []
    for _ in range(70):
        parts = [prose(rng.randint(0, 60)) for _ in range(3)]
        rows.append(parts[0] + rng.choice(passages) + parts[1] + rng.choice(passages)[rng.randint(0, 9) :] + parts[2])
    rows += [None, "", "x", rows[3], rows[3], rows[5][:49], rows[5][:50], rows[7][10:] + "!", "a" * 300]
    rng.shuffle(rows)
    return list(enumerate(rows))


def test_same_bytes_as_a_direct_search(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    got = {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), bytes(r.kept)) for r in remove_repeats(df).collect()}
    assert got == expected(rows)


def test_null_ids_and_empty_table(spark):
    text = "made up words for this test, " * 3
    rows = remove_repeats(spark.createDataFrame([(None, text), (4, text)], "doc_id bigint, text string")).collect()
    assert {r.doc_id: len(r.kept) for r in rows} == {4: len(text), None: 0}
    assert remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_suffix_order_sorts_within_groups():
    rng = np.random.default_rng(1)
    data = np.frombuffer(b"".join(rng.choice([b"ab", b"a", b"abc"], 600)), np.uint8)
    starts = rng.permutation(len(data) - 50)[:400]
    groups = np.sort(rng.integers(0, 5, len(starts)))
    order, shared = suffix_order(data, starts, groups)
    texts = [data[s : s + 50].tobytes() for s in starts[order]]
    for g in range(5):
        inside = [t for t, k in zip(texts, groups, strict=True) if k == g]
        assert inside == sorted(data[s : s + 50].tobytes() for s, k in zip(starts, groups, strict=True) if k == g)
    for i in range(1, len(texts)):
        same = len(os.path.commonprefix(texts[i - 1 : i + 1]))
        assert shared[i] == (same if groups[i] == groups[i - 1] else 0)
