"""Resampling towards a target text, against a plain computation over small made-up rows."""

import hashlib
import math
import re
import zlib

import pytest

from kestrel.llm.resampling import resample, value_holding

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def buckets_of(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 50 for r in runs]


def expected(rows, target, percent, min_words, longest):
    def count(texts):
        found = [b for t in texts for b in buckets_of(t, longest)[1]]
        return [found.count(b) for b in range(50)], len(found)

    (corpus, s), (wanted, t) = count([text for _, text in rows]), count(target)
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 50) / ((corpus[b] + 1) * (t + 50)))) for b in range(50)]
    scored = []
    for doc, text in rows:
        words, found = buckets_of(text, longest)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'null' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        scored.append((words >= min_words, -score, (1 << 63) - 1 if doc is None else doc, (doc, len(found), weight, score)))
    best = sorted(r for r in scored if r[0])
    drawn = best[: percent * len(best) // 100]
    left = list(scored)
    for row in drawn:
        left.remove(row)
    return [(*r[3], i + 1) for i, r in enumerate(drawn)] + [(*r[3], None) for r in left]


def order(rows):
    return sorted(map(tuple, rows), key=lambda r: tuple((x is None, x or 0) for x in r))


@pytest.mark.parametrize("longest", [1, 3])
def test_same_draw_as_sorting_everything(spark, longest):
    rows = [(i, " ".join(f"w{(i * k) % 37}" for k in range(i % 23))) for i in range(300)]
    rows += [(None, "a b c d e f g"), (5, None), (6, ""), (7, "É é, Ab-AB " * 5), (8, "w1 w2 w3 " * 20_000)] + [(9, "w5 w7 w9 w1 w2")] * 40
    target = ["w5 w7 w11 w5 W7", None, "é"]
    df = spark.createDataFrame([(*r, 1.5) for r in rows], "doc_id bigint, text string, score double").repartition(3)
    got = resample(df, spark.createDataFrame([(t,) for t in target], "text string"), 30, 5, longest, buckets=50, seed=7).collect()
    assert order(got) == order(expected(rows, target, 30, 5, longest))


def test_empty_tables_and_no_long_text(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert resample(none, none).collect() == []
    short = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id bigint, text string")
    assert {(r.doc_id, r.n_features, r["rank"]) for r in resample(short, none).collect()} == {(1, 2, None), (2, 0, None)}


def test_limits_close_in_on_the_right_value(spark):
    rows = spark.createDataFrame([(v,) for v in (-900, -3, -3, 4, 10**12, 10**12 + 1)], "v bigint")
    found = [value_holding(rows, "v", n, -900, 10**12 + 1) for n in range(1, 7)]
    assert found == [-900, -3, -3, 4, 10**12, 10**12 + 1]
