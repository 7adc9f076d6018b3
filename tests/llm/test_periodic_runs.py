"""Periodic runs against a comparison at every lag, on made-up word sequences."""

import random

from kestrel.llm.periodic_runs import find_runs, periodic_runs


def runs_at_every_lag(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(6, 4 * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 20])) for _ in range(rng.randint(0, 120))]
    for _ in range(rng.randint(0, 3)):
        period, first = rng.randint(1, 12), rng.randint(0, len(words))
        for i in range(first + period, min(len(words), first + rng.randint(1, 70))):
            words[i] = words[i - period]
    return [b"%d" % w for w in words]


def test_same_runs_as_every_lag():
    rng = random.Random(1)
    total = 0
    for _ in range(3000):
        words = made_up_words(rng)
        total += len(expected := runs_at_every_lag(words))
        assert find_runs(words) == expected
    assert total > 1000


def test_long_texts():
    assert find_runs([b"no"] * 200_000) == [(0, 200_000, 1)]
    assert find_runs([b"%d" % (i % 9000) for i in range(100_000)]) == [(0, 100_000, 9000)]


def test_columns_and_odd_texts(spark):
    rows = [
        (1, None, "x"), (2, "", "x"), (3, " \n\t", "x"), (4, "a  b\nc", "x"), (5, "go go go go go", "x"), (6, "oh go go go go go go\x0bÉ", "x"),
        (None, "a b a b a b a b c c c c c c", None), (5, "go go go go go", "x"), (7, "Go go Go go Go go Go", "y"),
    ]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    out = periodic_runs(df)
    assert out.columns == ["doc_id", "text", "runs", "collapsed"]
    got = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in out.collect()))
    assert got == [
        (0, [(0, 8, 2), (8, 6, 1)], "a b c"), (1, [], ""), (2, [], ""), (3, [], ""), (4, [], "a b c"), (5, [], "go go go go go"),
        (5, [], "go go go go go"), (6, [(1, 6, 1)], "oh go É"), (7, [], "Go go Go go Go go Go"),
    ]
    assert periodic_runs(df.limit(0)).collect() == []
