"""Near duplicates against a comparison of all pairs, on small generated texts."""

import random
import re

from kestrel.llm.jaccard_join import drop_near_duplicates, near_duplicates


def expected(rows, percent=80):
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {doc: doc for doc in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {doc: (len(sets[doc]), find(doc)) for doc in ids}


def made_up_rows():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = rng.choices(vocabulary, k=40)
    rows = []
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.randint(30, 160))
        for _ in range(rng.randint(1, 9)):
            words = list(base)
            for _ in range(rng.randint(0, 6)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append(" ".join(words))
    rows += [" ".join(passage + rng.choices(vocabulary, k=rng.randint(1, 14))) for _ in range(40)]
    rows += [None, "", " \n ", "one", "ONE", "one two", "a b c d e", "a b c d e f", "é x y", "é x y"]
    rng.shuffle(rows)
    return list(enumerate(rows))


def test_same_groups_as_all_pairs(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df).collect()}
    assert got == expected(rows)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text, "x"), (2, text + " more", "y"), (3, None, "z"), (4, "other words", None)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string, n string"))
    assert sorted(kept.collect()) == sorted([(1, text, "x"), (3, None, "z"), (4, "other words", None)], key=lambda r: r[0])


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_rows_that_share_an_id_or_have_none(spark):
    a, other = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    rows = [(1, a), (5, a + " more"), (5, other), (None, a + " again"), (None, other + " x"), (None, "alone here"), (1, a)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = sorted((r.component_id or 0, r.doc_id or 0) for r in near_duplicates(df).collect())
    assert found == [(0, 0), (1, 0), (1, 1), (1, 1), (1, 5), (5, 0), (5, 5)]
    kept = sorted((r.doc_id or 0, r.text) for r in drop_near_duplicates(df).collect())
    assert kept == [(0, "alone here"), (1, a), (1, a), (5, other)]


def test_many_edited_copies_of_one_text(spark):
    """Copies that are each near the original but often not near each other, and a very long text."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for _ in range(150):
        words = list(base)
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(120)] = f"e{rng.random()}"
        rows.append(" ".join(words))
    rows += [" ".join(f"v{i % 5000}" for i in range(60_000)), " ".join(f"v{i % 5000}" for i in range(50_000))]
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string").repartition(3)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df).collect()} == expected(list(enumerate(rows)))
