"""Language-model scores: probabilities that sum to one, and word scores counted directly."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from kestrel.llm.ppm import END, ContextTrie, context_grams, score_corpus


def small_trie(text: bytes, order: int) -> ContextTrie:
    data = np.frombuffer(text, np.uint8)
    grams, _ = context_grams(data, np.array([0, len(data)]), order)
    levels = [np.unique(grams & np.uint64((1 << (8 * k + 8)) - 1), return_counts=True) for k in range(order + 1)]
    return ContextTrie([g for g, _ in levels], [c.astype(float) for _, c in levels])


@pytest.mark.parametrize("context", [b"abr", b"xxa", b"zzz", b"cad", b"bra"])
def test_probabilities_sum_to_one(context):
    trie = small_trie(b"abracadabra abracadabra cad", 3)
    grams = np.array([int.from_bytes(context + bytes([s]), "big") for s in range(256)], np.uint64)
    # One symbol of the 257 has no byte of its own.
    assert np.exp(trie.log_probability(grams)).sum() == pytest.approx(1, abs=0.005)


@pytest.mark.parametrize("share", [2, 1 << 20])
def test_word_scores_and_held_out_texts(spark, share):
    rows = [(1, "The cat sat", True), (2, "the dog  sat down", True), (3, "the bird", False), (4, None, True), (5, "", False), (6, "the cat sat", None)]
    rows.append(rows[2])
    got = score_corpus(spark.createDataFrame(rows, "doc_id bigint, text string, training boolean").repartition(2), share=share).collect()
    tokens = {i: [*re.findall(r"\S+", (t or "").lower()), END] for i, t, _ in rows}
    counts = Counter(t for i, _, training in rows if training for t in tokens[i])
    total, kinds = sum(counts.values()), len(counts)
    assert len(got) == len(rows)
    for r in got:
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in tokens[r.doc_id]))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[r.doc_id]), sum(counts[t] > 0 for t in tokens[r.doc_id]), total)
    scores = {r.doc_id: r.score for r in got}
    assert all(s < 0 for s in scores.values())
    assert share == 2 or scores[6] > scores[3]


@pytest.mark.parametrize("share", [2, 30, 1 << 20])
def test_rare_contexts_count_like_frequent_ones(spark, share):
    rows = [(i, "the same words again and again", True) for i in range(20)]
    rows += [(20, "a quick zephyr", True), (21, "my quick zephyr blows", False), (22, "\u00e9t\u00e9 the same zeppelin", False), (23, "", False)]
    learned = [text.encode() for _, text, training in rows if training]
    offsets = np.cumsum([0, *map(len, learned)])
    grams, _ = context_grams(np.frombuffer(b"".join(learned), np.uint8), offsets, 5)
    levels = [np.unique(grams & np.uint64((1 << (8 * k + 8)) - 1), return_counts=True) for k in range(6)]
    trie = ContextTrie([g for g, _ in levels], [c.astype(float) for _, c in levels])
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, training boolean")
    got = {r.doc_id: r.score for r in score_corpus(documents, share=share).collect()}
    for i, text, _ in rows:
        data = np.frombuffer(text.encode(), np.uint8)
        expected = trie.log_probability(context_grams(data, np.array([0, len(data)]), 5)[0]).sum() / np.log(10)
        assert got[i] == pytest.approx(expected)


def test_nothing_to_learn_from(spark):
    rows = score_corpus(spark.createDataFrame([(1, "ab", False)], "doc_id bigint, text string, training boolean")).collect()
    assert rows[0].score == pytest.approx(-3 * math.log10(257)) and rows[0].train_tokens == 0
