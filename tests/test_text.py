"""Tokenizers and word counts on lines with punctuation, accents, CJK, blanks and tabs."""

from __future__ import annotations

import pytest

from kestrel.operators import text as T

LINES = ["The cat, the cat.", "café  caf", "", "中 x_1 don't"]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([(i, ln) for i, ln in enumerate(LINES)], "line_no long, line string")


def test_whitespace_tokens(lines):
    assert T.count_tokens(lines).first().n == 9
    toks = [(r.line_no, r.pos, r.word) for r in T.tokenize_whitespace(lines, ["line_no"]).collect()]
    assert (1, 2, "caf") in toks and (0, 2, "cat,") in toks and not any(w == "" for _, _, w in toks)


def test_unicode_whitespace_and_blank_lines(spark):
    df = spark.createDataFrame([(" a b\x1c c\u0085",), ("  \t ",)], "line string")
    assert T.count_tokens(df).first().n == 3


def test_word_tokens_keep_empty_tokens(lines):
    freq = {r.word: r.n for r in T.word_frequencies(lines).collect()}
    assert freq == {"": 2, "cat": 2, "The": 1, "caf": 1, "café": 1, "don": 1, "t": 1, "the": 1, "x_1": 1, "中": 1}


def test_separator_only_line_gives_two_empty_tokens(spark):
    df = spark.createDataFrame([(",,",)], "line string")
    assert [r.word for r in T.tokenize_words(df).collect()] == ["", ""]


def test_split_fields_keeps_empty_fields(lines):
    got = [r.fields for r in T.split_fields(lines, " ", ["line_no"]).orderBy("line_no").collect()]
    assert got[1] == ["café", "", "caf"] and got[2] == [""]


def test_top_words_cut_before_ascii(lines):
    assert [tuple(r) for r in T.top_words(lines, 3).collect()] == [("cat", 2), ("The", 1)]
    rows = T.top_words(lines, 30).collect()
    assert len(rows) == 8 and [r.word for r in rows].count("caf") == 2


def test_list_words_first_tokens(lines):
    assert [tuple(r) for r in T.list_words(lines, 3).collect()] == [("The", 1), ("caf", 1)]


def test_vocabulary_size_excludes_empty(lines):
    r = T.vocabulary_size(lines).first()
    assert (r.words, r.tokens) == (9, 10)


def test_approximate_vocabulary_and_top_words(spark, tables_mid):
    from kestrel.sources import read_table

    lines = read_table(spark, tables_mid, "book_lines")
    exact = T.vocabulary_size(lines).first()
    est = T.approx_vocabulary_size(lines).first().words_estimate
    assert abs(est - exact.words) <= 0.03 * exact.words
    top = {r.word: r.n_estimate for r in T.approx_top_words(lines, 30).collect()}
    counts = {r.word: r.n for r in T.word_frequencies(lines).collect() if r.word != ""}
    kth = sorted(counts.values(), reverse=True)[29]
    assert len(top) == 30 and all(abs(top[w] - counts[w]) <= 0.001 * exact.tokens for w in top)
    assert all(w in top for w, c in counts.items() if c > kth + 0.002 * exact.tokens)
