"""The tokenizers agree with Python's own splitting rules on random Unicode text."""

from __future__ import annotations

import random
import re

from kestrel.operators import text as T

# Characters from long-assigned blocks: ASCII, Latin-1, Latin Extended, Greek, Cyrillic, CJK,
# digits of other scripts, every whitespace character, punctuation, symbols and combining marks.
ALPHABET = (
    [chr(c) for c in range(0x20, 0x7F)]
    + [chr(c) for c in range(0xA0, 0x180)]
    + [chr(c) for c in range(0x391, 0x3CA)]
    + [chr(c) for c in range(0x410, 0x450)]
    + [chr(c) for c in range(0x4E00, 0x4E40)]
    + [chr(c) for c in range(0x660, 0x66A)]
    + ["\t", "\n", "\x0b", "\x0c", "\r", "\x1c", "\x1d", "\x1e", "\x1f", "\x85", "\xa0", " ",
       " ", " ", " ", " ", " ", " ", " ", "　", "​",
       "́", "̈", "–", "½", "Ⅰ", "\U0001F600", "\U00020000", "'", "_"]
)


def _random_lines(n, seed):
    rnd = random.Random(seed)
    lines = ["", " ", "_", "　", "á"]
    for _ in range(n):
        lines.append("".join(rnd.choice(ALPHABET) for _ in range(rnd.randrange(0, 40))))
    return lines


def test_whitespace_tokens_match_str_split(spark):
    lines = _random_lines(400, 1)
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    got = {}
    for r in T.tokenize_whitespace(df, ["line_no"]).collect():
        got.setdefault(r.line_no, []).append((r.pos, r.word))
    for i, line in enumerate(lines):
        assert [w for _, w in sorted(got.get(i, []))] == line.split(), repr(line)


def test_word_tokens_match_python_non_word_split(spark):
    lines = _random_lines(400, 2)
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    got = {}
    for r in T.tokenize_words(df, ["line_no"]).collect():
        got.setdefault(r.line_no, []).append((r.pos, r.word))
    for i, line in enumerate(lines):
        assert [w for _, w in sorted(got[i])] == re.split(r"\W+", line), repr(line)
