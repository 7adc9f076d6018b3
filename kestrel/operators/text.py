"""Tokenization and word counting over lines of text.

Two tokenizers exist, with different rules:

* whitespace tokens split a line on whitespace runs, drop empty pieces and keep punctuation;
* word tokens split at runs of characters that are not Unicode letters, digits or underscore,
  case-sensitive, and keep the empty tokens the split produces: a separator run at either end of
  a line gives an empty token there and an empty line gives one.

Input is a DataFrame with a ``line`` column; position columns (``book_id, line_no``) are carried
through where the caller has them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions import ascii_only, split_literal, whitespace_tokens, word_tokens
from kestrel.operators.common import top_k_per_group


def _tokens(lines: DataFrame, tokens, keys: Sequence[str]) -> DataFrame:
    return lines.select(*keys, F.posexplode(tokens).alias("pos", "word")).select(
        *keys, (F.col("pos") + 1).cast("int").alias("pos"), "word"
    )


def tokenize_whitespace(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``*keys, pos, word``: one row per whitespace token, 1-based position within its line."""
    return _tokens(lines, whitespace_tokens("line"), keys)


def tokenize_words(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``*keys, pos, word``: one row per word token, empty tokens included."""
    return _tokens(lines, word_tokens("line"), keys)


def count_tokens(lines: DataFrame) -> DataFrame:
    """One row ``n``: the total number of whitespace tokens over all lines."""
    return lines.agg(F.coalesce(F.sum(F.size(whitespace_tokens("line"))), F.lit(0)).cast("bigint").alias("n"))


def word_frequencies(lines: DataFrame) -> DataFrame:
    """``word, n``: occurrences of each word token (the empty token included)."""
    words = lines.select(F.explode(word_tokens("line")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_frequencies_per_book(lines: DataFrame) -> DataFrame:
    """``book_id, word, n``: occurrences of each word token within each book."""
    words = lines.select("book_id", F.explode(word_tokens("line")).alias("word"))
    return words.groupBy("book_id", "word").agg(F.count(F.lit(1)).alias("n"))


def nonempty_words(lines: DataFrame) -> DataFrame:
    """``word``: every non-empty word token occurrence."""
    return lines.select(F.explode(word_tokens("line")).alias("word")).where(F.col("word") != "")


def top_words_per_book(lines: DataFrame, k: int = 10) -> DataFrame:
    """``book_id, rank, word, n``: each book's k most frequent non-empty word tokens.

    Ties are broken by the word in code-point order; words keep their non-ASCII characters.
    """
    words = lines.select("book_id", F.explode(word_tokens("line")).alias("word")).where(F.col("word") != "")
    counts = words.groupBy("book_id", "word").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k_per_group(counts, ["book_id"], [F.col("n").desc(), F.col("word").asc()], k)
    return ranked.select("book_id", F.col("rank").cast("int"), "word", "n")


def vocabulary_size(lines: DataFrame) -> DataFrame:
    """One row ``words, tokens``: distinct non-empty word tokens and their total occurrences."""
    counts = nonempty_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(
        F.count(F.lit(1)).cast("bigint").alias("words"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("tokens"),
    )


def ascii_words(df: DataFrame, col: str = "word") -> DataFrame:
    """Delete non-ASCII characters from ``col`` and drop rows left empty; rows are not regrouped."""
    return df.withColumn(col, ascii_only(col)).where(F.col(col) != "")


def top_words(lines: DataFrame, k: int = 30) -> DataFrame:
    """``word, n``: the k most frequent word tokens, then shown in ASCII.

    The cut is taken first (ties by token in code-point order, the empty token competing), and only
    then are non-ASCII characters removed and empty words dropped, so fewer than k rows can remain
    and two rows can show the same word. Ordered by n descending, then the original token.
    """
    top = word_frequencies(lines).orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    shown = top.select(F.col("word").alias("token"), ascii_only("word").alias("word"), "n").where(
        F.col("word") != ""
    )
    return shown.orderBy(F.col("n").desc(), F.col("token").asc()).select("word", "n")


def list_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """``word, n``: the k smallest tokens in code-point order with their counts, shown in ASCII."""
    first = word_frequencies(lines).orderBy(F.col("word").asc()).limit(k)
    shown = first.select(F.col("word").alias("token"), ascii_only("word").alias("word"), "n").where(
        F.col("word") != ""
    )
    return shown.orderBy("token").select("word", "n")


def split_fields(lines: DataFrame, sep: str = " ", keys: Sequence[str] = ()) -> DataFrame:
    """``*keys, fields``: each line split on the literal ``sep``, empty fields kept."""
    return lines.select(*keys, split_literal("line", sep).alias("fields"))


def approx_vocabulary_size(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row ``words_estimate``: HyperLogLog++ estimate of distinct non-empty word tokens."""
    return nonempty_words(lines).agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("words_estimate"))


def approx_top_words(lines: DataFrame, k: int = 30, tracked: int = 50_000) -> DataFrame:
    """``word, n_estimate``: about the k most frequent non-empty word tokens.

    Each task keeps a frequent-items sketch of at most ``tracked`` words, however large the
    vocabulary is. Counts are exact while the vocabulary fits in it; beyond, they are off by a few
    ``1 / tracked`` of all tokens at most.
    """
    top = nonempty_words(lines).agg(F.expr(f"approx_top_k(word, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top")).toDF("word", "n_estimate").orderBy(F.col("n_estimate").desc(), "word")


def search_index(lines: DataFrame) -> DataFrame:
    """``word, book_id, n, line_nos``: where each non-empty word token stands, lines ascending.

    Occurrences are counted by line first, so a list holds each line once and is never longer than
    its book.
    """
    words = lines.select("book_id", "line_no", F.explode(word_tokens("line")).alias("word")).where(F.col("word") != "")
    by_line = words.groupBy("word", "book_id", "line_no").agg(F.count(F.lit(1)).alias("n"))
    return by_line.groupBy("word", "book_id").agg(
        F.sum("n").alias("n"), F.array_sort(F.collect_list("line_no")).alias("line_nos")
    )
