"""Word sequences that run across the lines of a book: set phrases and searchable passages.

Lines are put in order by numbering the lines that hold a word over all books at once
(:func:`kestrel.operators.common.number_rows`), so no task has to hold or sort a whole book.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions import word_tokens
from kestrel.operators.common import number_rows, top_k_per_group
from kestrel.session import materialize


def _worded_lines(lines: DataFrame) -> DataFrame:
    """``book_id, line_no, words, place``: the lines that hold a word, numbered in reading order."""
    words = F.filter(word_tokens("line"), lambda w: w != "").alias("words")
    return number_rows(lines.select("book_id", "line_no", words).where(F.size("words") > 0), ["book_id", "line_no"])


def neighbouring_words(lines: DataFrame) -> DataFrame:
    """``word_1, word_2, n``: how often the second word directly follows the first one.

    A book's words follow each other across line ends and blank lines, never from book to book.
    """
    numbered = _worded_lines(lines)
    before = numbered.select("book_id", (F.col("place") + 1).alias("place"), F.element_at("words", -1).alias("last"))
    joined = numbered.join(before, ["book_id", "place"], "left")
    text = joined.select(F.when(F.col("last").isNull(), F.col("words")).otherwise(F.concat(F.array("last"), "words")).alias("words"))
    pairs = F.arrays_zip(
        F.slice("words", 1, F.size("words") - 1).alias("word_1"), F.slice("words", 2, F.size("words")).alias("word_2")
    )
    return text.select(F.inline(pairs)).groupBy("word_1", "word_2").agg(F.count(F.lit(1)).alias("n"))


def set_phrases(lines: DataFrame, min_n: int = 5, min_score: float = 10.83) -> DataFrame:
    """``word_1, word_2, n, expected, score``: neighbouring words that belong together.

    ``expected`` is how often the pair would occur if words followed each other by chance. ``score``
    is the log-likelihood ratio of the pair's two-by-two table (Dunning, 1993); 10.83 leaves one
    chance pair in a thousand. Pairs are listed from ``min_n`` occurrences on and only where they
    occur more often than expected.
    """
    pairs = materialize(neighbouring_words(lines), "word-pairs")
    total = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    firsts = pairs.groupBy("word_1").agg(F.sum("n").alias("a"))
    seconds = pairs.groupBy("word_2").agg(F.sum("n").alias("b"))
    counted = pairs.where(F.col("n") >= min_n).join(firsts, "word_1").join(seconds, "word_2")
    n, a, b, all_pairs = F.col("n"), F.col("a"), F.col("b"), F.lit(float(total))

    def surprise(seen, first, second):
        return F.when(seen > 0, seen * F.ln(seen * all_pairs / (first * second))).otherwise(0.0)

    score = 2 * (
        surprise(n, a, b) + surprise(a - n, a, all_pairs - b) + surprise(b - n, all_pairs - a, b)
        + surprise(all_pairs - a - b + n, all_pairs - a, all_pairs - b)
    )
    scored = counted.select("word_1", "word_2", "n", (a.cast("double") * b / all_pairs).alias("expected"), score.alias("score"))
    return scored.where((F.col("n") > F.col("expected")) & (F.col("score") >= min_score))


def passage_index(lines: DataFrame) -> DataFrame:
    """``word, book_id, first_line, last_line, n, words``: each word of each passage with its count.

    A passage is a longest run of consecutive lines of a book that all hold a word; ``words`` is the
    number of words in it. Case doesn't matter. The row with a NULL word stands for the passage as a whole.
    """
    numbered = _worded_lines(lines)
    # Line number and place grow together within a passage, so their difference names it in its book.
    passage = ["book_id", (F.col("line_no") - F.col("place")).alias("run")]
    spans = numbered.groupBy(*passage).agg(
        F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"), F.sum(F.size("words")).alias("words")
    )
    counts = (
        numbered.select(*passage, F.explode("words").alias("word")).groupBy("book_id", "run", F.lower("word").alias("word"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    whole = spans.withColumn("word", F.lit(None).cast("string")).withColumn("n", F.col("words"))
    columns = ["word", "book_id", "first_line", "last_line", "n", "words"]
    return counts.join(spans, ["book_id", "run"]).select(*columns).unionByName(whole.select(*columns))


def search_passages(index: DataFrame, questions: Iterable[str], k: int = 10) -> DataFrame:
    """``question, rank, book_id, first_line, last_line, score``: the k passages that answer each question best.

    ``index`` comes from :func:`passage_index`. Passages are scored by Okapi BM25 (k1 = 1.2, b = 0.75):
    rare words count more than common ones, and a word counts more in a short passage. Repeated
    questions are answered once; ties go to the smaller book and then the earlier passage.
    """
    spark = index.sparkSession
    asked = spark.createDataFrame([(q,) for q in sorted(set(questions))], "question string")
    words = F.array_distinct(F.transform(F.filter(word_tokens("question"), lambda w: w != ""), F.lower))
    asked = asked.select("question", F.explode(words).alias("word"))
    # The words of the questions are as few as the caller's list; as literals they let the scan skip files.
    wanted = [r.word for r in asked.select("word").distinct().collect()]
    passages, mean = index.where(F.col("word").isNull()).agg(F.count(F.lit(1)), F.avg("words")).first()
    found = index.where(F.col("word").isin(wanted))
    p, z = F.col("passages"), F.col("words") / F.lit(mean or 1.0)
    rarity = F.ln(1 + (passages - p + 0.5) / (p + 0.5))
    share = rarity * 2.2 * F.col("n") / (F.col("n") + 0.3 + 0.9 * z)
    spread = found.groupBy("word").agg(F.count(F.lit(1)).alias("passages"))
    scored = (
        found.join(asked.join(spread, "word"), "word").groupBy("question", "book_id", "first_line", "last_line")
        .agg(F.round(F.sum(share), 6).alias("score"))
    )
    best = top_k_per_group(scored, ["question"], [F.col("score").desc(), F.col("book_id"), F.col("first_line")], k)
    return best.select("question", "rank", "book_id", "first_line", "last_line", "score")
