"""Jobs over the ``book_lines`` table: tokens, word counts and vocabularies."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import passages
from kestrel.operators import text as ops
from kestrel.session import derived_path, path_exists, publish, result_path
from kestrel.sources import read_table
from kestrel.sources.tables import table_state

# Word-token split in DuckDB: runs of characters other than letters, digits and underscore.
_WORDS = r"regexp_split_to_array(line, '[^\p{L}\p{N}_]+')"
# Whitespace-token split in DuckDB, empty pieces removed.
_WS_TOKENS = r"list_filter(regexp_split_to_array(line, '[\t-\r\x1c-\x1f\x85\p{Z}]+'), lambda x: x <> '')"

#: Questions that the passage search answers when it is given none.
DEFAULT_QUESTIONS = ("Chapter IV", "Who was he?", "to the lo and of the rave")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "book_lines")


TOKENIZE_WHITESPACE_SQL = f"""
SELECT book_id, line_no, CAST(pos AS INTEGER) AS pos, word FROM (
  SELECT book_id, line_no, unnest(t) AS word, unnest(range(1, len(t) + 1)) AS pos
  FROM (SELECT book_id, line_no, {_WS_TOKENS} AS t FROM book_lines))
"""


def tokenize_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per whitespace-separated token with its line and 1-based position."""
    return ops.tokenize_whitespace(_lines(spark, tables_dir), ["book_id", "line_no"])


TOKENIZE_WORDS_SQL = f"""
SELECT book_id, line_no, CAST(pos AS INTEGER) AS pos, word FROM (
  SELECT book_id, line_no, unnest(t) AS word, unnest(range(1, len(t) + 1)) AS pos
  FROM (SELECT book_id, line_no, {_WORDS} AS t FROM book_lines))
"""


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word token (empty ones included) with its line and 1-based position."""
    return ops.tokenize_words(_lines(spark, tables_dir), ["book_id", "line_no"])


WORD_FREQUENCIES_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({_WORDS}) AS word FROM book_lines) GROUP BY word
"""


def word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word token over all books, the empty token included."""
    return ops.word_frequencies(_lines(spark, tables_dir))


WORD_FREQUENCIES_PER_BOOK_SQL = f"""
SELECT book_id, word, count(*) AS n FROM (SELECT book_id, unnest({_WORDS}) AS word FROM book_lines)
GROUP BY book_id, word
"""


def word_frequencies_per_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word token within each book."""
    return ops.word_frequencies_per_book(_lines(spark, tables_dir))


TOP_WORDS_PER_BOOK_SQL = f"""
WITH c AS (SELECT book_id, word, count(*) AS n FROM (SELECT book_id, unnest({_WORDS}) AS word FROM book_lines)
           WHERE word <> '' GROUP BY book_id, word),
r AS (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY n DESC, word) AS rank FROM c)
SELECT book_id, CAST(rank AS INTEGER) AS rank, word, n FROM r WHERE rank <= 10
"""


def top_words_per_book(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each book's k most frequent non-empty word tokens."""
    return ops.top_words_per_book(_lines(spark, tables_dir), k)


VOCABULARY_SIZE_SQL = f"""
SELECT count(DISTINCT word) AS words, count(*) AS tokens
FROM (SELECT unnest({_WORDS}) AS word FROM book_lines) WHERE word <> ''
"""


def vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct non-empty word tokens and their total."""
    return ops.vocabulary_size(_lines(spark, tables_dir))


BOOK_TOKEN_COUNT_SQL = f"""
SELECT CAST(coalesce(sum(len({_WS_TOKENS})), 0) AS BIGINT) AS n FROM book_lines
"""


def book_token_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total number of whitespace-separated tokens over all lines."""
    return ops.count_tokens(_lines(spark, tables_dir))


_ASCII = r"regexp_replace(word, '[^\x00-\x7F]', '', 'g')"

BOOK_WORD_LISTING_SQL = f"""
WITH c AS (SELECT word, count(*) AS n FROM (SELECT unnest({_WORDS}) AS word FROM book_lines) GROUP BY word),
f AS (SELECT * FROM c ORDER BY word LIMIT 100)
SELECT {_ASCII} AS word, n FROM f WHERE {_ASCII} <> '' ORDER BY f.word
"""


def book_word_listing_job(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The first k vocabulary entries in code-point order with counts, shown in ASCII."""
    return ops.list_words(_lines(spark, tables_dir), k)


BOOK_TOP_WORDS_SQL = f"""
WITH c AS (SELECT word, count(*) AS n FROM (SELECT unnest({_WORDS}) AS word FROM book_lines) GROUP BY word),
f AS (SELECT * FROM c ORDER BY n DESC, word LIMIT 30)
SELECT {_ASCII} AS word, n FROM f WHERE {_ASCII} <> '' ORDER BY n DESC, f.word
"""


def book_top_words_job(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    """The k most frequent word tokens, cut first and then shown in ASCII."""
    return ops.top_words(_lines(spark, tables_dir), k)


SPLIT_LINES_PREVIEW_SQL = """
SELECT book_id, line_no, string_split(line, ' ') AS fields FROM book_lines ORDER BY book_id, line_no LIMIT 20
"""


def split_lines_preview_job(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first n lines (by book and line number) split on single spaces, empty fields kept."""
    first = _lines(spark, tables_dir).orderBy("book_id", "line_no").limit(n)
    return ops.split_fields(first, " ", ["book_id", "line_no"]).orderBy("book_id", "line_no")


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    """The k most frequent non-empty word tokens with their counts."""
    return ops.approx_top_words(_lines(spark, tables_dir), k)


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct non-empty word tokens."""
    return ops.approx_vocabulary_size(_lines(spark, tables_dir))


def lines_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line`` rows of every book, for the operators that only need text."""
    return _lines(spark, tables_dir).select(F.col("line"))


SPLIT_LINES_SQL = "SELECT book_id, line_no, string_split(line, ' ') AS fields FROM book_lines"


def split_lines(spark: SparkSession, tables_dir: str, sep: str = " ") -> DataFrame:
    """Every line of every book split on the literal ``sep``, empty fields kept."""
    return ops.split_fields(_lines(spark, tables_dir), sep, ["book_id", "line_no"])


READ_LINES_SQL = "SELECT line FROM book_lines"


ASCII_WORDS_SQL = f"SELECT {_ASCII} AS word, n FROM ({WORD_FREQUENCIES_SQL}) WHERE {_ASCII} <> ''"


def ascii_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole vocabulary with counts, each word shown in ASCII; words that look alike stay apart."""
    return ops.ascii_words(ops.word_frequencies(_lines(spark, tables_dir)))


BOOK_SEARCH_INDEX_SQL = f"""
SELECT word, book_id, count(*) AS n, list_sort(list(DISTINCT line_no)) AS line_nos
FROM (SELECT book_id, line_no, unnest({_WORDS}) AS word FROM book_lines) WHERE word <> '' GROUP BY word, book_id
"""


def book_search_index(spark: SparkSession, tables_dir: str, index_path: str | None = None) -> DataFrame:
    """Write an index from each word to the books and lines that contain it, and return it.

    Files hold ranges of words, so a lookup by word skips all others.
    """
    target = index_path or result_path(spark, "book_search_index", tables_dir)
    index = ops.search_index(_lines(spark, tables_dir)).repartitionByRange("word", "book_id")
    index.sortWithinPartitions("word", "book_id").write.parquet(target)
    return spark.read.parquet(target)


BOOK_PHRASES_SQL = f"""
WITH w AS (SELECT book_id, line_no, pos, word FROM ({TOKENIZE_WORDS_SQL}) WHERE word <> ''),
p AS (SELECT word AS word_1, lead(word) OVER (PARTITION BY book_id ORDER BY line_no, pos) AS word_2 FROM w),
c AS (SELECT word_1, word_2, count(*) AS n FROM p WHERE word_2 IS NOT NULL GROUP BY ALL),
m AS (SELECT *, CAST(sum(n) OVER (PARTITION BY word_1) AS DOUBLE) AS a,
             CAST(sum(n) OVER (PARTITION BY word_2) AS DOUBLE) AS b, CAST(sum(n) OVER () AS DOUBLE) AS t FROM c),
s AS (SELECT word_1, word_2, n, a * b / t AS expected, 2 * (
        n * ln(n / (a * b / t))
        + CASE WHEN a > n THEN (a - n) * ln((a - n) / (a * (t - b) / t)) ELSE 0 END
        + CASE WHEN b > n THEN (b - n) * ln((b - n) / ((t - a) * b / t)) ELSE 0 END
        + CASE WHEN t - a - b + n > 0 THEN (t - a - b + n) * ln((t - a - b + n) / ((t - a) * (t - b) / t)) ELSE 0 END
      ) AS score FROM m)
SELECT * FROM s WHERE n >= 5 AND n > expected AND score >= 10.83
"""


def book_phrases_job(spark: SparkSession, tables_dir: str, min_n: int = 5, min_score: float = 10.83) -> DataFrame:
    """The set phrases of the books: neighbouring words that occur together far more often than by chance."""
    return passages.set_phrases(_lines(spark, tables_dir), min_n, min_score)


_QUESTIONS = ", ".join(f"('{q}')" for q in DEFAULT_QUESTIONS)

PASSAGE_SEARCH_SQL = rf"""
WITH t AS (SELECT book_id, line_no, list_filter({_WORDS}, lambda x: x <> '') AS words FROM book_lines),
l AS (SELECT *, line_no - row_number() OVER (PARTITION BY book_id ORDER BY line_no) AS run FROM t WHERE len(words) > 0),
s AS (SELECT book_id, run, min(line_no) AS first_line, max(line_no) AS last_line, sum(len(words)) AS size
      FROM l GROUP BY ALL),
m AS (SELECT count(*) AS passages, avg(size) AS mean FROM s),
c AS (SELECT book_id, run, lower(word) AS word, count(*) AS n FROM (SELECT book_id, run, unnest(words) AS word FROM l)
      GROUP BY ALL),
d AS (SELECT word, count(*) AS p FROM c GROUP BY word),
q AS (SELECT DISTINCT question, lower(word) AS word FROM (
        SELECT line AS question, unnest({_WORDS}) AS word FROM (VALUES {_QUESTIONS}) v(line)) WHERE word <> ''),
r AS (SELECT question, book_id, first_line, last_line,
             round(sum(ln(1 + (passages - p + 0.5) / (p + 0.5)) * 2.2 * n / (n + 0.3 + 0.9 * size / mean)), 6) AS score
      FROM q JOIN c USING (word) JOIN d USING (word) JOIN s USING (book_id, run) CROSS JOIN m GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY question ORDER BY score DESC, book_id, first_line) AS rank FROM r)
SELECT question, CAST(rank AS INTEGER) AS rank, book_id, first_line, last_line, score FROM k WHERE rank <= 10
"""


def passage_search_job(
    spark: SparkSession, tables_dir: str, questions: Iterable[str] = DEFAULT_QUESTIONS, k: int = 10
) -> DataFrame:
    """The k passages of the books that best answer each question, best first.

    The search index is written once for the present files of the books; later searches only read it.
    Its files hold ranges of words, so a search skips those without a word of its questions.
    """
    lines = _lines(spark, tables_dir)
    path = derived_path(spark, "passage_index", tables_dir, table_state(lines))
    if not path_exists(spark, path):
        index = passages.passage_index(lines).repartitionByRange("word", "book_id", "first_line")
        publish(index.sortWithinPartitions("word", "book_id", "first_line"), path)
    return passages.search_passages(spark.read.parquet(path), questions, k)
