"""Tokenizer patterns and string helpers, all evaluated inside the JVM.

The two character classes below are written out explicitly instead of using Java's ``\\s`` or
``\\W`` shorthands, whose Unicode coverage differs from the definitions the jobs need:

* whitespace is U+0009..U+000D, U+001C..U+001F, U+0085 and every Unicode space, line or
  paragraph separator (category Z);
* a word character is a Unicode letter, a Unicode digit or the underscore.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of whitespace characters, as defined above.
WHITESPACE_RUN = r"[\t-\r\x1c-\x1f\x85\p{Z}]+"
# A run of characters that are not Unicode letters, digits or underscore.
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"
# Any character outside 7-bit ASCII.
NON_ASCII_CHAR = r"[^\x00-\x7F]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(line: Column | str) -> Column:
    """Array of the non-empty pieces of ``line`` split on whitespace runs."""
    return F.filter(F.split(_col(line), WHITESPACE_RUN, -1), lambda t: t != F.lit(""))


def word_tokens(line: Column | str) -> Column:
    """Array of word tokens of ``line``, split at runs of non-word characters.

    Empty tokens are kept: a separator run at either end of the line yields an empty token at that
    end, and an empty line yields one empty token.
    """
    return F.split(_col(line), NON_WORD_RUN, -1)


def strip_whitespace(text: Column | str) -> Column:
    """``text`` without leading and trailing whitespace (tabs and line breaks included)."""
    return F.regexp_replace(_col(text), f"^{WHITESPACE_RUN}|{WHITESPACE_RUN}$", "")


def ascii_only(text: Column | str) -> Column:
    """``text`` with every non-ASCII character deleted (``café`` becomes ``caf``)."""
    return F.regexp_replace(_col(text), NON_ASCII_CHAR, "")


def _quote_regex(literal: str) -> str:
    return "\\Q" + literal.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_literal(text: Column | str, sep: str) -> Column:
    """Split on every occurrence of the literal ``sep``, keeping empty fields."""
    if not sep:
        raise ValueError("separator must not be empty")
    return F.split(_col(text), _quote_regex(sep), -1)
