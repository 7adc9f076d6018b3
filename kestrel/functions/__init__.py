"""Column-level expressions shared by the readers and operators."""

from kestrel.functions.text import (
    NON_WORD_RUN,
    WHITESPACE_RUN,
    ascii_only,
    split_literal,
    strip_whitespace,
    whitespace_tokens,
    word_tokens,
)
from kestrel.functions.values import (
    checked_bigint,
    checked_int,
    computed_once,
    epoch_seconds_to_utc,
    is_epoch_text,
    is_decimal_text,
    is_integer_text,
    month_start,
    to_cents,
    utc_date,
    utc_timestamp_literal,
    yyyymmdd_to_date,
)

__all__ = [
    "NON_WORD_RUN",
    "WHITESPACE_RUN",
    "ascii_only",
    "checked_bigint",
    "checked_int",
    "computed_once",
    "epoch_seconds_to_utc",
    "is_epoch_text",
    "is_decimal_text",
    "is_integer_text",
    "month_start",
    "split_literal",
    "strip_whitespace",
    "to_cents",
    "utc_date",
    "utc_timestamp_literal",
    "whitespace_tokens",
    "word_tokens",
    "yyyymmdd_to_date",
]
