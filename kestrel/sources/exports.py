"""Rating export files: comma-separated ``ratings-*.csv`` and whitespace-separated ``u-*.data``.

Both layouts carry user, item, rating and epoch seconds in their first four fields. The CSV layout
has a header line that may recur anywhere in a file and lines that may end with a carriage return.
Parsing is split in two steps so every job can apply its own validity rule to the same fields:
:func:`rating_export_fields` tokenizes, and :func:`parse_rating_exports` checks user, item, rating and,
where the job needs it, the time, and labels each rejected line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import (
    computed_once,
    epoch_seconds_to_utc,
    is_decimal_text,
    is_epoch_text,
    is_integer_text,
    split_literal,
    strip_whitespace,
    whitespace_tokens,
)
from kestrel.sources.tables import read_lines

# Header line of the comma-separated rating exports.
RATING_CSV_HEADER = "userId,movieId,rating,timestamp"
# File-name patterns of the two export layouts, matched against the end of a path.
CSV_EXPORT_PATH = r"(^|/)ratings-[^/]*\.csv$"
DATA_EXPORT_PATH = r"(^|/)u-[^/]*\.data$"

LAYOUTS = ("csv", "data")


def export_path_filter(layout: str) -> Column:
    """Lines of one export layout, by file name.

    The ``endswith``/``contains`` conjuncts are pushed into the Parquet scan (so row groups of
    other files can be skipped); the regular expression then checks the exact name.
    """
    path = F.col("path")
    if layout == "csv":
        return path.endswith(".csv") & path.contains("ratings-") & path.rlike(CSV_EXPORT_PATH)
    return path.endswith(".data") & path.contains("u-") & path.rlike(DATA_EXPORT_PATH)


def drop_header(lines: DataFrame, header: str | None = None, column: str = "line") -> DataFrame:
    """Remove every line equal to ``header``; by default the header is the first line.

    Every repeat of the header is removed, not only the first one.
    """
    if header is None:
        first = lines.select(column).first()
        if first is None:
            return lines
        header = first[0]
    return lines.where(F.col(column) != F.lit(header))


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def rating_export_fields(
    lines: DataFrame, layout: str, keep_headers: bool = False, match_paths: bool = True
) -> DataFrame:
    """Tokenize export lines of one layout into ``path, line, fields``.

    ``lines`` has columns ``path`` and ``line`` (the raw-line table layout). With ``match_paths``
    only lines whose path matches the layout's file-name pattern are kept; readers of explicit
    files turn it off. For ``csv`` one trailing carriage return is dropped, header lines are
    removed unless ``keep_headers``, and the text is split on every comma; for ``data`` the line is
    split on whitespace runs, ignoring leading and trailing blanks.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"unknown export layout {layout!r}; expected one of {LAYOUTS}")
    if match_paths:
        lines = lines.where(export_path_filter(layout))
    if layout == "csv":
        text = F.regexp_replace("line", r"\r\z", "")
        is_header = text == F.lit(RATING_CSV_HEADER)
        fields = split_literal(text, ",")
    else:
        is_header = F.lit(False)
        fields = whitespace_tokens("line")
    kept = lines.select("path", "line", is_header.alias("is_header"))
    if not keep_headers:
        kept = kept.where(~F.col("is_header")).drop("is_header")
    return computed_once(kept, "fields", fields)


def reject_reason(fields: Column, line: Column, timed: bool = True) -> Column:
    """Why an export line is rejected, or NULL when it is a valid rating line.

    Without ``timed``, the time of the rating may be missing or malformed.
    """
    reason = (
        F.when(strip_whitespace(F.regexp_replace(line, r"\r\z", "")) == F.lit(""), F.lit("empty line"))
        .when(F.size(fields) < (4 if timed else 3), F.lit(f"fewer than {'four' if timed else 'three'} fields"))
        .when(~is_integer_text(_field(fields, 0)), F.lit("user id is not an integer"))
        .when(~is_integer_text(_field(fields, 1)), F.lit("item id is not an integer"))
        .when(~is_decimal_text(_field(fields, 2)), F.lit("rating is not a decimal number"))
    )
    if not timed:
        return reason
    return reason.when(~is_integer_text(_field(fields, 3)), F.lit("timestamp is not an integer")).when(
        ~is_epoch_text(_field(fields, 3)), F.lit("timestamp is out of range")
    )


def parse_rating_exports(
    lines: DataFrame, layouts: tuple[str, ...] = LAYOUTS, match_paths: bool = True, timed: bool = True
) -> DataFrame:
    """Every non-header export line with its parsed values and a reject ``reason``.

    Columns: ``path, line, user_id, item_id, rating, rated_at, reason``. ``reason`` is NULL for a
    valid line, whose typed values are then filled; for a rejected line they are NULL. Without
    ``timed``, three fields are enough, and ``rated_at`` is NULL where the fourth is no time.
    """
    parts = []
    for layout in layouts:
        tokens = rating_export_fields(lines, layout, match_paths=match_paths)
        tokens = computed_once(tokens, "reason", reject_reason(F.col("fields"), F.col("line"), timed))
        valid = F.col("reason").isNull()
        seconds = _field(F.col("fields"), 3)
        parts.append(
            tokens.select(
                "path",
                "line",
                F.when(valid, _field(F.col("fields"), 0).try_cast("bigint")).alias("user_id"),
                F.when(valid, _field(F.col("fields"), 1).try_cast("bigint")).alias("item_id"),
                F.when(valid, _field(F.col("fields"), 2).try_cast("double")).alias("rating"),
                F.when(valid & is_epoch_text(seconds), epoch_seconds_to_utc(seconds.try_cast("bigint"))).alias("rated_at"),
                "reason",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _lines_with_path(spark: SparkSession, path: str) -> DataFrame:
    return read_lines(spark, path).select(F.col("_metadata.file_path").alias("path"), "line")


def _read_export(spark: SparkSession, path: str, layout: str, on_error: str) -> DataFrame:
    parsed = parse_rating_exports(_lines_with_path(spark, path), layouts=(layout,), match_paths=False, timed=False)
    columns = ["user_id", "item_id", "rating", "rated_at"]
    if on_error == "fail":
        # No filter here: a filter on the reason would be pushed below the check and skip it.
        failure = F.raise_error(F.concat(F.lit("malformed rating line ("), F.col("reason"), F.lit("): "), F.col("line")))
        return parsed.select(
            F.when(F.col("reason").isNull(), F.col("user_id")).otherwise(failure).alias("user_id"),
            *columns[1:],
        )
    if on_error != "drop":
        raise ValueError("on_error must be 'fail' or 'drop'")
    return parsed.where(F.col("reason").isNull()).select(*columns)


def read_ratings_csv(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """Typed ratings from comma-separated export files with (possibly repeated) header lines.

    Takes user, item and rating from the first three fields; ``rated_at`` is the fourth, or NULL if
    that is missing or no time. ``on_error='fail'`` raises on a malformed line; ``'drop'`` skips it.
    """
    return _read_export(spark, path, "csv", on_error)


def read_ratings_text(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """Typed ratings from whitespace-separated export files without a header; fields and errors as in
    :func:`read_ratings_csv`."""
    return _read_export(spark, path, "data", on_error)
