"""Typed-value helpers: strict number checks, money rounding and UTC calendar fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
MICROS_PER_DAY = 86_400_000_000
#: Timestamps count microseconds in 64 bits.
MOST_SECONDS = (1 << 63) // 1_000_000 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(text: Column | str) -> Column:
    """True when ``text`` is an optionally signed run of digits that fits a BIGINT."""
    t = _col(text)
    return F.coalesce(t.rlike(INTEGER_TEXT) & t.try_cast("bigint").isNotNull(), F.lit(False))


def is_decimal_text(text: Column | str) -> Column:
    """True when ``text`` is a plain decimal number such as ``4``, ``4.0``, ``-.5``."""
    return F.coalesce(_col(text).rlike(DECIMAL_TEXT), F.lit(False))


def computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with ``value`` in column ``name``, computed once for each row.

    Spark copies an expression into every filter and column that uses it. It does not do so across an
    ``explode``, so costly parsing goes through the explosion of an array that holds just its result.
    """
    return df.select("*", F.explode_outer(F.array(value)).alias(name))


def checked_int(text: Column | str, what: str) -> Column:
    """``text`` as INT; the job fails with a message naming ``what`` if it is no integer of 32 bits."""
    t = _col(text)
    return F.when(is_integer_text(t) & t.try_cast("int").isNotNull(), t.try_cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"not a 32-bit integer {what}: "), F.coalesce(t, F.lit("NULL"))))
    )


def checked_bigint(text: Column | str, what: str) -> Column:
    """``text`` as BIGINT; the job fails with a message naming ``what`` if it is not an integer."""
    t = _col(text)
    return F.when(is_integer_text(t), t.try_cast("bigint")).otherwise(
        F.raise_error(F.concat(F.lit(f"not an integer {what}: "), F.coalesce(t, F.lit("NULL"))))
    )


def to_cents(amount: Column | str) -> Column:
    """Round a DOUBLE amount to cents, half away from zero, from its shortest decimal form.

    The value is first rendered as its shortest round-trip text (12.345 stays 12.345 rather than
    12.3449999...), read as an exact decimal and then rounded, so 12.345 becomes 12.35 and
    -0.005 becomes -0.01. The result is DECIMAL(38,2), ready for exact sums.
    """
    return F.round(_col(amount).cast("string").cast("decimal(38,20)"), 2).cast("decimal(38,2)")


def utc_date(df: DataFrame, name: str) -> Column:
    """Calendar date in UTC of the timestamp column ``name`` of ``df``.

    A ``TIMESTAMP_NTZ`` column already holds UTC wall-clock values and is truncated as is; an
    instant ``TIMESTAMP`` goes through epoch microseconds, so the session time zone never matters.
    """
    if isinstance(df.schema[name].dataType, TimestampNTZType):
        return F.to_date(F.col(name))
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(name)) / F.lit(MICROS_PER_DAY)).cast("int"))


def month_start(df: DataFrame, name: str) -> Column:
    """First day of the UTC calendar month of the timestamp column ``name``, as a DATE."""
    return F.trunc(utc_date(df, name), "month")


def yyyymmdd_to_date(text: Column | str) -> Column:
    """Parse ``YYYYMMDD`` text into a DATE (the job fails on malformed text)."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{8}$"), F.to_date(t, "yyyyMMdd")).otherwise(
        F.raise_error(F.concat(F.lit("not a YYYYMMDD date: "), F.coalesce(t, F.lit("NULL"))))
    )


def is_epoch_text(text: Column | str) -> Column:
    """True when ``text`` is an integer count of seconds that a timestamp can hold."""
    return is_integer_text(text) & _col(text).try_cast("bigint").between(-MOST_SECONDS, MOST_SECONDS)


def epoch_seconds_to_utc(seconds: Column | str) -> Column:
    """Epoch seconds as a ``TIMESTAMP_NTZ`` holding the UTC wall-clock time (no session zone)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    s = _col(seconds)
    days = F.floor(s / F.lit(86_400)).cast("int")
    return epoch + F.make_dt_interval(days=days, secs=F.pmod(s, F.lit(86_400)).cast("decimal(18,6)"))


def utc_timestamp_literal(df: DataFrame, name: str, text: str) -> Column:
    """The UTC time ``text`` (``YYYY-MM-DD[ HH:MM:SS]``) as a literal of the type of column ``name``.

    A ``TIMESTAMP_NTZ`` column gets the same wall-clock value; an instant ``TIMESTAMP`` gets the
    instant at that UTC time, so comparisons never depend on the session time zone.
    """
    iso = text.strip().replace(" ", "T")
    if "T" not in iso:
        iso += "T00:00:00"
    if isinstance(df.schema[name].dataType, TimestampNTZType):
        return F.lit(iso.replace("T", " ")).cast("timestamp_ntz")
    return F.lit(iso + "Z").cast("timestamp")

