"""Column expressions that type dirty text.

Every parser returns null for text it does not accept instead of failing the job:
raw claim files hold junk dates, blank amounts and ``N/A``.  All of them are
built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted fill_date layouts, tried in this order: a whole-text pattern (fixed-width
# digits) and the Spark datetime pattern that parses it.
FILL_DATE_FORMATS = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "MM/dd/yyyy"),
    (r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{4}$", "dd-MMM-yyyy"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd'T'HH:mm:ss"),
]

# Layout of ingest times written by the landing systems.
ISO_LOCAL_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
ISO_LOCAL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

# Event times: ISO text in UTC with a trailing Z, optionally with fractional seconds.
ISO_UTC_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z$"

INTEGER_PATTERN = r"^[+-]?[0-9]+$"

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp_formats(c: str | Column, formats=FILL_DATE_FORMATS) -> Column:
    """First layout whose pattern matches the whole text and whose date is valid, else null.

    ``try_to_timestamp`` alone is lenient about digit widths (``1/5/2024``) and blank
    padding, so each format is guarded by an anchored pattern.  Impossible dates such as
    ``2024-02-30`` fail the parse and give null.  Month names match in any case.
    """
    col = _col(c)
    return F.coalesce(
        *[F.when(col.rlike(pattern), F.try_to_timestamp(col, F.lit(fmt))) for pattern, fmt in formats]
    )


def parse_fill_date(c: str | Column) -> Column:
    """Fill date text in one of the four accepted layouts, as a UTC timestamp."""
    return parse_timestamp_formats(c, FILL_DATE_FORMATS)


def parse_iso_local(c: str | Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` text as a timestamp in the session zone (UTC), else null."""
    return parse_timestamp_formats(c, [(ISO_LOCAL_PATTERN, ISO_LOCAL_FORMAT)])


def parse_iso_utc(c: str | Column) -> Column:
    """ISO-8601 text ending in ``Z`` as a timestamp, else null."""
    col = _col(c)
    no_zone = F.regexp_replace(col, "Z$", "")
    return F.when(
        col.rlike(ISO_UTC_PATTERN),
        F.coalesce(
            F.try_to_timestamp(no_zone, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSS")),
            F.try_to_timestamp(no_zone, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS")),
            F.try_to_timestamp(no_zone, F.lit("yyyy-MM-dd'T'HH:mm:ss")),
        ),
    )


def parse_int(c: str | Column) -> Column:
    """Integer text (surrounding blanks ignored, optional sign) as INT; otherwise null."""
    trimmed = F.trim(_col(c))
    as_long = F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("bigint"))
    return F.when(as_long.between(INT_MIN, INT_MAX), as_long.cast("int"))


def parse_abs_int(c: str | Column) -> Column:
    """Absolute value of integer text, as INT; null when not an integer or out of range.

    Sign errors in data entry (``-30`` days) become positive.  Only values whose
    absolute value fits an INT are taken, so ``abs`` can never overflow: ``-2147483648``
    gives null.
    """
    trimmed = F.trim(_col(c))
    as_long = F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("bigint"))
    return F.when(as_long.between(-INT_MAX, INT_MAX), F.abs(as_long).cast("int"))


def parse_money(c: str | Column, precision: int = 10, scale: int = 2) -> Column:
    """Amount text as DECIMAL(precision, scale), rounded half away from zero.

    Surrounding blanks are ignored; text that is not a number (``N/A``, empty) or whose
    rounded value does not fit the precision gives null.
    """
    return F.trim(_col(c)).try_cast(f"decimal({precision},{scale})")


def parse_bool(c: str | Column) -> Column:
    """``true``/``false`` in any letter case as BOOLEAN; anything else null."""
    lowered = F.lower(_col(c))
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def non_blank(c: str | Column) -> Column:
    """The text with surrounding blanks trimmed, or null when nothing is left."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def date_key(ts: str | Column) -> Column:
    """Integer ``yyyyMMdd`` of a timestamp's UTC calendar day; null stays null."""
    t = _col(ts)
    return (F.year(t) * 10000 + F.month(t) * 100 + F.dayofmonth(t)).cast("int")


EPOCH = _dt.datetime(1970, 1, 1)


def instant(value: int | _dt.datetime | Column | None) -> Column:
    """A time as a column, from microseconds since 1970 (UTC) or a ``datetime`` (UTC if it names no zone).

    Times that pass through Python go as microseconds: a ``datetime`` that Spark collects is in the local time
    zone of the process, where an hour occurs twice when summer time ends.
    """
    if isinstance(value, Column):
        return value
    return F.timestamp_micros(F.lit(micros(value) if isinstance(value, _dt.datetime) else value).cast("bigint"))


def micros(value: _dt.datetime) -> int:
    """Microseconds since 1970 (UTC) of a ``datetime`` (UTC if it names no zone)."""
    if value.tzinfo is not None:
        value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return (value - EPOCH) // _dt.timedelta(microseconds=1)


def utc(value: int) -> _dt.datetime:
    """The UTC time at some microseconds since 1970, as a ``datetime`` without a zone."""
    return EPOCH + _dt.timedelta(microseconds=value)
