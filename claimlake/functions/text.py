"""Hashing and masking expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator of the default change-detection fingerprint.
ROW_HASH_SEPARATOR = "||"

# Replacement for the hidden part of a masked name: a fixed width, so the
# masked value never reveals the name's length.
NAME_MASK = "XXXXXXX"

# Value shown in place of a masked date of birth.
MASKED_DATE = _dt.date(1900, 1, 1)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_hash(*cols: str | Column) -> Column:
    """Lower-case hex SHA-256 of the non-null values joined by ``||``.

    Nulls are skipped, so ``('a', null)`` and ``(null, 'a')`` collide, as do values
    containing the separator; use :func:`row_hash_null_safe` to compare versions.
    """
    return F.sha2(F.concat_ws(ROW_HASH_SEPARATOR, *[_col(c) for c in cols]), 256)


def row_hash_null_safe(*cols: str | Column) -> Column:
    """Lower-case hex SHA-256 of the values as a JSON array, nulls kept in place.

    Two rows get equal fingerprints exactly when their values are equal, with null
    equal to null and different from any value.
    """
    return F.sha2(F.to_json(F.array(*[_col(c).cast("string") for c in cols])), 256)


def fingerprint(*cols: str | Column) -> Column:
    """Two independent 64-bit hashes of the typed values, to tell whether two rows differ.

    Much cheaper than :func:`row_hash_null_safe`, and not meant to be stored.  Nulls count with their place.
    """
    values = [_col(c) for c in cols]
    nulls = [v.isNull() for v in values]
    return F.struct(F.xxhash64(*values, *nulls), F.xxhash64(F.lit("second"), *nulls, *values))


def mask_name(c: str | Column) -> Column:
    """First character (code point) followed by a fixed mask; null stays null."""
    col = _col(c)
    return F.when(col.isNotNull(), F.concat(F.substring(col, 1, 1), F.lit(NAME_MASK)))


def mask_date(c: str | Column) -> Column:
    """A fixed date in place of any non-null date."""
    col = _col(c)
    return F.when(col.isNotNull(), F.lit(MASKED_DATE))


def spread_nulls(key: str, by: str) -> Column:
    """A text join key with a text made from column ``by`` in place of null.

    Rows without a key then do not meet in one task.  Like null, the text matches nothing,
    as no key starts with its first character.
    """
    return F.coalesce(F.col(key), F.concat(F.lit("\u0000"), F.xxhash64(by).cast("string")))
