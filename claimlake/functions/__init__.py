"""Column expressions used across the operators."""

from claimlake.functions.parsing import (
    date_key,
    instant,
    micros,
    non_blank,
    parse_abs_int,
    parse_bool,
    parse_fill_date,
    parse_int,
    parse_iso_local,
    parse_iso_utc,
    parse_money,
    parse_timestamp_formats,
    utc,
)
from claimlake.functions.text import fingerprint, mask_date, mask_name, row_hash, row_hash_null_safe, spread_nulls

__all__ = [
    "date_key",
    "fingerprint",
    "instant",
    "mask_date",
    "mask_name",
    "micros",
    "non_blank",
    "parse_abs_int",
    "parse_bool",
    "parse_fill_date",
    "parse_int",
    "parse_iso_local",
    "parse_iso_utc",
    "parse_money",
    "parse_timestamp_formats",
    "row_hash",
    "row_hash_null_safe",
    "spread_nulls",
    "utc",
]
