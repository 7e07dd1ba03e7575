"""Keep one row per key with a stated survivor.

The operators are one hash shuffle on the key followed by a per-key top-1 window,
which Spark plans with a window group limit.  Keys here are claim, patient, drug or
page identifiers: a key holds a handful of rows, never a large share of the table.
Where the repeated keys are known beforehand, only their rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"
_KEY_HASH = "__key_hash"


def _order(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None) -> list[Column]:
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in keys]
    return list(order_by or []) + rest


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None) -> DataFrame:
    """One row per key: the first by ``order_by``, then by every other column ascending.

    Remaining columns break ties in table order, ascending by code point with nulls
    last, so the survivor never depends on file or partition order and verbatim
    repeats collapse to one row.  Null keys form one group.
    """
    keys = list(keys)
    window = Window.partitionBy(*keys).orderBy(*_order(df, keys, order_by))
    return df.withColumn(_RANK, F.row_number().over(window)).filter(F.col(_RANK) == 1).drop(_RANK)


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hashes of the keys that more than one row of ``df`` has; only hashes are shuffled, not rows.

    Different keys that share a hash count as repeated, too.
    """
    hashes = df.select(F.xxhash64(*keys).alias(_KEY_HASH))
    return hashes.groupBy(_KEY_HASH).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1).select(_KEY_HASH)


def dedupe_repeated(
    df: DataFrame, keys: Sequence[str], repeated: DataFrame, order_by: Sequence[Column] | None = None
) -> DataFrame:
    """The rows of :func:`dedupe_by_key`, where rows with a key of their own stay where they are.

    ``repeated`` comes from :func:`repeated_keys` over the same rows and must be small enough for every executor to hold.
    """
    hashed, repeated = df.withColumn(_KEY_HASH, F.xxhash64(*keys)), F.broadcast(repeated)
    single = hashed.join(repeated, _KEY_HASH, "left_anti").select(*df.columns)
    several = hashed.join(repeated, _KEY_HASH, "left_semi").select(*df.columns)
    return single.unionByName(dedupe_by_key(several, keys, order_by).select(*df.columns))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], time_col: str, tie_breakers: Sequence[Column] | None = None
) -> DataFrame:
    """The row with the greatest ``time_col`` per key (nulls oldest), ties broken as given."""
    order = [F.col(time_col).desc_nulls_last(), *(tie_breakers or [])]
    return dedupe_by_key(df, keys, order)


def first_by_columns(df: DataFrame, key: str | None = None) -> DataFrame:
    """One row per first-column key, keeping the row that sorts first by the other columns."""
    key = key or df.columns[0]
    return dedupe_by_key(df, [key])
