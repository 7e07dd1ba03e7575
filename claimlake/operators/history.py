"""Type 2 history (SCD2) of a dimension from full extracts.

A version row holds the extract's values, a fingerprint of the tracked columns,
``effective_start_date``, ``effective_end_date`` (null while open) and
``is_current``.  Intervals are half-open, ``[start, end)``, and the old version's end
equals the new version's start because one ``as_of`` is used for a whole extract.

Everything is expressed as joins and windows keyed on the business key, so the work
is one shuffle on the key per extract.  A key holds one row per version, never a
large group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from claimlake import functions as CF
from claimlake.operators.dedupe import dedupe_by_key

HASH = "_row_hash"
START = "effective_start_date"
END = "effective_end_date"
CURRENT = "is_current"

NEW, CHANGED, UNCHANGED = "new", "changed", "unchanged"


def collapse_extract(
    extract: DataFrame, key: str, columns: Sequence[str], tie_order: Sequence[str] | None = None
) -> DataFrame:
    """One row per key within one extract: the first by ``tie_order`` (ascending, nulls last).

    ``tie_order`` defaults to ``columns``; any column left out of it breaks further ties.
    """
    order = [F.col(c).asc_nulls_last() for c in (tie_order or columns) if c != key]
    return dedupe_by_key(extract.select(key, *[c for c in columns if c != key]), [key], order)


def add_row_hash(df: DataFrame, tracked: Sequence[str], hash_col: str = HASH, null_safe: bool = True) -> DataFrame:
    """Fingerprint the tracked columns.

    ``null_safe`` (the default for history) gives equal fingerprints exactly when the
    tracked values are equal; without it the ``||``-joined text skips nulls.
    """
    fn = CF.row_hash_null_safe if null_safe else CF.row_hash
    return df.withColumn(hash_col, fn(*tracked))


def initial_load(extract: DataFrame, as_of: Column, tracked: Sequence[str], hash_col: str = HASH) -> DataFrame:
    """Open version one of each key at ``as_of``."""
    return add_row_hash(extract, tracked, hash_col).select(
        *extract.columns,
        hash_col,
        as_of.cast("timestamp").alias(START),
        F.lit(None).cast("timestamp").alias(END),
        F.lit(True).alias(CURRENT),
    )


def classify_changes(incoming: DataFrame, current: DataFrame, key: str, hash_col: str = HASH) -> DataFrame:
    """Each incoming row with ``class``: new (no current row), changed (fingerprint differs) or unchanged.

    One left join of the incoming keys against the current fingerprints; current keys
    missing from the incoming rows give no row.
    """
    cur = current.select(F.col(key).alias("__ck"), F.col(hash_col).alias("__chash"))
    joined = incoming.join(cur, incoming[key] == cur["__ck"], "left")
    cls = (
        F.when(F.col("__ck").isNull(), F.lit(NEW))
        .when(F.col("__chash") == F.col(hash_col), F.lit(UNCHANGED))
        .otherwise(F.lit(CHANGED))
    )
    return joined.withColumn("class", cls).drop("__ck", "__chash")


def apply_extract(
    history: DataFrame,
    extract: DataFrame,
    as_of: Column,
    key: str,
    tracked: Sequence[str],
    hash_col: str = HASH,
    observation: Observation | None = None,
) -> DataFrame:
    """The next history after one full extract taken at ``as_of``.

    Changed keys have their current version closed at ``as_of`` and a new version
    opened; new keys get a version; unchanged keys, untracked changes and keys absent
    from the extract keep their rows.  Applying the same extract again changes nothing.

    Current versions and the extract meet in one full outer join on the key; each
    joined row emits the kept or closed old version and, when needed, the new one.
    An ``observation`` receives the changed, new and unchanged key counts from the same
    execution that produces the rows.
    """
    value_cols = [c for c in extract.columns]
    inc = add_row_hash(extract, tracked, hash_col)
    inc = inc.select(*[F.col(c).alias(f"__in_{c}") for c in inc.columns])
    cur = history.filter(F.col(CURRENT))
    closed_history = history.filter(~F.col(CURRENT))
    j = cur.join(inc, cur[key] == inc[f"__in_{key}"], "full_outer")

    has_cur = F.col(key).isNotNull()
    has_in = F.col(f"__in_{key}").isNotNull()
    changed = has_cur & has_in & (F.col(hash_col) != F.col(f"__in_{hash_col}"))
    opens = has_in & (~has_cur | changed)
    stamp = as_of.cast("timestamp")
    if observation is not None:
        j = j.observe(
            observation,
            F.count_if(changed).alias(CHANGED),
            F.count_if(has_in & ~has_cur).alias(NEW),
            F.count_if(has_in & has_cur & ~changed).alias(UNCHANGED),
        )

    old_version = F.struct(
        *[F.col(c).alias(c) for c in value_cols],
        F.col(hash_col).alias(hash_col),
        F.col(START).alias(START),
        F.when(changed, stamp).otherwise(F.col(END)).alias(END),
        F.when(changed, F.lit(False)).otherwise(F.col(CURRENT)).alias(CURRENT),
    )
    new_version = F.struct(
        *[F.col(f"__in_{c}").alias(c) for c in value_cols],
        F.col(f"__in_{hash_col}").alias(hash_col),
        stamp.alias(START),
        F.lit(None).cast("timestamp").alias(END),
        F.lit(True).alias(CURRENT),
    )
    versions = F.filter(
        F.array(F.when(has_cur, old_version), F.when(opens, new_version)), lambda v: v.isNotNull()
    )
    updated = j.select(F.explode(versions).alias("__v")).select("__v.*")
    return closed_history.select(*updated.columns).unionByName(updated)


def current_rows(history: DataFrame) -> DataFrame:
    """The open version of each key."""
    return history.filter(F.col(CURRENT))


def history_from_extracts(
    extracts: DataFrame,
    key: str,
    time_col: str,
    columns: Sequence[str],
    tracked: Sequence[str],
    hash_col: str = HASH,
    tie_order: Sequence[str] | None = None,
) -> DataFrame:
    """The history that applying every extract in time order would build, in one pass.

    Per key, rows of successive extracts are ordered by extract time; a version opens
    at the key's first row and wherever the fingerprint differs from the key's previous
    row (absent extracts are skipped, exactly as absent keys change nothing).  It ends
    where the next version opens.  This is one shuffle on the key and one sort, against
    one join per extract for the step-by-step load; both give the same rows.
    """
    order = [F.col(c).asc_nulls_last() for c in (tie_order or columns) if c != key]
    rows = dedupe_by_key(extracts.select(key, *[c for c in columns if c != key], time_col), [key, time_col], order)
    rows = add_row_hash(rows, tracked, hash_col)
    by_key = Window.partitionBy(key).orderBy(time_col)
    opening = rows.withColumn("__prev_hash", F.lag(hash_col).over(by_key)).filter(
        F.col("__prev_hash").isNull() | (F.col("__prev_hash") != F.col(hash_col))
    )
    versions = opening.withColumn(END, F.lead(time_col).over(by_key))
    return versions.select(
        key,
        *[c for c in columns if c != key],
        hash_col,
        F.col(time_col).cast("timestamp").alias(START),
        F.col(END).cast("timestamp").alias(END),
        F.col(END).isNull().alias(CURRENT),
    )
