"""File high-water marks for incremental loads.

A mark is the newest file modification time already loaded for an entity.  The mark
table is append-only: each successful load appends a row and the current mark is the
greatest recorded value, so a mark never moves backwards even if a smaller value is
appended, and an entity with no row starts at the seed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions import instant

# Mark of an entity that has never been loaded (UTC).
SEED_MARK = "1900-01-01 00:00:00"


def seed() -> F.Column:
    """The seed mark as a timestamp (read in the session zone, UTC)."""
    return F.to_timestamp(F.lit(SEED_MARK))


def current_marks(marks: DataFrame) -> DataFrame:
    """The greatest recorded mark per entity."""
    return marks.groupBy("entity_name").agg(F.max("last_watermark_utc").alias("last_watermark_utc"))


def current_mark(marks: DataFrame, entity: str) -> DataFrame:
    """One row with the entity's current mark, the seed when it has none."""
    m = marks.filter(F.col("entity_name") == entity).agg(F.max("last_watermark_utc").alias("m"))
    return m.select(F.coalesce(F.col("m"), seed()).alias("last_watermark_utc"))


def high_water_marks(marks: DataFrame, newest_files: DataFrame) -> DataFrame:
    """Next mark per entity: the later of its stored mark and its newest file time.

    ``newest_files`` has ``entity_name`` and ``newest_file``; entities without files keep
    their mark.  The clock plays no part.
    """
    stored = marks.groupBy("entity_name").agg(F.max("last_watermark_utc").alias("old_mark"))
    joined = stored.join(newest_files, "entity_name", "left")
    return joined.select(
        "entity_name",
        "old_mark",
        "newest_file",
        F.when(F.col("newest_file").isNull(), F.col("old_mark"))
        .otherwise(F.greatest("old_mark", "newest_file"))
        .alias("new_mark"),
    )


def newest_file(files: DataFrame, entity: str, time_col: str = "_file_modified_at") -> DataFrame:
    """The newest file time of one entity's landing as ``(entity_name, newest_file)``."""
    return files.agg(F.max(time_col).alias("newest_file")).select(F.lit(entity).alias("entity_name"), "newest_file")


def files_between(files: DataFrame, old_mark, new_mark=None, time_col: str = "_file_modified_at") -> DataFrame:
    """Rows of files modified strictly after ``old_mark`` and, if given, at or before ``new_mark``.

    Both bounds may be columns, microseconds or ``datetime`` values; a file with an older time is never
    read again, whatever its rows.
    """
    t = F.col(time_col)
    cond = t > instant(old_mark)
    if new_mark is not None:
        cond = cond & (t <= instant(new_mark))
    return files.filter(cond)

