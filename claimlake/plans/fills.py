"""Loads of pharmacy fills: cleansing to silver, incremental landing and replays.

Silver is always rebuilt from all of bronze and overwritten, never appended, so a
rerun gives the same clean and quarantine tables; only landing is incremental.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.operators import cleanse as C
from claimlake.operators import marks as M
from claimlake.operators.dedupe import repeated_keys
from claimlake.plans import runs
from claimlake.schemas import CLEAN_FILL_SCHEMA, RAW_FILL_SCHEMA
from claimlake.session import stored
from claimlake.sinks.tables import Lake

BRONZE_FILLS = "fact_fills_raw"
# Clean and quarantined claims, one table partitioned by ``quarantined``: its
# ``quarantined=false`` folder is the clean fills table, ``quarantined=true`` the quarantine.
FLAGGED_FILLS = "fact_fills"
# Up to so many resubmitted claims are looked up by every executor (about 100 MB); with more, all claims are shuffled.
MOST_LOOKED_UP = 4_000_000


@dataclass
class CleanseCounts:
    raw_rows: int
    distinct_fills: int
    clean_rows: int
    quarantined_rows: int


def cleanse_to_silver(lake: Lake, bronze: DataFrame, drugs: DataFrame, prescribers: DataFrame) -> CleanseCounts:
    """Cleanse all of bronze and overwrite the clean and quarantine tables.

    Both tables come from one pass and one write: the flagged claims are written
    partitioned by ``quarantined``, and the clean and quarantine tables are its two
    partition folders.  Nothing is cached, so the data is never held twice, and both
    tables are replaced together once all rows are written (never an append).  The counts are
    those in the footers of the stored files, so tasks that Spark ran twice don't matter.
    Claims are mostly submitted once, so the resubmitted ones are found first, and only they are shuffled.
    """
    known = stored(C.distinct_keys(prescribers, "prescriber_id"))
    repeated = stored(repeated_keys(bronze, ["fill_id"]))
    flagged = C.cleanse(
        bronze, drugs, known, unique_prescribers=True, repeated=repeated if repeated.count() <= MOST_LOOKED_UP else None
    )
    lake.overwrite(flagged, "silver", FLAGGED_FILLS, partition_by=["quarantined"])
    clean_rows, quarantined_rows = read_clean(lake).count(), read_quarantine(lake).count()
    return CleanseCounts(bronze.count(), clean_rows + quarantined_rows, clean_rows, quarantined_rows)


def _flagged_part(lake: Lake, quarantined: bool) -> DataFrame:
    path = f"{lake.location('silver', FLAGGED_FILLS)}/quarantined={str(quarantined).lower()}"
    return lake.read_path(path, CLEAN_FILL_SCHEMA)


def read_clean(lake: Lake) -> DataFrame:
    """The clean fills table (claims with a known prescriber)."""
    return _flagged_part(lake, False)


def read_quarantine(lake: Lake) -> DataFrame:
    """The quarantine table (claims whose prescriber is null or unknown)."""
    return _flagged_part(lake, True)


def read_bronze(lake: Lake) -> DataFrame:
    return lake.read("bronze", BRONZE_FILLS, RAW_FILL_SCHEMA)


def cleanse_fills_load(
    lake: Lake,
    drugs: DataFrame,
    prescribers: DataFrame,
    pipeline_name: str = "cleanse_fills",
    raw: DataFrame | None = None,
) -> CleanseCounts:
    """Rebuild silver fills from ``raw`` claims, or else from the bronze table, and log the run."""
    with runs.logged_run(lake, pipeline_name, "fills") as run:
        counts = cleanse_to_silver(lake, read_bronze(lake) if raw is None else raw, drugs, prescribers)
        run.rows_processed = counts.clean_rows
        runs.record_counts(lake, run.run_id, pipeline_name, "fills", asdict(counts))
    return counts


@dataclass
class LandingResult:
    entity_name: str
    old_mark: _dt.datetime
    new_mark: _dt.datetime
    files_landed: int
    rows_landed: int
    distinct_fills: int
    rows_clean: int
    rows_quarantined: int
    status: str

    def as_row(self) -> dict:
        return asdict(self)


def land_new_files(lake: Lake, landing: DataFrame, old_mark, upper_mark=None) -> tuple[int, int, Column]:
    """Append to bronze the rows of files modified after ``old_mark`` (and up to ``upper_mark``).

    ``landing`` holds landed rows with ``_source_file`` and ``_file_modified_at``.  Files
    already in bronze are skipped, so a retry after a failure before the mark moved
    lands nothing twice.  Returns (files, rows, newest file time) of all that bronze now
    holds beyond the old mark, so a retry reports and marks what the failed run had landed.
    The time stays a column of microseconds, untouched by the time zone of this process.
    """
    candidates = M.files_between(landing, old_mark, upper_mark)
    # Only files newer than the mark can have been landed by an unfinished earlier run;
    # the time filter lets the bronze scan skip everything older.
    already = M.files_between(read_bronze(lake), old_mark, upper_mark).select("_source_file").distinct()
    # Rows are compared with the landed files only if an earlier run landed some of the files but not all.
    to_land = candidates
    if not already.isEmpty():
        to_land = candidates.join(already, "_source_file", "left_anti")
        if candidates.select("_source_file").distinct().join(already, "_source_file", "left_anti").isEmpty():
            to_land = None
    if to_land is not None:
        lake.append(to_land.select(*RAW_FILL_SCHEMA.fieldNames()), "bronze", BRONZE_FILLS)
    summary = (
        M.files_between(read_bronze(lake), old_mark, upper_mark)
        .groupBy("_source_file")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("_file_modified_at").alias("mtime"))
        .agg(F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"), F.unix_micros(F.max("mtime")).alias("newest"))
        .collect()[0]
    )
    return int(summary["files"]), int(summary["rows"] or 0), F.timestamp_micros(F.lit(summary["newest"]).cast("bigint"))


def incremental_fills_load(
    lake: Lake,
    landing: DataFrame,
    drugs: DataFrame,
    prescribers: DataFrame,
    entity: str = "fills",
    upper_mark=None,
    pipeline_name: str = "fills_incremental",
    then: Callable[[Lake], None] | None = None,
) -> LandingResult:
    """Land new fill files, rebuild clean and quarantine from all of bronze, then move the mark.

    ``then`` may rebuild further tables from the new ones, in the lake that it is given.  All
    of them become current together once it has succeeded.

    The mark moves only after a successful load, to the later of the old mark and the
    newest file in bronze; a run-log row is appended on success or failure.
    """
    with runs.logged_run(lake, pipeline_name, entity) as run:
        old = runs.current_mark_value(lake, entity)
        files, rows, newest = land_new_files(lake, landing, old, upper_mark)
        with lake.together() as new:
            counts = cleanse_to_silver(new, read_bronze(new), drugs, prescribers)
            if then:
                then(new)
        runs.advance_mark(lake, entity, newest)
        new_mark = runs.current_mark_value(lake, entity)
        run.rows_processed = counts.clean_rows
        runs.record_counts(
            lake, run.run_id, pipeline_name, entity, {"files_landed": files, "rows_landed": rows, **asdict(counts)}
        )
    return LandingResult(
        entity, old, new_mark, files, rows, counts.distinct_fills, counts.clean_rows, counts.quarantined_rows, "succeeded"
    )
