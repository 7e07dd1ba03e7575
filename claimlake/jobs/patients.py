"""Jobs over patient extracts: type 2 history, latest rows, fingerprints and masking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake import functions as CF
from claimlake.jobs.common import new_lake, source
from claimlake.operators import history as H
from claimlake.operators.dedupe import latest_per_key
from claimlake.plans import patients as PP
from claimlake.schemas import PATIENT_COLUMNS, PATIENT_TRACKED_COLUMNS


def _extract(spark: SparkSession, tables_dir: str, nth: int):
    t = source(spark, tables_dir)
    snaps = t.read("patient_snapshots")
    times = PP.extract_times(snaps)
    return snaps, times[nth] if len(times) > nth else None


def initial_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version one of each patient from the earliest extract, written as the new history."""
    snaps, as_of = _extract(spark, tables_dir, 0)
    lake = new_lake(spark, "scd2_initial_load")
    if as_of is not None:
        PP.initial_history(lake, PP.extract_rows(snaps, as_of), as_of)
    return PP.read_history(lake)


def apply_second_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history after applying the second extract to the initial load (via staging)."""
    snaps, first = _extract(spark, tables_dir, 0)
    _, second = _extract(spark, tables_dir, 1)
    lake = new_lake(spark, "scd2_apply")
    if first is not None:
        PP.initial_history(lake, PP.extract_rows(snaps, first), first)
    if second is not None:
        PP.apply_one(lake, PP.extract_rows(snaps, second), second, "extract-0001")
    return PP.read_history(lake)


def classify_second_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient of the second extract classified as new, changed or unchanged."""
    snaps, first = _extract(spark, tables_dir, 0)
    _, second = _extract(spark, tables_dir, 1)
    if second is None:
        return spark.createDataFrame([], "patient_id string, class string")
    current = H.initial_load(PP.extract_rows(snaps, first), CF.instant(first), PATIENT_TRACKED_COLUMNS)
    incoming = H.add_row_hash(PP.extract_rows(snaps, second), PATIENT_TRACKED_COLUMNS)
    return H.classify_changes(incoming, current, "patient_id").select("patient_id", "class")


def history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every extract in time order, writing the history after each; returns it."""
    t = source(spark, tables_dir)
    lake = new_lake(spark, "patient_history_load")
    PP.load_history(lake, t.read("patient_snapshots"))
    return PP.read_history(lake)


def current_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of each patient."""
    t = source(spark, tables_dir)
    return H.current_rows(PP.history_in_one_pass(t.read("patient_snapshots")))


def latest_patient_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's row from the most recent extract holding them."""
    t = source(spark, tables_dir)
    snaps = t.read("patient_snapshots")
    ties = [F.col(c).asc_nulls_last() for c in PP.PATIENT_TIE_ORDER]
    return latest_per_key(snaps.select(*PATIENT_COLUMNS, "snapshot_at"), ["patient_id"], "snapshot_at", ties)


def tracked_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct (plan, state) pair with its default SHA-256 fingerprint."""
    t = source(spark, tables_dir)
    pairs = t.read("patient_snapshots", PATIENT_TRACKED_COLUMNS).distinct()
    return pairs.withColumn("_row_hash", CF.row_hash(*PATIENT_TRACKED_COLUMNS))


def masked_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest extract's patient rows published through a masking view."""
    t = source(spark, tables_dir)
    snaps = t.read("patient_snapshots")
    latest = CF.instant(snaps.agg(F.unix_micros(F.max("snapshot_at"))).first()[0])
    lake = new_lake(spark, "masked_patient_view")
    lake.overwrite(snaps.filter(F.col("snapshot_at") == latest).select(*PATIENT_COLUMNS), "silver", "patients")
    return PP.publish_masked_view(spark, lake.read("silver", "patients"))
