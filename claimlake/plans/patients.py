"""Type 2 patient history, loaded extract by extract.

Each full extract is applied in time order.  It writes a new version folder with the open
rows of all patients and the rows that it closed; rows closed earlier stay where they are
and are never written again.  The folder becomes current only when its pointer row is
committed, so a failure never leaves a half-applied history and no row is overwritten
while it is being read.  Extract times are the only values brought to the driver (a handful per
load); all rows stay on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimlake import functions as CF
from claimlake.operators import history as H
from claimlake.plans import runs
from claimlake.schemas import HISTORY_SCHEMA, PATIENT_COLUMNS, PATIENT_TRACKED_COLUMNS
from claimlake.sinks.tables import Lake

HISTORY_TABLE = "dim_patients_scd2"

# Order that picks the surviving row when an extract repeats a patient.
PATIENT_TIE_ORDER = ["plan_id", "state", "first_name", "last_name", "date_of_birth", "gender"]


class LateExtractError(RuntimeError):
    """An extract arrived after a later one had been applied."""


@dataclass
class ExtractResult:
    as_of: int
    changed: int
    new: int
    unchanged: int
    applied: bool


def extract_rows(snapshots: DataFrame, as_of: int, time_col: str = "snapshot_at") -> DataFrame:
    """The patient rows of the extract taken at ``as_of``, repeats collapsed to one row per patient."""
    rows = snapshots.filter(F.col(time_col) == CF.instant(as_of))
    return H.collapse_extract(rows, "patient_id", PATIENT_COLUMNS, PATIENT_TIE_ORDER)


def extract_times(snapshots: DataFrame, time_col: str = "snapshot_at") -> list[int]:
    """Distinct extract times in microseconds since 1970 (UTC), oldest first (one value per extract)."""
    return [r[0] for r in snapshots.select(F.unix_micros(time_col).alias("t")).distinct().orderBy("t").collect()]


def read_history(lake: Lake) -> DataFrame:
    """The current committed history (empty before the first extract).

    Open rows come from the latest version, closed rows from every version of its series.
    """
    current = lake.current_version("silver", HISTORY_TABLE)
    if current is None:
        return lake.spark.createDataFrame([], HISTORY_SCHEMA)
    series, latest = current.path.rsplit("/version=", 1)
    stored = lake.spark.read.schema(f"{HISTORY_SCHEMA.toDDL()}, version STRING").option("basePath", series)
    rows = stored.parquet(*[v.path for v in lake.versions("silver", HISTORY_TABLE) if v.path.startswith(f"{series}/")])
    return rows.where(~F.col("is_current") | (F.col("version") == latest)).select(HISTORY_SCHEMA.names)


def initial_history(lake: Lake, extract: DataFrame, as_of: int) -> ExtractResult:
    """Create the history from one extract, replacing any previous one."""
    as_of = as_of if isinstance(as_of, int) else CF.micros(as_of)
    rows = H.initial_load(extract, CF.instant(as_of), PATIENT_TRACKED_COLUMNS)
    obs = Observation("initial")
    rows = rows.observe(obs, F.count(F.lit(1)).alias("rows"))
    lake.commit_version(rows, "silver", HISTORY_TABLE, as_of, partition_by=["is_current"])
    return ExtractResult(as_of, 0, int(obs.get.get("rows", 0)), 0, True)


def apply_one(lake: Lake, extract: DataFrame, as_of: int, stage_name: str) -> ExtractResult:
    """Apply one extract to the stored history via staging; replays change nothing.

    An extract older than the history that was never applied cannot be fitted in any more
    and raises :class:`LateExtractError`.
    """
    as_of = as_of if isinstance(as_of, int) else CF.micros(as_of)
    current = lake.current_version("silver", HISTORY_TABLE)
    if current is None:
        return initial_history(lake, extract, as_of)
    if current.as_of is not None and as_of < current.as_of:
        if as_of not in {v.as_of for v in lake.versions("silver", HISTORY_TABLE)}:
            raise LateExtractError(
                f"extract of {CF.utc(as_of)} was never applied, and the history already stands at {CF.utc(current.as_of)}"
            )
        return ExtractResult(as_of, 0, 0, 0, False)
    still_open = H.current_rows(read_history(lake))
    obs = Observation(f"apply-{stage_name}")
    nxt = H.apply_extract(still_open, extract, CF.instant(as_of), "patient_id", PATIENT_TRACKED_COLUMNS, observation=obs)
    lake.commit_version(nxt, "silver", HISTORY_TABLE, as_of, after=current.path, partition_by=["is_current"])
    m = obs.get
    return ExtractResult(as_of, int(m.get(H.CHANGED, 0)), int(m.get(H.NEW, 0)), int(m.get(H.UNCHANGED, 0)), True)


def load_history(lake: Lake, snapshots: DataFrame, time_col: str = "snapshot_at") -> list[ExtractResult]:
    """Apply every extract in time order, writing the history after each one.

    The changed, new and unchanged counts of each applied extract are recorded in the
    load counts table (one write at the end of the load).
    """
    results = []
    for i, as_of in enumerate(extract_times(snapshots, time_col)):
        results.append(apply_one(lake, extract_rows(snapshots, as_of, time_col), as_of, f"extract-{i:04d}"))
    counts = [
        (str(CF.utc(r.as_of)), metric, value)
        for r in results
        if r.applied
        for metric, value in (("changed", r.changed), ("new", r.new), ("unchanged", r.unchanged))
    ]
    if counts:
        runs.record_count_rows(lake, runs.new_run_id(), "patient_history_load", counts)
    return results


def history_in_one_pass(snapshots: DataFrame, time_col: str = "snapshot_at") -> DataFrame:
    """The same history as :func:`load_history`, computed in one shuffle without writes."""
    return H.history_from_extracts(
        snapshots, "patient_id", time_col, PATIENT_COLUMNS, PATIENT_TRACKED_COLUMNS, tie_order=PATIENT_TIE_ORDER
    )


def masked(patients: DataFrame) -> DataFrame:
    """Patient rows for readers who may not see personal data.

    Names keep their first character followed by a fixed mask, dates of birth become a
    fixed date; nulls stay null.
    """
    return patients.select(
        "patient_id",
        CF.mask_name("first_name").alias("first_name"),
        CF.mask_name("last_name").alias("last_name"),
        CF.mask_date("date_of_birth").alias("date_of_birth"),
        "gender",
        "state",
        "plan_id",
    )


def publish_masked_view(spark: SparkSession, patients: DataFrame, view_name: str = "patients_masked") -> DataFrame:
    """Register masked patient rows as a view of this session and return it; the unmasked rows are left as they are."""
    masked(patients).createOrReplaceTempView(view_name)
    return spark.table(view_name)
