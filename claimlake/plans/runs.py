"""Run records: the typed run log and the mark table of incremental loads."""

from __future__ import annotations

import datetime as _dt
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake import functions as CF
from claimlake.operators import marks as M
from claimlake.schemas import LOAD_COUNTS_SCHEMA, MARK_SCHEMA, RUN_LOG_SCHEMA
from claimlake.session import new_run_id
from claimlake.sinks.tables import Lake

RUN_LOG = "pipeline_run_log"
MARKS = "load_marks"
COUNTS = "load_counts"


def log_run(
    lake: Lake,
    run_id: str,
    pipeline_name: str,
    entity_name: str,
    status: str,
    rows_processed: int | None,
    error_message: str | None = None,
) -> None:
    """Append one typed row to the run log, creating the log on first use.

    Values are passed as typed data, never spliced into SQL text, so quotes in an error
    message are stored as given.
    """
    spark = lake.spark
    row = [(run_id, pipeline_name, entity_name, status, rows_processed, error_message, None)]
    df = spark.createDataFrame(row, RUN_LOG_SCHEMA).withColumn("run_timestamp", F.current_timestamp())
    lake.append(df, "ops", RUN_LOG)


def read_run_log(lake: Lake) -> DataFrame:
    return lake.read("ops", RUN_LOG, RUN_LOG_SCHEMA)


class RunContext:
    """What a running load reports: its rows processed (set by the load)."""

    def __init__(self, run_id: str):
        self.run_id = run_id
        self.rows_processed: int | None = None


@contextmanager
def logged_run(lake: Lake, pipeline_name: str, entity_name: str, run_id: str | None = None):
    """Run a load and append a run-log row on success or failure.

    On failure the real error text is logged and the error re-raised.
    """
    ctx = RunContext(run_id or new_run_id())
    try:
        yield ctx
    except Exception as exc:
        log_run(lake, ctx.run_id, pipeline_name, entity_name, "failed", ctx.rows_processed, f"{type(exc).__name__}: {exc}")
        raise
    log_run(lake, ctx.run_id, pipeline_name, entity_name, "succeeded", ctx.rows_processed, None)


def record_counts(lake: Lake, run_id: str, job: str, subject: str, counts: dict[str, int]) -> None:
    """Append the counts a load measured (one typed row per metric) to the counts table."""
    record_count_rows(lake, run_id, job, [(subject, metric, value) for metric, value in counts.items()])


def record_count_rows(lake: Lake, run_id: str, job: str, rows_in: list[tuple[str, str, int]]) -> None:
    """Append ``(subject, metric, value)`` counts of one run in a single write."""
    rows = [(run_id, job, subject, metric, int(value), None) for subject, metric, value in rows_in]
    df = lake.spark.createDataFrame(rows, LOAD_COUNTS_SCHEMA).withColumn("recorded_at", F.current_timestamp())
    lake.append(df, "ops", COUNTS)


def read_counts(lake: Lake) -> DataFrame:
    return lake.read("ops", COUNTS, LOAD_COUNTS_SCHEMA)


def read_marks(lake: Lake) -> DataFrame:
    return lake.read("ops", MARKS, MARK_SCHEMA)


def seed_marks(lake: Lake, marks: DataFrame) -> None:
    """Start the mark table from existing mark rows."""
    lake.append(marks.select(*MARK_SCHEMA.fieldNames()), "ops", MARKS)


def current_mark_value(lake: Lake, entity: str) -> _dt.datetime:
    """The entity's current mark in UTC (the seed when it has none): one aggregate row."""
    return CF.utc(M.current_mark(read_marks(lake), entity).select(F.unix_micros("last_watermark_utc")).first()[0])


def advance_mark(lake: Lake, entity: str, new_value: Column | _dt.datetime | int, succeeded: bool = True) -> bool:
    """Record a new mark for an entity after a load; nothing is recorded for a failed load.

    The appended value is the greater of the current mark and ``new_value``, so the mark
    never moves backwards; the table is only appended to.  Returns whether a row was added.
    """
    if not succeeded:
        return False
    current = M.current_mark(read_marks(lake), entity)
    later = current.select(F.unix_micros(F.greatest("last_watermark_utc", CF.instant(new_value)))).first()[0]
    row = lake.spark.range(1).select(
        F.lit(entity).alias("entity_name"), CF.instant(later).alias("last_watermark_utc"), F.current_timestamp().alias("recorded_at")
    )
    lake.append(row, "ops", MARKS)
    return True
