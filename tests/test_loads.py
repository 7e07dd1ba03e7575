"""Loads: file marks, incremental landing, replays, entity routes and the run log."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimlake.jobs.common import source
from claimlake.operators import marks as M
from claimlake.plans import entities as E
from claimlake.plans import fills as P
from claimlake.plans import runs
from claimlake.schemas import MARK_SCHEMA
from claimlake.sinks.tables import Lake

SEED = dt.datetime(1900, 1, 1)


def test_mark_never_moves_backwards_and_failures_record_nothing(spark, scratch):
    lake = Lake(spark, f"{scratch}/marks")
    assert runs.current_mark_value(lake, "fills") == SEED
    runs.advance_mark(lake, "fills", dt.datetime(2024, 5, 1))
    runs.advance_mark(lake, "fills", dt.datetime(2024, 3, 1))
    runs.advance_mark(lake, "fills", dt.datetime(2030, 1, 1), succeeded=False)
    assert runs.current_mark_value(lake, "fills") == dt.datetime(2024, 5, 1)
    assert runs.read_marks(lake).count() == 2


def test_high_water_mark_ignores_clock_and_keeps_old_mark_without_files(spark):
    marks = spark.createDataFrame(
        [("fills", dt.datetime(2024, 6, 1), SEED), ("fills", dt.datetime(2024, 5, 1), SEED), ("events", SEED, SEED)],
        MARK_SCHEMA,
    )
    newest = spark.createDataFrame([("fills", dt.datetime(2024, 4, 1))], "entity_name string, newest_file timestamp")
    got = {r.entity_name: (r.old_mark, r.new_mark) for r in M.high_water_marks(marks, newest).collect()}
    assert got == {"fills": (dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 1)), "events": (SEED, SEED)}


def test_files_between_bounds_are_exclusive_then_inclusive(spark):
    files = spark.createDataFrame(
        [("a", dt.datetime(2024, 1, 1)), ("b", dt.datetime(2024, 2, 1)), ("c", dt.datetime(2024, 3, 1))],
        "_source_file string, _file_modified_at timestamp",
    )
    got = [r._source_file for r in M.files_between(files, dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)).collect()]
    assert got == ["b"]


def test_batch_replay_ends_equal_to_full_cleanse(spark, tiny_tables):
    from claimlake.jobs.fills import batch_replay
    from claimlake.jobs.common import flagged_fills

    rows = batch_replay(spark, tiny_tables).orderBy("run_no").collect()
    flagged = flagged_fills(source(spark, tiny_tables))
    clean = flagged.filter(~F.col("quarantined")).count()
    quarantined = flagged.filter(F.col("quarantined")).count()
    assert rows[-1].window_end is None
    assert (rows[-1].clean_total, rows[-1].quarantined_total) == (clean, quarantined)
    raw = spark.read.parquet(f"{tiny_tables}/fills_raw.parquet")
    assert sum(r.rows_landed for r in rows) == raw.count()
    assert sum(r.files_landed for r in rows) == raw.select("_source_file").distinct().count()


def test_incremental_retry_lands_nothing_twice(spark, scratch, tiny_tables):
    t = source(spark, tiny_tables)
    lake = Lake(spark, f"{scratch}/retry")
    landing = t.read("fills_raw")
    files, rows, _ = P.land_new_files(lake, landing, SEED)
    # A retry before the mark moved: the same files are offered again.
    again = P.land_new_files(lake, landing, SEED)
    assert again[:2] == (files, rows)  # what bronze holds beyond the mark, landed once
    assert P.read_bronze(lake).count() == rows == landing.count()
    result = P.incremental_fills_load(lake, landing, t.read("formulary_drugs"), t.read("prescriber_roster"))
    assert result.files_landed == files and result.rows_clean + result.rows_quarantined == result.distinct_fills


def test_a_retry_writes_no_landed_file_again(spark, scratch, tiny_tables):
    lake, landing = Lake(spark, f"{scratch}/retry-files"), source(spark, tiny_tables).read("fills_raw")
    half = landing.filter(F.crc32("_source_file") % 2 == 0)
    P.land_new_files(lake, half, SEED)
    files = P.read_bronze(lake).inputFiles()
    P.land_new_files(lake, half, SEED)
    assert P.read_bronze(lake).inputFiles() == files
    P.land_new_files(lake, landing, SEED)  # an earlier run landed only some of these
    assert P.read_bronze(lake).count() == landing.count()


def test_failed_load_logs_real_error_and_keeps_mark(spark, scratch, tiny_tables):
    t = source(spark, tiny_tables)
    lake = Lake(spark, f"{scratch}/failure")
    bad_drugs = t.read("formulary_drugs").drop("ndc")
    with pytest.raises(Exception):
        P.incremental_fills_load(lake, t.read("fills_raw"), bad_drugs, t.read("prescriber_roster"))
    log = runs.read_run_log(lake).collect()
    assert [r.status for r in log] == ["failed"] and "ndc" in log[0].error_message
    assert runs.read_marks(lake).count() == 0


def test_run_log_keeps_quotes_as_given(spark, scratch):
    lake = Lake(spark, f"{scratch}/runlog")
    message = "it's \"broken\"; DROP TABLE x; --"  # made-up error text for the test
    runs.log_run(lake, "r1", "p", "e", "failed", None, message)
    runs.log_run(lake, "r2", "p", "e", "succeeded", 5)
    got = sorted((r.run_id, r.error_message, r.rows_processed) for r in runs.read_run_log(lake).collect())
    assert got == [("r1", message, None), ("r2", None, 5)]


def test_entity_activity_spellings_and_unknown_route(spark, scratch, tiny_tables):
    t = source(spark, tiny_tables)
    config = t.read("entity_config")
    got = {r.entity_name: r.active for r in E.routed(config).collect()}
    assert got["prescribers"] is True and got["fills"] is False and got["pos_events"] is False
    bad = config.withColumn("load_type", F.when(F.col("entity_name") == "plans", "mystery").otherwise(F.col("load_type")))
    lake = Lake(spark, f"{scratch}/entities-bad")
    sources = E.Sources(t.read, t.read("patient_snapshots"), lambda: t.read("formulary_drugs"), t.read("label_pages"))
    with pytest.raises(E.UnknownRouteError):
        E.load_entities(lake, bad, sources)


def test_load_entities_writes_one_table_per_active_entity(spark, tiny_tables):
    from claimlake.jobs.labels import entity_loads

    rows = {r.entity_name: r for r in entity_loads(spark, tiny_tables).collect()}
    assert rows["fills"].status == "skipped" and rows["fills"].rows_written is None
    roster = spark.read.parquet(f"{tiny_tables}/prescriber_roster.parquet")
    assert rows["prescribers"].rows_written == roster.select("prescriber_id").distinct().count()
    assert rows["drugs"].route == "shortcut_shortcut" and rows["drugs"].status == "loaded"


def test_stamp_ingestion_uses_given_time_or_clock(spark):
    from claimlake.operators.cleanse import stamp_ingestion

    df = spark.createDataFrame([(1,), (2,)], "x int")
    fixed = {r._ingested_at for r in stamp_ingestion(df, dt.datetime(2025, 6, 1)).collect()}
    assert fixed == {dt.datetime(2025, 6, 1)}
    clocked = {r._ingested_at for r in stamp_ingestion(df).collect()}
    assert len(clocked) == 1 and next(iter(clocked)) > dt.datetime(2020, 1, 1)


def test_counts_are_recorded_per_metric(spark, scratch):
    lake = Lake(spark, f"{scratch}/counts")
    runs.record_counts(lake, "r1", "prescriber_snapshot_load", "prescribers", {"raw_rows": 81, "deduplicated_rows": 80})
    got = {(r.metric, r.value) for r in runs.read_counts(lake).collect()}
    assert got == {("raw_rows", 81), ("deduplicated_rows", 80)}
