"""Reads, retries and failures: nothing is lost, and no error passes for an empty table."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from claimlake.operators import labels as L
from claimlake.plans import entities as E
from claimlake.plans import fills as P
from claimlake.plans import runs
from claimlake.schemas import EVENT_COLUMNS
from claimlake.sinks.tables import Lake
from claimlake.sources.tables import TableFolder
from claimlake.streaming import events as SE


def test_tables_on_another_file_system_read_back(spark, scratch):
    os.makedirs(f"{scratch}/mounted", exist_ok=True)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("fs.viewfs.mounttable.lake.link./data", f"file://{scratch}/mounted")
    lake = Lake(spark, "viewfs://lake/data")
    assert lake.read("silver", "numbers", "id bigint").count() == 0
    lake.overwrite(spark.range(5), "silver", "numbers")
    assert lake.read("silver", "numbers", "id bigint").count() == 5


def test_an_unreadable_table_is_no_empty_table(spark, scratch):
    lake = Lake(spark, f"{scratch}/unreadable")
    os.makedirs(lake.path("silver", "numbers"))
    with pytest.raises(AnalysisException):
        lake.read("silver", "numbers", "id bigint")


def test_a_retry_after_landing_moves_the_mark_and_counts_the_landed_rows(spark, scratch, tiny_tables):
    t = TableFolder(spark, tiny_tables)
    landing = t.read("fills_raw")
    lake = Lake(spark, f"{scratch}/retry-after-landing")
    P.land_new_files(lake, landing, runs.current_mark_value(lake, "fills"))  # the run that failed after this step
    result = P.incremental_fills_load(lake, landing, t.read("formulary_drugs"), t.read("prescriber_roster"))
    newest = landing.agg(F.max("_file_modified_at")).first()[0]
    assert result.new_mark == newest == runs.current_mark_value(lake, "fills")
    assert result.rows_landed == landing.count() == P.read_bronze(lake).count()


def _page(skip, total, body=None):
    records = [{"id": str(i)} for i in range(skip, min(skip + 100, total))]
    whole = json.dumps({"meta": {"results": {"skip": skip, "limit": 100, "total": total}}, "results": records})
    return (skip // 100, skip, 100, dt.datetime(2025, 1, 1), 200, whole if body is None else body(whole))


PAGES = "fetch_id bigint, request_skip int, request_limit int, fetched_at timestamp, http_status int, body string"


def test_a_cut_off_page_fails_the_scan_and_no_cap_is_the_default(spark):
    whole = spark.createDataFrame([_page(s, 5300) for s in range(0, 5300, 100)], PAGES)
    assert L.scan_pages(whole).count() == 5300
    assert L.scan_pages(whole, max_records=250).count() == 250
    # The second page is cut off on purpose.
    broken = spark.createDataFrame([_page(0, 300), _page(100, 300, lambda b: b[:400]), _page(200, 300)], PAGES)
    with pytest.raises(L.PageFetchError):
        L.scan_pages(broken)


def test_run_log_takes_large_counts_and_unknown_routes_are_logged(spark, scratch, tiny_tables):
    lake = Lake(spark, f"{scratch}/log")
    runs.log_run(lake, "r", "job", "big", "succeeded", 3_000_000_000)
    t = TableFolder(spark, tiny_tables)
    config = t.read("entity_config").withColumn("load_type", F.lit("carrier pigeon")).withColumn("is_active", F.lit("true"))
    with pytest.raises(E.UnknownRouteError):
        E.load_entities(lake, config, E.Sources(t.read, t.read("patient_snapshots"), lambda: None, t.read("label_pages")))
    log = {r.entity_name: r for r in runs.read_run_log(lake).collect()}
    assert log["big"].rows_processed == 3_000_000_000
    assert {r.status for n, r in log.items() if n != "big"} == {"failed"} and len(log) == 1 + config.count()


def test_a_backlog_in_many_files_loses_no_event(spark, scratch):
    rows = spark.range(1200).select(
        F.concat(F.lit("e"), F.col("id") % 1000).alias("event_id"),
        F.lit("claim_adjudicated").alias("event_type"), F.lit("f").alias("fill_id"), F.lit("p").alias("pharmacy_id"),
        F.lit("APPROVED").alias("status"),
        F.timestamp_seconds(1_735_689_600 + (F.col("id") % 1000) * 7200).alias("event_timestamp"),  # over 80 days
        F.col("id").alias("event_seq"),
    )
    bronze = f"{scratch}/backlog/bronze"
    rows.repartition(12).write.parquet(bronze)
    for part in os.listdir(bronze)[:6]:
        os.utime(f"{bronze}/{part}", (1_600_000_000, 1_600_000_000))  # files with an old time count too
    events = SE.stream_of_table(spark, bronze, rows.schema)
    SE.sort_events(events, f"{scratch}/backlog/silver", f"{scratch}/backlog/state")
    silver = SE.EventTable(spark, f"{scratch}/backlog/silver").events()
    assert silver.columns == EVENT_COLUMNS
    assert silver.count() == silver.select("event_id").distinct().count() == 1000


def test_a_lasting_lake_lands_only_new_files_and_serves_reports(spark, scratch, tiny_tables):
    from claimlake.jobs import common, fills, gold

    spark.conf.set(common.LASTING_LAKE_CONF, f"{scratch}/lasting")
    try:
        first, second = (fills.incremental_load(spark, tiny_tables).first() for _ in range(2))
        assert first.files_landed > 0 and second.files_landed == second.rows_landed == 0
        assert second.old_mark == second.new_mark == first.new_mark and second.rows_clean == first.rows_clean
        gold.build_star_schema(spark, tiny_tables)
        report = gold.fills_by_drug_class(spark, tiny_tables)
        assert all("fact_pharmacy_fills" in f for f in report.inputFiles())
        stored = report.collect()
    finally:
        spark.conf.unset(common.LASTING_LAKE_CONF)
    key = lambda r: str(r.drug_class)
    assert sorted(stored, key=key) == sorted(gold.fills_by_drug_class(spark, tiny_tables).collect(), key=key)


def test_reject_model_ranks_held_out_claims(spark, scratch, small_tables):
    from claimlake.jobs.common import gold_fact
    from claimlake.operators import model as MD

    t = TableFolder(spark, small_tables)
    run = MD.train_and_score(MD.training_rows(gold_fact(t), t.read("health_plans")), f"{scratch}/reject-model")
    assert run.auc >= 0.62


def test_a_changed_csv_header_and_a_missing_formulary_fail_the_load(spark, scratch, tiny_tables):
    from claimlake.sources.files import read_fill_csv

    t = TableFolder(spark, tiny_tables)
    os.makedirs(f"{scratch}/csv")
    with open(f"{scratch}/csv/fills.csv", "w") as f:
        f.write("claim,patient\n1,2\n")  # a made-up file with another header
    with pytest.raises(Exception):
        read_fill_csv(spark, f"{scratch}/csv").collect()
    lake = Lake(spark, f"{scratch}/no-formulary")
    with pytest.raises(AnalysisException):
        P.cleanse_fills_load(lake, TableFolder(spark, f"{scratch}/csv").read("formulary_drugs"), t.read("prescriber_roster"))
