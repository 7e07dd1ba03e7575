"""A lake that lasts: tables switch whole and together, refreshes build on each other, names outlive sessions."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from claimlake.jobs import common, gold, lake as JL
from claimlake.plans import fills as P
from claimlake.plans import patients as PP
from claimlake.plans import refresh as R
from claimlake.plans import reports, runs
from claimlake.sinks import catalog
from claimlake.sinks.tables import Lake
from tests.conftest import normalized_rows


def broken(df, column):
    """``df`` that fails in the middle of a write."""
    return df.withColumn(column, F.when(F.rand() < 0.9, F.col(column)).otherwise(F.raise_error(F.lit("broken on purpose"))))


def test_a_write_that_fails_leaves_the_old_table(spark, scratch):
    lake = Lake(spark, f"{scratch}/broken-write")
    with pytest.raises(Exception, match="broken on purpose"):
        lake.overwrite(broken(spark.range(1000), "id"), "silver", "numbers")
    assert lake.read("silver", "numbers", "id bigint").count() == 0
    lake.overwrite(spark.range(5), "silver", "numbers")
    with pytest.raises(Exception, match="broken on purpose"):
        lake.overwrite(broken(spark.range(1000), "id"), "silver", "numbers")
    assert lake.read("silver", "numbers").count() == Lake(spark, lake.root).read("silver", "numbers").count() == 5


def test_tables_change_together_or_not_at_all(spark, scratch):
    lake = Lake(spark, f"{scratch}/together")
    with lake.together() as new:
        new.overwrite(spark.range(1), "silver", "a")
        new.overwrite(new.read("silver", "a"), "gold", "b")
        assert not Lake(spark, lake.root).exists("silver", "a")
    with pytest.raises(Exception, match="broken on purpose"), lake.together() as new:
        new.overwrite(spark.range(7), "silver", "a")
        assert new.read("silver", "a").count() == 7
        new.overwrite(broken(spark.range(1000), "id"), "gold", "b")
    for reader in (lake, Lake(spark, lake.root)):
        assert [reader.read(*name).count() for name in (("silver", "a"), ("gold", "b"))] == [1, 1]


def test_clean_fills_survive_a_failed_rerun(spark, scratch, tiny_tables):
    t = common.source(spark, tiny_tables)
    lake = Lake(spark, f"{scratch}/failed-rerun")
    counts = P.cleanse_fills_load(lake, t.read("formulary_drugs"), t.read("prescriber_roster"), raw=t.read("fills_raw"))
    with pytest.raises(Exception):
        P.cleanse_fills_load(lake, t.read("formulary_drugs"), t.read("prescriber_roster"), raw=broken(t.read("fills_raw"), "fill_id"))
    assert (P.read_clean(lake).count(), P.read_quarantine(lake).count()) == (counts.clean_rows, counts.quarantined_rows)
    assert counts.raw_rows == t.read("fills_raw").count()


def test_recovery_leaves_the_last_good_tables_and_then_completes(spark, tiny_tables):
    rows = {(r.run_no, r.table_name): (r.status, r.row_count, r.plan_paid) for r in JL.refresh_recovery(spark, tiny_tables).collect()}
    names = ["fact_fills", "fact_fills_quarantine", "fact_pharmacy_fills", "dim_date"]
    t = common.source(spark, tiny_tables)
    flagged, fact = common.flagged_fills(t), common.gold_fact(t)
    whole = [flagged.filter("NOT quarantined").count(), flagged.filter("quarantined").count(), fact.count(), gold.calendar_dimension(spark, tiny_tables).count()]
    assert [rows[3, n][1] for n in names] == whole
    assert [rows[k, "dim_date"][0] for k in (1, 2, 3)] == ["succeeded", "failed", "succeeded"]
    assert all(rows[1, n][1:] == rows[2, n][1:] for n in names) and rows[1, "fact_fills"][1] < whole[0]
    assert rows[3, "fact_fills"][2] == fact.agg(F.sum("plan_paid_amount")).first()[0] and rows[3, "dim_date"][2] is None


def test_refreshes_build_on_each_other_and_equal_one_load(spark, tiny_tables):
    rows = {(r.run_no, r.table_name): r for r in JL.refresh_cycle(spark, tiny_tables).collect()}
    assert len(rows) == 16
    for (run_no, name), r in rows.items():
        before = rows[1, name].row_count if run_no == 2 else 0
        assert r.row_count == before + r.inserted - r.deleted
    assert rows[2, "fact_pharmacy_fills"].inserted > 0 and rows[2, "dim_patient"].updated > 0
    assert rows[2, "dim_drug"].inserted == rows[2, "dim_drug"].updated == 0
    t = common.source(spark, tiny_tables)
    whole = {"fact_pharmacy_fills": common.gold_fact(t), "dim_patient": PP.history_in_one_pass(t.read("patient_snapshots"))}
    for name, expected in whole.items():  # read by name in a session that did not write them
        stored = spark.newSession().sql(f"SELECT * FROM {catalog.DATABASE}.{name}").select(*expected.columns)
        assert normalized_rows(stored.collect()) == normalized_rows(expected.collect())


def test_table_changes_count_keys(spark):
    old = spark.createDataFrame([(1, "a", None), (2, "b", 1), (3, "c", 1), (None, "n", 1)], "id int, x string, y int")
    new = spark.createDataFrame([(1, "a", None), (2, "b", None), (4, "d", 1), (None, "n", 1)], "id int, x string, y int")
    assert tuple(R.table_changes(old, new, ["id"]).first()) == (4, 1, 1, 1)
    assert tuple(R.table_changes(None, new, ["id"]).first()) == (4, 4, 0, 0)


def test_a_first_version_is_counted_without_moving_rows(spark):
    rows = spark.range(10).selectExpr("id", "IF(id < 5, 'a', NULL) AS x", "IF(id < 5, NULL, 'a') AS y")
    assert "SinglePartition" in (plan := R.table_changes(None, rows, ["id"])._jdf.queryExecution().toString())
    assert "hashpartitioning" not in plan
    swapped = rows.selectExpr("id", "y AS x", "x AS y")  # a null that changes its place is a change
    assert tuple(R.table_changes(rows, swapped, ["id"]).first()) == (10, 0, 10, 0)


def test_reports_come_from_stored_gold_and_run_again(spark, scratch, tiny_tables):
    summary = {r.report_name: (r.row_count, r.fills_covered) for r in JL.report_pack(spark, tiny_tables).collect()}
    fills = common.gold_fact(common.source(spark, tiny_tables)).count()
    assert set(summary) == set(reports.REPORTS)
    assert {summary[n][1] for n in ("generic_rate_by_class", "reject_rate", "fills_by_drug_class")} == {fills}
    by_name = spark.newSession().table(f"{catalog.DATABASE}.fills_by_drug_class")
    assert normalized_rows(by_name.collect()) == normalized_rows(gold.fills_by_drug_class(spark, tiny_tables).collect())
    # A lake that holds nothing but gold is enough to run a report again.
    lake = Lake(spark, f"{scratch}/gold-only")
    lake.overwrite(spark.table(f"{catalog.DATABASE}.fact_pharmacy_fills"), "gold", "fact_pharmacy_fills")
    assert reports.store_reports(lake, ["reject_rate"]).first().fills_covered == fills


def test_masked_claims_have_a_lasting_name_and_show_no_names(spark, tiny_tables):
    rows = JL.masked_claims(spark, tiny_tables)
    t = common.source(spark, tiny_tables)
    assert rows.count() == common.gold_fact(t).count()
    for name in ("first_name", "last_name"):
        assert rows.filter(~F.col(name).rlike("^.?XXXXXXX$")).count() == 0
    assert [r[0].isoformat() for r in rows.select("date_of_birth").dropna().distinct().collect()] == ["1900-01-01"]
    assert spark.newSession().table(f"{catalog.DATABASE}.claims_masked").count() == rows.count()


def test_a_name_moves_to_a_new_version_and_never_replaces_other_tables(spark, scratch):
    lake = Lake(spark, f"{scratch}/names")
    for count in (3, 5):
        lake.overwrite(spark.range(count), "gold", "moved")
        assert catalog.publish_layer(lake) == [f"{catalog.DATABASE}.moved"]
        assert spark.newSession().table(f"{catalog.DATABASE}.moved").count() == count
    lake.overwrite(spark.range(2).withColumn("x", F.lit("new column")), "gold", "moved")
    catalog.publish_layer(lake)
    assert spark.table(f"{catalog.DATABASE}.moved").columns == ["id", "x"]
    spark.range(1).write.saveAsTable(f"{catalog.DATABASE}.own")
    with pytest.raises(ValueError):
        catalog.publish(spark, "own", lake.location("gold", "moved"))


LOADS = """
import sys
from pyspark.sql import SparkSession, functions as F
from claimlake.jobs import fills, patients
tables, root = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", root).config("spark.sql.warehouse.dir", root + "/warehouse").getOrCreate())
digest = F.sum(F.crc32(F.to_json(F.struct("*"))))
history = patients.history_load(spark, tables)
load = fills.incremental_load(spark, tables).select(F.unix_micros("old_mark"), F.unix_micros("new_mark"), "files_landed")
print("RESULT", history.count(), history.select(digest).first()[0], *load.first())
"""


def test_times_do_not_depend_on_the_zone_of_the_process(spark, scratch, tiny_tables):
    """One extract and one file fall into the hour that occurs twice when summer time ends in Berlin."""
    tables = f"{scratch}/summer-time"
    for name in os.listdir(tiny_tables):
        table = spark.read.parquet(f"{tiny_tables}/{name}")
        column = {"patient_snapshots.parquet": "snapshot_at", "fills_raw.parquet": "_file_modified_at"}.get(name)
        if column:
            latest = table.agg(F.max(column)).first()[0]
            moved = F.to_timestamp(F.lit("2026-10-25 00:30:00"))  # 02:30 in Berlin, for the first time
            table = table.withColumn(column, F.when(F.col(column) == F.lit(latest), moved).otherwise(F.col(column)))
            table.write.parquet(f"{tables}/{name}")
        elif name in ("load_marks.parquet", "formulary_drugs.parquet", "prescriber_roster.parquet"):
            table.write.parquet(f"{tables}/{name}")
    results = []
    for zone in ("UTC", "Europe/Berlin"):
        environment = {**os.environ, "TZ": zone, "PYTHONPATH": os.pathsep.join(p for p in sys.path if p)}
        done = subprocess.run([sys.executable, "-c", LOADS, tables, f"{scratch}/{zone}"], env=environment, capture_output=True, text=True, check=True)
        results.append(next(line for line in done.stdout.splitlines() if line.startswith("RESULT")))
    assert results[0] == results[1]


@pytest.mark.parametrize("side", ["patients", "prescribers"])
def test_hot_keys_are_split(spark, scratch, tiny_tables, side):
    """With broadcasts off, Spark splits a patient or prescriber with most of the claims."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    t = common.source(spark, tiny_tables)
    key = {"patients": "patient_id", "prescribers": "prescriber_id"}[side]
    value = t.read("fills_raw").select(key).dropna().first()[0]
    tables = f"{scratch}/hot-{side}"
    for name in ("fills_raw", "formulary_drugs", "prescriber_roster", "patient_snapshots", "pharmacies", "health_plans"):
        table = t.read(name)
        if name == "fills_raw":
            table = table.withColumn(key, F.when(F.rand(1) < 0.8, F.lit(value)).otherwise(F.col(key))).repartition(8)
        table.write.parquet(f"{tables}/{name}.parquet")
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        t = common.source(spark, tables)
        if side == "patients":
            df = gold.star_join(spark, tables)
        else:
            from claimlake.operators import cleanse as C
            from claimlake.session import stored

            df = C.cleanse(t.read("fills_raw"), t.read("formulary_drugs"), stored(C.distinct_keys(t.read("prescriber_roster"), key)), True)
        df.collect()
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_runs_are_logged_with_the_real_error(spark, scratch, tiny_tables):
    t = common.source(spark, tiny_tables)
    lake = Lake(spark, f"{scratch}/logged-refresh")

    def fail(new):
        raise JL.InterruptedRefresh("on purpose")

    with pytest.raises(JL.InterruptedRefresh):
        P.incremental_fills_load(lake, t.read("fills_raw"), t.read("formulary_drugs"), t.read("prescriber_roster"), then=fail)
    log = runs.read_run_log(lake).collect()
    assert [(r.status, r.error_message) for r in log] == [("failed", "InterruptedRefresh: on purpose")]
    assert runs.read_marks(lake).count() == 0 and not lake.exists("silver", "fact_fills")
