"""Type 2 history: fingerprints, classification, application, replays and the one-pass form."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimlake.operators import history as H
from claimlake.plans import patients as PP
from claimlake.schemas import PATIENT_COLUMNS, PATIENT_TRACKED_COLUMNS
from claimlake.sinks.tables import Lake

SCHEMA = (
    "patient_id string, first_name string, last_name string, date_of_birth date, gender string, "
    "state string, plan_id string, snapshot_at timestamp"
)
T1, T2, T3, T4 = (dt.datetime(2024, m, 1) for m in (1, 4, 7, 10))
DOB = dt.date(1970, 1, 1)


def patient(pid, plan, state, at, last="Doe"):
    # Made-up patient rows for the test.
    return (pid, "Ann", last, DOB, "F", state, plan, at)


def test_row_hash_tells_every_combination_of_tracked_values_apart(spark):
    values = "array('a', 'b', 'ab', '', null)"
    df = spark.sql(f"SELECT plan_id, state FROM (SELECT explode({values}) AS plan_id) CROSS JOIN (SELECT explode({values}) AS state)")
    hashes = [r[0] for r in H.add_row_hash(df, ["plan_id", "state"]).select("_row_hash").collect()]
    assert len(set(hashes)) == 25
    assert all(len(h) == 64 and set(h) <= set("0123456789abcdef") for h in hashes)


def test_plain_row_hash_skips_nulls(spark):
    df = spark.createDataFrame([("x", None), (None, "x")], "plan_id string, state string")
    plain = H.add_row_hash(df, ["plan_id", "state"], null_safe=False).select("_row_hash").distinct()
    assert plain.count() == 1


def test_classes_follow_the_hash_for_each_key(spark):
    current = spark.range(0, 6).selectExpr("id AS member", "concat('v', id % 2) AS _row_hash")
    incoming = spark.range(3, 9).selectExpr("id AS member", "'v1' AS _row_hash")
    got = {r.member: r["class"] for r in H.classify_changes(incoming, current, "member").collect()}
    assert got == {3: "unchanged", 4: "changed", 5: "unchanged", 6: "new", 7: "new", 8: "new"}
    first = H.classify_changes(incoming, current.limit(0), "member").collect()
    assert {r["class"] for r in first} == {"new"} and len(first) == 6


def _snapshots(spark):
    rows = [
        patient("P1", "A", "MA", T1),
        patient("P1", "B", "MA", T2),
        patient("P1", "A", "MA", T3),  # reverts: a third version
        patient("P2", "X", None, T1),
        patient("P2", None, "X", T2),  # null swaps between tracked columns
        patient("P3", "C", "NY", T1),
        patient("P3", "C", "NY", T2, last="Smith"),  # untracked change only
        patient("P4", "D", "TX", T1),  # vanishes after the first extract
        patient("P5", "E", "CA", T3),  # joins later
        patient("P6", "F", "WA", T4),
        patient("P6", "G", "WA", T4),  # repeated within one extract: plan F sorts first
    ]
    return spark.createDataFrame(rows, SCHEMA)


def _versions(df):
    rows = [
        (r.patient_id, r.plan_id, r.state, r.last_name, r.effective_start_date, r.effective_end_date, r.is_current)
        for r in df.collect()
    ]
    return _sorted(rows)


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def test_history_load_cases(spark, scratch):
    lake = Lake(spark, f"{scratch}/history-cases")
    results = PP.load_history(lake, _snapshots(spark))
    got = _versions(PP.read_history(lake))
    assert got == _sorted(
        [
            ("P1", "A", "MA", "Doe", T1, T2, False),
            ("P1", "B", "MA", "Doe", T2, T3, False),
            ("P1", "A", "MA", "Doe", T3, None, True),
            ("P2", "X", None, "Doe", T1, T2, False),
            ("P2", None, "X", "Doe", T2, None, True),
            ("P3", "C", "NY", "Doe", T1, None, True),
            ("P4", "D", "TX", "Doe", T1, None, True),
            ("P5", "E", "CA", "Doe", T3, None, True),
            ("P6", "F", "WA", "Doe", T4, None, True),
        ]
    )
    assert [(r.changed, r.new, r.unchanged) for r in results] == [(0, 4, 0), (2, 0, 1), (1, 1, 0), (0, 1, 0)]
    from claimlake.plans import runs

    counts = {(r.subject, r.metric): r.value for r in runs.read_counts(lake).collect()}
    assert counts[(str(T2), "changed")] == 2 and counts[(str(T3), "new")] == 1 and len(counts) == 12


def test_history_replay_changes_nothing(spark, scratch):
    lake = Lake(spark, f"{scratch}/history-replay")
    snaps = _snapshots(spark)
    PP.load_history(lake, snaps)
    before = _versions(PP.read_history(lake))
    again = PP.load_history(lake, snaps)
    assert _versions(PP.read_history(lake)) == before
    assert [r.applied for r in again][-1] is True and all(r.changed == 0 and r.new == 0 for r in again)


def test_closed_versions_are_stored_once(spark, scratch):
    lake = Lake(spark, f"{scratch}/history-closed")
    PP.load_history(lake, _snapshots(spark))
    closed = PP.read_history(lake).where("NOT is_current").count()
    stored = spark.read.option("recursiveFileLookup", "true").parquet(*[v.path for v in lake.versions("silver", PP.HISTORY_TABLE)])
    assert closed > 0 and stored.where("effective_end_date IS NOT NULL").count() == closed


def test_a_new_initial_load_replaces_the_history(spark, scratch):
    lake = Lake(spark, f"{scratch}/history-replaced")
    snaps = _snapshots(spark)
    PP.load_history(lake, snaps)
    PP.initial_history(lake, PP.extract_rows(snaps, T4), T4)
    history = PP.read_history(lake)
    assert history.count() == PP.extract_rows(snaps, T4).count() == history.where("is_current").count()


def test_an_extract_that_comes_too_late_is_an_error(spark, scratch):
    lake = Lake(spark, f"{scratch}/history-late")
    snaps = _snapshots(spark)
    PP.load_history(lake, snaps.where(F.col("snapshot_at") != F.lit(T2)))
    with pytest.raises(PP.LateExtractError):
        PP.load_history(lake, snaps)


def test_history_laws_one_current_row_and_no_overlap(spark, scratch):
    lake = Lake(spark, f"{scratch}/history-laws")
    PP.load_history(lake, _snapshots(spark))
    hist = PP.read_history(lake)
    assert hist.filter("is_current").groupBy("patient_id").count().filter("count > 1").count() == 0
    assert hist.select("patient_id").distinct().count() == hist.filter("is_current").count()
    by_key = {}
    for r in hist.collect():
        by_key.setdefault(r.patient_id, []).append((r.effective_start_date, r.effective_end_date))
    for intervals in by_key.values():
        intervals.sort()
        for (s1, e1), (s2, _) in zip(intervals, intervals[1:]):
            assert e1 == s2 and s1 < e1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_one_pass_history_equals_step_by_step_load(spark, scratch, scale):
    import os

    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    snaps = spark.read.parquet(f"{tables}/patient_snapshots.parquet")
    lake = Lake(spark, f"{scratch}/history-{scale}")
    PP.load_history(lake, snaps)
    stepwise = PP.read_history(lake).select(*PATIENT_COLUMNS, "_row_hash", "effective_start_date", "effective_end_date", "is_current")
    one_pass = PP.history_in_one_pass(snaps).select(*stepwise.columns)
    assert stepwise.exceptAll(one_pass).count() == 0
    assert one_pass.exceptAll(stepwise).count() == 0


def test_apply_extract_single_as_of_closes_and_opens(spark):
    base = spark.createDataFrame([patient("P1", "A", "MA", T1)[:7]], ",".join(SCHEMA.split(",")[:7]))
    history = H.initial_load(base, F.lit(T1), PATIENT_TRACKED_COLUMNS)
    incoming = spark.createDataFrame([patient("P1", "B", "MA", T2)[:7]], ",".join(SCHEMA.split(",")[:7]))
    nxt = H.apply_extract(history, incoming, F.lit(T2), "patient_id", PATIENT_TRACKED_COLUMNS)
    got = sorted((r.plan_id, r.effective_start_date, r.effective_end_date, r.is_current) for r in nxt.collect())
    assert got == [("A", T1, T2, False), ("B", T2, None, True)]
