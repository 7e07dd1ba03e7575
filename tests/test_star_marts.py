"""Star schema, measures and marts: hand-built rows and brute-force checks on the small tables."""

from __future__ import annotations

import bisect
import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from claimlake.jobs import gold as jg
from claimlake.jobs import marts as jm
from claimlake.jobs.common import gold_fact, source
from claimlake.operators import marts as MT
from claimlake.operators import measures as MS
from claimlake.operators import star as S
from claimlake.plans import patients as PP


def test_date_dimension_one_row_per_day_without_nulls(spark):
    fact = spark.createDataFrame(
        [(dt.datetime(2024, 3, 3, 0, 0),), (dt.datetime(2024, 3, 3, 17, 45),), (None,), (dt.datetime(2024, 3, 9),)],
        "fill_date_parsed timestamp",
    )
    got = sorted(tuple(r) for r in S.date_dimension(fact).collect())
    assert got == [(dt.date(2024, 3, 3), 20240303, 2024, 3, 1), (dt.date(2024, 3, 9), 20240309, 2024, 3, 7)]


def test_measures_on_empty_fact(spark):
    empty = spark.createDataFrame([], "plan_paid_amount decimal(10,2), is_opioid boolean, is_generic boolean")
    row = MS.evaluate(empty, ["total_fills", "total_plan_paid", "opioid_fills", "generic_dispensing_rate"]).collect()[0]
    assert (row.total_fills, row.total_plan_paid, row.opioid_fills, row.generic_dispensing_rate) == (0, None, 0, None)


def test_measures_count_unknown_drugs_only_in_totals(spark):
    fact = spark.createDataFrame(
        [(Decimal("1.00"), True, True), (None, None, None), (Decimal("2.50"), False, False)],
        "plan_paid_amount decimal(10,2), is_opioid boolean, is_generic boolean",
    )
    row = MS.evaluate(fact, ["total_fills", "total_plan_paid", "opioid_fills", "generic_dispensing_rate"]).collect()[0]
    assert row.total_fills == 3 and row.total_plan_paid == Decimal("3.50") and row.opioid_fills == 1
    assert abs(row.generic_dispensing_rate - 1 / 3) < 1e-12


def test_point_in_time_join_boundaries(spark):
    history = spark.createDataFrame(
        [
            ("P1", "A", dt.datetime(2024, 4, 1), dt.datetime(2024, 7, 1)),
            ("P1", "B", dt.datetime(2024, 7, 1), None),
        ],
        "patient_id string, plan_id string, effective_start_date timestamp, effective_end_date timestamp",
    )
    fact = spark.createDataFrame(
        [
            ("F0", "P1", dt.datetime(2024, 1, 1)),  # before the first version: it counts from the beginning
            ("F1", "P1", dt.datetime(2024, 6, 30, 23, 59)),
            ("F2", "P1", dt.datetime(2024, 7, 1)),  # exactly on the boundary: the new version
            ("F3", "P1", None),
            ("F4", "P9", dt.datetime(2024, 7, 1)),
        ],
        "fill_id string, patient_id string, fill_date_parsed timestamp",
    )
    out = S.point_in_time_join(fact, history, "patient_id", "fill_date_parsed", {"patient_plan_id": "plan_id"})
    got = {r.fill_id: r.patient_plan_id for r in out.collect()}
    assert got == {"F0": "A", "F1": "A", "F2": "B", "F3": None, "F4": None}


def test_point_in_time_job_matches_brute_force(spark, small_tables):
    t = source(spark, small_tables)
    history = PP.history_in_one_pass(t.read("patient_snapshots")).collect()
    versions = {}
    for v in history:
        versions.setdefault(v.patient_id, []).append(v)
    for vs in versions.values():
        vs.sort(key=lambda v: v.effective_start_date)
    expected = {}
    for f in gold_fact(t).select("fill_id", "patient_id", "fill_date_parsed").collect():
        match = None
        vs = versions.get(f.patient_id, [])
        if f.fill_date_parsed is not None and vs:
            starts = [v.effective_start_date for v in vs]
            i = max(bisect.bisect_right(starts, f.fill_date_parsed) - 1, 0)
            match = vs[i]
        expected[f.fill_id] = (match.plan_id, match.state, match.effective_start_date) if match else (None, None, None)
    got = {
        r.fill_id: (r.patient_plan_id, r.patient_state, r.version_start)
        for r in jg.point_in_time_patients(spark, small_tables).collect()
    }
    assert got == expected


def test_star_join_keeps_count_and_sum(spark, small_tables):
    t = source(spark, small_tables)
    fact = gold_fact(t)
    star = jg.star_join(spark, small_tables)
    assert star.count() == fact.count() == star.select("fill_id").distinct().count()
    joined = star.join(fact.select("fill_id", "plan_paid_amount"), "fill_id")
    assert joined.agg(F.sum("plan_paid_amount")).collect()[0][0] == fact.agg(F.sum("plan_paid_amount")).collect()[0][0]


def test_plan_mismatch_counts_are_consistent(spark, small_tables):
    rows = jg.plan_mismatch(spark, small_tables).collect()
    fact_rows = gold_fact(source(spark, small_tables)).count()
    assert sum(r.fills for r in rows) == fact_rows
    assert all(0 <= r.mismatched <= r.matched <= r.fills for r in rows)


def test_refill_gap_crosses_month_boundaries(spark):
    fact = spark.createDataFrame(
        [
            ("F1", "P1", "Statin", dt.datetime(2024, 1, 20), 30, None),
            ("F2", "P1", "Statin", dt.datetime(2024, 3, 5), 30, None),  # previous fill two months back
            ("F3", "P1", "Statin", dt.datetime(2024, 3, 5, 9), 30, "75-PRIOR_AUTH"),  # rejected: ignored
            ("F4", "P1", "Statin", dt.datetime(2024, 3, 6), None, None),
            ("F5", "P1", "Statin", dt.datetime(2024, 4, 1), 30, None),
            ("F6", "P1", "Opioid Analgesic", dt.datetime(2024, 4, 1), 30, None),
        ],
        "fill_id string, patient_id string, drug_class string, fill_date_parsed timestamp, days_supply int, reject_code string",
    )
    got = {r.fill_id: (r.prev_fill_id, r.gap_days) for r in MT.refill_gaps(fact).collect()}
    assert got == {"F1": (None, None), "F2": ("F1", 15), "F4": ("F2", -29), "F5": ("F4", None)}


def test_approx_distinct_patients_within_five_percent(spark, small_tables):
    est = {r.month: (r.fills, r.patients_estimate) for r in jm.distinct_patients_by_month(spark, small_tables).collect()}
    fact = gold_fact(source(spark, small_tables)).filter("fill_date_parsed IS NOT NULL AND patient_id IS NOT NULL")
    exact = {
        r.month: r.n
        for r in fact.groupBy(F.trunc(F.to_date("fill_date_parsed"), "month").alias("month"))
        .agg(F.count_distinct("patient_id").alias("n"))
        .collect()
    }
    assert set(est) == set(exact)
    for month, (fills, value) in est.items():
        assert 0 <= value <= fills
        assert abs(value - exact[month]) <= 0.05 * exact[month]


def test_quantiles_are_present_amounts_within_rank_error(spark, small_tables):
    fact = MT.paid(gold_fact(source(spark, small_tables))).filter("plan_paid_amount IS NOT NULL")
    amounts = {}
    for r in fact.select("drug_class", "plan_paid_amount").collect():
        amounts.setdefault(r.drug_class, []).append(float(r.plan_paid_amount))
    for r in jm.plan_paid_quantiles(spark, small_tables).collect():
        values = sorted(amounts[r.drug_class])
        n = len(values)
        assert r.fills == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in values
            lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_top_prescribers_rank_ties_by_id(spark):
    fact = spark.createDataFrame(
        [("F1", "B", "P1", "H1"), ("F2", "A", "P2", "H1"), ("F3", "C", "P1", "H2"), ("F4", "C", "P3", "H2")],
        "fill_id string, prescriber_id string, patient_id string, pharmacy_id string",
    ).withColumns({"is_opioid": F.lit(True), "reject_code": F.lit(None).cast("string")})
    got = [(r.rank, r.prescriber_id, r.opioid_fills) for r in MT.top_opioid_prescribers(fact, 2).orderBy("rank").collect()]
    assert got == [(1, "C", 2), (2, "A", 1)]


def test_refill_gaps_split_one_hot_patient_across_partitions(spark):
    import random

    rng = random.Random(7)
    rows = []
    for i in range(600):
        # Made-up fills: one patient holds most rows, with ties on the fill time.
        patient = "HOT" if i % 10 else f"P{i % 4}"
        day = dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.randrange(200))
        rows.append((f"F{i:05d}", patient, rng.choice(["Statin", "SSRI"]), day, rng.choice([30, 90, None]), None))
    fact = spark.createDataFrame(
        rows, "fill_id string, patient_id string, drug_class string, fill_date_parsed timestamp, days_supply int, reject_code string"
    )
    found = MT.refill_gaps(fact)
    got = {r.fill_id: (r.prev_fill_id, r.gap_days) for r in found.collect()}
    for other in (found.coalesce(1), found.union(found).distinct()):
        assert {r.fill_id: (r.prev_fill_id, r.gap_days) for r in other.collect()} == got
    expected = {}
    by_group = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[3], r[0])):
        by_group.setdefault((r[1], r[2]), []).append(r)
    for group_rows in by_group.values():
        prev = None
        for r in group_rows:
            if prev is None:
                expected[r[0]] = (None, None)
            else:
                gap = None if prev[4] is None else (r[3].date() - (prev[3].date() + dt.timedelta(days=prev[4]))).days
                expected[r[0]] = (prev[0], gap)
            prev = r
    assert got == expected
