"""Medication coverage, rejected claims and plan membership against day-by-day brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimlake.jobs.common import gold_fact, source
from claimlake.operators import coverage as CV
from claimlake.operators import marts as MT
from claimlake.plans import patients as PP

FACT = (
    "fill_id string, patient_id string, prescriber_id string, plan_id string, ndc string, drug_class string, is_opioid boolean, "
    "reject_code string, fill_date_parsed timestamp, days_supply int, plan_paid_amount decimal(10,2)"
)
CLASSES = ["Statin", "SSRI", "Benzodiazepine", "Opioid", None]


def made_up_fills(count=1500, hot=0.4):
    """Fills over three years in which one patient has a large share of all rows, with gaps of every kind."""
    rng = random.Random(12)
    rows = []
    for i in range(count):
        patient = "P0" if rng.random() < hot else rng.choice([None, *(f"P{k}" for k in range(1, 40))])
        when = dt.datetime(2023, 6, 1) + dt.timedelta(days=int(900 * rng.random() ** 2), hours=rng.choice([0, 0, 23]))
        kind = rng.choice(CLASSES)
        rows.append((
            f"F{rng.randrange(10**6):07d}-{i}", patient, rng.choice([None, "D1", "D2", "D3"]), rng.choice(["A", "B", "X"]), rng.choice(["1", "2", None]), kind,
            None if kind is None else kind == "Opioid" or rng.random() < 0.02, rng.choice([None, None, " ", "", "75", "88"]),
            when if rng.random() < 0.97 else None, rng.choice([None, 0, 1, 7, 30, 90, 500]), Decimal(rng.randrange(9999)) / 100,
        ))
    return rows


@pytest.fixture(scope="module")
def fills(spark):
    rows = made_up_fills()
    return rows, spark.createDataFrame(rows, FACT)


def paid_days(rows):
    """(row, fill day, supplied days) of every paid fill with a patient and a date."""
    for r in rows:
        if r[1] is not None and r[8] is not None and not (r[7] or "").strip():
            yield r, r[8].date(), {r[8].date() + dt.timedelta(days=k) for k in range(r[9] or 0)}


def test_adherence_equals_a_count_of_days(fills):
    rows, fact = fills
    covered, filled = defaultdict(set), defaultdict(list)
    for r, day, days in paid_days(rows):
        if r[5] in MT.CHRONIC_CLASSES:
            covered[r[1], r[5]] |= days
            filled[r[1], r[5], day.year].append(day)
    expected = set()
    for (patient, kind, year), days in filled.items():
        first, last = min(days), dt.date(year, 12, 31)
        n = sum(first <= d <= last for d in covered[patient, kind])
        period = (last - first).days + 1
        expected.add((patient, kind, year, len(days), first, period, n, n / period))
    assert {tuple(r) for r in CV.medication_adherence(fact).collect()} == expected


def test_overlap_equals_a_comparison_of_days(fills):
    rows, fact = fills
    days = defaultdict(lambda: (defaultdict(set), defaultdict(set)))  # per patient and kind: the doctors of each day
    for r, _, own in paid_days(rows):
        for kind in [k for k, is_it in ((0, r[6]), (1, r[5] == "Benzodiazepine")) if is_it]:
            for d in own:
                days[r[1]][kind][d].add(r[2])
    expected = set()
    for patient, (a, b) in days.items():
        if both := set(a) & set(b):
            doctors = set().union(*(a[d] | b[d] for d in both)) - {None}
            expected.add((patient, len(both), min(both), len(doctors)))
    assert expected and {tuple(r) for r in CV.opioid_benzodiazepine_overlap(fact).collect()} == expected


def test_splitting_a_supply_does_not_change_the_overlap(spark):
    def fill(i, kind, day, supply):
        return (f"F{i}", "P", "D", "A", "1", kind, kind == "Opioid", None, dt.datetime(2024, 1, day), supply, None)

    whole = [fill(0, "Opioid", 1, 20), fill(1, "Benzodiazepine", 10, 5)]
    parts = [fill(0, "Opioid", 1, 11), fill(2, "Opioid", 12, 9), fill(1, "Benzodiazepine", 10, 5)]
    results = [CV.opioid_benzodiazepine_overlap(spark.createDataFrame(rows, FACT)).collect() for rows in (whole, parts)]
    assert results[0] == results[1] and tuple(results[0][0]) == ("P", 5, dt.date(2024, 1, 10), 1)


def test_rejected_fills_find_the_next_paid_one(fills):
    rows, fact = fills
    expected = set()
    for r in rows:
        if not (r[7] or "").strip():
            continue
        after = []
        if None not in (r[1], r[5], r[8]):
            after = [p for p, _, _ in paid_days(rows) if (p[1], p[5]) == (r[1], r[5]) and (p[8], p[0]) > (r[8], r[0])]
        p = min(after, key=lambda p: (p[8], p[0]), default=None)
        expected.add((r[0], r[1], r[5], r[7], *((p[0], (p[8].date() - r[8].date()).days, p[4] == r[4]) if p else (None,) * 3)))
    got = MT.rejection_resolution(fact).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_membership_adds_up_and_equals_a_count_of_members(spark, tiny_tables):
    t = source(spark, tiny_tables)
    history = PP.history_in_one_pass(t.read("patient_snapshots"))
    rows = MT.plan_cost_per_member(gold_fact(t), history, t.read("health_plans")).collect()
    versions = history.select("patient_id", "plan_id", "effective_start_date", "effective_end_date").collect()

    def members(plan, at):
        return {v[0] for v in versions if v[1] == plan and v[2] <= at and (v[3] is None or at < v[3])}

    for r in rows:
        start = dt.datetime(r.month.year, r.month.month, 1)
        now, then = members(r.plan_id, start), members(r.plan_id, dt.datetime(r.month.year + r.month.month // 12, r.month.month % 12 + 1, 1))
        assert (r.members, r.joined, r.left_plan) == (len(then), len(then - now), len(now - then))
        assert r.cost_per_member == (float(r.plan_paid) / r.members if r.members else None)
    fact = gold_fact(t).filter("fill_date_parsed IS NOT NULL AND plan_id IS NOT NULL")
    assert sum(r.fills for r in rows) == fact.join(t.read("health_plans"), "plan_id", "left_semi").count()
    assert len(rows) == 8 * fact.select(F.trunc("fill_date_parsed", "month")).distinct().count()
