"""Reports for payers against plain counts over small, made-up claims."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from claimlake.operators import payer as PY
from claimlake.schemas import RAW_FILL_COLUMNS

DRUGS = "ndc string, drug_name string, generic_name string, strength string, form string, is_generic boolean, awp_unit_price decimal(10,2)"
FACT = (
    "fill_id string, patient_id string, plan_id string, ndc string, is_generic boolean, reject_code string, "
    "quantity_dispensed int, fill_date_parsed timestamp, plan_paid_amount decimal(10,2)"
)


def test_unenrolled_fills_equal_a_search_of_every_extract(spark):
    rng = random.Random(5)
    times = [dt.datetime(2024, 1, 1, 2) + dt.timedelta(days=30 * i) for i in range(8)]
    listed = {f"P{k}": {t for t in times if rng.random() < 0.5} for k in range(40)} | {"HOT": {times[0], times[5]}, "NEVER": set()}
    rows = [(p, t, plan) for p, ts in listed.items() for t in ts for plan in ("A", rng.choice("AB"))]
    rows += [("FILLER", t, "A") for t in times]
    snapshots = spark.createDataFrame(rows, "patient_id string, snapshot_at timestamp, plan_id string")
    fills = []
    for i in range(600):
        patient = "HOT" if i % 3 == 0 else rng.choice([None, *listed])
        when = rng.choice([None, *times, *(times[0] + dt.timedelta(hours=rng.randrange(-900, 7000)) for _ in range(9))])
        fills.append((f"F{i}", patient, "A", "1", False, rng.choice([None, " ", "75"]), 1, when, Decimal(i)))
    expected = set()
    for fill, patient, _, _, _, code, _, when, _ in fills:
        if patient is None or when is None or (code or "").strip() or when < times[0]:
            continue
        before, after = max(t for t in times if t <= when), min((t for t in times if t > when), default=None)
        own = listed[patient]
        if before not in own and after not in own:
            expected.add((fill, max((t for t in own if t <= when), default=None), min((t for t in own if t > when), default=None)))
    got = PY.unenrolled_paid_fills(spark.createDataFrame(fills, FACT), snapshots).select("fill_id", "last_listed", "next_listed").collect()
    assert len(got) == len(expected) > 50 and {tuple(r) for r in got} == expected
    assert PY.unenrolled_paid_fills(spark.createDataFrame(fills, FACT), snapshots.limit(0)).count() == 0


def test_switch_takes_the_cheapest_equal_generic(spark):
    drugs = [
        ("b1", "Brand", "Statol", "5 mg", "tablet", False, Decimal(9)),
        ("g2", "Gen", " statol ", "5 MG", "Tablet", True, Decimal(2)),
        ("g1", "Gen", "STATOL", "5 mg", "tablet", True, Decimal(2)),
        ("g0", "Gen", "statol", "5 mg", "tablet", True, None),
        ("g9", "Gen", "statol", "10 mg", "tablet", True, Decimal(1)),
        ("b2", "Cheap brand", "Statol", "5 mg", "tablet", False, Decimal(2)),
        ("b3", "Unpriced", "Statol", "5 mg", "tablet", False, None),
        ("b4", "No form", "Statol", "5 mg", None, False, Decimal(9)),
        ("g4", "No form", "Statol", "5 mg", None, True, Decimal(1)),
    ]
    fills = [(f"F{i}", "P", plan, ndc, ndc[0] == "g", code, q, None, None) for i, (plan, ndc, code, q) in enumerate([
        ("A", "b1", None, 30), ("A", "b1", "", -5), ("A", "b1", "70", 30), (None, "b1", None, None), ("A", "b2", None, 1),
        ("A", "b3", None, 1), ("A", "b4", None, 1), ("A", "g1", None, 1),
    ])]
    rows = PY.generic_switch_savings(spark.createDataFrame(fills, FACT), spark.createDataFrame(drugs, DRUGS)).collect()
    assert {(r.plan_id, r.ndc): (r.fills, r.quantity, r.replacement_ndc, r.savings) for r in rows} == {
        ("A", "b1"): (2, 30, "g1", 210), (None, "b1"): (1, 0, "g1", 0), ("A", "b2"): (1, 1, None, 0),
        ("A", "b3"): (1, 1, None, 0), ("A", "b4"): (1, 1, None, 0),
    }


def test_lag_triangle_follows_resubmitted_claims(spark):
    copies = [
        # claim, fill date, received, plan paid, prescriber
        ("F1", "2024-01-10", "2024-01-11T00:00:00", "10", "D1"),
        ("F1", "2024-01-10", "2024-03-01T00:00:00", "16", "D1"),  # another amount two months later
        ("F2", "2024-01-20", "2024-02-05T00:00:00", "4", "D1"),
        ("F2", "2024-02-20", "2024-02-06T00:00:00", "4", "D1"),  # corrected to February in the same month
        ("F3", "2024-01-05", "soon", "5", "D1"),
        ("F3", "2024-01-05", "2024-02-01T00:00:00", "5", "unknown"),  # no longer a clean claim
        ("F4", "2024-05-01", "2024-02-01T00:00:00", None, "D1"),  # dated after everything received
        ("F5", "never", "2024-02-01T00:00:00", "1", "D1"),
    ]
    given = ["fill_id", "fill_date", "_ingested_at", "plan_paid_amount", "prescriber_id"]
    raw = spark.createDataFrame(copies * 2, ", ".join(f"{c} string" for c in given))
    raw = raw.select(*given, *[F.lit(None).cast("string").alias(c) for c in RAW_FILL_COLUMNS if c not in given])
    rows = PY.claims_lag_triangle(raw, spark.createDataFrame([("D1",)], "prescriber_id string")).collect()
    assert {(r.fill_month.month, r.lag_months): (r.fills, r.plan_paid, r.completion) for r in rows} == {
        (1, 0): (2, 15, 15 / 16), (1, 1): (1, 10, 10 / 16), (1, 2): (1, 16, 1.0),
        (2, 0): (1, 4, 1.0), (2, 1): (1, 4, 1.0), (5, 0): (1, 0, None),
    }
