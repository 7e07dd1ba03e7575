"""Regression and property tests: parser policy, typed money, overwrite-not-append, partition laws."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimlake import functions as CF
from claimlake.jobs.common import source
from claimlake.operators import cleanse as C
from claimlake.operators import quality as Q
from claimlake.operators import star as S
from claimlake.plans import fills as P
from claimlake.sinks.tables import Lake

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def test_date_parsing_does_not_depend_on_parser_policy(spark):
    df = spark.createDataFrame([("2024-01-15",), ("01/15/2024",), ("15-Jan-2024",), ("2024-02-30",)], "d string")
    before = spark.conf.get("spark.sql.legacy.timeParserPolicy")
    try:
        results = []
        for policy in ("EXCEPTION", "CORRECTED"):
            spark.conf.set("spark.sql.legacy.timeParserPolicy", policy)
            results.append([r[0] for r in df.select(CF.parse_fill_date("d")).collect()])
    finally:
        spark.conf.set("spark.sql.legacy.timeParserPolicy", before)
    assert results[0] == results[1] == [dt.datetime(2024, 1, 15)] * 3 + [None]


def test_clean_money_is_decimal_and_sums_exactly(spark, tiny_tables):
    from claimlake.jobs.common import clean_fills

    clean = clean_fills(source(spark, tiny_tables))
    check = Q.column_types(clean).collect()[0]
    assert check.passed and check.actual == "decimal"
    assert str(clean.agg(F.sum("plan_paid_amount")).schema[0].dataType) == "DecimalType(20,2)"


def test_missing_money_column_fails_type_check(spark):
    df = spark.createDataFrame([(1,)], "ingredient_cost int")
    assert Q.column_types(df).collect()[0].passed is False


def test_quarantine_is_overwritten_not_appended(spark, scratch, tiny_tables):
    t = source(spark, tiny_tables)
    lake = Lake(spark, f"{scratch}/overwrite")
    first = P.cleanse_to_silver(lake, t.read("fills_raw"), t.read("formulary_drugs"), t.read("prescriber_roster"))
    second = P.cleanse_to_silver(lake, t.read("fills_raw"), t.read("formulary_drugs"), t.read("prescriber_roster"))
    assert first == second
    assert P.read_quarantine(lake).count() == first.quarantined_rows
    assert P.read_clean(lake).count() == first.clean_rows


ids = st.lists(st.sampled_from(["A", "B", "C", "D", None]), min_size=0, max_size=12)


@SETTINGS
@given(prescribers=ids, valid=ids)
def test_quarantine_split_partitions_its_input(spark, prescribers, valid):
    df = spark.createDataFrame([(f"F{i}", p) for i, p in enumerate(prescribers)], "fill_id string, prescriber_id string")
    roster = spark.createDataFrame([(v,) for v in valid], "prescriber_id string")
    good, bad = C.quarantine_split(df, roster)
    good_ids = {r.fill_id for r in good.collect()}
    bad_ids = {r.fill_id for r in bad.collect()}
    assert good_ids.isdisjoint(bad_ids)
    assert good_ids | bad_ids == {f"F{i}" for i in range(len(prescribers))}
    known = {v for v in valid if v is not None}
    assert good_ids == {f"F{i}" for i, p in enumerate(prescribers) if p in known}


@SETTINGS
@given(codes=st.lists(st.sampled_from(["1", "2", "3", None]), min_size=0, max_size=10), drug_rows=st.lists(st.sampled_from(["1", "2", "2", "4"]), max_size=6))
def test_enrich_fact_keeps_every_fill_once(spark, codes, drug_rows):
    fills = spark.createDataFrame([(f"F{i}", c, None) for i, c in enumerate(codes)], "fill_id string, ndc string, fill_date_parsed timestamp")
    drugs = spark.createDataFrame(
        [(d, "n", "g", "cls", "s", "f", False, False, None, True, None) for d in drug_rows],
        "ndc string, drug_name string, generic_name string, drug_class string, strength string, form string, "
        "is_opioid boolean, is_controlled_substance boolean, dea_schedule string, is_generic boolean, awp_unit_price decimal(10,2)",
    )
    out = S.enrich_fact(fills, drugs)
    assert sorted(r.fill_id for r in out.collect()) == sorted(f"F{i}" for i in range(len(codes)))


patients = st.lists(
    st.tuples(st.sampled_from(["P1", "P2", "P3"]), st.sampled_from(["A", "B", None]), st.sampled_from(["MA", None])),
    min_size=0,
    max_size=6,
    unique_by=lambda r: r[0],
)


@SETTINGS
@given(first=patients, second=patients)
def test_applying_an_extract_twice_equals_once(spark, first, second):
    from claimlake.operators import history as H

    schema = "patient_id string, plan_id string, state string"
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    history = H.initial_load(spark.createDataFrame(first, schema), F.lit(t1), ["plan_id", "state"])
    incoming = spark.createDataFrame(second, schema)
    once = H.apply_extract(history, incoming, F.lit(t2), "patient_id", ["plan_id", "state"])
    twice = H.apply_extract(once, incoming, F.lit(t2), "patient_id", ["plan_id", "state"])
    rows_once, rows_twice = once.collect(), twice.collect()

    def key(r):
        return tuple((v is None, str(v)) for v in r)

    assert sorted(rows_once, key=key) == sorted(rows_twice, key=key)
    current = [r.patient_id for r in rows_once if r.is_current]
    assert len(current) == len(set(current)) == len({p for p, _, _ in first} | {p for p, _, _ in second})


loads = st.lists(st.tuples(st.integers(min_value=1, max_value=28), st.booleans()), min_size=1, max_size=4)


@SETTINGS
@given(outcomes=loads)
def test_mark_is_the_greatest_successful_value(spark, scratch, outcomes):
    import uuid

    from claimlake.plans import runs

    lake = Lake(spark, f"{scratch}/marks-{uuid.uuid4().hex}")
    expected = dt.datetime(1900, 1, 1)
    for day, succeeded in outcomes:
        value = dt.datetime(2024, 3, day)
        runs.advance_mark(lake, "fills", value, succeeded)
        if succeeded:
            expected = max(expected, value)
        assert runs.current_mark_value(lake, "fills") == expected
