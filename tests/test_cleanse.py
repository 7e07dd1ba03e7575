"""Cleansing operators: deduplication, parsing, sign fixes, money, drug names, quarantine."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from claimlake import functions as CF
from claimlake.operators import cleanse as C
from claimlake.operators.dedupe import dedupe_by_key, repeated_keys


def test_dedupe_by_two_columns_keeps_each_combination_once(spark):
    df = spark.range(12).selectExpr("id % 2 AS store", "id % 3 AS shelf", "'box' AS item")
    kept = dedupe_by_key(df, ["store", "shelf"]).collect()
    assert sorted((r.store, r.shelf) for r in kept) == [(s, h) for s in range(2) for h in range(3)]


def test_dedupe_prefers_latest_ingest_then_sorts_remaining_columns(spark):
    rows = [
        ("F1", "B", "2024-01-02T00:00:00"),
        ("F1", "A", "2024-01-01T00:00:00"),
        ("F1", "C", "2024-01-02T00:00:00"),
        ("F2", "Z", "not-a-time"),  # made-up unreadable ingest time: counts as oldest
        ("F2", "Y", None),
        ("F2", "X", "2023-05-05T00:00:00"),
        ("F3", None, "2024-01-01T00:00:00"),
        ("F3", "Q", "2024-01-01T00:00:00"),
    ]
    df = spark.createDataFrame(rows, "fill_id string, patient_id string, _ingested_at string")
    got = {r.fill_id: r.patient_id for r in C.dedupe_fills(df).collect()}
    assert got == {"F1": "B", "F2": "X", "F3": "Q"}


def test_only_resubmitted_claims_are_moved(spark):
    """Claims submitted once stay in their partition, and the survivors of the others are the same as ever."""
    raw = spark.range(0, 4000, 1, 4).select(
        F.when(F.col("id") % 100 > 0, F.concat(F.lit("F"), (F.col("id") % 3900).cast("string"))).alias("fill_id"),
        F.spark_partition_id().alias("written_by"),
        F.lit("2024-01-01T00:00:00").alias("_ingested_at"),
    )
    repeated = repeated_keys(raw, ["fill_id"])
    assert repeated.count() == 100  # 99 claims, and those without a key
    kept = C.dedupe_fills(raw, repeated=repeated)
    once = kept.withColumn("read_by", F.spark_partition_id()).filter("written_by > 0 AND written_by < 3 AND fill_id IS NOT NULL")
    assert once.count() == 1980 and once.filter("read_by <> written_by").count() == 0
    assert sorted(map(str, kept.collect())) == sorted(map(str, C.dedupe_fills(raw).collect()))


def test_parse_fill_dates_reads_every_day_of_a_leap_year_in_each_layout(spark):
    layouts = ["yyyy-MM-dd", "MM/dd/yyyy", "dd-MMM-yyyy", "yyyy-MM-dd'T'HH:mm:ss"]
    days = spark.sql("SELECT explode(sequence(DATE'2024-01-01', DATE'2024-12-31')) AS day")
    for layout in layouts:
        out = C.parse_fill_dates(days.select("day", F.date_format("day", layout).alias("fill_date")))
        assert out.columns == ["day", "fill_date_parsed"]
        assert out.where("fill_date_parsed = day").count() == 366


def test_parse_fill_dates_rejects_junk_and_loose_layouts(spark):
    texts = ["not-a-real-date", "2024-02-30", "1/5/2024", " 2024-03-07", "2024-03-07 ", "15-JAN-2024", "15-jan-2024", None]
    df = spark.createDataFrame([(t,) for t in texts], "fill_date string")
    got = [r[0] for r in df.select(CF.parse_fill_date("fill_date")).collect()]
    assert got[:5] == [None] * 5
    assert got[5] == got[6] == dt.datetime(2024, 1, 15)
    assert got[7] is None


def test_fix_days_supply_makes_negative_values_positive(spark):
    df = spark.createDataFrame([("-30",), ("90",), (" 14 ",), ("+7",), ("3.5",), ("abc",), ("-2147483648",), (None,)], "days_supply string")
    got = [r[0] for r in C.fix_days_supply(df).collect()]
    assert got == [30, 90, 14, 7, None, None, None, None]


def test_cast_currency_rounds_half_up_and_nulls_invalid(spark):
    texts = ["1.005", "0", "123456789.10", "", "N/A", " 12.50", "99999999.99", "-1.005"]
    df = spark.createDataFrame([(t,) for t in texts], "plan_paid_amount string")
    out = C.cast_currency(df, ["plan_paid_amount"])
    assert str(out.schema["plan_paid_amount"].dataType) == "DecimalType(10,2)"
    got = [r[0] for r in out.collect()]
    assert got == [Decimal("1.01"), Decimal("0.00"), None, None, None, Decimal("12.50"), Decimal("99999999.99"), Decimal("-1.01")]


def test_standardize_drug_names_uses_formulary_spelling_without_multiplying(spark):
    fills = spark.createDataFrame(
        [("F1", "111", "asprin "), ("F2", "999", "Unknown"), ("F3", None, "x")], "fill_id string, ndc string, drug_name string"
    )
    drugs = spark.createDataFrame([("111", "Aspirin"), ("111", "Aspirin"), ("111", "ASPIRIN")], "ndc string, drug_name string")
    got = {r.fill_id: r.drug_name for r in C.standardize_drug_names(fills, drugs).collect()}
    assert got == {"F1": "ASPIRIN", "F2": None, "F3": None}


def test_quarantine_split_parts_all_rows_by_the_roster(spark):
    claims = spark.range(100).selectExpr("id AS claim", "nullif(concat('dr', id % 10), 'dr7') AS prescriber_id")
    roster = spark.range(0, 10, 2).selectExpr("concat('dr', id) AS prescriber_id")
    good, quarantine = C.quarantine_split(claims, roster.union(roster))
    assert {r.claim % 10 for r in good.collect()} == {0, 2, 4, 6, 8} and good.count() == 50
    assert {r.claim % 10 for r in quarantine.collect()} == {1, 3, 5, 7, 9} and quarantine.count() == 50
    assert quarantine.where("prescriber_id IS NULL").count() == 10


def test_split_rejected_uses_code_not_amounts(spark):
    df = spark.createDataFrame(
        [("F1", None, "0.00"), ("F2", "  ", "0"), ("F3", "75-PRIOR_AUTH", "12.00"), ("F4", "", "5")],
        "fill_id string, reject_code string, plan_paid_amount string",
    )
    paid, rejected = C.split_rejected(df)
    assert sorted(r.fill_id for r in paid.collect()) == ["F1", "F2", "F4"]
    assert [r.fill_id for r in rejected.collect()] == ["F3"]


def test_cleanse_law_clean_plus_quarantine_equals_distinct_claims(spark, small_tables):
    from claimlake.jobs.common import flagged_fills, source

    t = source(spark, small_tables)
    flagged = flagged_fills(t)
    counts = flagged.groupBy("quarantined").count().collect()
    distinct = t.read("fills_raw").select("fill_id").distinct().count()
    assert sum(r["count"] for r in counts) == distinct == flagged.select("fill_id").distinct().count()


def test_cleanse_is_repeatable(spark, tiny_tables):
    from claimlake.jobs.common import flagged_fills, source

    t = source(spark, tiny_tables)
    first = flagged_fills(t).orderBy("fill_id").collect()
    second = flagged_fills(t).orderBy("fill_id").collect()
    assert first == second


def test_empty_input_gives_empty_clean_output(spark, tiny_tables):
    from claimlake.jobs.common import source

    t = source(spark, tiny_tables)
    empty = t.read("fills_raw").filter(F.lit(False))
    assert C.cleanse(empty, t.read("formulary_drugs"), t.read("prescriber_roster")).count() == 0
