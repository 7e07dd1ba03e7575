"""Jobs over the gold layer: the star schema, its dimensions and the four measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.jobs.common import clean_fills, gold_fact, new_lake, source
from claimlake.jobs.labels import MAX_RECORDS
from claimlake.operators import history as H
from claimlake.operators import measures as MS
from claimlake.operators import star as S
from claimlake.operators.cleanse import drug_reference
from claimlake.operators.dedupe import first_by_columns
from claimlake.plans import fills as P
from claimlake.plans import gold as G
from claimlake.plans import labels as PL
from claimlake.plans import patients as PP
from claimlake.session import stored
from claimlake.sinks.tables import Lake
from claimlake.sources.tables import TableFolder


def _patient_history(t: TableFolder) -> DataFrame:
    return PP.history_in_one_pass(t.read("patient_snapshots"))


def build_star_schema(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Load every silver table, then write the gold fact and all gold dimensions.

    Silver loads run first (fills, patient history, drug labels); gold starts only
    when all of them have succeeded.  All tables become current together.  Returns the
    stored gold fact.
    """
    t = source(spark, tables_dir)
    lake = lake or new_lake(spark, "build_star_schema")
    drugs, roster = t.read("formulary_drugs"), t.read("prescriber_roster")
    with lake.together() as new:
        P.cleanse_to_silver(new, t.read("fills_raw"), drugs, roster)
        PP.load_history(new, t.read("patient_snapshots"))
        labels = PL.ingest_labels(new, t.read("label_pages"), max_records=MAX_RECORDS)
        dims = G.dimension_sources(
            PP.read_history(new), roster, t.read("pharmacies"), t.read("health_plans"), drugs, labels
        )
        G.build_star_schema(new, P.read_clean(new), drugs, dims)
    return lake.read("gold", G.FACT)


def calendar_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per calendar day on which at least one gold fill falls."""
    return S.date_dimension(gold_fact(source(spark, tables_dir)).select("fill_date_parsed"))


def published_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the silver dimensions and label table to gold and report their sizes."""
    t = source(spark, tables_dir)
    lake = new_lake(spark, "publish_dimensions")
    PP.load_history(lake, t.read("patient_snapshots"))
    labels = PL.ingest_labels(lake, t.read("label_pages"), max_records=MAX_RECORDS)
    dims = G.dimension_sources(
        PP.read_history(lake),
        t.read("prescriber_roster"),
        t.read("pharmacies"),
        t.read("health_plans"),
        t.read("formulary_drugs"),
        labels,
    )
    return G.publish_dimensions(lake, dims)


def _star_rows(t: TableFolder, fact: DataFrame) -> DataFrame:
    history = _patient_history(t)
    dims = [
        # Stored first: Spark splits a patient with very many fills only if no window stands above the join side.
        (stored(H.current_rows(history).select("patient_id", "state")), "patient_id", "patient_id", {"patient_state": "state"}),
        (first_by_columns(t.read("prescriber_roster")), "prescriber_id", "prescriber_id", {"prescriber_specialty": "specialty"}),
        (first_by_columns(t.read("pharmacies")), "pharmacy_id", "pharmacy_id", {"pharmacy_channel": "channel"}),
        (first_by_columns(t.read("health_plans")), "plan_id", "plan_id", {"plan_payer": "payer"}),
        (drug_reference(t.read("formulary_drugs")), "ndc", "ndc", {"dim_drug_class": "drug_class"}),
    ]
    # The date dimension holds exactly the days of this fact, so every non-null key
    # matches: its attributes are read off the key instead of rebuilding the fact.
    return S.with_date_attributes(S.star_join(fact, dims), "date_key", {"date_year": "year", "date_month": "month"})


def star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each gold fill with its current patient, prescriber, pharmacy, plan, drug and date attributes."""
    t = source(spark, tables_dir)
    rows = _star_rows(t, gold_fact(t))
    return rows.select(
        "fill_id",
        "patient_state",
        "prescriber_specialty",
        "pharmacy_channel",
        "plan_payer",
        F.col("dim_drug_class").alias("drug_class"),
        "date_year",
        "date_month",
    )


def total_fills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total Fills over the gold fact."""
    return MS.evaluate(gold_fact(source(spark, tables_dir)), ["total_fills"])


def total_plan_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total Plan Paid over the gold fact."""
    return MS.evaluate(gold_fact(source(spark, tables_dir)), ["total_plan_paid"])


def opioid_fills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opioid Fills over the gold fact."""
    return MS.evaluate(gold_fact(source(spark, tables_dir)), ["opioid_fills"])


def generic_dispensing_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generic Dispensing Rate over the gold fact."""
    return MS.evaluate(gold_fact(source(spark, tables_dir)), ["generic_dispensing_rate"])


def fills_by_drug_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four measures (and generic fills) per drug class; unknown drugs form a null group."""
    return MS.by_drug_class(gold_fact(source(spark, tables_dir)))


def measures_by_channel_and_payer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four measures by pharmacy channel and plan payer, for retail and mail pharmacies."""
    t = source(spark, tables_dir)
    fact = gold_fact(t)
    dims = [
        (first_by_columns(t.read("pharmacies")), "pharmacy_id", "pharmacy_id", {"pharmacy_channel": "channel"}),
        (first_by_columns(t.read("health_plans")), "plan_id", "plan_id", {"plan_payer": "payer"}),
    ]
    return MS.evaluate(
        S.star_join(fact, dims),
        ["total_fills", "total_plan_paid", "opioid_fills", "generic_dispensing_rate"],
        by=["pharmacy_channel", "plan_payer"],
        where=F.col("pharmacy_channel").isin("retail", "mail"),
    )


def _point_in_time(t: TableFolder) -> DataFrame:
    fact = gold_fact(t).select("fill_id", "patient_id", "fill_date_parsed", "plan_id")
    return S.point_in_time_join(
        fact,
        # Stored first: Spark splits a patient with very many fills only if no window stands above the join side.
        stored(_patient_history(t)),
        "patient_id",
        "fill_date_parsed",
        {"patient_plan_id": "plan_id", "patient_state": "state", "version_start": "effective_start_date"},
    )


def point_in_time_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each gold fill with the patient version valid at the fill time."""
    rows = _point_in_time(source(spark, tables_dir))
    return rows.select("fill_id", "patient_id", "fill_date_parsed", "patient_plan_id", "patient_state", "version_start")


def plan_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per claim plan: fills, fills with a patient version, and those whose patient plan differs."""
    rows = _point_in_time(source(spark, tables_dir))
    matched = F.col("version_start").isNotNull()
    return rows.groupBy("plan_id").agg(
        F.count(F.lit(1)).alias("fills"),
        F.count_if(matched).alias("matched"),
        F.count_if(matched & ~F.col("patient_plan_id").eqNullSafe(F.col("plan_id"))).alias("mismatched"),
    )
