"""Jobs producing the analytical marts over the gold claims fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlake.jobs.common import gold_fact, source
from claimlake.operators import coverage as CV
from claimlake.operators import marts as MT
from claimlake.operators import payer as PY
from claimlake.plans.patients import history_in_one_pass


def opioid_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients whose paid opioid fills span 4+ prescribers or 4+ pharmacies are flagged."""
    return MT.opioid_utilization_review(gold_fact(source(spark, tables_dir)), 4, 4)


def generic_rate_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generic share of fills per drug class."""
    return MT.generic_rate_by_class(gold_fact(source(spark, tables_dir)))


def plan_cost_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid fills and plan-paid spend per payer and month."""
    t = source(spark, tables_dir)
    return MT.plan_cost_trend(gold_fact(t), t.read("health_plans"), "month")


def reject_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims per pharmacy, plan and reject code with each code's share."""
    return MT.reject_rate(gold_fact(source(spark, tables_dir)))


def refill_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between expected run-out and the next paid fill, per patient and chronic class."""
    return MT.refill_gaps(gold_fact(source(spark, tables_dir)))


def top_opioid_prescribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty prescribers with most paid opioid fills."""
    return MT.top_opioid_prescribers(gold_fact(source(spark, tables_dir)), 20)


def distinct_patients_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fills and estimated distinct patients per month."""
    return MT.approx_distinct_patients_by_month(gold_fact(source(spark, tables_dir)))


def plan_paid_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate plan-paid median, 90th and 99th percentiles per drug class."""
    return MT.plan_paid_quantiles_by_class(gold_fact(source(spark, tables_dir)))


def medication_adherence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of days with medication at hand per patient, chronic drug class and year."""
    return CV.medication_adherence(gold_fact(source(spark, tables_dir)))


def opioid_benzodiazepine_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients supplied with an opioid and a benzodiazepine on the same days, for utilisation review."""
    return CV.opioid_benzodiazepine_overlap(gold_fact(source(spark, tables_dir)))


def rejection_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether, when and with which drug each rejected claim was followed by a paid one."""
    return MT.rejection_resolution(gold_fact(source(spark, tables_dir)))


def plan_cost_per_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly members, gains, losses and plan-paid cost per member of each health plan."""
    t = source(spark, tables_dir)
    return MT.plan_cost_per_member(gold_fact(t), history_in_one_pass(t.read("patient_snapshots")), t.read("health_plans"))


def claims_lag_triangle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each month's claims and plan cost grew as late and resubmitted claims arrived."""
    t = source(spark, tables_dir)
    return PY.claims_lag_triangle(t.read("fills_raw"), t.read("prescriber_roster"))


def generic_switch_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each plan would save at list prices by cheaper generics in place of brand drugs."""
    t = source(spark, tables_dir)
    return PY.generic_switch_savings(gold_fact(t), t.read("formulary_drugs"))


def unenrolled_paid_fills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid claims of patients who were not enrolled when the drug was dispensed."""
    t = source(spark, tables_dir)
    return PY.unenrolled_paid_fills(gold_fact(t), t.read("patient_snapshots"))
